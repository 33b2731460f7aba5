"""Account health reports that combine support case, deal and consumption metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF, HALF_YEAR_DAYS
from accountlens.functions import cases, deals
from accountlens.functions.numbers import decimal_mean, zero_if_null
from accountlens.operators.accounts import (
    count_per_account,
    select_accounts,
    aggregate_per_account,
    subscription_health,
    with_staff_names,
)
from accountlens.operators.hierarchy import find_roots
from accountlens.operators.joins import join_summaries, lookup_join
from accountlens.operators.ranking import top_n
from accountlens.sources.tables import Source, Tables, open_tables

RECENT_CASES_THRESHOLD = 3
LOW_UTILIZATION_PCT = 30


def account_risk_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return case volume, resolution time, SLA breaches and usage for accounts with open cases.

    Only ``open_cases`` is limited to open cases; the other support metrics cover the account's
    full history, which shows whether the problems are new.
    """
    tables = open_tables(spark, source)
    case_metrics_df = aggregate_per_account(
        tables.support_cases,
        cases.open_cases(),
        cases.total_cases(),
        cases.avg_resolution_hours(),
        cases.sla_breaches(),
    ).where(F.col("open_cases") > 0)
    at_risk_df = select_accounts(tables, "industry", "region").join(
        case_metrics_df, "account_id"
    )
    scorecard_df = join_summaries(at_risk_df, subscription_health(tables))
    return scorecard_df.withColumnRenamed("consumption_pattern", "consumption_trend")


def account_health_watchlist(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """Return the top accounts by open case count, with utilisation and consumption pattern."""
    tables = open_tables(spark, source)
    case_metrics_df = aggregate_per_account(
        tables.support_cases, cases.total_cases(), cases.open_cases()
    )
    accounts_df = join_summaries(
        select_accounts(tables, "region"), case_metrics_df, subscription_health(tables)
    )
    accounts_df = accounts_df.fillna(0, ["total_cases", "open_cases"])
    return top_n(accounts_df, limit, F.desc("open_cases"), "account_id")


def churn_risk_indicators(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return accounts with high case volume or low utilisation, one row per consumption pattern.

    The thresholds are more than three cases in the last 180 days and mean utilisation below 30%.
    Unlike the churn model, this also covers accounts that send no telemetry.
    """
    tables = open_tables(spark, source)
    utilization_df = tables.tenant_subscriptions.groupBy(
        "account_id", "consumption_pattern"
    ).agg(decimal_mean("utilization_pct").alias("avg_utilization"))
    recent_cases_df = tables.support_cases.where(
        cases.created_in_last_days(HALF_YEAR_DAYS, as_of)
    )
    accounts_df = join_summaries(
        select_accounts(tables),
        count_per_account(recent_cases_df, "recent_cases"),
        aggregate_per_account(tables.opportunities, deals.lost_deals()),
        utilization_df,
    ).fillna(0, ["recent_cases", "lost_deals"])
    has_high_case_volume = F.col("recent_cases") > RECENT_CASES_THRESHOLD
    has_low_utilization = F.col("avg_utilization") < LOW_UTILIZATION_PCT
    return accounts_df.where(has_high_case_volume | has_low_utilization).select(
        "account_id",
        "consumption_pattern",
        "account_name",
        "recent_cases",
        "avg_utilization",
        "lost_deals",
    )


def account_lifecycle_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return an executive summary row for each account with at least one support case.

    Includes the account team, lifetime cases, hardware returns, lost deals and consumption health.
    ``lost_deals`` uses the deal's stage and ``lost_amount`` its flags, so the two can disagree.
    """
    return _account_lifecycle_metrics(open_tables(spark, source))


def busiest_account_lifecycles(
    spark: SparkSession, source: Source, *, limit: int = 30
) -> DataFrame:
    """Return lifecycle summaries for the top accounts by case count, with industry and region."""
    lifecycle_df = _account_lifecycle_metrics(
        open_tables(spark, source), "industry", "region"
    )
    return top_n(lifecycle_df, limit, F.desc("lifetime_cases"), "account_id")


def account_family_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's root parent, with that hierarchy's size, won ARR and open cases.

    Accounts whose parent chain contains a cycle have no root and get nulls in all rollup columns.
    """
    tables = open_tables(spark, source)
    account_roots_df = find_roots(tables.accounts, "account_id", "parent_account_id")
    won_arr_df = aggregate_per_account(tables.opportunities, deals.won_arr())
    open_cases_df = aggregate_per_account(tables.support_cases, cases.open_cases())
    family_totals_df = (
        join_summaries(account_roots_df, won_arr_df, open_cases_df)
        .groupBy("root")
        .agg(
            F.count("*").alias("family_accounts"),
            zero_if_null(F.sum("won_arr"))
            .cast("decimal(28,2)")
            .alias("family_won_arr"),
            zero_if_null(F.sum("open_cases")).alias("family_open_cases"),
        )
    )
    rollup_df = lookup_join(
        account_roots_df, family_totals_df, "root"
    ).withColumnRenamed("root", "root_account_id")
    return join_summaries(tables.accounts.select("account_id"), rollup_df)


def _account_lifecycle_metrics(tables: Tables, *extra_columns: str) -> DataFrame:
    case_metrics_df = aggregate_per_account(
        tables.support_cases,
        F.count("*").alias("lifetime_cases"),
        cases.open_cases(),
        F.count_if(cases.is_hardware_return()).alias("rma_count"),
        cases.avg_resolution_hours(),
    )
    losses_df = aggregate_per_account(
        tables.opportunities, deals.lost_deals(), deals.lost_amount()
    )
    health_df = subscription_health(tables).withColumnsRenamed(
        {"consumption_pattern": "usage_trend", "utilization_pct": "peak_utilization"}
    )
    accounts_df = with_staff_names(tables.accounts, tables, "ae", "se").select(
        "account_id", "account_name", *extra_columns, "ae_name", "se_name"
    )
    return join_summaries(
        accounts_df.join(case_metrics_df, "account_id"), losses_df, health_df
    ).fillna(0, ["lost_deals"])
