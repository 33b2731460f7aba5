"""Reports on the revenue impact of support cases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF
from accountlens.functions import cases, deals
from accountlens.functions.numbers import percent, safe_divide
from accountlens.functions.timing import in_last_months
from accountlens.operators.accounts import (
    count_per_account,
    select_accounts,
    aggregate_per_account,
)
from accountlens.operators.joins import join_summaries
from accountlens.operators.ranking import top_n
from accountlens.sources.tables import Source, open_tables

COST_PER_CASE = 350
LARGE_BACKLOG_THRESHOLD = 5
WEAK_CONSUMPTION_PATTERNS = ("Declining", "New")


def open_cases_with_open_deals(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts with both open cases and open deals, and the deal amount at risk.

    ``distinct_amount_sum`` is the legacy analyst metric, which counts equal amounts only once.
    """
    tables = open_tables(spark, source)
    backlog = count_per_account(
        tables.support_cases.where(cases.is_open()), "open_cases"
    )
    open_deals = aggregate_per_account(
        tables.opportunities.where(deals.is_open()),
        F.count("*").alias("open_deals"),
        F.sum("amount").alias("open_amount"),
        F.sum_distinct("amount").alias("distinct_amount_sum"),
    )
    return (
        select_accounts(tables)
        .join(backlog, "account_id")
        .join(open_deals, "account_id")
    )


def revenue_at_risk(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return ARR for accounts with a large backlog, or with open cases and weak consumption.

    A large backlog is more than five open cases. Consumption is weak if any subscription is
    declining or still new. ``active_arr`` covers deals, won or not, with a close date no earlier
    than one year before ``as_of``.
    """
    tables = open_tables(spark, source)
    backlog = count_per_account(
        tables.support_cases.where(cases.is_open()), "open_cases"
    )
    consumption_flags = aggregate_per_account(
        tables.tenant_subscriptions,
        F.bool_or(F.col("consumption_pattern").isin(*WEAK_CONSUMPTION_PATTERNS)).alias(
            "weak_consumption"
        ),
    )
    revenue = aggregate_per_account(
        tables.opportunities.where(in_last_months("close_date", 12, as_of)),
        F.sum("arr").alias("active_arr"),
    )
    accounts = select_accounts(tables, "annual_revenue").join(backlog, "account_id")
    return (
        join_summaries(accounts, consumption_flags, revenue)
        .fillna(False, ["weak_consumption"])
        .where(
            F.col("weak_consumption") | (F.col("open_cases") > LARGE_BACKLOG_THRESHOLD)
        )
    )


def support_cost_vs_arr(
    spark: SparkSession, source: Source, *, cost_per_case: int = COST_PER_CASE
) -> DataFrame:
    """Compare each account's support cost, at a flat rate per case, with its ARR.

    ``account_arr`` covers all deals and ``won_arr`` only won deals. The ratios identify accounts
    whose support cost exceeds their revenue.
    """
    tables = open_tables(spark, source)
    revenue = aggregate_per_account(
        tables.opportunities, F.sum("arr").alias("account_arr"), deals.won_arr()
    )
    case_counts = count_per_account(tables.support_cases, "total_cases")
    costs = (
        join_summaries(select_accounts(tables, "region"), case_counts)
        .fillna(0, ["total_cases"])
        .withColumn("support_cost", F.col("total_cases") * cost_per_case)
    )
    return join_summaries(costs, revenue).withColumns(
        {
            "cost_pct_of_arr": percent("support_cost", "account_arr"),
            "won_arr_per_case": safe_divide("won_arr", "total_cases"),
        }
    )


def busiest_paying_accounts(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """Return the top accounts by case count among those with a won deal, with won ARR per case."""
    tables = open_tables(spark, source)
    revenue = aggregate_per_account(
        tables.opportunities.where(deals.is_won()), deals.won_arr()
    )
    case_counts = count_per_account(tables.support_cases, "total_cases")
    accounts = (
        join_summaries(select_accounts(tables).join(revenue, "account_id"), case_counts)
        .fillna(0, ["total_cases"])
        .withColumn("won_arr_per_case", safe_divide("won_arr", "total_cases"))
    )
    return top_n(accounts, limit, F.desc("total_cases"), "account_id")


def returns_vs_lost_deals(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the top accounts by lost deal amount among those with a hardware return (RMA)."""
    tables = open_tables(spark, source)
    rma_counts = count_per_account(
        tables.support_cases.where(cases.is_hardware_return()), "rma_count"
    )
    losses = aggregate_per_account(
        tables.opportunities, deals.lost_deals(), deals.lost_amount()
    )
    accounts = join_summaries(
        select_accounts(tables).join(rma_counts, "account_id"), losses
    )
    return top_n(
        accounts.fillna(0, ["lost_deals"]), limit, F.desc("lost_amount"), "account_id"
    )


def renewal_win_rate_by_p1(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the renewal win rate of accounts that ever had a P1 case with all other accounts.

    This shows whether P1 cases hurt renewals. Only closed renewal deals are counted, each once.
    """
    tables = open_tables(spark, source)
    renewals = (
        tables.opportunities.where(deals.is_of_type(deals.RENEWAL) & deals.is_closed())
        .groupBy("account_id")
        .agg(F.count("*").alias("closed"), F.count_if(deals.is_won()).alias("won"))
    )
    p1_counts = count_per_account(
        tables.support_cases.where(cases.is_critical()), "p1_cases"
    )
    category = F.when(F.col("p1_cases") > 0, "Has P1 Cases").otherwise("No P1 Cases")
    return (
        join_summaries(renewals, p1_counts)
        .groupBy(category.alias("p1_category"))
        .agg(F.sum("closed").alias("renewals"), F.sum("won").alias("renewals_won"))
        .withColumn("win_rate_pct", percent("renewals_won", "renewals"))
    )
