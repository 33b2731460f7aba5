"""Reconcile metrics whose values differ between teams and between legacy and current reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF
from accountlens.functions import cases, deals
from accountlens.functions.columns import explode_records
from accountlens.functions.numbers import percent_of_non_null, percent_of_rows, sum_if
from accountlens.functions.timing import in_last_months
from accountlens.operators.accounts import (
    count_per_account,
    select_accounts,
    aggregate_per_account,
)
from accountlens.operators.joins import join_summaries, lookup_join
from accountlens.operators.merging import sum_by_key
from accountlens.operators.unions import labelled_union, union_all
from accountlens.reports.attacks import count_blocked_requests_by_tenant
from accountlens.sources.tables import Source, Tables, open_tables

STANDARD = "standard"


def metric_variants(as_of: date) -> dict[str, dict[str, Column]]:
    """Return the support case aggregate expressions in use, keyed by metric and variant."""
    return {
        "resolution_hours": {
            STANDARD: cases.avg_resolution_hours(),
            "close": cases.avg_close_hours(),
            "hour_cut": F.avg(cases.resolution_clock_hours()),
            "to_date": F.avg(cases.hours_to_resolution_or_now(as_of)),
        },
        "sla_pct": {
            STANDARD: percent_of_non_null(~cases.is_sla_breach()),
            "one_day": percent_of_non_null(cases.resolved_within_day()),
            "hour_response": percent_of_rows(cases.responded_within_hour()),
            "tiered_response": percent_of_rows(cases.met_response_sla()),
        },
        "open_cases": {
            STANDARD: cases.open_cases(),
            "active": F.count_if(cases.is_active()),
        },
    }


def metric_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    by: str = "product_name",
) -> DataFrame:
    """Compute each team's variant of the support metrics and its delta from the standard.

    All variants are computed in a single aggregation, grouped by the case column ``by``.
    """
    variant_exprs = {
        (metric, variant): expr.cast("double")
        for metric, variants in metric_variants(as_of).items()
        for variant, expr in variants.items()
    }
    aggs = [
        expr.alias(f"{metric}_{variant}")
        for (metric, variant), expr in variant_exprs.items()
    ]
    comparisons = explode_records(
        {
            "metric": metric,
            "variant": variant,
            "value": F.col(f"{metric}_{variant}"),
            "delta": F.col(f"{metric}_{variant}") - F.col(f"{metric}_{STANDARD}"),
        }
        for metric, variant in variant_exprs
    )
    return (
        open_tables(spark, source)
        .support_cases.groupBy(by)
        .agg(*aggs)
        .select(by, comparisons)
    )


def workload_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare two teams' definitions of case volume per account and support load per territory.

    The standard definition groups open cases by account name, which merges accounts with the same
    name, and attributes a case to its engineer's territory. The flat case table groups by account
    ID and by the account's territory.
    """
    tables = open_tables(spark, source)
    case_counts = tables.support_cases.groupBy("account_id").agg(
        F.count("*").alias("cases"), cases.open_cases()
    )
    accounts = select_accounts(tables, "territory", "se_user_id").withColumn(
        "known", F.lit(True)
    )
    account_counts = join_summaries(case_counts, accounts)

    backlogs = account_counts.where(F.col("known") & (F.col("open_cases") > 0))
    # Wrap the join key in a struct to make the join null-safe.
    backlogs = backlogs.withColumn("name", F.struct("account_name"))
    by_name = backlogs.groupBy("name").agg(F.sum("open_cases").alias("standard_value"))
    volumes = lookup_join(backlogs, by_name, "name").select(
        "account_id", "standard_value", F.col("open_cases").alias("flat_value")
    )

    engineers = tables.sales_users.select(
        F.col("user_id").alias("se_user_id"), "territory"
    )
    with_territory = account_counts.where(F.col("territory").isNotNull())
    by_engineer = with_territory.groupBy("se_user_id").agg(
        F.sum("cases").alias("standard_value")
    )
    standard_load = by_engineer.join(engineers, "se_user_id", "left").drop("se_user_id")
    flat_load = account_counts.select("territory", F.col("cases").alias("flat_value"))
    loads = sum_by_key(union_all([standard_load, flat_load]), ["territory"]).fillna(0)

    delta = (F.col("flat_value") - F.col("standard_value")).alias("delta")
    return labelled_union(
        "metric", {"case_volume": volumes, "territory_load": loads}
    ).select("metric", "account_id", "territory", "standard_value", "flat_value", delta)


def join_inflation_audit(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the account metrics that are distorted by join fan-out in legacy queries.

    Hand-written SQL that joins cases, deals and subscriptions on account before aggregating either
    counts each row once per matching row of the other tables, or uses ``SUM(DISTINCT)`` and drops
    equal amounts. To help users migrate, this lists that ``legacy_value`` alongside the correct
    ``value`` wherever they differ.
    """

    def fan_out(count_col: str) -> Column:
        return F.greatest(count_col, F.lit(1))

    legacy_exprs = {
        "open_cases": F.col("open_cases") * fan_out("subscriptions"),
        "sla_breaches": F.col("sla_breaches") * fan_out("subscriptions"),
        "won_arr": F.col("won_arr") * fan_out("total_cases"),
        "active_arr": F.col("active_arr")
        * fan_out("open_cases")
        * fan_out("subscriptions"),
        "total_blocks": F.col("blocks_per_link") * fan_out("total_cases"),
        "account_arr": F.col("distinct_arr"),
        "lost_amount": F.col("distinct_lost"),
    }
    comparisons = explode_records(
        {"figure": metric, "value": F.col(metric), "legacy_value": expr}
        for metric, expr in legacy_exprs.items()
    )
    return (
        _account_metrics(open_tables(spark, source), as_of)
        .select("account_id", "account_name", comparisons)
        .where(F.col("value") != F.col("legacy_value"))
    )


def _account_metrics(tables: Tables, as_of: date) -> DataFrame:
    """Return the correct metrics per account and the inputs to the legacy values, as doubles."""
    support = aggregate_per_account(
        tables.support_cases,
        cases.total_cases(),
        cases.open_cases(),
        cases.sla_breaches(),
    )
    revenue = aggregate_per_account(
        tables.opportunities,
        deals.won_arr(),
        deals.lost_amount(),
        F.sum("arr").alias("account_arr"),
        sum_if(in_last_months("close_date", 12, as_of), "arr").alias("active_arr"),
        F.sum_distinct("arr").alias("distinct_arr"),
        F.sum_distinct(F.when(deals.is_closed_not_won(), F.col("amount"))).alias(
            "distinct_lost"
        ),
    )
    link_counts = tables.tenant_subscriptions.groupBy("tenant_id", "account_id").count()
    blocks = aggregate_per_account(
        lookup_join(
            link_counts, count_blocked_requests_by_tenant(tables), "tenant_id", "inner"
        ),
        F.sum("blocks").alias("total_blocks"),
        F.sum(F.col("blocks").cast("double") * F.col("count")).alias("blocks_per_link"),
    )
    subscriptions = count_per_account(tables.tenant_subscriptions, "subscriptions")
    metrics = join_summaries(
        select_accounts(tables), support, revenue, blocks, subscriptions
    )
    return metrics.withColumns(
        {name: F.col(name).cast("double") for name in metrics.columns[2:]}
    )
