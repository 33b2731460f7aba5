"""Customer effort metrics and account rankings by support load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF, QUARTER_DAYS
from accountlens.functions import cases
from accountlens.functions.numbers import percent, percent_of_non_null
from accountlens.functions.timing import in_last_months
from accountlens.operators.accounts import (
    count_per_account,
    select_accounts,
    aggregate_per_account,
)
from accountlens.operators.ranking import top_n, top_per_group
from accountlens.sources.tables import Source, open_tables

MIN_CASES_FOR_EFFORT = 3
REPEAT_CALLER_THRESHOLD = 5


def customer_effort_by_account(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute customer effort metrics for accounts with at least three cases.

    Days open, priority changes, repeat contacts and one-day resolution rate are proxies for a
    satisfaction survey. A ``repeat_caller`` filed more than five cases in the last 90 days.
    """
    tables = open_tables(spark, source)
    recent_case_count = F.count_if(cases.created_in_last_days(QUARTER_DAYS, as_of))
    effort_metrics = aggregate_per_account(
        tables.support_cases,
        cases.total_cases(),
        cases.avg_days_open(as_of),
        F.count_if(F.col("priority") != F.col("initial_priority")).alias(
            "priority_changes"
        ),
        recent_case_count.alias("recent_cases"),
        (recent_case_count > REPEAT_CALLER_THRESHOLD).alias("repeat_caller"),
        percent_of_non_null(cases.resolved_within_day()).alias("one_day_pct"),
    ).where(F.col("total_cases") >= MIN_CASES_FOR_EFFORT)
    return select_accounts(tables).join(effort_metrics, "account_id")


def repeat_callers(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return accounts that filed more than five cases in the last 90 days."""
    tables = open_tables(spark, source)
    recent_cases = tables.support_cases.where(
        cases.created_in_last_days(QUARTER_DAYS, as_of)
    )
    case_counts = count_per_account(recent_cases, "recent_cases")
    return select_accounts(tables).join(
        case_counts.where(F.col("recent_cases") > REPEAT_CALLER_THRESHOLD), "account_id"
    )


def lowest_one_day_resolution(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """Return the accounts with the lowest one-day resolution rate."""
    tables = open_tables(spark, source)
    resolution_rates = aggregate_per_account(
        tables.support_cases.where(cases.resolution_minutes().isNotNull()),
        F.count("*").alias("resolved_cases"),
        F.count_if(cases.resolved_within_day()).alias("within_day"),
    ).withColumn("one_day_pct", percent("within_day", "resolved_cases"))
    return top_n(
        select_accounts(tables).join(resolution_rates, "account_id"),
        limit,
        "one_day_pct",
        "account_id",
    )


def largest_account_backlogs(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF, limit: int = 10
) -> DataFrame:
    """Return the top accounts by open case count, with the average days open."""
    tables = open_tables(spark, source)
    backlogs = aggregate_per_account(
        tables.support_cases.where(cases.is_open()),
        cases.open_cases(),
        cases.avg_days_open(as_of),
    )
    account_backlogs = select_accounts(tables, "region").join(backlogs, "account_id")
    return top_n(account_backlogs, limit, F.desc("open_cases"), "account_id")


def top_accounts_rankings(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF, limit: int = 10
) -> DataFrame:
    """Rank the top accounts by open cases, SLA breaches in the last six months and ARR.

    Each ``measure`` is ranked separately and includes only positive values. Ties are broken by
    ascending account id.
    """
    tables = open_tables(spark, source)
    is_recent_breach = cases.is_sla_breach() & in_last_months("created_at", 6, as_of)
    case_metrics = aggregate_per_account(
        tables.support_cases,
        cases.open_cases(),
        F.count_if(is_recent_breach).alias("sla_breaches"),
    )
    revenue = aggregate_per_account(tables.opportunities, F.sum("arr").alias("arr"))
    unpivoted_metrics = (
        case_metrics.unpivot("account_id", None, "measure", "value")
        .unionByName(revenue.unpivot("account_id", None, "measure", "value"))
        .where(F.col("value") > 0)
        .join(select_accounts(tables), "account_id")
    )
    return top_per_group(
        unpivoted_metrics, "measure", limit, F.desc("value"), "account_id"
    ).select("measure", "rank", "account_id", "account_name", "value")
