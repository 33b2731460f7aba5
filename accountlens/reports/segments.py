"""Support load by region, territory, industry and sales team."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF
from accountlens.functions import cases
from accountlens.functions.columns import explode_records
from accountlens.functions.numbers import zero_if_null, percent, safe_divide
from accountlens.operators.accounts import (
    covered_accounts,
    aggregate_per_account,
    with_staff_names,
)
from accountlens.operators.joins import join_summaries
from accountlens.sources.tables import Source, Tables, open_tables

ACCOUNT_SEGMENTS = ("region", "territory", "industry")


def support_segment_scorecards(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate support metrics by region, territory, industry and service level.

    Returns case volume, severity, response and resolution times, and SLA breaches, with one row
    per ``dimension`` and ``segment``. Every case of a known account is counted once per dimension,
    so the four breakdowns have the same total.
    """
    segments = explode_records(
        {"dimension": name, "segment": F.col(name)}
        for name in (*ACCOUNT_SEGMENTS, "service_level")
    )
    totals = _account_totals(open_tables(spark, source)).select("*", segments)
    return _build_scorecard(totals, "dimension", "segment").drop("open_high_cases")


def regional_support_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize cases, accounts, handling times, breaches and high-priority backlog by region."""
    scorecard = _build_scorecard(_account_totals(open_tables(spark, source)), "region")
    return scorecard.drop("p1_cases", "hour_response_pct")


def severity_by_industry(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of cases that are P1 in each industry."""
    return _build_scorecard(
        _account_totals(open_tables(spark, source)), "industry"
    ).select(
        "industry",
        "total_cases",
        "p1_cases",
        percent("p1_cases", "total_cases").alias("p1_pct"),
    )


def territory_support_load(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return total cases, P1 cases and average days open by territory.

    Cases of unknown accounts are grouped under a null territory.
    """
    tables = open_tables(spark, source)
    by_account = tables.support_cases.groupBy("account_id").agg(
        cases.total_cases(),
        cases.p1_cases(),
        F.sum(cases.days_open(as_of)).alias("days"),
        F.count("opened_at").alias("dated"),
    )
    return (
        join_summaries(by_account, tables.accounts)
        .groupBy("region", "territory")
        .agg(
            F.sum("total_cases").alias("total_cases"),
            F.sum("p1_cases").alias("p1_cases"),
            safe_divide(F.sum("days"), F.sum("dated")).alias("avg_days_open"),
        )
    )


def team_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Count accounts and cases per account executive and engineer pair, to find coverage gaps."""
    return _team_workload(open_tables(spark, source), "ae", "se")


def engineer_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Count the accounts and cases that each sales engineer covers in each region."""
    return _team_workload(open_tables(spark, source), "se")


def _account_totals(tables: Tables) -> DataFrame:
    """Pre-aggregate additive case metrics by known account and service level, adding segments."""
    response_minutes = cases.response_minutes()
    resolution_minutes = cases.resolution_minutes()
    totals = tables.support_cases.groupBy("account_id", "service_level").agg(
        cases.total_cases(),
        cases.p1_cases(),
        cases.open_high_cases(),
        cases.sla_breaches(),
        F.count_if(cases.responded_within_hour()).alias("within_hour"),
        F.sum(response_minutes).alias("response_minutes"),
        F.count(response_minutes).alias("responses"),
        F.sum(resolution_minutes).alias("resolution_minutes"),
        F.count(resolution_minutes).alias("resolutions"),
    )
    return totals.join(
        tables.accounts.select("account_id", *ACCOUNT_SEGMENTS), "account_id"
    )


def _build_scorecard(account_totals: DataFrame, *group_cols: str) -> DataFrame:
    avg_resolution_minutes = safe_divide(
        F.sum("resolution_minutes"), F.sum("resolutions")
    )
    return account_totals.groupBy(*group_cols).agg(
        F.sum("total_cases").alias("total_cases"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("p1_cases").alias("p1_cases"),
        safe_divide(F.sum("response_minutes"), F.sum("responses")).alias(
            "avg_response_min"
        ),
        (avg_resolution_minutes / 60).alias("avg_resolution_hours"),
        percent(F.sum("within_hour"), F.sum("total_cases")).alias("hour_response_pct"),
        F.sum("sla_breaches").alias("sla_breaches"),
        F.sum("open_high_cases").alias("open_high_cases"),
    )


def _team_workload(tables: Tables, *roles: str) -> DataFrame:
    group_cols = [*(f"{role}_user_id" for role in roles), "region"]
    case_counts = aggregate_per_account(
        tables.support_cases, cases.total_cases(), cases.open_high_cases()
    )
    teams = (
        join_summaries(covered_accounts(tables), case_counts)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("accounts_covered"),
            zero_if_null(F.sum("total_cases")).alias("total_cases"),
            zero_if_null(F.sum("open_high_cases")).alias("open_high_cases"),
        )
    )
    return with_staff_names(teams, tables, *roles).select(
        *group_cols,
        *(f"{role}_name" for role in roles),
        "accounts_covered",
        "total_cases",
        "open_high_cases",
        safe_divide("total_cases", "accounts_covered").alias("cases_per_account"),
    )
