"""Case-level reports that flag stale cases, slow responses and escalations for review."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from accountlens.config import DEFAULT_AS_OF
from accountlens.functions import cases
from accountlens.functions.columns import explode_matching_labels
from accountlens.operators.accounts import with_known_account
from accountlens.sources.tables import Source, open_tables

STALE_AFTER_HOURS = 48

_CASE_DETAIL_COLUMNS = ("case_num", "account_id", "priority", "title")


def escalation_audit(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per case and audit finding: ``stale``, ``slow_response`` or ``escalated``.

    A high-severity case is stale if open for more than 48 hours, and escalated if its initial
    priority was low. A critical case has a slow response if it waited more than an hour.
    """
    audit_rules = {
        "stale": _is_stale(as_of),
        "slow_response": _is_slow_response(),
        "escalated": cases.was_escalated(),
    }
    severe_cases = open_tables(spark, source).support_cases.where(
        cases.is_high_or_critical()
    )
    return severe_cases.select(
        "case_id",
        explode_matching_labels(audit_rules).alias("finding"),
        *_CASE_DETAIL_COLUMNS,
        cases.hours_since_opened(as_of).alias("hours_open"),
        cases.response_minutes().alias("response_min"),
    )


def stale_severe_cases(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return high-severity cases that have been open for more than 48 hours."""
    stale_cases = open_tables(spark, source).support_cases.where(_is_stale(as_of))
    return stale_cases.select(
        "case_id",
        *_CASE_DETAIL_COLUMNS,
        cases.hours_since_opened(as_of).alias("hours_open"),
    )


def slow_critical_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Return critical cases with a response time over one hour, with their service level."""
    slow_cases = open_tables(spark, source).support_cases.where(_is_slow_response())
    return slow_cases.select(
        "case_id",
        *_CASE_DETAIL_COLUMNS,
        "service_level",
        cases.response_minutes().alias("response_min"),
    )


def escalated_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return cases escalated from low to high priority, with the account name."""
    tables = open_tables(spark, source)
    escalations = tables.support_cases.where(cases.was_escalated())
    return with_known_account(escalations, tables, "account_name").select(
        "case_id", *_CASE_DETAIL_COLUMNS, "initial_priority", "account_name"
    )


def _is_stale(as_of: date) -> Column:
    is_overdue = cases.hours_since_opened(as_of) > STALE_AFTER_HOURS
    return cases.is_high_or_critical() & cases.is_open() & is_overdue


def _is_slow_response() -> Column:
    return cases.is_critical() & ~cases.responded_within_hour()
