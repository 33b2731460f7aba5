"""Jobs that prepare accounts, cases and comments for syncing to the CRM."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF, QUARTER_DAYS, SIGNAL_LOOKBACK_DAYS
from accountlens.functions import cases
from accountlens.functions.columns import explode_records, is_true, recode
from accountlens.functions.numbers import zero_if_null
from accountlens.functions.signals import (
    SIGNAL_GAUGES,
    SIGNAL_RULES,
    case_category,
    daily_slope,
)
from accountlens.functions.text import format_template_null_safe
from accountlens.functions.timing import in_last_days, format_timestamp
from accountlens.operators.accounts import (
    select_accounts,
    aggregate_per_account,
    with_known_account,
)
from accountlens.operators.joins import lookup_join
from accountlens.operators.telemetry import recent_telemetry
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, Tables, open_tables
from accountlens.sync.pending import CRM_PREFIX, SyncMode, select_cases_to_sync

CRM_ACCOUNTS = "crm_accounts"
CRM_OUTBOX = "crm_outbox"
CRM_SKIPPED = "crm_skipped_cases"
CRM_PROACTIVE_OUTBOX = "crm_proactive_outbox"
CRM_COMMENT_OUTBOX = "crm_comment_outbox"
CASE_COMMENTS = "case_comments"

# CRM status and priority mappings, field length limits and description template.
CRM_STATUSES = {
    "In Progress": "Working",
    "Waiting on Customer": "On Hold",
    "Resolved": "Closed",
    "Closed": "Closed",
}
CRM_PRIORITIES = {cases.CRITICAL: "Critical", cases.HIGH: "High", cases.LOW: "Low"}
SUBJECT_LENGTH, DESCRIPTION_LENGTH = 255, 32_000
DESCRIPTION_TEMPLATE = (
    "Product: {product_name}\n"
    "Area: {area} > {sub_area}\n"
    "Original Created Date: {created_at}\n"
    "Priority: {priority}\n"
    "Type: {case_type}\n"
    "\n"
    "Issue: {title}"
)

URGENT_THRESHOLD_MULTIPLE = 2
PROACTIVE_SUBJECT_TEMPLATE = "Proactive check: elevated {signal} signal"
FINDING_TEMPLATE = (
    "Elevated {signal} signal: the recent mean of {gauge} is {mean} against a threshold of "
    "{threshold}, and changes by {trend} a day."
)
PROACTIVE_DESCRIPTION_TEMPLATE = (
    FINDING_TEMPLATE + " Earlier cases of this kind: {matching_cases}."
)

_SIGNAL_COLUMNS = ("signal", "gauge", "threshold", "mean_value", "slope")


def upsert_crm_accounts(
    spark: SparkSession, source: Source, target: Target = None, *, existing: DataFrame
) -> DataFrame:
    """Upsert every account that sends telemetry into ``crm_accounts``.

    The CRM keys accounts by name, so accounts with the same name share a row. ``existing`` seeds
    the table with the names already in the CRM on the first run; later runs use the stored table.
    ``action`` records whether this run ``created`` a row, ``matched`` it or left it ``untouched``.
    """
    reporting_accounts = _accounts_with_telemetry(open_tables(spark, source))
    has_telemetry = F.col("source_accounts").isNotNull()
    action = (
        F.when(~has_telemetry, "untouched")
        .when(F.col("listed"), "matched")
        .otherwise("created")
    )

    def upsert(stored_accounts: DataFrame) -> DataFrame:
        stored_names = stored_accounts.select(
            "account_name", F.lit(True).alias("listed")
        )
        return stored_names.join(reporting_accounts, "account_name", "full").select(
            "account_name",
            action.alias("action"),
            zero_if_null("source_accounts").alias("source_accounts"),
            "first_account_id",
        )

    initial_accounts = existing.select("account_name").dropna().distinct()
    return TableStore(spark, target).update(CRM_ACCOUNTS, upsert, initial_accounts)


def crm_case_sync(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    mode: SyncMode = "resume",
) -> DataFrame:
    """Write a record to ``crm_outbox`` for each case that has no CRM case number yet.

    ``mode="full"`` includes all cases. The outbox is overwritten, so reruns create no duplicates.
    Cases without a known account cannot be synced and are written to ``crm_skipped_cases``.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    pending_cases = select_cases_to_sync(tables.support_cases, CRM_PREFIX, mode)

    unmatched_cases = lookup_join(
        pending_cases, tables.accounts.select("account_id"), "account_id", "anti"
    )
    store.replace(
        CRM_SKIPPED, unmatched_cases.select("case_id", "case_num", "account_id")
    )

    description = format_template_null_safe(
        DESCRIPTION_TEMPLATE, created_at=format_timestamp("created_at")
    )
    records = with_known_account(pending_cases, tables, "account_name").select(
        "case_id",
        "account_name",
        F.substring(format_template_null_safe("{title}"), 1, SUBJECT_LENGTH).alias(
            "subject"
        ),
        recode("status", CRM_STATUSES, default="New").alias("crm_status"),
        recode("priority", CRM_PRIORITIES, default="Medium").alias("crm_priority"),
        F.substring(description, 1, DESCRIPTION_LENGTH).alias("description"),
    )
    return store.replace(CRM_OUTBOX, records)


def crm_proactive_cases(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write a case to ``crm_proactive_outbox`` for each elevated signal with no matching open case.

    Cases waiting on the customer count as open. ``slope`` is the gauge's change per day over the
    last 90 days. ``request_key`` is an idempotency key per account, signal and month, so the CRM
    can ignore duplicate requests from daily runs.
    """
    tables = open_tables(spark, source)
    case_counts = tables.support_cases.groupBy(
        "account_id", case_category().alias("signal")
    ).agg(F.count("*").alias("matching_cases"), cases.open_cases())
    signals_with_counts = _elevated_signals(tables, as_of).join(
        case_counts, ["account_id", "signal"], "left"
    )
    is_urgent = F.col("mean_value") > URGENT_THRESHOLD_MULTIPLE * F.col("threshold")
    requests = signals_with_counts.where(zero_if_null("open_cases") == 0).select(
        format_template_null_safe(f"{as_of:%Y-%m}/{{account_id}}/{{signal}}").alias(
            "request_key"
        ),
        "account_id",
        "account_name",
        *_SIGNAL_COLUMNS,
        format_template_null_safe(PROACTIVE_SUBJECT_TEMPLATE).alias("subject"),
        F.when(is_urgent, "High").otherwise("Medium").alias("crm_priority"),
        _render_signal_text(
            PROACTIVE_DESCRIPTION_TEMPLATE,
            matching_cases=zero_if_null("matching_cases"),
        ).alias("description"),
    )
    return TableStore(spark, target).replace(CRM_PROACTIVE_OUTBOX, requests)


def crm_case_comments(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write a comment with the gauge mean and trend for each open case matching an elevated signal.

    This covers the elevated signals that :func:`crm_proactive_cases` skips. All comments go to
    ``case_comments``, and those on cases with a CRM case number also go to ``crm_comment_outbox``.
    Both tables are overwritten, so reruns create no duplicates.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    open_cases = tables.support_cases.where(cases.is_open()).withColumn(
        "signal", case_category()
    )
    matched_cases = lookup_join(
        open_cases, _elevated_signals(tables, as_of), ["account_id", "signal"], "inner"
    )
    comments = matched_cases.select(
        "case_id",
        "case_num",
        "account_id",
        *_SIGNAL_COLUMNS,
        is_true(F.col("case_num").startswith(CRM_PREFIX)).alias("in_crm"),
        _render_signal_text(FINDING_TEMPLATE).alias("comment"),
    )
    comments = store.replace(CASE_COMMENTS, comments)
    store.replace(CRM_COMMENT_OUTBOX, comments.where("in_crm").drop("in_crm"))
    return comments


def _elevated_signals(tables: Tables, as_of: date) -> DataFrame:
    """Return known accounts' signals whose 60-day mean exceeds the threshold, with 90-day slope."""
    is_recent = in_last_days("observation_date", SIGNAL_LOOKBACK_DAYS, as_of)
    gauge_stats = aggregate_per_account(
        recent_telemetry(tables, QUARTER_DAYS, as_of),
        *(
            F.avg(F.when(is_recent, F.col(gauge))).alias(f"avg_{gauge}")
            for gauge in SIGNAL_GAUGES
        ),
        *(daily_slope(gauge).alias(f"slope_{gauge}") for gauge in SIGNAL_GAUGES),
    )
    exploded_rules = explode_records(
        {
            "signal": rule.signal,
            "gauge": rule.gauge,
            "threshold": F.lit(rule.threshold).cast("long"),
            "mean_value": rule.mean(),
            "slope": F.col(f"slope_{rule.gauge}"),
        }
        for rule in SIGNAL_RULES
    )
    account_signals = select_accounts(tables).join(gauge_stats, "account_id")
    account_signals = account_signals.select(
        "account_id", "account_name", exploded_rules
    )
    return account_signals.where(F.col("mean_value") > F.col("threshold"))


def _render_signal_text(template: str, **fields: Column) -> Column:
    mean, trend = (
        F.col(name).cast("decimal(38,4)") for name in ("mean_value", "slope")
    )
    return format_template_null_safe(template, mean=mean, trend=trend, **fields)


def _accounts_with_telemetry(tables: Tables) -> DataFrame:
    reporting_account_ids = tables.telemetry_daily.select("account_id").distinct()
    return (
        select_accounts(tables)
        .where(F.col("account_name").isNotNull())
        .join(reporting_account_ids, "account_id", "semi")
        .groupBy("account_name")
        .agg(
            F.count("*").alias("source_accounts"),
            F.min("account_id").alias("first_account_id"),
        )
    )
