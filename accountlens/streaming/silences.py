"""Streaming job that tracks silence episodes: periods in which a tenant sent no telemetry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from accountlens.config import DEFAULT_AS_OF
from accountlens.functions.timing import days_between
from accountlens.operators.accounts import with_known_account
from accountlens.operators.joins import lookup_join
from accountlens.operators.telemetry import MAX_SILENT_DAYS
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Folder, Tables
from accountlens.streaming.revised_table import MergeOnReadTable, latest_revision
from accountlens.streaming.runner import StreamTrigger, read_table_stream
from accountlens.streaming.silence_tracker import (
    CHANGE_SCHEMA,
    STATE_SCHEMA,
    SilenceTracker,
)
from accountlens.streaming.timeline import Inbox, Timeline

SILENCE_EPISODES = MergeOnReadTable(
    "silence_episodes",
    "tenant_id string, last_observation date, returned_on date, is_withdrawn boolean",
    latest_revision("tenant_id", "last_observation"),
    dated_by="last_observation",
)
SILENCE_ALERTS = "silence_alerts"
SILENCE_ALERT_SCHEMA = (
    "tenant_id string, last_observation date, alerted_on date, batch bigint"
)

_REPORTS_INBOX = Inbox("reports", "tenant_id string, days array<int>")


def stream_silence_episodes(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    max_silent_days: int = MAX_SILENT_DAYS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``silence_episodes`` and return the episodes of tenants that are expected to report.

    An episode is a gap of more than one day after a reported day. A state timeout opens it, so no
    input from the tenant is needed, and it closes when the tenant resumes reporting. An episode
    that exceeds ``max_silent_days`` is added to ``silence_alerts`` once. Late-arriving rows,
    however late, shorten, split or remove the episode they fall in. Run daily with the same target.
    """
    store = TableStore(spark, target)
    trigger = StreamTrigger(files_per_batch=files_per_batch)
    monitored_tenants = _monitored_tenants(Tables.in_folder(spark, source))
    timeline = Timeline(store, SILENCE_EPISODES.name)
    telemetry = read_table_stream(spark, source, "telemetry_daily", trigger)
    timeline.take_in(
        telemetry,
        _REPORTS_INBOX,
        lambda batch: timeline.post(_REPORTS_INBOX, _reported_days_by_tenant(batch)),
    )

    def write_changes(changes: DataFrame, batch_id: int) -> None:
        changes = SILENCE_EPISODES.append(store, changes, batch_id)
        alerts = lookup_join(
            changes.where("is_new_alert"), monitored_tenants, "tenant_id", "semi"
        ).select(
            "tenant_id",
            "last_observation",
            F.lit(as_of).alias("alerted_on"),
            F.lit(batch_id).alias("batch"),
        )
        store.replace_partitions(SILENCE_ALERTS, alerts, ["batch"])

    timeline.run_until(
        as_of, _episode_changes(timeline, max_silent_days), write_changes
    )
    episodes = SILENCE_EPISODES.read(store).where(~F.col("is_withdrawn"))
    days_silent = days_between(
        "last_observation", F.coalesce("returned_on", F.lit(as_of))
    )
    return lookup_join(
        episodes.where(days_silent > 1), monitored_tenants, "tenant_id", "semi"
    ).select(
        "tenant_id",
        "last_observation",
        "returned_on",
        days_silent.alias("days_silent"),
        F.when(F.isnull("returned_on"), "open").otherwise("closed").alias("status"),
        (days_silent > max_silent_days).alias("is_alert"),
    )


def _monitored_tenants(tables: Tables) -> DataFrame:
    expected_tenants = tables.tenant_subscriptions.where(F.col("received_flag") == "Y")
    return with_known_account(expected_tenants, tables).select("tenant_id").distinct()


def _reported_days_by_tenant(telemetry: DataFrame) -> DataFrame:
    """Collect each tenant's distinct reported days, so array size is bounded by the date range."""
    days = F.collect_set(F.unix_date("observation_date")).alias("days")
    return telemetry.dropna(subset="observation_date").groupBy("tenant_id").agg(days)


def _episode_changes(timeline: Timeline, max_silent_days: int) -> DataFrame:
    """Stream episode changes for all tenants, so any that are monitored later have full history."""
    return (
        timeline.stream(_REPORTS_INBOX, "received_at")
        .groupBy("tenant_id")
        .applyInPandasWithState(
            SilenceTracker(max_silent_days).update,
            CHANGE_SCHEMA,
            STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(
            "tenant_id",
            F.date_from_unix_date("last_day").alias("last_observation"),
            F.date_from_unix_date("return_day").alias("returned_on"),
            "is_withdrawn",
            "is_new_alert",
        )
    )
