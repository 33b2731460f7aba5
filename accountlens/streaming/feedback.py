"""Streaming feedback loop that marks each detection as confirmed by a support case or expired."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF
from accountlens.functions.signals import case_category
from accountlens.functions.timing import days_between
from accountlens.reports.alerts import FOLLOW_UP_DAYS
from accountlens.sources.scratch import intermediates
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Folder
from accountlens.streaming.runner import StreamTrigger, read_table_stream
from accountlens.streaming.telemetry import stream_signal_detections
from accountlens.streaming.timeline import Inbox, Timeline

ALERT_OUTCOMES = "alert_outcomes"
CONFIRMED = "confirmed"
EXPIRED = "expired"
PENDING = "pending"

_DETECTION_KEYS = ["account_id", "detected_on", "signal"]
_JOIN_KEYS = ["account_id", "signal"]
_CASE_COLUMNS = ["case_created_at", "case_id"]

_DETECTIONS_INBOX = Inbox(
    "detections", "account_id bigint, detected_on date, signal string"
)
_CASES_INBOX = Inbox(
    "cases",
    "account_id bigint, signal string, case_created_at timestamp_ntz, case_id bigint",
)
_OUTCOME_SCHEMA = f"""
    {_DETECTIONS_INBOX.schema}, outcome string, case_id bigint, case_created_at timestamp_ntz,
    lead_days int, batch bigint
"""


def stream_alert_outcomes(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    follow_up_days: int = FOLLOW_UP_DAYS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write each outcome once to ``alert_outcomes``; return all detections, including pending ones.

    A detection is confirmed by the first case with the same account and signal created 1 to
    ``follow_up_days`` days later. Otherwise it expires once that window has elapsed by ``as_of``,
    even if no new data arrives. Run this job daily with the same target and ``follow_up_days``.

    Detections and cases are matched by a stream-stream left outer interval join, whose state holds
    about a month of each. A detection produced by late telemetry is still matched against the cases
    in its own follow-up window, and one retracted by late telemetry is no longer returned.
    """
    store = TableStore(spark, target)
    trigger = StreamTrigger(files_per_batch=files_per_batch)
    detections_df = stream_signal_detections(
        spark, source, store.folder, pace=trigger
    ).select(_DETECTION_KEYS)
    timeline = Timeline(store, ALERT_OUTCOMES)
    _enqueue_new_detections(timeline, detections_df, follow_up_days)
    cases_df = read_table_stream(spark, source, "support_cases", trigger)
    timeline.take_in(
        cases_df,
        _CASES_INBOX,
        lambda batch_df: _enqueue_cases(timeline, _first_case_per_day(batch_df)),
    )

    def write_outcomes(joined_df: DataFrame, batch_id: int) -> None:
        existing_df = store.read(ALERT_OUTCOMES, _OUTCOME_SCHEMA).where(
            F.col("batch") != batch_id
        )
        new_outcomes_df = _resolve_outcomes(joined_df).join(
            existing_df, _DETECTION_KEYS, "anti"
        )
        output_df = new_outcomes_df.withColumn("batch", F.lit(batch_id))
        store.replace_partitions(ALERT_OUTCOMES, output_df, ["batch"])

    timeline.run_until(
        as_of, _join_detections_to_cases(timeline, follow_up_days), write_outcomes
    )
    outcomes_df = store.read(ALERT_OUTCOMES, _OUTCOME_SCHEMA).drop("batch")
    return detections_df.join(outcomes_df, _DETECTION_KEYS, "left").fillna(
        {"outcome": PENDING}
    )


def find_late_confirmations(
    store: TableStore, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Return detections whose confirming case arrived after they were marked as expired."""
    outcomes_df = store.read(ALERT_OUTCOMES, _OUTCOME_SCHEMA)
    expired_df = outcomes_df.where(F.col("outcome") == EXPIRED).select(_DETECTION_KEYS)
    cases_df = Timeline(store, ALERT_OUTCOMES).posted(_CASES_INBOX)
    return _resolve_outcomes(
        expired_df.join(cases_df, _JOIN_KEYS).where(
            _is_in_follow_up_window(follow_up_days)
        )
    )


def _is_in_follow_up_window(follow_up_days: int) -> Column:
    return days_between("detected_on", "case_created_at").between(1, follow_up_days)


def _first_case_per_day(cases_df: DataFrame) -> DataFrame:
    """Return the earliest case for each account, signal and day.

    Only that case can confirm a detection, so join state stays small even for high-volume accounts.
    """
    return (
        cases_df.withColumn("signal", case_category())
        .select(*_JOIN_KEYS, F.col("created_at").alias("case_created_at"), "case_id")
        .dropna()
        .groupBy(*_JOIN_KEYS, F.col("case_created_at").cast("date"))
        .agg(F.min(F.struct(*_CASE_COLUMNS)).alias("first"))
        .select(*_JOIN_KEYS, "first.*")
    )


def _enqueue_cases(timeline: Timeline, cases_df: DataFrame) -> None:
    timeline.post(_CASES_INBOX, cases_df, F.col("case_created_at").cast("date"))


def _enqueue_new_detections(
    timeline: Timeline, detections_df: DataFrame, follow_up_days: int
) -> None:
    """Enqueue new detections and replay their matching cases.

    Cases that arrived before their detection may already have been evicted from the join state.
    """
    with intermediates(detections_df.sparkSession) as materialize:
        new_df = materialize(
            detections_df.join(
                timeline.posted(_DETECTIONS_INBOX), _DETECTION_KEYS, "anti"
            )
        )
        replay_df = (
            timeline.posted(_CASES_INBOX)
            .join(new_df, _JOIN_KEYS)
            .where(_is_in_follow_up_window(follow_up_days))
        )
        _enqueue_cases(
            timeline, replay_df.select(*_JOIN_KEYS, *_CASE_COLUMNS).distinct()
        )
        timeline.post(
            _DETECTIONS_INBOX, new_df, F.date_add("detected_on", follow_up_days + 1)
        )


def _join_detections_to_cases(timeline: Timeline, follow_up_days: int) -> DataFrame:
    """Left join detections to their follow-up cases. Unmatched detections are emitted on expiry."""
    detections_df = timeline.stream(_DETECTIONS_INBOX, "expires_at")
    cases_df = timeline.stream(_CASES_INBOX, "filed_at").withColumnsRenamed(
        {name: f"case_{name}" for name in _JOIN_KEYS}
    )
    # This time range is implied by the follow-up window, but Spark needs it to evict join state.
    in_range = F.expr(
        f"filed_at <= expires_at AND filed_at >= expires_at - INTERVAL {24 * follow_up_days} HOURS"
    )
    key_conditions = [F.col(name) == F.col(f"case_{name}") for name in _JOIN_KEYS]
    return detections_df.join(
        cases_df,
        [*key_conditions, in_range, _is_in_follow_up_window(follow_up_days)],
        "left",
    )


def _resolve_outcomes(joined_df: DataFrame) -> DataFrame:
    first_cases_df = joined_df.groupBy(_DETECTION_KEYS).agg(
        F.min(F.struct(*_CASE_COLUMNS)).alias("first")
    )
    return first_cases_df.select(
        *_DETECTION_KEYS,
        F.when(F.isnull("first.case_id"), EXPIRED)
        .otherwise(CONFIRMED)
        .alias("outcome"),
        "first.case_id",
        "first.case_created_at",
        days_between("detected_on", "first.case_created_at").alias("lead_days"),
    )
