"""Streaming jobs that process daily telemetry incrementally."""

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF, SIGNAL_LOOKBACK_DAYS
from accountlens.functions.signals import (
    GAUGES,
    SIGNAL_GAUGES,
    SIGNAL_MEAN_COLUMNS,
    dominant_signal,
    build_signal_rules,
)
from accountlens.operators.joins import join_null_safe, lookup_join
from accountlens.operators.merging import sum_by_key, latest_per_key
from accountlens.operators.telemetry import (
    account_day_totals,
    last_observations,
    rolling_means,
    signal_changes,
    signal_detections,
    silent_tenants,
)
from accountlens.operators.unions import union_all
from accountlens.sources.schemas import SCHEMAS
from accountlens.sources.scratch import Materializer, intermediates
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Folder, Tables
from accountlens.streaming.revised_table import MergeOnReadTable, latest_revision
from accountlens.streaming.runner import (
    AVAILABLE_NOW,
    StreamTrigger,
    read_table_stream,
    run_stream,
)

TELEMETRY_GAPS = "telemetry_gaps"


def _deduplicate_readings(telemetry: DataFrame) -> DataFrame:
    # Put the date first: tenant IDs share a common prefix, which makes them slow to sort.
    keys = ["observation_date", "tenant_id"]
    return latest_per_key(
        telemetry, keys, ["loaded_at", *GAUGES, "account_id", "current_flag"]
    )


def _daily_totals_table(name: str) -> MergeOnReadTable:
    """Define a table of daily totals per account, from which rolling means can be recomputed."""
    total_fields = [
        f"{prefix}_{gauge} bigint"
        for prefix in ("sum", "readings")
        for gauge in SIGNAL_GAUGES
    ]
    return MergeOnReadTable(
        f"{name}_totals",
        f"account_id bigint, observation_date date, day_rows bigint, {', '.join(total_fields)}",
        lambda df: sum_by_key(df.drop("batch"), ["account_id", "observation_date"]),
        dated_by="observation_date",
    )


CURRENT_TELEMETRY = MergeOnReadTable(
    "current_telemetry",
    SCHEMAS["telemetry_daily"],
    _deduplicate_readings,
    dated_by="observation_date",
)
DAILY_SIGNALS = MergeOnReadTable(
    "daily_signals",
    f"""account_id bigint, observation_date date, window_rows bigint,
        {", ".join(f"{mean} double" for mean in SIGNAL_MEAN_COLUMNS)}, dominant_signal string""",
    latest_revision("account_id", "observation_date"),
    dated_by="observation_date",
)
# A retracted change is superseded by a tombstone row with null signal and previous_signal.
SIGNAL_CHANGES = MergeOnReadTable(
    "signal_changes",
    "account_id bigint, detected_on date, signal string, previous_signal string, mean_value double",
    latest_revision("account_id", "detected_on"),
    dated_by="detected_on",
)
LAST_OBSERVATIONS = MergeOnReadTable(
    "last_observations",
    "tenant_id string, last_observation date",
    latest_revision("tenant_id"),
)


def stream_telemetry_upsert(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the most recently loaded record for each tenant and day into ``current_telemetry``.

    Ties on ``loaded_at`` are broken by the other column values, so the result never depends on
    arrival order.
    """
    store = TableStore(spark, target)
    telemetry = read_table_stream(spark, source, "telemetry_daily", pace)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        CURRENT_TELEMETRY.append(store, _deduplicate_readings(batch), batch_id)

    run_stream(telemetry, upsert, store, CURRENT_TELEMETRY.name, pace)
    return CURRENT_TELEMETRY.read(store).select(
        "tenant_id",
        "observation_date",
        "account_id",
        "current_flag",
        *GAUGES,
        "loaded_at",
    )


def stream_rolling_signal(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    thresholds: Mapping[str, float] | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Update ``daily_signals`` with each account's rolling 60-day gauge means and dominant signal.

    The table has one row per account and reported day. A late-arriving row causes every window that
    contains it to be recomputed.
    """
    telemetry = read_table_stream(spark, source, "telemetry_daily", pace)
    store = TableStore(spark, target)
    totals_table = _daily_totals_table(DAILY_SIGNALS.name)
    signal = dominant_signal(build_signal_rules(thresholds))

    def update_signals(batch: DataFrame, batch_id: int) -> None:
        with intermediates(spark) as materialize:
            affected_accounts, means = _merge_batch(
                batch, batch_id, totals_table, store, materialize
            )
            last_affected_day = F.date_add("last_day", SIGNAL_LOOKBACK_DAYS - 1)
            affected_means = lookup_join(means, affected_accounts, "account_id").where(
                F.col("observation_date").between(F.col("first_day"), last_affected_day)
            )
            signals = affected_means.select(
                *means.columns, signal.alias("dominant_signal")
            )
            DAILY_SIGNALS.append(store, signals, batch_id)

    run_stream(telemetry, update_signals, store, DAILY_SIGNALS.name, pace)
    return DAILY_SIGNALS.read(store)


def stream_signal_detections(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    thresholds: Mapping[str, float] | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Update ``signal_changes`` and return the days on which a threshold was newly crossed.

    Late-arriving rows can move or retract a detection, so each batch recomputes the detections of
    its accounts from their earliest day in the batch onward. Daily runs with the same target read
    only new files.
    """
    telemetry = read_table_stream(spark, source, "telemetry_daily", pace)
    store = TableStore(spark, target)
    totals_table = _daily_totals_table(SIGNAL_CHANGES.name)
    rules = build_signal_rules(thresholds)

    def detect_changes(batch: DataFrame, batch_id: int) -> None:
        with intermediates(spark) as materialize:
            affected_accounts, means = _merge_batch(
                batch, batch_id, totals_table, store, materialize
            )
            if batch_id == 0:
                SIGNAL_CHANGES.append(store, signal_changes(means, rules), batch_id)
                return
            stored_changes = SIGNAL_CHANGES.read(store, before=batch_id)
            active_changes = stored_changes.dropna(
                how="all", subset=["signal", "previous_signal"]
            )
            old_changes = materialize(
                lookup_join(active_changes, affected_accounts, "account_id", "inner")
            )
            unaffected_changes = old_changes.where(
                F.col("detected_on") < F.col("first_day")
            ).select(*stored_changes.columns)
            means = lookup_join(means, affected_accounts, "account_id")
            affected_means = means.where(
                F.col("observation_date") >= F.col("first_day")
            )
            new_changes = materialize(
                signal_changes(affected_means, rules, unaffected_changes)
            )

            join_keys = ["account_id", "detected_on"]
            upserts = join_null_safe(
                new_changes, old_changes, new_changes.columns, "anti"
            )
            tombstones = old_changes.select(*join_keys).join(
                new_changes, join_keys, "anti"
            )
            SIGNAL_CHANGES.append(store, union_all([upserts, tombstones]), batch_id)

    run_stream(telemetry, detect_changes, store, SIGNAL_CHANGES.name, pace)
    return signal_detections(SIGNAL_CHANGES.read(store))


def stream_telemetry_gaps(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    as_of: date | Callable[[], date] = DEFAULT_AS_OF,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Update ``telemetry_gaps`` with tenants that should report but have not for over a week.

    The streaming state is one date per tenant. The table is refreshed even if a run finds no new
    files, because gaps grow when no data arrives. A long-running stream refreshes it after each
    batch and should be given ``as_of=date.today``.
    """
    store = TableStore(spark, target)
    last_seen = last_observations(
        read_table_stream(spark, source, "telemetry_daily", pace)
    )

    def refresh_gaps() -> DataFrame:
        today = as_of() if callable(as_of) else as_of
        gaps = silent_tenants(
            LAST_OBSERVATIONS.read(store), Tables.in_folder(spark, source), today
        )
        return store.replace(TELEMETRY_GAPS, gaps)

    def write_last_observations(reporting_tenants: DataFrame, batch_id: int) -> None:
        LAST_OBSERVATIONS.append(store, reporting_tenants, batch_id)
        if pace.every:
            refresh_gaps()

    run_stream(
        last_seen,
        write_last_observations,
        store,
        TELEMETRY_GAPS,
        pace,
        output_mode="update",
    )
    return refresh_gaps()


def _merge_batch(
    batch: DataFrame,
    batch_id: int,
    totals_table: MergeOnReadTable,
    store: TableStore,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into the daily totals and recompute rolling means for its accounts only.

    Returns the affected accounts with their ``first_day`` and ``last_day`` in the batch, and their
    rolling means, which are valid from ``first_day`` onward.
    """
    batch_totals = totals_table.append(store, account_day_totals(batch), batch_id)
    affected_accounts = materialize(
        batch_totals.groupBy("account_id").agg(
            F.min("observation_date").alias("first_day"),
            F.max("observation_date").alias("last_day"),
        )
    )
    first_day = affected_accounts.agg(F.min("first_day")).first()[0] or date.max
    lookback_totals = totals_table.read(store).where(
        F.col("observation_date") > first_day - timedelta(days=SIGNAL_LOOKBACK_DAYS)
    )
    return affected_accounts, rolling_means(
        lookup_join(lookback_totals, affected_accounts, "account_id", "semi")
    )
