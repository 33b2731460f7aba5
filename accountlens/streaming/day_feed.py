"""An append-only feed of daily bot traffic per tenant. Published rows are immutable."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from accountlens.concurrency import run_steps_concurrently
from accountlens.functions.numbers import zero_if_null, sum_if
from accountlens.functions.timing import days_between, start_of_day
from accountlens.operators.merging import sum_by_key
from accountlens.operators.unions import labelled_union, union_all
from accountlens.sources.literals import create_literal_df
from accountlens.sources.scratch import intermediates
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Folder, Tables
from accountlens.streaming.revised_table import MergeOnReadTable, latest_revision
from accountlens.streaming.runner import (
    AVAILABLE_NOW,
    StreamTrigger,
    read_table_stream,
    run_stream,
)

BOT_DAY_FEED = "bot_day_feed"
GRACE_DAYS = 1

_DAY_KEYS = ["tenant_id", "event_date"]
_LOAD_KEYS = [*_DAY_KEYS, "loaded_on"]
_MEASURES = ["row_count", "blocked", "allowed", "total"]
_DAY_SCHEMA = (
    f"tenant_id string, event_date date, {', '.join(f'{m} bigint' for m in _MEASURES)}"
)
_MIN_LOAD_DATE = date(1900, 1, 1)


def _load_totals_table(name: str) -> MergeOnReadTable:
    """Define a table that sums per-batch deltas by tenant, event date and load date."""
    schema = f"{_DAY_SCHEMA}, loaded_on date"
    return MergeOnReadTable(
        name, schema, lambda df: sum_by_key(df.drop("batch"), _LOAD_KEYS), "loaded_on"
    )


CORRECTIONS = _load_totals_table("bot_day_corrections")
_ON_TIME_LOADS = _load_totals_table("bot_day_loads")
_PROGRESS = MergeOnReadTable("bot_day_progress", "newest_load date", latest_revision())


def stream_bot_day_feed(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    grace_days: int = GRACE_DAYS,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Publish daily tenant totals to ``bot_day_feed`` and late data to ``bot_day_corrections``.

    A row is late if it is loaded more than ``grace_days`` after its event date. A day is published
    by the first batch with a load date past that grace period. Duplicate rows are counted once. The
    result contains both ``entry`` types, and days that are still open are labelled "final".

    A watermark on load time bounds the streaming state to the latest load dates, so process a large
    backlog in multiple batches. Files should arrive in load order. If one arrives out of order, its
    load dates are recomputed from the source, which must still contain them, and any data for an
    already published day becomes a correction.
    """
    feed = _DayFeedStore(TableStore(spark, target), source, grace_days)
    traffic_df = read_table_stream(spark, source, "bot_traffic", pace)
    load_dates_df = traffic_df.select(
        F.col("loaded_at").cast("date").alias("loaded_on")
    )
    updates_df = union_all([_aggregate_by_load_date(traffic_df), load_dates_df])
    run_stream(
        updates_df, feed.absorb, feed.store, BOT_DAY_FEED, pace, output_mode="update"
    )
    return feed.entries()


def _aggregate_by_load_date(traffic_df: DataFrame) -> DataFrame:
    """Deduplicate and aggregate batch or streaming traffic by tenant, event date and load date."""
    epoch_day = F.unix_date(F.col("loaded_at").cast("date")).cast("long")
    action = F.col("action_type")
    return (
        traffic_df.withColumn("load_day", F.timestamp_seconds(epoch_day * 86_400))
        .withWatermark("load_day", "1 second")
        .dropDuplicates()
        .groupBy(
            *_DAY_KEYS, "load_day", F.col("loaded_at").cast("date").alias("loaded_on")
        )
        .agg(
            F.count("*").alias("row_count"),
            zero_if_null(sum_if(action == "block", "txn_count")).alias("blocked"),
            zero_if_null(sum_if(action == "allow", "txn_count")).alias("allowed"),
            zero_if_null(F.sum("txn_count")).alias("total"),
        )
        .drop("load_day")
    )


class _DayFeedStore:
    """Storage layer for the feed. Writes are idempotent: a retried batch overwrites its output."""

    def __init__(self, store: TableStore, source: Folder, grace_days: int):
        self.store = store
        self._source = source
        self._grace_days = grace_days

    def absorb(self, updates_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of running totals and per-row load dates (with null measures).

        The totals are already unique per key and are written without repartitioning. The load
        dates are collected as observed metrics in the same pass, so neither needs a shuffle.
        """
        store, spark = self.store, self.store.spark
        is_total = F.col("row_count").isNotNull()
        observation = Observation()
        observed_df = updates_df.observe(
            observation,
            F.collect_set("loaded_on").alias("seen"),
            F.collect_set(F.when(is_total, F.col("loaded_on"))).alias("counted"),
            F.count_if(F.col("loaded_on").isNull()).alias("undated"),
        )
        with intermediates(spark) as materialize:
            running_totals_df = materialize(observed_df.where(is_total))
            load_dates, aggregated_dates, null_count = (
                observation.get[name] for name in ("seen", "counted", "undated")
            )
            if null_count:
                raise ValueError("bot_traffic has rows without a loaded_at")
            if not load_dates:
                return
            previous_max_date = self._newest_load(batch_id)
            dropped_dates = [
                day
                for day in load_dates
                if day not in aggregated_dates and day < previous_max_date
            ]
            totals_df = union_all([running_totals_df, *self._recounted(dropped_dates)])
            overlap_dates = [day for day in load_dates if day <= previous_max_date]
            delta_df = (
                materialize(self._increase(totals_df, overlap_dates, batch_id))
                if overlap_dates
                else totals_df
            )

            is_late = days_between("event_date", "loaded_on") > self._grace_days
            is_correction = is_late | (
                F.col("event_date") < self._first_open_day(previous_max_date)
            )
            run_steps_concurrently(
                spark,
                lambda: CORRECTIONS.append(
                    store, delta_df.where(is_correction), batch_id
                ),
                lambda: _ON_TIME_LOADS.append(
                    store, delta_df.where(~is_correction), batch_id
                ),
            )
        if (max_load_date := max(load_dates)) > previous_max_date:
            is_closed = F.col("event_date") < self._first_open_day(max_load_date)
            output_df = (
                self._open_days(previous_max_date)
                .where(is_closed)
                .withColumn("batch", F.lit(batch_id))
            )
            store.replace_partitions(BOT_DAY_FEED, output_df, ["batch"])
            progress_df = create_literal_df(
                spark, [{"newest_load": max_load_date}], _PROGRESS.schema
            )
            _PROGRESS.append(store, progress_df, batch_id)

    def entries(self) -> DataFrame:
        """Return the union of published days, open days and corrections."""
        daily_dfs = [
            self.store.read(BOT_DAY_FEED, _DAY_SCHEMA),
            self._open_days(self._newest_load()),
        ]
        dfs_by_entry = {
            "final": union_all(daily_dfs),
            "correction": CORRECTIONS.read(self.store),
        }
        return labelled_union("entry", dfs_by_entry).select(
            *_DAY_KEYS, "entry", "loaded_on", *_MEASURES
        )

    def _newest_load(self, before: int | None = None) -> date:
        progress_rows = _PROGRESS.read(self.store, before).collect()
        return progress_rows[0].newest_load if progress_rows else _MIN_LOAD_DATE

    def _first_open_day(self, max_load_date: date) -> date:
        return max_load_date - timedelta(days=self._grace_days)

    def _open_days(self, max_load_date: date) -> DataFrame:
        is_open = F.col("event_date") >= self._first_open_day(max_load_date)
        return sum_by_key(
            _ON_TIME_LOADS.read(self.store).where(is_open).drop("loaded_on"), _DAY_KEYS
        )

    def _recounted(self, load_dates: list[date]) -> list[DataFrame]:
        """Recompute totals from the source for load dates evicted from the streaming state."""
        if not load_dates:
            return []
        loaded_at = F.col("loaded_at")
        in_range = loaded_at.between(
            start_of_day(min(load_dates)),
            start_of_day(max(load_dates) + timedelta(days=1)),
        )
        traffic_df = Tables.in_folder(self.store.spark, self._source).bot_traffic
        return [
            _aggregate_by_load_date(
                traffic_df.where(in_range & loaded_at.cast("date").isin(load_dates))
            )
        ]

    def _increase(
        self, totals_df: DataFrame, load_dates: list[date], batch_id: int
    ) -> DataFrame:
        """Return the running totals minus those stored by earlier batches for these load dates."""
        stored_df = union_all(
            table.read(self.store, batch_id) for table in (_ON_TIME_LOADS, CORRECTIONS)
        )
        previous_df = stored_df.where(F.col("loaded_on").isin(load_dates)).join(
            totals_df, _LOAD_KEYS, "semi"
        )
        negated_df = previous_df.withColumns({name: -F.col(name) for name in _MEASURES})
        return sum_by_key(union_all([totals_df, negated_df]), _LOAD_KEYS).where(
            F.col("row_count") != 0
        )
