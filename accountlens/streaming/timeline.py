"""Input staging for a stateful stream whose watermark follows the job's as-of date, not the data.

A data-driven watermark stalls when no data arrives, which is exactly when silences grow and alerts
expire. It also drops late rows, and a single bad date can push it into the future. Rows are
therefore staged in an inbox table first, with an event time that is never behind the logical clock.
Each run then appends a tick (a heartbeat row), and the stateful query processes all staged rows in
one batch.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.operators.unions import union_all
from accountlens.sources.literals import create_literal_df
from accountlens.sources.store import TableStore
from accountlens.sources.tables import file_stream_reader
from accountlens.streaming.runner import AVAILABLE_NOW, run_stream

DAY_MILLIS = 86_400_000

# Minimum watermark advance per run, including reruns on the same day.
_TICK_MILLIS = 10


class Inbox(NamedTuple):
    """An append-only staging table. Restarts can duplicate rows, so readers must be idempotent."""

    name: str
    schema: str


_TICKS_INBOX = Inbox("ticks", "is_tick boolean")


class Timeline:
    """Manages the inboxes and logical clock of one stateful query, stored in the job's target."""

    def __init__(self, store: TableStore, name: str):
        self._name = name
        self._store = TableStore(store.spark, store.path(f"{name}_inputs"))
        self._last_tick = 0
        if self._store.exists(_TICKS_INBOX.name):
            self._last_tick = (
                self.posted(_TICKS_INBOX).agg(F.max("due")).first()[0] or 0
            )

    def post(self, inbox: Inbox, df: DataFrame, day: Column | None = None) -> None:
        """Append rows with event time set to the later of the start of ``day`` and the clock."""
        now_millis = F.lit(self._last_tick + _TICK_MILLIS // 2).cast("long")
        event_millis = (
            now_millis
            if day is None
            else F.greatest(F.unix_date(day).cast("long") * DAY_MILLIS, now_millis)
        )
        self._store.append(inbox.name, df.withColumn("due", event_millis))

    def take_in(
        self,
        source_stream: DataFrame,
        inbox: Inbox,
        stage_batch: Callable[[DataFrame], None],
    ) -> None:
        """Call ``stage_batch`` for each batch of source rows not yet ingested into the inbox."""
        run_stream(
            source_stream,
            lambda batch, _: stage_batch(batch),
            self._store,
            inbox.name,
            AVAILABLE_NOW,
        )

    def posted(self, inbox: Inbox) -> DataFrame:
        """Return all rows ever appended to an inbox."""
        return self._store.read(inbox.name, f"{inbox.schema}, due bigint")

    def stream(self, inbox: Inbox, event_time_col: str) -> DataFrame:
        """Read an inbox as a stream whose watermark is both advanced and capped by the ticks."""

        def with_watermark(df: DataFrame) -> DataFrame:
            timestamped = df.withColumn(event_time_col, F.timestamp_millis("due"))
            return timestamped.withWatermark(event_time_col, "0 seconds")

        # Spark uses the minimum of a query's watermarks. observe() stops the optimizer from pushing
        # the filter down and dropping the ticks before they have advanced the watermark.
        ticks = self._arriving(_TICKS_INBOX)
        events = union_all(
            [
                with_watermark(union_all([self._arriving(inbox), ticks])),
                with_watermark(ticks),
            ]
        )
        observed = events.observe(
            inbox.name, F.count_if(F.isnull("is_tick")).alias("rows")
        )
        return observed.where(F.isnull("is_tick")).drop("is_tick", "due")

    def run_until(
        self, as_of: date, query: DataFrame, on_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Advance the clock monotonically to the start of ``as_of`` and process pending input."""
        midnight_millis = int(datetime.combine(as_of, time(), UTC).timestamp()) * 1000
        self._last_tick = max(midnight_millis, self._last_tick) + _TICK_MILLIS
        tick = create_literal_df(
            self._store.spark, [{"is_tick": True}], _TICKS_INBOX.schema
        )
        self._store.append(
            _TICKS_INBOX.name,
            tick.withColumn("due", F.lit(self._last_tick).cast("long")),
        )
        run_stream(query, on_batch, self._store, self._name, AVAILABLE_NOW)

    def _arriving(self, inbox: Inbox) -> DataFrame:
        if not self._store.exists(inbox.name):
            self._store.append(inbox.name, self.posted(inbox))
        reader = file_stream_reader(
            self._store.spark, f"{inbox.schema}, due bigint", None
        )
        return reader.parquet(self._store.path(inbox.name))
