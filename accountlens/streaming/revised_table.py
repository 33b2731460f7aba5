"""A merge-on-read table that streams update by appending, so a batch writes only its own rows."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.concurrency import run_concurrently
from accountlens.functions.timing import start_of_month
from accountlens.operators.unions import union_all
from accountlens.sources.jvm import glob_paths
from accountlens.sources.store import TableStore

BATCHES_PER_SNAPSHOT = 32

_ALL_MONTHS = "all"


class _MonthSegment(NamedTuple):
    """The output of a single write for one month partition."""

    batch_id: int
    part: str
    path: str


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table stored as per-month snapshots plus later revisions, merged on read by ``combine``.

    ``combine`` reduces rows, each tagged with its ``batch`` id, to one row per key. The table is
    partitioned by the month of the key column ``dated_by``, or has a single partition if that is
    unset. Months with revisions are periodically compacted into new snapshots. Other months are
    neither rewritten nor re-aggregated on read. Snapshots and revisions rotate through a fixed set
    of directories, so none is overwritten while it is still needed.
    """

    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    dated_by: str | None = None

    def append(self, store: TableStore, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's revisions, at most one per key, and read them back.

        Retrying the latest batch, as a stream does after a restart, overwrites its earlier output.
        """
        part = f"snapshot-{_ALL_MONTHS}-0"
        if batch_id > 0:
            part = f"revisions-{batch_id % BATCHES_PER_SNAPSHOT}"
        if batch_id > BATCHES_PER_SNAPSHOT:
            self._vacate(store, part, batch_id)
        return self._write(store, part, df, batch_id).select(*df.columns)

    def read(self, store: TableStore, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows preceding the latest batch if ``before`` is its id.

        Filters on key columns are pushed down to the Parquet scans.
        """
        month_segments = self._live_pieces(store, before).values()
        compacted_df = self._rows(
            store, [segments[0] for segments in month_segments if len(segments) == 1]
        )
        to_merge = [
            segment
            for segments in month_segments
            if len(segments) > 1
            for segment in segments
        ]
        dfs = (
            [compacted_df, self.combine(self._rows(store, to_merge))]
            if to_merge
            else [compacted_df]
        )
        return union_all(dfs).select(*compacted_df.drop("batch").columns)

    def _vacate(self, store: TableStore, part: str, batch_id: int) -> None:
        """Compact all revisions into snapshots if the ``part`` directory still holds live ones."""
        segments_by_month = self._live_pieces(store, before=batch_id)
        if not any(
            segment.part == part
            for segments in segments_by_month.values()
            for segment in segments
        ):
            return

        def compact_month(month: str) -> None:
            free_slot = int(segments_by_month[month][0].part == f"snapshot-{month}-0")
            merged_df = self.combine(self._rows(store, segments_by_month[month]))
            self._write(store, f"snapshot-{month}-{free_slot}", merged_df, batch_id - 1)

        revised_months = [
            month
            for month, segments in segments_by_month.items()
            if "revisions" in segments[-1].part
        ]
        run_concurrently(store.spark, compact_month, revised_months)

    def _write(
        self, store: TableStore, part: str, df: DataFrame, batch_id: int
    ) -> DataFrame:
        month_col = (
            start_of_month(self.dated_by).cast("string")
            if self.dated_by
            else F.lit(_ALL_MONTHS)
        )
        batch_col = F.lit(batch_id).cast("long")
        output_df = df.withColumns(
            {"batch": batch_col, "written": batch_col, "month": month_col}
        )
        return store.replace(f"{self.name}/{part}", output_df, ["written", "month"])

    def _rows(self, store: TableStore, segments: Sequence[_MonthSegment]) -> DataFrame:
        reader = store.spark.read.schema(f"{self.schema}, batch bigint")
        df = reader.parquet(*(segment.path for segment in segments))
        return df if segments else df.limit(0)

    def _live_pieces(
        self, store: TableStore, before: int | None
    ) -> dict[str, list[_MonthSegment]]:
        """Return each month's latest committed snapshot and the committed revisions after it."""
        committed_parts = store.complete_parts(self.name)
        candidates = []
        for path in glob_paths(
            store.spark, store.path(self.name), "*/written=*/month=*"
        ):
            *_, part, written, month = path.split("/")
            batch_id = int(written.removeprefix("written="))
            if part in committed_parts and (before is None or batch_id < before):
                candidates.append(
                    (_MonthSegment(batch_id, part, path), month.removeprefix("month="))
                )
        segments_by_month = defaultdict(list)
        for segment, month in sorted(candidates):
            if "snapshot" in segment.part:
                segments_by_month[month].clear()
            segments_by_month[month].append(segment)
        return segments_by_month


def latest_revision(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function that keeps the row from the latest batch for each key."""

    def combine(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in keys]
        latest_df = df.groupBy(*keys).agg(
            F.max_by(F.struct(*value_columns), "batch").alias("latest")
        )
        return latest_df.select(*keys, "latest.*")

    return combine
