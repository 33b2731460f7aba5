"""Segmented storage for the call index: one segment per ingested batch or per compaction."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.concurrency import run_concurrently
from accountlens.sources.jvm import glob_paths
from accountlens.sources.store import TableStore

_PARTITION_COLUMNS = ["first", "last", "kind"]


class Segment(NamedTuple):
    """The output of one write. Its ID is ``last``; it supersedes older segments from ``first`` on."""

    last: int
    first: int
    slot: str
    paths: dict[str, str]


class SegmentedTable:
    """A table stored as immutable segments, each partitioned by row ``kind``.

    Commits are atomic: a segment becomes live, and supersedes the segments it replaces, as soon as
    its write completes. A failure at any point therefore leaves either the old or the new table.
    """

    def __init__(self, store: TableStore, name: str, schema: str):
        self._store = store
        self._name = name
        self._schema = f"{schema}, segment bigint"

    def live(self) -> list[Segment]:
        """Return the committed segments that have not been superseded, oldest first."""
        live_segments: list[Segment] = []
        for segment in self._stored():
            live_segments = [
                older for older in live_segments if older.last < segment.first
            ] + [segment]
        return live_segments

    def read(self, kind: str, segments: Sequence[Segment]) -> DataFrame:
        """Read the rows of one kind, with their segment ID in the ``segment`` column."""
        paths = [segment.paths[kind] for segment in segments if kind in segment.paths]
        df = self._store.spark.read.schema(self._schema).parquet(*paths)
        return df if paths else df.limit(0)

    def write(
        self,
        df: DataFrame,
        sort_columns: Sequence[str],
        replacing: Sequence[Segment] = (),
    ) -> None:
        """Append ``df``, which must have a ``kind`` column, as a new segment.

        The new segment supersedes ``replacing``, a contiguous range of the latest segments.
        """
        live_segments = self.live()
        used_slots = {segment.slot for segment in live_segments}
        slot = next(
            slot for slot in map("slot={}".format, count()) if slot not in used_slots
        )
        segment_id = F.lit(live_segments[-1].last + 1 if live_segments else 0).cast(
            "long"
        )
        first_id = F.lit(replacing[0].first) if replacing else segment_id
        segment_df = df.withColumns(
            {"segment": segment_id, "first": first_id, "last": segment_id}
        )
        self._put(
            slot, segment_df.sortWithinPartitions(*_PARTITION_COLUMNS, *sort_columns)
        )

    def clear_replaced(self) -> None:
        """Truncate the directories of superseded segments."""
        live_segments = self.live()
        empty_df = self.read("", []).withColumns(
            dict.fromkeys(_PARTITION_COLUMNS, F.lit(0))
        )
        stale_slots = [
            segment.slot for segment in self._stored() if segment not in live_segments
        ]
        run_concurrently(
            self._store.spark, lambda slot: self._put(slot, empty_df), stale_slots
        )

    def _put(self, slot: str, df: DataFrame) -> None:
        self._store.replace(f"{self._name}/{slot}", df, _PARTITION_COLUMNS)

    def _stored(self) -> list[Segment]:
        committed_slots = self._store.complete_parts(self._name)
        paths = defaultdict(dict)
        table_path = self._store.path(self._name)
        for path in glob_paths(
            self._store.spark, table_path, "*/first=*/last=*/kind=*"
        ):
            slot, *partitions = path.split("/")[-4:]
            first, last, kind = (
                partition.partition("=")[2] for partition in partitions
            )
            if slot in committed_slots:
                paths[int(last), int(first), slot][kind] = path
        return [Segment(*key, paths[key]) for key in sorted(paths)]
