"""Persistent inverted index of call files, with incremental inserts, updates and deletes."""

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.functions.numbers import zero_if_null
from accountlens.functions.timing import start_of_day
from accountlens.operators.joins import lookup_join
from accountlens.operators.merging import sum_by_key, latest_per_key
from accountlens.operators.unions import labelled_union, union_all
from accountlens.sources.scratch import intermediates
from accountlens.sources.store import TableStore
from accountlens.transcripts.segments import Segment, SegmentedTable
from accountlens.transcripts.source import with_call_details
from accountlens.transcripts.terms import stem_of, tokenize

TRANSCRIPT_INDEX = "transcript_index"
MAX_TERMS_IN_SCAN_FILTER = 1000

# A segment is compacted once more than this fraction of its files has been replaced or withdrawn.
MAX_STALE_RATIO = 0.2

CHANGE_SCHEMA = """
    file_path string, version int, withdrawn boolean, modified_at timestamp_ntz, content string
"""

# Row kinds stored in a segment, and the columns of each.
_POSTING = "posting"
_ENTRY = "entry"
_TOMBSTONE = "tombstone"
_STEM = "stem"
_TOTAL = "total"
_FILE_COLUMNS = ["file_path", "length", "modified_at", "account_name", "call_date"]
_PRECEDENCE_COLUMNS = ["version", "withdrawn", "fingerprint"]
_COLUMNS = {
    _POSTING: ["term", "occurrences", *_FILE_COLUMNS],
    _ENTRY: [*_FILE_COLUMNS, *_PRECEDENCE_COLUMNS, "stems"],
    _TOMBSTONE: ["file_path", "buries"],
    _STEM: ["term", "files"],
    _TOTAL: ["files", "total_length"],
}
_SCHEMA = """
    term string, occurrences int, file_path string, length int, modified_at timestamp_ntz,
    account_name string, call_date date, version int, withdrawn boolean, fingerprint bigint,
    stems array<string>, buries bigint, files bigint, total_length bigint
"""


class TranscriptIndex:
    """Segmented inverted index with one posting per (term, file) and one entry per file.

    Each batch of changes is written as a new segment that contains only the changed files, plus
    tombstones for their rows in older segments. Small segments and those with many stale files are
    compacted, keeping the segment count near log2(batches). A withdrawn file keeps an empty entry
    (a soft delete), so a late-arriving older version cannot restore it. Rows are sorted by term
    within each Parquet file, so a search reads only the pages that contain its terms.
    """

    def __init__(self, store: TableStore):
        self._spark = store.spark
        self._segments = SegmentedTable(store, TRANSCRIPT_INDEX, _SCHEMA)

    def apply(self, changes: DataFrame) -> None:
        """Upsert ``CHANGE_SCHEMA`` rows. Each file's highest version wins, in any arrival order.

        Within a version, withdrawals take precedence and the content hash breaks remaining ties.
        The operation is idempotent.
        """
        withdrawn = F.coalesce("withdrawn", F.lit(False))
        content = F.coalesce(F.when(~withdrawn, F.col("content")), F.lit(""))
        normalized = changes.dropna(subset="file_path").withColumns(
            {
                "withdrawn": withdrawn,
                "content": content,
                "fingerprint": F.xxhash64(content),
            }
        )
        latest = latest_per_key(
            normalized, ["file_path"], [*_PRECEDENCE_COLUMNS, "modified_at", "content"]
        )
        existing = lookup_join(
            self._live(_ENTRY), changes.select("file_path"), "file_path", "semi"
        )
        old_entry = F.struct(*_PRECEDENCE_COLUMNS, "stems", "length", "segment").alias(
            "old"
        )
        joined = latest.join(
            existing.select("file_path", old_entry), "file_path", "left"
        )
        is_newer = F.struct(*_PRECEDENCE_COLUMNS) > F.struct(
            *(f"old.{name}" for name in _PRECEDENCE_COLUMNS)
        )
        with intermediates(self._spark) as materialize:
            accepted = materialize(joined.where(F.isnull("old") | is_newer))
            if not accepted.isEmpty():
                self._write(_build_segment_rows(accepted))
        self.compact(MAX_STALE_RATIO)

    def add(self, files: DataFrame) -> None:
        """Index call files that are new or have been modified since they were last indexed."""
        self.apply(self._uploads(files))

    def catch_up(self, files: DataFrame) -> "TranscriptIndex":
        """Sync the index to contain exactly ``files``. Only new and modified files are read."""
        # Backdate deletions so a temporarily missing file is reindexed even if it is unmodified.
        deletions = (
            self.files()
            .join(files, "file_path", "anti")
            .select(
                "file_path",
                (zero_if_null("version") + 1).alias("version"),
                F.lit(True).alias("withdrawn"),
                start_of_day(date(1900, 1, 1)).alias("modified_at"),
            )
        )
        changes = union_all([self._uploads(files), deletions])
        if not changes.isEmpty():
            self.apply(changes)
        return self

    def compact(self, max_stale_ratio: float = 0.0) -> None:
        """Merge segments without changing query results. By default, purge all stale rows."""
        segments = self._segments.live()
        if len(segments) > 1 and (
            to_merge := self._due_for_merging(segments, max_stale_ratio)
        ):
            stem_deltas = sum_by_key(
                self._stored(_STEM, to_merge).drop("segment"), ["term"]
            )
            tombstones = self._stored(_TOMBSTONE, to_merge)
            rows_by_kind = {
                _POSTING: self._live(_POSTING, to_merge),
                _ENTRY: self._live(_ENTRY, to_merge),
                _TOMBSTONE: tombstones.where(F.col("buries") < to_merge[0].first),
                _STEM: stem_deltas.where(F.col("files") != 0),
                _TOTAL: self._total_change(to_merge),
            }
            self._write(rows_by_kind, replacing=to_merge)
        self._segments.clear_replaced()

    def files(self) -> DataFrame:
        """Return each indexed file, even if empty, with ``version``, ``length`` and ``stems``."""
        entries = self._live(_ENTRY).where(~F.col("withdrawn"))
        return entries.select(*_FILE_COLUMNS, "version", "stems")

    def totals(self) -> DataFrame:
        """Return the ``files`` count and ``total_length``, reading only one row per segment."""
        return self._total_change(self._segments.live())

    def postings(self) -> DataFrame:
        """Return one row per (term, file) pair in the index."""
        return self._live(_POSTING).drop("segment")

    def postings_of(self, terms: DataFrame) -> DataFrame:
        """Return the postings for each ``term`` in ``terms``."""
        return filter_by_values(self.postings(), "term", terms)

    def stem_counts(self, stems: DataFrame) -> DataFrame:
        """Return the document frequency (``files``) of each ``stem`` in ``stems``."""
        deltas = self._stored(_STEM, self._segments.live()).selectExpr(
            "term AS stem", "files"
        )
        return sum_by_key(filter_by_values(deltas, "stem", stems), ["stem"])

    def vocabulary(self) -> DataFrame:
        """Return each term's file count, total occurrences and latest file modification time."""
        return (
            self.postings()
            .groupBy("term")
            .agg(
                F.count("*").alias("files"),
                F.sum("occurrences").alias("occurrences"),
                F.max("modified_at").alias("last_modified"),
            )
        )

    def _uploads(self, files: DataFrame) -> DataFrame:
        existing = self._live(_ENTRY).select(
            "file_path", F.struct("version", "modified_at").alias("old")
        )
        is_modified = F.col("modified_at") > F.col("old.modified_at")
        return (
            files.select("file_path", "modified_at", "content")
            .join(existing, "file_path", "left")
            .where(F.isnull("old") | is_modified)
            .withColumns(
                {"version": zero_if_null("old.version") + 1, "withdrawn": F.lit(False)}
            )
            .drop("old")
        )

    def _total_change(self, segments: Sequence[Segment]) -> DataFrame:
        if any(_TOTAL not in segment.paths for segment in segments):
            raise ValueError(
                "this index was written without totals; build it in a new target"
            )
        return sum_by_key(self._stored(_TOTAL, segments).drop("segment"), []).fillna(0)

    def _stored(self, kind: str, segments: Sequence[Segment]) -> DataFrame:
        return self._segments.read(kind, segments).select(*_COLUMNS[kind], "segment")

    def _live(self, kind: str, segments: Sequence[Segment] | None = None) -> DataFrame:
        """Return non-tombstoned rows from all segments, or a contiguous range of the newest."""
        segments = self._segments.live() if segments is None else segments
        rows = self._stored(kind, segments)
        if not any(_TOMBSTONE in segment.paths for segment in segments):
            return rows
        tombstones = self._stored(_TOMBSTONE, segments).selectExpr(
            "file_path", "buries AS segment"
        )
        return lookup_join(rows, tombstones, ["file_path", "segment"], "anti").select(
            *rows.columns
        )

    def _due_for_merging(
        self, segments: list[Segment], max_stale_ratio: float
    ) -> list[Segment]:
        """Return the oldest segment that needs compaction and all segments after it.

        A segment needs compaction if it exceeds ``max_stale_ratio`` or has no more entries than all
        newer segments combined.
        """
        entries = self._stored(_ENTRY, segments).select("segment")
        tombstones = self._stored(_TOMBSTONE, segments).selectExpr("buries AS segment")
        combined = labelled_union("kind", {_ENTRY: entries, _TOMBSTONE: tombstones})
        counts = Counter(
            dict(combined.groupBy(F.struct("kind", "segment")).count().collect())
        )
        for i, segment in enumerate(segments):
            entry_count = counts[_ENTRY, segment.last]
            stale_count = counts[_TOMBSTONE, segment.last]
            newer_count = sum(counts[_ENTRY, newer.last] for newer in segments[i + 1 :])
            if (
                stale_count > max_stale_ratio * entry_count
                or newer_count >= entry_count
            ):
                return segments[i:]
        return []

    def _write(
        self, rows_by_kind: dict[str, DataFrame], replacing: Sequence[Segment] = ()
    ) -> None:
        projected = {
            kind: df.select(*_COLUMNS[kind]) for kind, df in rows_by_kind.items()
        }
        self._segments.write(
            labelled_union("kind", projected), ["term", "file_path"], replacing
        )


def filter_by_values(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Filter ``df`` to rows whose ``column`` value appears in ``lookup_df``.

    Short value lists are pushed down to the scan as an IN predicate; longer ones use a semi join.
    """
    lookup_df = lookup_df.select(column).distinct()
    values = [value for (value,) in lookup_df.take(MAX_TERMS_IN_SCAN_FILTER + 1)]
    if len(values) <= MAX_TERMS_IN_SCAN_FILTER:
        return df.where(F.col(column).isin(values))
    return lookup_join(df, lookup_df, column, "semi")


def _build_segment_rows(changes: DataFrame) -> dict[str, DataFrame]:
    """Build a segment's rows by kind from one change per file, joined to its ``old`` entry."""
    terms = F.col("terms")
    files = (
        with_call_details(changes)
        .withColumn("terms", F.sort_array(tokenize("content")))
        .withColumn("length", F.size(terms))
        .withColumn(
            "stems", F.array_distinct(F.transform(F.array_distinct(terms), stem_of))
        )
    )
    added_stems, removed_stems = (
        files.select(F.explode(stems_col).alias("term"), F.lit(delta).alias("files"))
        for stems_col, delta in (("stems", 1), ("old.stems", -1))
    )
    return {
        _POSTING: _build_postings(files),
        _ENTRY: files,
        _TOMBSTONE: changes.selectExpr("file_path", "old.segment AS buries").dropna(),
        _STEM: sum_by_key(added_stems.union(removed_stems), ["term"]).where(
            F.col("files") != 0
        ),
        _TOTAL: files.agg(
            (
                F.count_if(~F.col("withdrawn")) - F.count_if(~F.col("old.withdrawn"))
            ).alias("files"),
            F.sum(F.col("length") - zero_if_null("old.length")).alias("total_length"),
        ),
    }


def _build_postings(files: DataFrame) -> DataFrame:
    """Count term frequencies by run-length encoding each sorted term array, avoiding a shuffle."""
    terms = F.col("terms")
    starts = F.col("run_starts")
    run_starts = F.array_compact(
        F.transform(
            terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i - 1)), i)
        )
    )
    term_counts = F.transform(
        starts,
        lambda start, i: F.struct(
            terms[start].alias("term"),
            (F.coalesce(F.get(starts, i + 1), F.size(terms)) - start).alias(
                "occurrences"
            ),
        ),
    )
    return files.withColumn("run_starts", run_starts).select(
        F.inline(term_counts), *_FILE_COLUMNS
    )
