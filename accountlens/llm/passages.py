"""Remove long duplicate passages from a corpus using content-defined chunking.

A word is removed if and only if it lies in a window of ``min_words`` words that also occurs earlier
in the corpus. There are as many windows as words, so most are resolved at the chunk level:

1. Each text is split into chunks. A chunk's digest also covers the words that complete the windows
   starting in it, so if the digest occurred earlier, so did all of those windows.
2. Passages rarely align with chunk boundaries. However, both occurrences of a window have a
   boundary at the same word, and therefore a chunk with the same *head*: the first few words after
   the boundary.
3. Windows around duplicate heads that no digest has resolved (at the edges of a passage and in its
   first occurrence) are compared individually.

All positions are word offsets until the passages are removed from the text.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.batches import make_scalar_udf
from accountlens.llm.chunking import (
    HASH_WORDS,
    chunk_text,
    hash_byte_ranges,
    find_word_offsets,
)
from accountlens.llm.corpus import document_key, read_table, text_or_empty
from accountlens.llm.expressions import merge_adjacent_spans
from accountlens.llm.findings import split_by_findings
from accountlens.operators.bloom import might_match
from accountlens.operators.joins import lookup_join
from accountlens.sources.scratch import Materializer, intermediates, materialize
from accountlens.sources.tables import Folder

MIN_WORDS = 50

_CHUNKS_SCHEMA = (
    "start array<int>, end array<int>, digest array<long>, head array<long>"
)
_WINDOWS_SCHEMA = "start array<int>, digest array<long>"
_SPANS_SCHEMA = "array<struct<start: int, end: int, words: int>>"


def cut_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return doc_id, the deduplicated text and the ``removed`` spans for each (doc_id, text) row.

    A passage is removed if it has at least ``min_words`` words and the same words, ignoring
    differences in ASCII whitespace, start earlier: in a document with a smaller id, or earlier in
    the same document. A phrase repeated back to back is therefore reduced to one occurrence. Each
    span holds its start and end offsets in the original UTF-8 bytes and its word count.

    Null and empty texts are unchanged. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    Texts are never truncated, and empty input produces no rows.
    """
    unchanged, cleaned = _deduplicate_passages(docs.select("doc_id", "text"), min_words)
    unchanged = unchanged.withColumn("removed", F.array().cast(_SPANS_SCHEMA))
    return unchanged.union(cleaned.select("row.doc_id", "cut.text", "cut.removed"))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate passages, keeping all columns and dropping rows that lose all their text."""
    unchanged, cleaned = _deduplicate_passages(docs, min_words)
    retained = cleaned.where((F.size("cut.removed") == 0) | (F.col("cut.text") != ""))
    rewritten = retained.select(
        F.col("row").withField("text", F.col("cut.text")).alias("row")
    )
    return unchanged.union(rewritten.select("row.*"))


def deduplicated_passages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return every document with duplicate passages of 50 or more words removed."""
    removed_words = F.aggregate(
        "removed.words", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    return cut_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "text",
        F.size("removed").cast("long").alias("n_removed_passages"),
        removed_words.alias("n_removed_words"),
    )


def _deduplicate_passages(
    docs: DataFrame, min_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows known to be unchanged, and the rest as ``row`` with its result in ``cut``."""
    unchanged, joined = split_by_findings(docs, _find_repeated_windows(docs, min_words))
    remove_udf = make_scalar_udf(
        lambda text, runs: _remove_passages(
            text, _runs_to_passages(text, runs, min_words) if runs else []
        ),
        f"text binary, removed {_SPANS_SCHEMA}",
    )
    result = remove_udf(F.col("row.text").cast("binary"), "runs")
    decoded = result.cast(f"struct<text: string, removed: {_SPANS_SCHEMA}>")
    return unchanged, joined.select("row", F.explode(F.array(decoded)).alias("cut"))


def _find_repeated_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return, per doc, the ``runs`` of word offsets at which a previously seen window starts."""
    if window_size < 20:
        raise ValueError(
            "passages under 20 words are too short to be found by their chunks"
        )
    chunk_udf = make_scalar_udf(
        lambda text: _chunk_text(text, window_size), _CHUNKS_SCHEMA
    )
    hash_udf = make_scalar_udf(
        lambda *args: _hash_candidate_windows(*args, window_size), _WINDOWS_SCHEMA
    )
    texts = docs.select(
        document_key().alias("doc"), text_or_empty().cast("binary").alias("text")
    )

    with intermediates(docs.sparkSession) as persist:
        with intermediates(docs.sparkSession) as persist_temp:
            chunks = persist_temp(_explode_per_doc(texts, chunk_udf("text")))
            candidates = persist(_find_candidate_docs(chunks, persist_temp))
        unresolved = candidates.where(~_is_confirmed_duplicate())
        to_verify = lookup_join(
            might_match(texts, unresolved, ["doc"]), unresolved, "doc", "inner"
        )
        windows = persist(
            _explode_per_doc(to_verify, hash_udf("text", "shared", "known"))
        )
        duplicates = _find_later_occurrences(windows, "digest", persist)
        duplicates = duplicates.select(
            "doc", "start", (F.col("start") + 1).alias("end")
        )
        return materialize(
            _runs(duplicates.union(candidates.select("doc", F.inline("known"))))
        )


def _explode_per_doc(texts: DataFrame, arrays: Column) -> DataFrame:
    """Explode a struct of equal-length arrays into rows, keeping the ``doc`` key."""
    packed = texts.select("doc", arrays.alias("arrays")).select("doc", "arrays.*")
    return packed.select("doc", F.inline(F.arrays_zip(*packed.columns[1:])))


def _find_candidate_docs(chunks: DataFrame, persist: Materializer) -> DataFrame:
    """Return each doc's chunk runs with a duplicate head (``shared``) or seen digest (``known``)."""
    heads = persist(_find_duplicate_keys(chunks, "head"))
    shared = persist(
        lookup_join(might_match(chunks, heads, ["head"]), heads, "head", "semi").drop(
            "head"
        )
    )
    known = _runs(_find_later_occurrences(shared, "digest", persist))
    return (
        _runs(shared)
        .withColumnRenamed("runs", "shared")
        .join(known, "doc", "left")
        .select("doc", "shared", F.coalesce("runs", F.array()).alias("known"))
    )


def _is_confirmed_duplicate() -> Column:
    """Check whether a ``known`` run starts at word 0 and covers all ``shared`` runs.

    Such candidates need no window-level comparison.
    """
    known = F.get("known", 0)
    return (
        (known.start == 0) & (known.end >= F.element_at("shared", -1).end)
    ).eqNullSafe(True)


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().where(F.col("count") > 1).select(key)


def _find_later_occurrences(
    df: DataFrame, key: str, persist: Materializer
) -> DataFrame:
    """Return the rows whose ``key`` also occurs at a smaller (doc, start)."""
    position = F.struct("doc", "start")
    candidates = might_match(df, persist(_find_duplicate_keys(df, key)), [key])
    first_seen = persist(candidates.groupBy(key).agg(F.min(position).alias("first")))
    return lookup_join(candidates, first_seen, key, "inner").where(
        position != F.col("first")
    )


def _runs(spans: DataFrame) -> DataFrame:
    """Merge each doc's disjoint spans into ``runs``. The doc's length bounds the collected set."""
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    return spans.groupBy("doc").agg(merge_adjacent_spans(sorted_spans).alias("runs"))


def _normalize_whitespace(text: bytes) -> bytes:
    """Return the text with each word followed by exactly one space."""
    return b" ".join([*text.split(), b""])


def _guaranteed_boundary_range(window_size: int) -> range:
    """Return the range of window offsets that always has a context-independent chunk boundary.

    The first words are skipped because their rolling hash depends on the preceding text, and the
    last fifth is reserved for the chunk's head.
    """
    return range(HASH_WORDS, window_size - window_size // 5 + 1)


def _chunk_text(text: bytes, window_size: int) -> tuple[np.ndarray, ...]:
    """Return the start, end, digest and head digest of each chunk that has a complete head."""
    normalized = _normalize_whitespace(text)
    boundary_range = _guaranteed_boundary_range(window_size)
    offsets = find_word_offsets(normalized)
    head_words = window_size - boundary_range[-1]
    chunks = chunk_text(normalized, len(boundary_range), overlap=window_size - 1)
    ends = np.cumsum(chunks.words, dtype=np.int32)
    starts = ends - chunks.words
    count = starts.searchsorted(len(offsets) - head_words)
    heads = hash_byte_ranges(
        normalized, chunks.start[:count], offsets[starts[:count] + head_words]
    )
    return starts[:count], ends[:count], chunks.digest[:count], heads


def _hash_candidate_windows(
    text: bytes, shared: list[dict], known: list[dict], window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and digest of each window that may contain a ``shared`` head.

    Windows that start in a ``known`` run are confirmed duplicates and are skipped.
    """
    normalized = _normalize_whitespace(text)
    boundary_range = _guaranteed_boundary_range(window_size)
    offsets = find_word_offsets(normalized)
    is_candidate = np.zeros(max(len(offsets) - window_size, 0), bool)
    for run in shared:
        is_candidate[
            max(run["start"] - boundary_range[-1], 0) : max(
                run["end"] - boundary_range[0], 0
            )
        ] = True
    for run in known:
        is_candidate[run["start"] : run["end"]] = False
    starts = np.flatnonzero(is_candidate).astype(np.int32)
    return starts, hash_byte_ranges(
        normalized, offsets[starts], offsets[starts + window_size]
    )


def _runs_to_passages(
    text: bytes, runs: list[dict], window_size: int
) -> list[tuple[int, int, int]]:
    """Convert sorted runs of window starts to (start byte, end byte, word count) passages.

    Only complete windows are included.
    """
    offsets = find_word_offsets(text)
    n_words = len(offsets) - 1
    merged_spans: list[list[int]] = []
    for run in runs:
        start = run["start"]
        end = min(run["end"] + window_size - 1, n_words)
        if end - start < window_size:
            break
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = end
        else:
            merged_spans.append([start, end])

    passages = []
    for start, end in merged_spans:
        start_byte, next_word_byte = offsets[[start, end]].tolist()
        n_bytes = len(text[start_byte:next_word_byte].rstrip())
        passages.append((start_byte, start_byte + n_bytes, end - start))
    return passages


def _remove_passages(
    text: bytes | None, passages: list[tuple[int, int, int]]
) -> tuple[bytes | None, list]:
    """Remove the passages, joining the rest with a newline where one bordered them, else a space."""
    if not passages:
        return text, passages
    starts, ends, _ = zip(*passages)
    remaining, whitespace = bytearray(), b""
    for start, end in zip((0, *ends), (*starts, len(text))):
        segment = text[start:end]
        whitespace += segment[: len(segment) - len(segment.lstrip())]
        if segment.strip():
            remaining += (b"\n" if b"\n" in whitespace else b" ") + segment.strip()
            whitespace = segment[len(segment.rstrip()) :]
    return bytes(remaining[1:]), passages
