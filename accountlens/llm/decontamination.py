"""Detect benchmark contamination in documents using phrase search over a positional index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.corpus import read_table
from accountlens.llm.expressions import covered_length, let
from accountlens.llm.findings import split_by_findings
from accountlens.llm.postings import (
    build_postings,
    document_lengths,
    find_phrases,
    tokenize_for_index,
)
from accountlens.operators.joins import lookup_join
from accountlens.sources.scratch import intermediates, materialize
from accountlens.sources.tables import Folder

WINDOW_WORDS = 10
SLOP = 2


def build_benchmark_windows(
    benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Explode (item_id, text) into (item_id, words, phrase_id), one row per sliding word window.

    An item shorter than ``window_size`` words yields one window, and an item without words yields
    none. Identical windows share a phrase_id.
    """

    def sliding_windows(tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - window_size + 1, F.lit(1))
        )
        return F.when(
            F.size(tokens) > 0,
            F.transform(starts, lambda i: F.slice(tokens, i, window_size)),
        )

    return benchmark.select(
        "item_id", F.explode(let(tokenize_for_index(), sliding_windows)).alias("words")
    ).withColumn("phrase_id", F.xxhash64("words"))


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Compute benchmark overlap metrics for each (doc_id, text) row.

    ``n_hit`` is how many of the document's ``n_words`` are covered by an exact window match, and
    ``items`` lists the ids of the matched items as sorted strings. ``n_near_hit`` also counts
    matches with up to ``slop`` inserted words, which catches lightly edited quotes.

    Null text has no words. An item with a null id counts toward hits but is not listed, duplicate
    items are listed once, and duplicate documents each keep their row. Texts are never truncated,
    and empty input returns no rows.
    """
    is_exact = F.col("gaps") == 0
    span = F.struct("start", "end")
    with intermediates(docs.sparkSession) as store:
        windows = store(
            build_benchmark_windows(benchmark, window_size).dropDuplicates(
                ["phrase_id", "item_id"]
            )
        )
        postings = store(build_postings(docs))
        matches = find_phrases(postings, windows.dropDuplicates(["phrase_id"]), slop)
        hits = matches.groupBy("doc").agg(
            covered_length(F.collect_set(F.when(is_exact, span))).alias("n_hit"),
            covered_length(F.collect_set(span)).alias("n_near_hit"),
        )
        exact_matches = matches.where(is_exact).select("doc", "phrase_id").distinct()
        matched_items = (
            lookup_join(exact_matches, windows.drop("words"), "phrase_id", "inner")
            .groupBy("doc")
            .agg(
                F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias(
                    "items"
                )
            )
        )
        findings = store(hits.join(matched_items, "doc", "left"))
        metrics = materialize(lookup_join(document_lengths(postings), findings, "doc"))
    return metrics.select(
        "doc.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_near_hit", F.lit(0)).alias("n_near_hit"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents whose text matches any benchmark window, preserving all columns."""
    phrases = build_benchmark_windows(benchmark, window_size).dropDuplicates(
        ["phrase_id"]
    )
    with intermediates(docs.sparkSession) as store:
        # A full benchmark's terms span the entire index, so ordering it by term would not help.
        matches = find_phrases(
            store(build_postings(docs, by_term=False)), phrases, slop
        )
    unmatched, candidates = split_by_findings(
        docs, materialize(matches.groupBy("doc").count())
    )
    return unmatched.union(candidates.where(F.col("count").isNull()).select("row.*"))


def benchmark_contamination(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report each document's matched word and benchmark item counts, using ten-word windows."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near_hit",
    )
