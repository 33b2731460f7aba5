"""Term associations based on co-occurrence within calls.

The index stores each call's stems and each stem's document frequency, so there is no training step:
late-arriving, updated and deleted calls take effect immediately and need no special handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.operators.joins import lookup_join
from accountlens.sources.scratch import materialize
from accountlens.transcripts.index import TranscriptIndex, filter_by_values
from accountlens.transcripts.terms import SUFFIXES, stem_of


def stem_postings(index: TranscriptIndex, stems: DataFrame) -> DataFrame:
    """Return the postings for every inflection of the given stems, with a ``stem`` column added."""
    inflections = F.array(
        *(F.concat("stem", F.lit(suffix)) for suffix in ("", *SUFFIXES))
    )
    terms = stems.select("stem", F.explode(inflections).alias("term"))
    postings = index.postings_of(terms.where(stem_of("term") == F.col("stem")))
    return postings.withColumn("stem", stem_of("term"))


def associated_stems(
    index: TranscriptIndex, stems: DataFrame, min_cooccurrences: int
) -> DataFrame:
    """Return (``stem``, ``neighbour``) pairs that co-occur in at least ``min_cooccurrences`` calls.

    ``similarity`` is the phi coefficient: the correlation between the two stems' presence in a
    call. Only calls that contain one of the given stems are scanned.
    """
    stem_files = materialize(
        stem_postings(index, stems).select("stem", "file_path").distinct()
    )
    calls = filter_by_values(
        index.files().select("file_path", "stems"), "file_path", stem_files
    )
    cooccurrences = materialize(
        calls.join(stem_files, "file_path")
        .select("stem", F.explode("stems").alias("neighbour"))
        .groupBy("stem", "neighbour")
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= min_cooccurrences)
    )
    stem_doc_freqs = stem_files.groupBy("stem").agg(F.count("*").alias("files"))
    neighbour_doc_freqs = index.stem_counts(
        cooccurrences.select(F.col("neighbour").alias("stem"))
    )
    pair_stats = lookup_join(cooccurrences, stem_doc_freqs, "stem").join(
        neighbour_doc_freqs.toDF("neighbour", "other_files"), "neighbour"
    )

    n_calls = max(index.totals().first().files, 1)
    p_stem = F.col("files") / n_calls
    p_neighbour = F.col("other_files") / n_calls
    covariance = F.col("shared") / n_calls - p_stem * p_neighbour
    stddev_product = F.sqrt(p_stem * (1 - p_stem) * p_neighbour * (1 - p_neighbour))
    return pair_stats.select(
        "stem",
        "neighbour",
        F.try_divide(covariance, stddev_product).alias("similarity"),
    )
