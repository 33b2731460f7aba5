"""Language identification using naive Bayes over hashed byte trigrams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.batches import map_rows, make_scalar_udf

BUCKET_BITS = 16
EXAMPLES_PER_LANGUAGE = 5_000
SLICE_BYTES = 1 << 20

# Weight of the uniform distribution interpolated with each language's trigram probabilities.
SMOOTHING = 0.01

# Lowercases ASCII letters and maps all other ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()
_THREE_SPACES = 0x202020


class TrigramModel(NamedTuple):
    """Sorted language codes and a matrix of log probabilities by language and trigram bucket."""

    languages: list[str]
    log_shares: np.ndarray

    def log_likelihoods(self, text: bytes) -> np.ndarray:
        """Return log-likelihoods relative to the top language, divided by 3 as trigrams overlap."""
        totals = np.zeros(len(self.languages))
        for buckets in _trigram_buckets(text):
            totals += self.log_shares.take(buckets, axis=1).sum(axis=1)
        return (totals - totals.max()) / 3


def fit_trigram_model(
    examples: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> TrigramModel:
    """Fit a model on (text, lang), sampling about ``examples_per_language`` rows per language.

    Rows with a null text or language are ignored. Only the counts are collected to the driver.
    """
    labelled = examples.select(
        "lang", F.col("text").cast("binary").alias("text")
    ).dropna()
    lang_sizes = examples.groupBy("lang").count().dropna().collect()
    sample_rates = [
        F.lit(value)
        for lang, size in lang_sizes
        for value in (lang, examples_per_language / size)
    ]
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    sample = labelled.where(
        hash_fraction < F.create_map(*sample_rates)[F.col("lang")]
        if sample_rates
        else F.lit(False)
    )
    partial_counts = map_rows(
        sample, _count_trigrams, "lang string, buckets array<int>, counts array<long>"
    )
    totals = (
        partial_counts.select("lang", F.inline(F.arrays_zip("buckets", "counts")))
        .groupBy("lang", "buckets")
        .sum("counts")
        .toArrow()
    )
    lang_codes, buckets, sums = (column.to_numpy() for column in totals.columns)
    languages, lang_indices = np.unique(lang_codes, return_inverse=True)
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts[lang_indices, buckets] = sums
    probs = (1 - SMOOTHING) * counts / counts.sum(axis=1, keepdims=True)
    log_probs = np.log(probs + SMOOTHING / (1 << BUCKET_BITS))
    return TrigramModel(languages.tolist(), log_probs.astype(np.float32))


def log_likelihoods(spark: SparkSession, model: TrigramModel, text: Column) -> Column:
    """Apply :meth:`TrigramModel.log_likelihoods` to a column; text with no letters gives zeros."""
    broadcast_log_probs = spark.sparkContext.broadcast(model.log_shares)
    languages = model.languages

    def score(data: bytes | None) -> np.ndarray:
        return TrigramModel(languages, broadcast_log_probs.value).log_likelihoods(
            data or b""
        )

    return make_scalar_udf(score, "array<double>")(text.cast("binary"))


def _trigram_buckets(text: bytes) -> Iterator[np.ndarray]:
    normalized = np.frombuffer(
        b" " + text.translate(_NORMALIZATION_TABLE) + b" ", np.uint8
    )
    for start in range(0, len(normalized) - 2, SLICE_BYTES):
        chunk = normalized[start : start + SLICE_BYTES + 2].astype(np.uint32)
        trigrams = chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]
        yield trigrams[trigrams != _THREE_SPACES] * np.uint32(0x9E3779B1) >> (
            32 - BUCKET_BITS
        )


def _count_trigrams(rows: Iterator[dict]) -> Iterator[dict]:
    """Yield one row of trigram bucket counts per language in the partition."""
    totals: dict[str, np.ndarray] = {}
    for row in rows:
        if row["lang"] not in totals:
            totals[row["lang"]] = np.zeros(1 << BUCKET_BITS, np.int64)
        for buckets in _trigram_buckets(row["text"]):
            np.add.at(totals[row["lang"]], buckets, 1)
    for lang, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts).astype(np.int32)
        yield {
            "lang": lang,
            "buckets": nonzero_buckets,
            "counts": counts[nonzero_buckets],
        }
