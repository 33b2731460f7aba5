"""Prefilter a large table before a join, without shuffling it, using a Bloom filter.

The other table's join keys are hashed into a blocked Bloom filter, which is broadcast. Its size is
bounded, so beyond roughly ten million keys most rows pass. False positives are possible at any
size, so an exact join must always follow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A filter has at most 2 ** BLOCK_BITS rows of two longs, regardless of the number of keys.
BLOCK_BITS = 19


def might_match(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows that have a match in ``keys``, plus some false positives."""
    return _apply_bloom_filter(rows, keys, on, "semi")


def definite_non_matches(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that :func:`might_match` filters out."""
    return _apply_bloom_filter(rows, keys, on, "anti")


def _apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    block_index = F.shiftrightunsigned("_hash", 64 - BLOCK_BITS)
    mask = _bit_mask(0).bitwiseOR(_bit_mask(6)).bitwiseOR(_bit_mask(12))
    blocks = (
        keys.select(F.xxhash64(*on).alias("_hash"))
        .groupBy(block_index.alias("_block"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    all_bits_set = (block_index == F.col("_block")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    hashed = rows.withColumn("_hash", F.xxhash64(*on))
    return hashed.join(F.broadcast(blocks), all_bits_set, how).drop("_hash")


def _bit_mask(offset: int) -> Column:
    """Return a long with one bit set, indexed by the six hash bits starting at ``offset``."""
    bit_index = F.shiftrightunsigned("_hash", offset).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
