"""Deterministic splits based on a hash of each row's key, stable across partitioning and retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.config import SEED
from accountlens.operators.partitioning import repartition_by_row_count
from accountlens.operators.ranking import number_rows_per_group

HOLDOUT_PCT = 20


def assign_holdout(
    df: DataFrame, keys: Sequence[str], pct: int = HOLDOUT_PCT
) -> DataFrame:
    """Add ``held_out``, true for about ``pct`` percent of the rows."""
    return df.withColumn("held_out", F.pmod(_draw(keys, "hold out"), F.lit(100)) < pct)


def assign_stratified_holdout(
    df: DataFrame, keys: Sequence[str], stratum_col: str, pct: int = HOLDOUT_PCT
) -> DataFrame:
    """Add ``held_out``, true for ``pct`` percent of each stratum, to within one row.

    Uses systematic sampling: each stratum is ordered by hash and sampled at regular intervals.
    """
    hashed = df.withColumn("_draw", _draw(keys, "hold out"))
    numbered = number_rows_per_group(hashed, stratum_col, "_draw", *keys, name="_place")
    is_holdout = (F.col("_place") * pct) % 100 < pct
    return numbered.withColumn("held_out", is_holdout).drop("_draw", "_place")


def assign_folds(
    df: DataFrame, keys: Sequence[str], num_folds: int, rows_per_task: int
) -> DataFrame:
    """Add a zero-based ``fold``, assigned round-robin in hash order within each partition.

    The partitioning and the order within each partition depend only on the keys.
    """
    shuffled = repartition_by_row_count(df, keys, rows_per_task).sortWithinPartitions(
        _draw(keys, "fold"), *keys
    )
    return shuffled.withColumn("fold", F.monotonically_increasing_id() % num_folds)


def _draw(keys: Sequence[str], salt: str) -> Column:
    """Return a seeded hash of the keys. Different salts give independent values."""
    return F.xxhash64(F.lit(SEED), F.lit(salt), *keys)
