"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.sources.jvm import get_broadcast_threshold, input_bytes

ROWS_PER_SPLIT = 10_000
MAX_SPLITS = 4096
MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame, dim_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a dimension table with one or a few rows per join key.

    The dimension is broadcast if its input files fit the session's broadcast threshold. Otherwise
    adaptive query execution (AQE) splits the hot keys, including null, across tasks, with
    :func:`salted_join` as the fallback when AQE skew handling is disabled. ``how`` is ``left``,
    ``inner``, ``semi`` or ``anti``. A dimension that is many times larger than its inputs must be
    materialized first.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if input_bytes(dim_df) <= get_broadcast_threshold(dim_df.sparkSession):
        return df.join(F.broadcast(dim_df), keys, how)
    return _skew_safe_join(df, dim_df, keys, how)


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join like :func:`lookup_join`, but never broadcast either side, whatever its estimated size.

    Spark estimates exploded data at the size of its source, and stored data at the size of its
    compressed files. Broadcasting either can exhaust driver memory.
    """
    return _skew_safe_join(left, right.hint("merge"), [on], how)


def salted_join(
    df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    rows_per_split: int,
) -> DataFrame:
    """Run a shuffle join that salts hot keys, including null, to spread them across tasks.

    Keys are counted first, so ``df`` is evaluated twice. Only the dimension rows of hot keys are
    replicated, once per split. The ``MAX_HOT_KEYS`` most frequent keys are broadcast; any other key
    has a negligible share of the rows and is joined unsalted.
    """
    num_splits = F.least(F.ceil(F.col("count") / rows_per_split), F.lit(MAX_SPLITS))
    hot_keys = F.broadcast(
        df.groupBy(*keys)
        .count()
        .where(F.col("count") > rows_per_split)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, num_splits.cast("int").alias("_splits"))
    )
    num_salts = F.coalesce("_splits", F.lit(1))
    # Hashing a non-key column spreads distinct rows, and the partition ID spreads duplicates too.
    # Unlike a random salt, both are deterministic when a task is retried.
    salt_cols = [name for name in df.columns if name not in keys][:1]
    salt = F.pmod(F.hash(F.spark_partition_id(), *salt_cols), num_salts)
    salted = join_null_safe(df, hot_keys, keys).withColumn("_salt", salt)
    replicated = join_null_safe(dim_df, hot_keys, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_splits")
        .join(replicated.drop("_splits"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left, inner, semi or anti join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_summaries(
    base: DataFrame, *summaries: DataFrame, on: str | list[str] = "account_id"
) -> DataFrame:
    """Left-join summaries that, like ``base``, have about one row per key.

    Aggregating each table before the join avoids row fan-out and key skew.
    """
    return reduce(
        lambda joined, summary: joined.join(summary, on, "left"), summaries, base
    )


def _skew_safe_join(
    df: DataFrame, dim_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    if _is_skew_join_enabled(dim_df.sparkSession):
        # AQE does not split a join that shares its partitioning with an aggregate or another join.
        # An extra join key, always zero but not constant-foldable, forces dedicated shuffles.
        left, right = (
            side.withColumn("_route", F.hash(*keys) % 1) for side in (df, dim_df)
        )
        return left.join(right, [*keys, "_route"], how).drop("_route")
    return salted_join(df, dim_df, keys, how, rows_per_split=ROWS_PER_SPLIT)


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(key).lower() == "true" for key in conf_keys)
