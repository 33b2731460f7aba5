"""Set-based replacements for row-by-row updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest by ``order_cols`` (nulls lowest).

    The result contains only the key and ordering columns, all taken from that row.
    """
    latest = df.groupBy(*keys).agg(F.max(F.struct(*order_cols)).alias("newest"))
    return latest.select(*keys, "newest.*")


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine partial totals into one row per key by summing every non-key column."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def apply_updates(df: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite values of a keyed table with the non-null values in ``updates``.

    No rows are inserted or deleted. Conflicting updates to a value resolve to their maximum.
    """
    update_cols = [name for name in updates.columns if name != key]
    new_values = updates.groupBy(key).agg(
        *(F.max(name).alias(f"_new_{name}") for name in update_cols)
    )
    merged_cols = {name: F.coalesce(f"_new_{name}", name) for name in update_cols}
    return df.join(new_values, key, "left").withColumns(merged_cols).select(*df.columns)
