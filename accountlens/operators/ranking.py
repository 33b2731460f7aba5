"""Ranking and row numbering that never shuffle a whole table or group into a single partition.

Every ``order_by`` must end in a tie-breaker, or ranks may be nondeterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions.columns import ColumnOrName
from accountlens.functions.numbers import zero_if_null
from accountlens.operators.joins import join_null_safe
from accountlens.sources.scratch import materialize

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def top_n(df: DataFrame, limit: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first ``limit`` rows, with a 1-based ``rank`` as the first column."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("rank"), "*")


def top_per_group(
    df: DataFrame,
    group_col: str,
    limit: int,
    *order_by: ColumnOrName,
    name: str = "rank"
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows per
    group.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(name, rank).where(F.col(name) <= limit)


def number_rows(df: DataFrame, *order_by: ColumnOrName, name: str) -> DataFrame:
    """Assign consecutive row numbers, starting at 1.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of
    the preceding partitions. The partitions are materialized first because range boundaries are
    sampled and could change on recomputation.
    """
    local_row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK) + 1
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), name: local_row_number}
        )
    )
    return _add_partition_offsets(partitioned_df, [], name)


def number_rows_per_group(
    df: DataFrame, group_col: str, *order_by: ColumnOrName, name: str
) -> DataFrame:
    """Number the rows of each group from 1, spreading large groups across partitions."""
    repartitioned_df = df.repartitionByRange(group_col, *order_by)
    partitioned_df = materialize(
        repartitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_slice").orderBy(*order_by)
    )
    return _add_partition_offsets(
        partitioned_df.withColumn(name, local_row_number), [group_col], name
    )


def _add_partition_offsets(
    df: DataFrame, group_cols: Sequence[str], name: str
) -> DataFrame:
    keys = [*group_cols, "_slice"]
    preceding_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only a partition's first group can start in an earlier partition, so there is at most one
    # offset per partition, regardless of the number of groups.
    offsets = (
        df.groupBy(*keys)
        .count()
        .select(*keys, F.sum("count").over(preceding_window).alias("_shift"))
        .where(F.col("_shift").isNotNull())
    )
    with_offsets = join_null_safe(df, F.broadcast(offsets), keys)
    return with_offsets.withColumn(name, F.col(name) + zero_if_null("_shift")).drop(
        "_slice", "_shift"
    )
