"""Partitioning helpers for workloads that cost far more than their input size suggests."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TASKS = 100_000


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Repartition by ``keys`` into partitions of about ``rows_per_task`` rows. Triggers a count.

    Adaptive query execution sizes partitions by input bytes, which makes them far too large when
    each row is later exploded or processed many times.
    """
    num_partitions = math.ceil(rows.count() / rows_per_task)
    return rows.repartition(min(max(num_partitions, 1), MAX_TASKS), *keys)


@contextmanager
def merged_partitions(rows: DataFrame, factor: int) -> Iterator[DataFrame]:
    """Merge up to ``factor`` partitions into one and cache the result for the ``with`` block.

    Unlike ``coalesce``, which depends on data locality, this gives a deterministic layout.
    """
    num_partitions = max(math.ceil(rows.rdd.getNumPartitions() / factor), 1)
    layout_cols = {
        "_task": F.spark_partition_id() % num_partitions,
        "_place": F.monotonically_increasing_id(),
    }
    repartitioned = rows.withColumns(layout_cols).repartitionById(
        num_partitions, "_task"
    )
    merged = repartitioned.sortWithinPartitions("_place").drop(*layout_cols).cache()
    try:
        merged.count()
        yield merged
    finally:
        merged.unpersist()
