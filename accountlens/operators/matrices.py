"""Distributed linear algebra: each task computes a partial result in NumPy, and Spark sums them."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sum_batch_matrices(
    df: DataFrame,
    batch_to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute a tall matrix per record batch and sum them, collecting only the sum to the driver."""
    col_names = ["row", *(f"c{i}" for i in range(shape[1]))]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_to_matrix, batches), np.zeros(shape))
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([nonzero_rows, *total[nonzero_rows].T], col_names)

    schema = ", ".join(["row long", *(f"{name} double" for name in col_names[1:])])
    nonzero_rows, *columns = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .sum(*col_names[1:])
        .toArrow()
    )
    total = np.zeros(shape)
    total[nonzero_rows.to_numpy()] = np.stack(
        [column.to_numpy() for column in columns], axis=1
    )
    return total


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
    return matrix / np.where(norms > 0, norms, 1)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), dim)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
