"""Helpers for applying Python functions to Arrow batches of text."""

from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 20
SLICE_ROWS = 256

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``SLICE_BYTES``, unless a limit is already configured.

    By default a batch of text is tens of megabytes. The JVM and the Python worker each hold
    several off-heap copies of it, and retain that memory long after the task has finished.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)


def make_scalar_udf(
    func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Wrap a scalar Python function as an Arrow UDF.

    Rows are transferred in Arrow batches but converted to Python one at a time to limit memory use.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    return F.arrow_udf(apply, spark_type)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows as dicts through ``func``, which yields rows of ``schema``."""
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                yield from batch.slice(start, SLICE_ROWS).to_pylist()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(iter_rows(batches))
        while batch_rows := list(islice(results, SLICE_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(apply, spark_schema)


def hash_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of each text's whitespace-separated words, in order.

    ``texts`` must not contain nulls.
    """
    for text_slice in _iter_slices(texts):
        token_lists = pc.ascii_split_whitespace(text_slice)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).cast(pa.binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        cumulative_words = np.cumsum(is_word.to_numpy(zero_copy_only=False))
        end_offsets = cumulative_words[token_lists.offsets.to_numpy()[1:] - 1]
        yield from np.split(vocab_hashes[encoded.indices.to_numpy()], end_offsets[:-1])
    pa.default_memory_pool().release_unused()


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a list column."""
    return pc.list_value_length(lists).to_numpy()


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split the array into contiguous slices of about ``SLICE_BYTES``, keeping each text whole."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(texts.slice, starts, lengths)
