"""Shuffle small integer records in compressed batches (*parcels*) instead of one row per record.

With one record per corpus word, a record takes about 4 bytes, versus about 30 as a Spark row.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from accountlens.operators.partitioning import MAX_TASKS

PARCEL_SCHEMA = "sender long, address int, records binary"
FAN_OUT = 1024

_DELTA_FLAG = 16
# Byte length of an integer, indexed by the sign and exponent bits of its float64 representation.
_SIZE_BY_EXPONENT = np.clip((np.arange(4096) - 1023) // 8 + 1, 0, 8).astype(np.uint8)
# For each byte length n, a 64-bit mask whose first n bytes are True.
_BYTE_MASKS = (np.arange(8) < np.arange(9)[:, None]).view(np.uint64).ravel()
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack(columns: Sequence[np.ndarray] | np.ndarray) -> bytes:
    """Compress equal-length columns of nonnegative integers.

    A column that is constant or increases by a fixed step is stored as its start and stride. Other
    columns are varint-encoded, using the delta from the previous value wherever that is shorter.
    """
    values = np.asarray(columns, np.int64)
    deltas = np.diff(values, axis=1)
    starts = values[:, :1].sum(axis=1)
    strides = deltas[:, :1].sum(axis=1)
    strides[(deltas != strides[:, None]).any(axis=1)] = -1
    tags, payload = _encode_varints(values[strides < 0].ravel())
    packed_tags = _compress(tags)
    header = np.concatenate(
        [[*values.shape, len(packed_tags), len(payload)], starts, strides]
    )
    return header.tobytes() + packed_tags + _compress(payload)


def unpack(packed: bytes) -> np.ndarray:
    """Decode the columns compressed by :func:`pack`."""
    n_columns, n_rows, tag_bytes, payload_bytes = np.frombuffer(
        packed, np.int64, 4
    ).tolist()
    header = np.frombuffer(packed, np.int64, 4 + 2 * n_columns)
    starts, strides = header[4:].reshape(2, n_columns)
    body = memoryview(packed)[header.nbytes :]
    n_varint_columns = np.count_nonzero(strides < 0)
    tags = _decompress(body[:tag_bytes], n_varint_columns * n_rows)
    payload = _decompress(body[tag_bytes:], payload_bytes)
    values = starts[:, None] + strides[:, None] * np.arange(n_rows)
    values[strides < 0] = _decode_varints(tags, payload).reshape(
        n_varint_columns, n_rows
    )
    return values


@dataclass(frozen=True)
class Routes:
    """A multi-stage shuffle plan for destination partitions that each fit in one task.

    A sender emits at most ``fan_out`` parcels. With more destinations than that, each parcel
    targets a range of destinations and is merged with others and re-split in an intermediate stage.
    This keeps parcels large at any corpus size, at the cost of one extra shuffle per factor of
    ``fan_out``.
    """

    destinations: int
    fan_out: int = FAN_OUT

    def parcels(
        self, sender: int, destination: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Pack records into ``PARCEL_SCHEMA`` rows on an executor.

        ``sender`` must be stable across task retries.
        """
        return _split_by_destination(sender, [destination, *columns], self._spans()[0])

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Shuffle the parcels through all stages and group them by their final ``address``."""
        spans = self._spans()
        for span, next_span in zip(spans, spans[1:]):
            parcels = self._relayed(parcels, span, next_span)
        return self.by_address(parcels)

    def by_address(self, df: DataFrame) -> GroupedData:
        """Group rows by ``address``.

        Each group is expensive to process, so it gets its own task, up to ``MAX_TASKS``.
        """
        addressed = df.withColumn("address", F.col("address").cast("int"))
        n_partitions = min(self.destinations, MAX_TASKS)
        return addressed.repartitionById(n_partitions, "address").groupBy("address")

    def _spans(self) -> list[int]:
        """Return the number of destinations that share an address at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.destinations:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _relayed(self, parcels: DataFrame, span: int, next_span: int) -> DataFrame:
        def merge_and_split(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
            return _split_by_destination(
                key[0].as_py(), _unpack_parcels(group), next_span
            )

        salted_address = F.col("address") * span + F.pmod(
            F.xxhash64("sender"), F.lit(span)
        )
        return self.by_address(
            parcels.withColumn("address", salted_address)
        ).applyInArrow(merge_and_split, PARCEL_SCHEMA)


def read_parcels(parcels: pa.Table, n_columns: int) -> np.ndarray:
    """Unpack all records in one destination's parcels into ``n_columns`` columns on an executor."""
    return (
        _unpack_parcels(parcels)[1:]
        if len(parcels)
        else np.empty((n_columns, 0), np.int64)
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, for steps that materialize their output."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def _split_by_destination(
    sender: int, columns: Sequence[np.ndarray] | np.ndarray, span: int
) -> pa.Table:
    """Build one parcel per range of ``span`` destinations, which are read from the first column."""
    addresses = columns[0] // span
    # Addresses cover a narrow range, so rebase and downcast them to get NumPy's radix sort.
    rebased = addresses - addresses.min(initial=np.iinfo(np.int64).max)
    order = rebased.astype(np.min_scalar_type(rebased.max(initial=0))).argsort(
        kind="stable"
    )
    starts = np.flatnonzero(np.diff(addresses[order], prepend=-1))
    parts = zip(*(np.split(column[order], starts)[1:] for column in columns))
    return pa.table(
        {
            "sender": np.full(len(starts), sender),
            "address": addresses[order[starts]].astype(np.int32),
            "records": pa.array(map(pack, parts), pa.binary()),
        }
    )


def _unpack_parcels(parcels: pa.Table) -> np.ndarray:
    return np.hstack([unpack(records.as_py()) for records in parcels["records"]])


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one tag per value (byte length and delta flag) and the concatenated payload bytes."""
    deltas = np.diff(values, prepend=0)
    sizes = _sizes(values)
    delta_sizes = _sizes(deltas)
    is_delta = delta_sizes < sizes
    sizes = np.minimum(sizes, delta_sizes)
    payload = (
        np.where(is_delta, deltas, values).view(np.uint8).compress(_byte_mask(sizes))
    )
    return sizes + is_delta * np.uint8(_DELTA_FLAG), payload


def _decode_varints(tags: np.ndarray, payload: np.ndarray) -> np.ndarray:
    values = np.zeros(len(tags), np.int64)
    values.view(np.uint8)[np.flatnonzero(_byte_mask(tags & _DELTA_FLAG - 1))] = payload
    # Reset the cumulative sum at each absolute (non-delta) value.
    absolute_idx = np.flatnonzero(tags < _DELTA_FLAG)[1:]
    values[absolute_idx] -= np.diff(np.cumsum(values)[absolute_idx - 1], prepend=0)
    return np.cumsum(values, out=values)


def _sizes(values: np.ndarray) -> np.ndarray:
    return _SIZE_BY_EXPONENT.take(values.astype(np.float64).view(np.int64) >> 52)


def _byte_mask(sizes: np.ndarray) -> np.ndarray:
    return _BYTE_MASKS.take(sizes).view(bool)


def _compress(data: np.ndarray) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def _decompress(data: memoryview, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.uint8)
