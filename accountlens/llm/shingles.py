"""Compute each distinct text's shingle set and its prefix for a prefix-filtered similarity join.

With shingles ordered by ascending frequency, two similar sets must share a shingle in their
prefixes (the first few shingles of each). A shingle that occurs only once cannot produce a match,
so texts whose prefix holds only unique shingles, which is most of them, are pruned from the join.

There are as many shingles as words, too many to shuffle as one row each. Instead, texts are
hash-partitioned into shards, and each shard sends its partial counts as packed arrays to buckets of
the hash space. Each bucket returns the shingles that occur more than once in the corpus. Even the
most frequent shingle is sent to its bucket only once per shard.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.llm.batches import (
    flatten_lists,
    limit_arrow_batch_size,
    list_lengths,
    hash_words,
)
from accountlens.llm.count_tree import packed_vector

SHARD_BYTES = 4 << 20

_COUNTS_SCHEMA = "shard int, bucket int, keys array<int>, counts array<int>"
_PROFILE_SCHEMA = """
    digest binary, n_shingles long, prefix array<long>, partner_sizes array<long>,
    vector binary, shingles array<long>
"""
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, and a text
    with no words has none.
    """
    for hashes in hash_words(pc.ascii_lower(texts)):
        n_shingles = max(len(hashes) - width + 1, 1)
        shingles = hashes[:n_shingles].copy()
        for offset in range(1, min(width, len(hashes))):
            shingles ^= shingles >> 29
            shingles *= _ODD_MULTIPLIER
            shingles += hashes[offset : offset + n_shingles]
        shingles.sort()
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def profile_texts(
    texts: DataFrame, total_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return n_shingles, prefix, partner_sizes, vector and shingles per digest of (digest, text).

    ``prefix`` holds the keys of the non-unique prefix shingles. For each key, ``partner_sizes``
    gives the maximum size of a matching set that shares none of the earlier shingles. A text with
    an empty prefix has no matches, so its count ``vector`` and ``shingles`` are left empty.
    """
    limit_arrow_batch_size(texts.sparkSession)
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = max(shuffle_partitions, math.ceil(total_bytes / SHARD_BYTES))

    def count_shingles(shard: pa.Table) -> pa.Table:
        shingles = np.concatenate(
            list(shingle_sets(shard["text"].combine_chunks(), width))
        )
        keys, counts = np.unique(_shingle_keys(shingles, n_shards), return_counts=True)
        return _pack_counts(np.full(len(keys), shard["shard"][0].as_py()), keys, counts)

    def profile_shard(shard: pa.Table, global_counts: pa.Table) -> pa.Table:
        hash_sets = shingle_sets(shard["text"].combine_chunks(), width)
        return _build_profiles(
            shard["digest"], hash_sets, global_counts, n_shards, threshold
        )

    shards = (
        texts.mapInArrow(_deduplicate_partition, texts.schema)
        .withColumn("shard", F.pmod(F.hash("digest"), F.lit(n_shards)))
        .repartition("shard")
        .dropDuplicates(["shard", "digest"])
        .groupBy("shard")
    )
    global_counts = (
        shards.applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
    )
    return shards.cogroup(global_counts.groupBy("shard")).applyInArrow(
        profile_shard, _PROFILE_SCHEMA
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition by digest so that heavily duplicated texts do not skew a shard."""
    seen: set[bytes] = set()
    for batch in batches:
        row_by_digest = {
            digest: row for row, digest in enumerate(batch["digest"].to_pylist())
        }
        yield batch.take(
            np.array(
                [row for digest, row in row_by_digest.items() if digest not in seen],
                int,
            )
        )
        seen.update(row_by_digest)


def _shingle_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack the bucket ID above the low 32 hash bits. Key collisions only inflate frequencies."""
    bucket = (shingles >> 32) * np.uint64(n_buckets) >> 32
    return (bucket << 32 | shingles & 0xFFFFFFFF).view(np.int64)


def _pack_counts(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Pack each run of consecutive entries with the same shard and bucket into one row."""
    buckets = keys >> 32
    starts = np.flatnonzero(np.diff(shards, prepend=-1) | np.diff(buckets, prepend=-1))
    offsets = np.append(starts, len(keys)).astype(np.int32)
    clipped_counts = np.minimum(counts, np.iinfo(np.int32).max)
    return pa.table(
        {
            "shard": shards[starts].astype(np.int32),
            "bucket": buckets[starts].astype(np.int32),
            "keys": pa.ListArray.from_arrays(offsets, keys.astype(np.int32)),
            "counts": pa.ListArray.from_arrays(
                offsets, clipped_counts.astype(np.int32)
            ),
        }
    )


def _unpack_counts(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = list_lengths(packed["keys"])
    buckets = np.repeat(packed["bucket"].to_numpy().astype(np.int64), lengths)
    keys = buckets << 32 | flatten_lists(packed["keys"]).view(np.uint32)
    return (
        np.repeat(packed["shard"].to_numpy(), lengths),
        keys,
        flatten_lists(packed["counts"]),
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Return, for each shard, the corpus-wide counts of its keys that occur more than once."""
    shards, keys, counts = _unpack_counts(bucket)
    _, key_codes = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_codes, weights=counts)[key_codes]
    return _pack_counts(shards[totals > 1], keys[totals > 1], totals[totals > 1])


def _build_profiles(
    digests: pa.ChunkedArray,
    hash_sets: Iterator[np.ndarray],
    global_counts: pa.Table,
    n_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    _, shared_keys, shared_counts = _unpack_counts(global_counts)
    order = shared_keys.argsort()
    shared_keys = np.append(shared_keys[order], np.iinfo(np.int64).max)
    shared_counts = shared_counts[order]

    def build_profile(shingles: np.ndarray) -> dict:
        keys = _shingle_keys(shingles, n_buckets)
        indices = shared_keys.searchsorted(keys)
        indices = indices[shared_keys[indices] == keys]
        # Maximum overlap from each shared shingle onwards, while it can still meet the threshold.
        max_overlaps = np.arange(
            len(indices), math.ceil(threshold * len(shingles)) - 1, -1
        )
        prefix_indices = indices[
            np.lexsort((indices, shared_counts[indices]))[: len(max_overlaps)]
        ]
        max_union_sizes = max_overlaps * threshold.denominator // threshold.numerator
        return {
            "n_shingles": len(shingles),
            "prefix": shared_keys[prefix_indices],
            "partner_sizes": max_union_sizes + max_overlaps - len(shingles),
            "vector": packed_vector(shingles) if len(max_overlaps) else b"",
            "shingles": (
                shingles.view(np.int64) if len(max_overlaps) else np.empty(0, np.int64)
            ),
        }

    return pa.Table.from_pylist(list(map(build_profile, hash_sets))).add_column(
        0, "digest", digests
    )
