"""Convert texts to n-gram trie paths and partition them evenly across the trie's shards.

Paths are partitioned by their first token, so one shard holds all successors of that context. A
*hot* context would cause data skew, so its paths are partitioned by their first two tokens instead,
or by three if that bigram is also hot, and so on. Statistics for the few hot contexts are available
to every task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from accountlens.llm.batches import limit_arrow_batch_size
from accountlens.llm.corpus import text_or_empty
from accountlens.llm.ngram_trie import SHORT_ID_LIMIT, remap_to_local_ids
from accountlens.llm.parcels import pack, unpack
from accountlens.llm.word_blocks import (
    Texts,
    to_single_row_list,
    factorize_tuples,
    split_words,
    rebatch_by_text_size,
)
from accountlens.sources.scratch import Materializer

# End-of-text token. Also serves as the context for a text's first word.
END_TOKEN = 0
# Key of the empty context, whose successors are the entire vocabulary.
ROOT_CONTEXT = 0

_WHITESPACE = b" \t\n\x0b\x0c\r"
# Minimum relative frequency for a word to be eligible for a short id.
_MIN_WORD_FREQUENCY = 1 / (16 * SHORT_ID_LIMIT)
# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_POSITION_BITS = 33


class Vocabulary(NamedTuple):
    """Sorted hashes of the most frequent words, with their 1-based frequency ranks.

    A rank is only a compact id. All other words use their 62-bit hash as an id, and are counted and
    scored the same way.
    """

    hashes: np.ndarray
    ranks: np.ndarray

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to token ids."""
        indices = _find_sorted_indices(self.hashes, hashes)
        return np.where(indices < 0, hashes, np.append(self.ranks, 0)[indices])


class HotContexts(NamedTuple):
    """Count, distinct successor count and parent index of each hot context, sorted by key."""

    keys: np.ndarray
    counts: np.ndarray
    successors: np.ndarray
    parents: np.ndarray

    def places(self, paths: np.ndarray) -> np.ndarray:
        """Return the index of each full path among the hot contexts, or -1 if it is not hot."""
        *_, keys = _hash_contexts(paths)
        return _find_sorted_indices(self.keys, keys)

    def shards(self, paths: np.ndarray, n_shards: int) -> np.ndarray:
        """Assign each path to a shard by the hash of its shortest prefix that is not hot."""
        shard_keys = np.zeros(paths.shape[1], np.int64)
        is_hot = np.ones(paths.shape[1], bool)
        for keys in _hash_contexts(paths):
            shard_keys = np.where(is_hot, keys, shard_keys)
            is_hot[is_hot] = _find_sorted_indices(self.keys, keys[is_hot]) >= 0
        return shard_keys % n_shards


def build_vocabulary(
    docs: DataFrame, block_bytes: int, materializer: Materializer
) -> tuple[Vocabulary, np.ndarray]:
    """Return the documents' vocabulary and a lower bound on each word's count, ordered by rank."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, block_bytes):
            words = split_words(Texts.of(block["text"]), _WHITESPACE)
            counts = np.bincount(words.codes)
            repeated_codes = np.flatnonzero(counts > 1)
            hashes = _hashes(words.vocabulary.take(repeated_codes))
            yield pa.record_batch({"hash": hashes, "count": counts[repeated_codes]})

    block_counts_df = (
        _select_binary_texts(docs)
        .drop("doc_id")
        .mapInArrow(count_words, "hash long, count long")
    )
    word_counts_df = materializer(
        block_counts_df.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    min_count = word_counts_df.agg(F.sum("count") * _MIN_WORD_FREQUENCY).scalar()
    frequent_df = word_counts_df.where(F.col("count") >= min_count).orderBy(
        F.desc("count"), "hash"
    )
    top_words = frequent_df.limit(SHORT_ID_LIMIT - 1).toArrow()
    hashes = top_words["hash"].to_numpy()
    sort_indices = hashes.argsort()
    return (
        Vocabulary(hashes[sort_indices], sort_indices + 1),
        top_words["count"].to_numpy(),
    )


def build_token_blocks(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int
) -> DataFrame:
    """Tokenize documents into rows of ``block`` id, doc_ids, n_tokens and packed ``tokens``.

    Each document is encoded as ``END_TOKEN`` followed by its word ids.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, block_bytes):
            texts = Texts.of(block["text"])
            words = split_words(texts, _WHITESPACE)
            ids = vocabulary.ids(_hashes(words.vocabulary))[words.codes]
            tokens = np.insert(
                ids, words.starts.searchsorted(texts.offsets[:-1]), END_TOKEN
            )
            yield pa.record_batch(
                {
                    "doc_ids": to_single_row_list(block["doc_id"]),
                    "n_tokens": [len(tokens)],
                    "tokens": [pack([tokens])],
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{id_type}>, n_tokens long, tokens binary"
    blocks_df = _select_binary_texts(docs).mapInArrow(tokenize, schema)
    return blocks_df.withColumn("block", F.monotonically_increasing_id())


def renumber_blocks(blocks_df: DataFrame) -> DataFrame:
    """Renumber materialized blocks consecutively from 0. Broadcasts one row per source partition."""
    partition_id = F.shiftright("block", _POSITION_BITS)
    row_index = F.col("block") % (1 << _POSITION_BITS)
    offset = F.sum("count").over(Window.orderBy("task")) - F.col("count")
    offsets_df = (
        blocks_df.groupBy(partition_id.alias("task"))
        .count()
        .select("task", offset.alias("offset"))
    )
    joined_df = blocks_df.withColumn("task", partition_id).join(
        F.broadcast(offsets_df), "task"
    )
    return joined_df.withColumn("block", F.col("offset") + row_index).select(
        *blocks_df.columns
    )


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (block id, tokens) for each row of :func:`build_token_blocks`. Runs on executors."""
    for batch in batches:
        for block_id, tokens in zip(batch["block"], batch["tokens"]):
            yield block_id.as_py(), unpack(tokens.as_py())[0]


def build_ngram_paths(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the path starting at each token, padded with ``END_TOKEN`` past the end of its text."""
    paths = np.stack([np.roll(tokens, -depth) for depth in range(order)])
    for depth in range(2, order):
        paths[depth, paths[depth - 1] == END_TOKEN] = END_TOKEN
    return paths


def deduplicate_paths(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct paths and the index of each input path among them."""
    unique_indices, inverse = factorize_tuples(remap_to_local_ids(paths)[0])
    return paths.take(unique_indices, axis=1), inverse


def find_hot_contexts(
    blocks_df: DataFrame,
    order: int,
    n_tokens: int,
    n_hot_words: int,
    count_threshold: float,
) -> HotContexts:
    """Return the root and the contexts that occur more than ``count_threshold`` times.

    Only contexts made up of the ``n_hot_words`` most frequent words are considered. At this stage,
    ``successors`` counts only other hot contexts.
    """

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in iter_blocks(batches):
            paths = build_ngram_paths(tokens, order - 1)
            for length in range(1, order):
                paths = paths.compress(paths[length - 1] <= n_hot_words, axis=1)
                unique_indices, inverse = factorize_tuples(paths[:length])
                contexts = paths[:length].take(unique_indices, axis=1)
                *_, parents, keys = np.full(
                    len(unique_indices), ROOT_CONTEXT
                ), *_hash_contexts(contexts)
                counts = np.bincount(inverse)
                yield pa.record_batch({"key": keys, "parent": parents, "count": counts})

    hot_contexts = (
        blocks_df.select("block", "tokens")
        .mapInArrow(count_contexts, "key long, parent long, count long")
        .groupBy("key", "parent")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") > count_threshold)
        .toArrow()
        .sort_by("key")
    )
    keys = np.append(ROOT_CONTEXT, hot_contexts["key"].to_numpy())
    parents = keys.searchsorted(hot_contexts["parent"].to_numpy())
    counts = np.append(n_tokens, hot_contexts["count"].to_numpy())
    successors = np.bincount(parents, minlength=len(keys))
    return HotContexts(keys, counts, successors, np.append(0, parents))


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select("doc_id", text_or_empty().cast("binary").alias("text"))


def _hashes(words: pa.Array) -> np.ndarray:
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )
    return (hashes >> 2).view(np.int64) + SHORT_ID_LIMIT


def _hash_contexts(paths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield 63-bit SplitMix64 hashes of the path prefixes, in order of increasing length."""
    state = np.zeros(paths.shape[1], np.uint64)
    for ids in paths:
        state = state + ids.astype(np.uint64) + 0x9E3779B97F4A7C15
        state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9
        state = (state ^ state >> 27) * 0x94D049BB133111EB
        state ^= state >> 31
        yield (state >> 1).view(np.int64)


def _find_sorted_indices(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if not found."""
    indices = sorted_keys.searchsorted(query_keys)
    return np.where(np.append(sorted_keys, -1)[indices] == query_keys, indices, -1)
