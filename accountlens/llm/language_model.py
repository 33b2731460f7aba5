"""Fit an n-gram language model on a corpus of any size, and score texts with it.

The model uses interpolated absolute discounting (Ney et al., 1994) without pruning:

    P(w | context) = (count(context w) − D) / count(context) + backoff(context) · P(w | shorter)
    backoff(context) = D · distinct successors / count(context)

The recursion ends at unigrams, which get (count + 0.1) / (tokens + 0.1 · (vocabulary + 1)).

The model is stored as one Elias-Fano trie per shard (see ``ngram_trie``) and is never loaded in
full. To score a block of texts, its distinct paths (see ``ngram_paths``) are shuffled to lookup
tasks, which memory-map each shard's trie and return the codes along each path. The scores are then
computed per block.
"""

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm import ngram_paths, ngram_trie
from accountlens.llm.corpus import read_table
from accountlens.llm.ngram_paths import (
    END_TOKEN,
    HotContexts,
    Vocabulary,
    deduplicate_paths,
    iter_blocks,
    build_ngram_paths,
)
from accountlens.llm.ngram_trie import NgramTrie, mmap_arrays, quantise, write_arrays
from accountlens.llm.parcels import (
    PARCEL_SCHEMA,
    Routes,
    read_parcels,
    releasing_shuffles,
    unpack,
)
from accountlens.llm.word_blocks import BLOCK_BYTES
from accountlens.operators.unions import union_all
from accountlens.sources.jvm import qualify_path
from accountlens.sources.scratch import intermediates, materialize, new_scratch_path
from accountlens.sources.tables import Folder

NGRAM_ORDER = 3
DISCOUNT = 0.75
PSEUDO_COUNT = 0.1
SHARD_TOKENS = 1 << 20
HOLDOUT_MODULUS = 10

# A corpus with more blocks than the default parallelism is scored in up to this many sequential
# passes, so that only one pass's lookup requests and responses take up disk space at a time.
SCORING_PASSES = 2

# A context is hot if its count exceeds this fraction of a shard. To bound the number of hot
# contexts, it must also exceed this fraction of all tokens. Neither threshold affects any score.
HOT_SHARD_FRACTION = 1 / 4
HOT_CORPUS_FRACTION = 1 / (1 << 20)

# Skew factor: a block's paths for one shard go to a random reader if they exceed their expected
# share by this factor.
_CROWDED = 8

_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """The location of a model's tries, plus the bounded-size metadata that every task needs."""

    folder: str
    order: int
    shards: int
    lexicon: Vocabulary
    hot: HotContexts

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including each text's end token."""
        return int(self.hot.counts[0])

    @property
    def vocabulary(self) -> int:
        """The number of distinct training tokens."""
        return int(self.hot.successors[0])

    def shard_file(self, shard: int) -> str:
        """Return the path of a shard's trie file."""
        return f"{self.folder}/shard-{shard}"


def fit_language_model(
    docs: DataFrame,
    folder: Folder | None = None,
    order: int = NGRAM_ORDER,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> LanguageModel:
    """Count every n-gram of (doc_id, text), and write the model to a shared or a scratch folder.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended. Null
    texts are treated as empty, duplicate rows are each counted, and an empty table gives an empty
    model. ``shard_tokens`` and ``block_bytes`` control task memory and do not affect results.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = docs.sparkSession
    folder = qualify_path(
        spark, new_scratch_path(spark) if folder is None else os.fspath(folder)
    )
    with releasing_shuffles(spark), intermediates(spark) as checkpoint:
        lexicon, word_counts = ngram_paths.build_vocabulary(
            docs, block_bytes, checkpoint
        )
        blocks = checkpoint(
            ngram_paths.build_token_blocks(docs, lexicon, block_bytes).drop("doc_ids")
        )
        n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
        hot_threshold = max(
            HOT_SHARD_FRACTION * shard_tokens, HOT_CORPUS_FRACTION * n_tokens
        )
        n_hot_words = np.count_nonzero(word_counts > hot_threshold)
        hot = ngram_paths.find_hot_contexts(
            blocks, order, n_tokens, n_hot_words, hot_threshold
        )
        model = LanguageModel(
            folder, order, _num_partitions(n_tokens, shard_tokens), lexicon, hot
        )
        hot = hot._replace(successors=hot.successors + _write_shards(model, blocks))
    write_arrays(f"{folder}/model", [np.array([order, model.shards]), *lexicon, *hot])
    return replace(model, hot=hot)


def load_language_model(spark: SparkSession, folder: Folder) -> LanguageModel:
    """Load a previously fitted model from ``folder``."""
    folder = qualify_path(spark, os.fspath(folder))
    header, *arrays = (
        array.astype(np.int64) for array in mmap_arrays(f"{folder}/model")
    )
    return LanguageModel(
        folder, *header.tolist(), Vocabulary(*arrays[:2]), HotContexts(*arrays[2:])
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, two scores and perplexity for each (doc_id, text) row.

    ``score`` is the log10 probability of the whole text, without truncation, and ``unigram_score``
    is the same under the unigram model. A null or empty text is scored as a single end token.
    Duplicate rows are preserved, ids may be null, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    with releasing_shuffles(spark), intermediates(spark) as checkpoint:
        blocks = checkpoint(
            ngram_paths.build_token_blocks(docs, model.lexicon, block_bytes)
        )
        n_blocks, blocks = blocks.count(), ngram_paths.renumber_blocks(blocks)
        n_passes = min(
            _num_partitions(n_blocks, spark.sparkContext.defaultParallelism),
            SCORING_PASSES,
        )
        routes = Routes(_num_partitions(n_blocks, n_passes))
        scores = union_all(
            _score_pass(
                model,
                blocks.where(F.col("block") % n_passes == pass_id),
                routes,
                n_passes,
            )
            for pass_id in range(n_passes)
        )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def is_held_out() -> Column:
    """Return whether a document is in the 10% holdout set. Null ids are always held out."""
    return (
        F.crc32(F.concat_ws("", F.col("doc_id").cast("string"))) % HOLDOUT_MODULUS == 0
    )


def language_model_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score every document with a trigram model fitted on the 90% training split."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def _num_partitions(total: int, partition_size: int) -> int:
    return max(math.ceil(total / partition_size), 1)


def _encode_probabilities(counts: np.ndarray, context_counts: np.ndarray) -> np.ndarray:
    return quantise((counts - DISCOUNT) / context_counts)


def _encode_backoffs(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return quantise(DISCOUNT * successors / counts)


def _write_shards(model: LanguageModel, blocks: DataFrame) -> np.ndarray:
    """Write each shard's trie and return the number of non-hot successors per hot context."""
    routes = Routes(model.shards)

    def emit_path_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, tokens in iter_blocks(batches):
            paths, path_ids = deduplicate_paths(build_ngram_paths(tokens, model.order))
            shards = model.hot.shards(paths, model.shards)
            yield from routes.parcels(
                block_id, shards, *paths, np.bincount(path_ids)
            ).to_batches()

    def merge_and_write(
        key: tuple[pa.Scalar], _: pa.Table, parcels: pa.Table
    ) -> pa.Table:
        records = read_parcels(parcels, model.order + 1)
        paths, path_ids = deduplicate_paths(records[:-1])
        counts = np.bincount(path_ids, records[-1]).astype(np.int64)
        del records, path_ids
        successors = _write_shard(model, key[0].as_py(), paths, counts)
        return pa.table(
            {"place": successors.nonzero()[0], "count": successors[successors > 0]}
        )

    all_shards = routes.by_address(
        blocks.sparkSession.range(model.shards).toDF("address")
    )
    path_counts = routes.deliver(blocks.mapInArrow(emit_path_counts, PARCEL_SCHEMA))
    partial_counts = all_shards.cogroup(path_counts).applyInArrow(
        merge_and_write, "place long, count long"
    )
    hot_ids, counts = partial_counts.groupBy("place").sum("count").toArrow().columns
    successors = np.zeros_like(model.hot.successors)
    successors[hot_ids.to_numpy()] = counts.to_numpy()
    return successors


def _write_shard(
    model: LanguageModel, shard: int, paths: np.ndarray, path_counts: np.ndarray
) -> np.ndarray:
    """Write one shard's trie and return its number of non-hot successors per hot context.

    A hot node's paths are split across shards, so its global count is taken from the model.
    """
    hot, values = model.hot, []
    cold_successors = np.zeros_like(hot.successors)
    context_hot_ids = np.zeros(1, np.int64)
    context_counts = hot.counts[:1]
    for depth, (starts, parents) in enumerate(ngram_trie.iter_trie_levels(paths)):
        hot_ids = hot.places(paths[: depth + 1].take(starts, axis=1))
        counts = np.where(
            hot_ids < 0, np.add.reduceat(path_counts, starts), hot.counts[hot_ids]
        )
        if depth == 0:
            values.append(counts)
        else:
            values.append(_encode_backoffs(np.bincount(parents), context_counts))
            values.append(_encode_probabilities(counts, context_counts[parents]))
        contexts = context_hot_ids[parents[hot_ids < 0]]
        cold_successors += np.bincount(contexts[contexts >= 0], minlength=len(hot.keys))
        context_hot_ids, context_counts = hot_ids, counts
    write_arrays(model.shard_file(shard), ngram_trie.encode_trie(paths, values))
    return cold_successors


def _score_pass(
    model: LanguageModel, blocks: DataFrame, routes: Routes, n_passes: int
) -> DataFrame:
    def score_group(block: pa.Table, parcels: pa.Table) -> pa.Table:
        return _score_block(model, block, read_parcels(parcels, 2 * model.order))

    blocks = blocks.withColumn("block", F.floor(F.col("block") / n_passes))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    with intermediates(blocks.sparkSession) as checkpoint:
        responses = routes.deliver(checkpoint(_look_up_paths(model, blocks, routes)))
        cogrouped = routes.by_address(
            blocks.withColumnRenamed("block", "address")
        ).cogroup(responses)
        return materialize(
            cogrouped.applyInArrow(score_group, f"doc_id {id_type}, {_SCORES_SCHEMA}")
        )


def _build_lookup_requests(
    model: LanguageModel, tokens: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a block's distinct paths sorted by shard, their shards, and each token's path index."""
    paths, path_ids = deduplicate_paths(build_ngram_paths(tokens, model.order))
    shards = model.hot.shards(paths, model.shards)
    sort_order = shards.astype(np.min_scalar_type(model.shards)).argsort(kind="stable")
    ranks = np.empty_like(sort_order)
    ranks[sort_order] = np.arange(len(sort_order))
    return paths.take(sort_order, axis=1), shards[sort_order], ranks[path_ids]


def _look_up_paths(
    model: LanguageModel, blocks: DataFrame, routes: Routes
) -> DataFrame:
    """Look up the trie values along each block's distinct paths, as parcels keyed by block."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, tokens in iter_blocks(batches):
            paths, shards, _ = _build_lookup_requests(model, tokens)
            request_ids = np.broadcast_arrays(block_id, np.arange(len(shards)))
            readers = _assign_readers(
                shards, block_id, model.shards, routes.destinations
            )
            yield from routes.parcels(
                block_id, readers, *request_ids, shards, *paths
            ).to_batches()

    def handle_requests(key: tuple[pa.Scalar], parcels: pa.Table) -> pa.Table:
        records = read_parcels(parcels, model.order + 3)
        request_ids = records[:2]
        shards = records[2]
        paths = records[3:]
        values = np.empty((2 * model.order - 1, len(shards)), np.int64)
        for shard in np.unique(shards):
            trie = NgramTrie(mmap_arrays(model.shard_file(shard)), model.order)
            indices = np.flatnonzero(shards == shard)
            values[:, indices] = trie.values_along(paths.take(indices, axis=1))
        return routes.parcels(key[0].as_py(), *request_ids, *values)

    requests = blocks.select("block", "tokens").mapInArrow(emit_requests, PARCEL_SCHEMA)
    return routes.deliver(requests).applyInArrow(handle_requests, PARCEL_SCHEMA)


def _assign_readers(
    shards: np.ndarray, block_id: int, n_shards: int, n_readers: int
) -> np.ndarray:
    """Assign each path of a block to a reader task, given the paths' sorted shards.

    The number of readers scales with the scored corpus, not the model, so several may share a
    shard. To avoid skew, a context that is hot in these texts but was not in the training texts is
    spread over all readers.
    """
    shard_ids, counts = np.unique(shards, return_counts=True)
    salts = np.random.default_rng(block_id).integers(n_readers, size=len(shard_ids))
    is_skewed = counts > _CROWDED * (len(shards) / min(n_shards, n_readers) + _CROWDED)
    return np.where(
        is_skewed, salts, (shard_ids * n_readers + salts) // n_shards
    ).repeat(counts)


def _score_block(
    model: LanguageModel, block: pa.Table, responses: np.ndarray
) -> pa.Table:
    tokens = unpack(block["tokens"][0].as_py())[0]
    paths, _, path_ids = _build_lookup_requests(model, tokens)
    values = responses[1:].take(responses[0].argsort(kind="stable"), axis=1)
    _fill_in_hot_nodes(model.hot, paths, values)
    scores = _compute_text_scores(model, tokens, values.take(path_ids, axis=1))
    return pa.table({"doc_id": block["doc_ids"][0].values, **scores})


def _fill_in_hot_nodes(hot: HotContexts, paths: np.ndarray, values: np.ndarray) -> None:
    """Overwrite the values of hot contexts in place, as a shard has partial or no data for them."""
    indices = np.arange(paths.shape[1])
    for depth in range(len(paths) - 1):
        hot_ids = hot.places(paths[: depth + 1].take(indices, axis=1))
        indices = indices[hot_ids >= 0]
        hot_ids = hot_ids[hot_ids >= 0]
        counts = hot.counts[hot_ids]
        context_counts = hot.counts[hot.parents[hot_ids]]
        values[2 * depth, indices] = (
            _encode_probabilities(counts, context_counts) if depth else counts
        )
        values[2 * depth + 1, indices] = _encode_backoffs(
            hot.successors[hot_ids], counts
        )


def _compute_text_scores(
    model: LanguageModel, tokens: np.ndarray, values: np.ndarray
) -> dict:
    """Compute the token counts and log10 probabilities of each text in a block.

    Each position predicts the next token, using the paths that start at or before that position.
    """
    starts = np.flatnonzero(tokens == END_TOKEN)
    lengths = np.diff(starts, append=len(tokens))
    positions = np.arange(len(tokens)) - starts.repeat(lengths)
    counts = np.roll(values[0], -1)
    total = model.train_tokens + PSEUDO_COUNT * (model.vocabulary + 1)
    probs = unigram_probs = (counts + PSEUDO_COUNT) / total
    for lag in range(model.order - 1):
        codes = np.roll(values[2 * lag + 1 : 2 * lag + 3], lag, axis=1)
        backoff_codes, prob_codes = codes * (positions >= lag)
        probs = (
            ngram_trie.PROBABILITIES[prob_codes]
            + ngram_trie.BACKOFFS[backoff_codes] * probs
        )
    return {
        "n_tokens": lengths,
        "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
        "unigram_score": np.add.reduceat(np.log10(unigram_probs), starts),
        "score": np.add.reduceat(np.log10(probs), starts),
    }
