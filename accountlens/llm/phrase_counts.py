"""Compute exact counts of all frequent phrases (n-grams) in a corpus, one length at a time.

Blocks of texts are encoded as sequences of *units*. Initially a unit is a word's frequency rank,
with 0 marking rare words and segment boundaries. Adjacent pairs of units are counted in tiles (see
``pair_tiles``), first within each block and then across blocks. The frequent pairs are then ranked
and become the units of the next iteration. A trigram is thus a pair of overlapping bigrams, and is
only counted where both bigrams are frequent.

Pre-aggregation means even the most common word or pair is shuffled once per block. Word ranks are
joined back to the blocks, and pair ranks are returned in parcels by the task that aggregated them,
so no vocabulary has to fit on one machine. A block receives at most one id per pair it emitted.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.llm.batches import limit_arrow_batch_size
from accountlens.llm.corpus import text_or_empty
from accountlens.llm.pair_tiles import PairCounts, count_pairs
from accountlens.llm.parcels import PARCEL_SCHEMA, Routes, pack, read_parcels, unpack
from accountlens.llm.word_blocks import (
    Texts,
    to_single_row_list,
    split_words,
    rebatch_by_text_size,
)
from accountlens.operators.bloom import might_match
from accountlens.operators.joins import lookup_join
from accountlens.operators.partitioning import MAX_TASKS
from accountlens.operators.ranking import number_rows
from accountlens.operators.unions import union_all
from accountlens.sources.scratch import Materializer, intermediates

UNKNOWN_LANGUAGE = "und"
BLOCKS_PER_TASK = 4

# When the block count exceeds the cluster's parallelism, ids are remapped in up to this many
# sequential waves, so that only one wave's shuffle files are on disk at a time.
WAVES = 2

# Phrases can span _SPACES but never _PIECE_ENDS.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_SPACES = b" \t"

_WORD_BLOCK_SCHEMA = (
    "units binary, langs array<string>, words array<binary>, counts array<long>"
)
_BLOCK_SCHEMA = "block long, units binary"
_PAIR_SCHEMA = "id long, prefix long, suffix long, count long"


def rank_words(
    docs: DataFrame, min_count: int, block_bytes: int, persist: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent words in (text, lang) rows, and the blocks with word ids as ``units``.

    Each word row has id, lang, word, count and its language's ``total_words``.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_encode_word_block, rebatch_by_text_size(batches, block_bytes))

    texts = docs.select(
        text_or_empty().cast("binary").alias("text"),
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
    )
    with intermediates(docs.sparkSession) as persist_temp:
        blocks = texts.mapInArrow(encode_blocks, _WORD_BLOCK_SCHEMA)
        blocks = persist_temp(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        entries = F.posexplode(F.arrays_zip("langs", "words", "counts")).alias(
            "slot", "entry"
        )
        block_words = blocks.select("block", entries).select("block", "slot", "entry.*")
        block_words = block_words.toDF("block", "slot", "lang", "word", "count")

        totals = block_words.groupBy("lang").agg(F.sum("count").alias("total_words"))
        counts = block_words.groupBy("lang", "word").agg(F.sum("count").alias("count"))
        frequent = persist_temp(counts.where(F.col("count") >= min_count))
        ranked = number_rows(frequent, F.desc("count"), "lang", "word", name="id")
        words = persist(lookup_join(ranked, persist_temp(totals), "lang"))
        join_keys = ["lang", "word"]
        ids = lookup_join(
            might_match(block_words, words, join_keys),
            words.select(*join_keys, "id"),
            join_keys,
            "inner",
        )
        ids = persist_temp(ids.select("block", "slot", "id"))
        return words, _remap_slots_to_ids(blocks.select("block", "units"), ids, persist)


def rank_pairs(
    blocks: DataFrame, min_count: int, persist: Materializer, is_last: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return the frequent unit pairs (id, prefix, suffix, count) and the blocks encoded as pair ids.

    If ``is_last`` is set, no longer phrases are needed and None is returned for the blocks.
    """
    routes = Routes(max(blocks.count(), 1))
    blocks = blocks.withColumn(
        "address", F.pmod(F.xxhash64("block"), routes.destinations)
    )
    totals = _find_frequent_pairs(blocks, routes, min_count, with_replies=not is_last)
    if is_last:
        return persist(totals), None
    with intermediates(blocks.sparkSession) as persist_temp:
        totals = persist_temp(totals)
        pairs = persist(
            totals.where(F.isnotnull("id")).select("id", "prefix", "suffix", "count")
        )
        replies = totals.where(F.isnull("id")).select("sender", "address", "records")
        cogrouped = routes.by_address(blocks).cogroup(routes.deliver(replies))
        return pairs, persist(
            cogrouped.applyInArrow(_encode_with_pair_ids, _BLOCK_SCHEMA)
        )


def _encode_word_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode a block: words by descending count, with 1-based slots as ``units``."""
    texts = Texts.of(batch["text"])
    langs = batch["lang"].dictionary_encode()
    words = split_words(texts, _PIECE_ENDS + _SPACES)
    lengths = np.diff(words.starts.searchsorted(texts.offsets))
    vocab = count_pairs(
        langs.indices.to_numpy().astype(np.int64).repeat(lengths), words.codes
    )
    order = np.argsort(-vocab.counts, kind="stable")
    segment_ends = np.append(np.flatnonzero(texts.mask(_PIECE_ENDS)), texts.offsets)
    boundaries = np.unique(words.starts.searchsorted(segment_ends))
    return pa.record_batch(
        {
            "units": [
                pack([np.insert(order.argsort()[vocab.slots] + 1, boundaries, 0)])
            ],
            "langs": to_single_row_list(
                langs.dictionary.take(vocab.left[order]).cast(pa.string())
            ),
            "words": to_single_row_list(
                words.vocabulary.take(vocab.right[order]).cast(pa.binary())
            ),
            "counts": to_single_row_list(vocab.counts[order]),
        }
    )


def _count_adjacent_pairs(units: np.ndarray) -> tuple[np.ndarray, PairCounts]:
    """Return the start positions and counts of adjacent pairs of nonzero units."""
    positions = np.flatnonzero((units[:-1] > 0) & (units[1:] > 0))
    return positions, count_pairs(units[positions], units[positions + 1])


def _pair_slots(units: np.ndarray) -> np.ndarray:
    """Return the 1-based slot of the pair starting at each unit, or 0 if there is none."""
    positions, pairs = _count_adjacent_pairs(units)
    slots = np.zeros_like(units)
    slots[positions] = pairs.slots + 1
    return slots


def _find_frequent_pairs(
    blocks: DataFrame, routes: Routes, min_count: int, with_replies: bool
) -> DataFrame:
    """Return one row per frequent pair, plus optional reply rows with a parcel and a null ``id``.

    Each task ranks the pairs in its partition, and the rankings are interleaved. Because pairs are
    hash-partitioned, this yields unique ids that are small for common pairs, as tiling requires.

    A reply carries (block, slot, id) records back to a block's ``address``. The records stay packed
    because the number of frequent pairs per block grows with the corpus, up to nearly one per word.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            _, (left, right, counts, _) = _count_adjacent_pairs(unpack(row["units"])[0])
            records = [left, right, counts]
            if with_replies:
                records += np.broadcast_arrays(
                    row["address"], row["block"], np.arange(len(counts))
                )
            partition_ids = _assign_pair_partitions(left, right, routes.destinations)
            yield from routes.parcels(
                row["block"], partition_ids, *records
            ).to_batches()

    def merge_counts(key: tuple[pa.Scalar], parcels: pa.Table) -> pa.Table:
        partition_id = key[0].as_py()
        left, right, counts, *reply_keys = read_parcels(
            parcels, 6 if with_replies else 3
        )
        totals = count_pairs(left, right, counts)
        frequent = np.flatnonzero(totals.counts >= min_count)
        ranked = frequent[np.argsort(-totals.counts[frequent], kind="stable")]
        ids = np.zeros_like(totals.counts)
        ids[ranked] = np.arange(len(ranked)) * routes.destinations + partition_id + 1
        columns = [
            column[ranked] for column in (ids, totals.left, totals.right, totals.counts)
        ]
        pairs = pa.table(columns, names=["id", "prefix", "suffix", "count"])
        if not with_replies:
            return pairs
        reply_ids = ids[totals.slots]
        reply_rows = np.flatnonzero(reply_ids)
        replies = routes.parcels(
            partition_id, *(column[reply_rows] for column in (*reply_keys, reply_ids))
        )
        return pa.concat_tables([pairs, replies], promote_options="default")

    schema = f"{_PAIR_SCHEMA}, {PARCEL_SCHEMA}" if with_replies else _PAIR_SCHEMA
    return routes.deliver(
        blocks.mapInArrow(emit_partial_counts, PARCEL_SCHEMA)
    ).applyInArrow(merge_counts, schema)


def _assign_pair_partitions(
    left: np.ndarray, right: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Hash-partition by pair rather than by tile to avoid skew, as one tile can hold most pairs."""
    hashed = left.astype(np.uint64) * 0x9E3779B97F4A7C15 ^ right.astype(np.uint64)
    return (hashed * 0xBF58476D1CE4E5B9 >> 24).view(np.int64) % n_partitions


def _encode_with_pair_ids(blocks: pa.Table, replies: pa.Table) -> pa.Table:
    """Re-encode the blocks at one address, using the ids of their frequent pairs as units."""
    block_ids, slots, ids = read_parcels(replies, 3)

    def remap_block(row: dict) -> bytes:
        in_block = block_ids == row["block"]
        return _pack_ids(
            _pair_slots(unpack(row["units"])[0]), slots[in_block], ids[in_block]
        )

    return pa.table(
        {"block": blocks["block"], "units": list(map(remap_block, blocks.to_pylist()))}
    )


def _remap_slots_to_ids(
    blocks: DataFrame, ids: DataFrame, persist: Materializer
) -> DataFrame:
    """Replace each block-local word ``slot`` in the blocks' units with its global ``id``."""

    def remap_block(block: pa.Table, id_mapping: pa.Table) -> pa.Table:
        units = unpack(block["units"][0].as_py())[0]
        packed = _pack_ids(
            units, id_mapping["slot"].to_numpy(), id_mapping["id"].to_numpy()
        )
        return pa.table({"block": block["block"], "units": [packed]})

    n_blocks = max(blocks.count(), 1)
    n_waves = min(
        math.ceil(n_blocks / blocks.sparkSession.sparkContext.defaultParallelism), WAVES
    )
    n_partitions = min(math.ceil(n_blocks / n_waves / BLOCKS_PER_TASK), MAX_TASKS)

    def remap_wave(wave: int) -> DataFrame:
        in_wave = F.pmod(F.xxhash64("block"), n_waves) == wave
        left, right = (
            df.where(in_wave).repartition(n_partitions, "block").groupBy("block")
            for df in (blocks, ids.selectExpr("block AS block", "slot", "id"))
        )
        return persist(left.cogroup(right).applyInArrow(remap_block, _BLOCK_SCHEMA))

    return union_all(map(remap_wave, range(n_waves)))


def _pack_ids(units: np.ndarray, slots: np.ndarray, ids: np.ndarray) -> bytes:
    """Map units from 1-based slots to ids, drop the unpaired ones and pack the result."""
    slot_to_id = np.zeros(units.max(initial=0) + 1, np.int64)
    slot_to_id[slots + 1] = ids
    return pack([_drop_unpaired_units(slot_to_id[units])])


def _drop_unpaired_units(units: np.ndarray) -> np.ndarray:
    """Keep only runs of two or more nonzero units, each with its terminating 0."""
    is_unit = np.pad(units > 0, 2)
    starts_pair = is_unit[:-1] & is_unit[1:]
    return units[starts_pair[2:-1] | starts_pair[1:-2] | starts_pair[:-3]]
