"""Test tiled pair counting and collocation mining against Counter-based references."""

import random
import re
from collections import Counter
from contextlib import nullcontext
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountlens.llm import collocations, pair_tiles, phrase_counts
from accountlens.llm.collocations import mine_collocations
from accountlens.llm.parcels import FAN_OUT, Routes, pack, unpack
from accountlens.llm.phrase_counts import rank_pairs
from accountlens.sources.scratch import materialize
from tests.comparing import physical_plan
from tests.llm.corpora import (
    LOWER_ASCII,
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    count_rows,
)


def brute_force_collocations(rows, min_count, max_words):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER_ASCII)
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            totals[lang] += len(words)
            counts.update((lang, ngram) for ngram in runs(words, 1, max_words))
    candidates = {
        key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, ngram)
        for (lang, words), count in candidates.items()
        for ngram in runs(words, 2, len(words) - 1)
        if 100 * count >= 80 * counts[lang, ngram]
    }
    result = Counter()
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        split = min(
            splits, key=lambda part_counts: 2_000_000 * count // sum(part_counts)
        )
        result[
            lang,
            " ".join(words),
            count,
            *split,
            totals[lang],
            2_000_000 * count // sum(split),
        ] += 1
    return result


def runs(words, min_length, max_length):
    for size in range(min_length, max_length + 1):
        yield from (
            words[start : start + size] for start in range(len(words) - size + 1)
        )


def texts(spark, rows):
    return make_df(spark, rows, "text string, lang string")


@pytest.mark.parametrize("size", [0, 50, 200_000])
def test_tiled_counts_match_counter(size):
    rng = np.random.default_rng(5)
    left, right = rng.zipf(1.15, (2, size))
    weights = rng.integers(1, 1 << 30, size)
    result = pair_tiles.count_pairs(left, right, weights)

    expected = Counter()
    for *pair, weight in zip(left.tolist(), right.tolist(), weights.tolist()):
        expected[tuple(pair)] += weight
    actual = list(
        zip(zip(result.left.tolist(), result.right.tolist()), result.counts.tolist())
    )
    assert sorted(actual) == sorted(expected.items())
    assert np.array_equal(np.stack(result[:2])[:, result.slots], [left, right])

    tiles = Counter(zip(left // pair_tiles.TILE_SIDE, right // pair_tiles.TILE_SIDE))
    n_dense = sum(
        n_entries >= pair_tiles.DENSE_TILE_THRESHOLD for n_entries in tiles.values()
    )
    assert (0 < n_dense < len(tiles)) == (size > 50)


def test_cells_do_not_collide_across_dense_tiles():
    left, right = np.random.default_rng(6).integers(200, 900, (2, 300_000))
    result = pair_tiles.count_pairs(left, right)
    actual = dict(
        zip(zip(result.left.tolist(), result.right.tolist()), result.counts.tolist())
    )
    assert actual == Counter(zip(left.tolist(), right.tolist()))


@pytest.mark.parametrize("min_count, max_words", [(5, 4), (1, 2)])
def test_phrases_match_brute_force_across_blocks_and_edge_cases(
    spark, min_count, max_words
):
    rng = random.Random(2)
    words = [
        *"aaabbcÉé",
        "New York",
        "as SOON as possible",
        "the\tend.",
        "so,",
        "\r\n",
        "x y",
    ]
    rows = [
        (" ".join([*rng.choices(words, k=rng.randrange(40)), f"once{n}"]), lang)
        for n, lang in enumerate(
            rng.choices(["en", "en", "de", "", None, "und"], k=300)
        )
    ]
    rows += [(text, "en") for text in EDGE_CASE_TEXTS] + [
        ("edge one", "fr"),
        ("two", "fr"),
    ] * 8
    # Subsumption threshold: one phrase has exactly 80% of its subphrase's count, one just under.
    rows += [("p q r", "es")] * 8 + [("p q", "es")] * 2
    rows += [("u v w", "es")] * 7 + [("u v", "es")] * 2
    rows.append((f"{'ha ' * 50_000}{random_text(1, 50_000, 'ab')}", "long"))
    result = mine_collocations(
        texts(spark, rows), min_count, max_words, block_bytes=4000
    )
    assert count_rows(result, *result.columns) == brute_force_collocations(
        rows, min_count, max_words
    )


def test_pair_ids_are_routed_to_blocks_without_join(spark):
    plans = []

    def materialize_and_record_plan(df):
        plans.append(physical_plan(df))
        return materialize(df)

    units = pack([[1, 2, 3, 0] * 3 + [1, 2, 0, 4, 5, 0]])
    blocks_df = spark.range(5).select(
        F.col("id").alias("block"), F.lit(units).alias("units")
    )
    pairs_df, renumbered_df = rank_pairs(
        blocks_df, 6, materialize_and_record_plan, is_last=False
    )
    ids = {(row.prefix, row.suffix, row["count"]): row.id for row in pairs_df.collect()}
    assert ids.keys() == {(1, 2, 20), (2, 3, 15)} and len(set(ids.values()) - {0}) == 2
    expected = [ids[1, 2, 20], ids[2, 3, 15], 0] * 3
    assert [unpack(row.units)[0].tolist() for row in renumbered_df.collect()] == [
        expected
    ] * 5
    assert not any("Join" in plan for plan in plans)


@pytest.mark.parametrize("fan_out", [FAN_OUT, 3])
def test_materializes_one_row_per_pair_regardless_of_block_count(
    spark, monkeypatch, fan_out
):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(
        phrase_counts, "intermediates", lambda _: nullcontext(materialize_and_count)
    )
    monkeypatch.setattr(phrase_counts, "Routes", partial(Routes, fan_out=fan_out))
    # Each block starts at a later offset in the same sequence, so a pair's slot differs per block.
    rows = [(n << 33, pack([range(n + 1, 502)])) for n in range(6)]
    blocks_df = spark.createDataFrame(rows, "block long, units binary")
    pairs_df, renumbered_df = rank_pairs(
        blocks_df, 2, materialize_and_count, is_last=False
    )
    ids = {row.prefix: row.id for row in pairs_df.collect()}
    assert sorted(ids) == list(range(2, 501)) and len(set(ids.values()) - {0}) == 499
    assert {
        row.block >> 33: unpack(row.units)[0].tolist()
        for row in renumbered_df.collect()
    } == {
        n: [ids[prefix] for prefix in range(max(n + 1, 2), 501)] + [0] for n in range(6)
    }
    assert max(row_counts) <= len(ids) + len(rows) ** 2


@pytest.mark.parametrize("rows", [[], [(None, None), ("", "en"), ("too rare", "en")]])
def test_no_frequent_phrases_and_invalid_max_words(spark, rows):
    assert mine_collocations(texts(spark, rows), max_words=3).collect() == []
    with pytest.raises(ValueError, match="two words"):
        mine_collocations(texts(spark, rows), max_words=1)


def test_scores_stay_exact_beyond_64_bits(spark):
    count = 3 * 10**17 + 1
    left = 4 * 10**17
    right = 5 * 10**17
    phrase_df = spark.range(1).withColumns(
        {
            "words": F.lit(["a", "b"]),
            "count": F.lit(count),
            "heads": F.lit([left, count]),
            "tails": F.lit([count, right]),
        }
    )
    split = phrase_df.select(collocations._min_score_split()).first()[0]
    assert split.score == 2_000_000 * count // (left + right)


def test_ranks_per_language_by_score_then_count_then_byte_order(spark, tmp_path):
    # In UTF-16, the emoji would sort before the full-width letter.
    tied = [("😀 a", "en"), ("ｚ b", "en"), ("z c", "en")] * 30
    lower_scoring = [("loose pair", "en")] * 50 + [("loose", "en")]
    rows = [
        *tied,
        *lower_scoring,
        *[("zz top", "en")] * 31,
        *[("z c", None)] * 30,
        *[("z c", "de")] * 29,
    ]
    texts(spark, rows).write.parquet(str(tmp_path / "documents"))
    ranked_df = collocations.top_collocations(spark, tmp_path, limit=4)
    assert sorted(ranked_df.select("lang", "rank", "phrase", "a").collect()) == [
        ("en", 1, "zz top", 31),
        ("en", 2, "z c", 30),
        ("en", 3, "ｚ b", 30),
        ("en", 4, "😀 a", 30),
        ("und", 1, "z c", 30),
    ]
