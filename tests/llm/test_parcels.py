"""Tests for record packing round trips and for single- and multi-hop shuffle routing."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accountlens.llm.parcels import PARCEL_SCHEMA, Routes, pack, read_parcels, unpack
from accountlens.llm.word_blocks import (
    Texts,
    factorize_tuples,
    split_words,
    rebatch_by_text_size,
)

NUMBERS = st.integers(0, 300) | st.integers(0, 2**63 - 1)
TRIPLES = st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS))


@settings(deadline=None, database=None)
@given(TRIPLES, st.booleans())
def test_pack_unpack_round_trip(rows, is_sorted):
    columns = (
        np.array(sorted(rows * 2) if is_sorted else rows, np.int64).reshape(-1, 3).T
    )
    assert np.array_equal(unpack(pack(columns)), columns)


@settings(deadline=None, database=None)
@given(TRIPLES)
def test_factorize_tuples_assigns_codes_in_sorted_order(rows):
    rows = rows + rows[::2]
    positions, codes = factorize_tuples(np.array(rows, np.int64).reshape(-1, 3).T)
    distinct = [rows[position] for position in positions]
    assert distinct == sorted(set(rows))
    assert [distinct[code] for code in codes] == rows


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB É\n😀"), min_size=1), st.integers(1, 40))
def test_rebatching_preserves_all_words(texts, block_bytes):
    batches = pa.table({"text": texts}).to_batches(3)
    actual = []
    for block in rebatch_by_text_size(iter(batches), block_bytes):
        words = split_words(Texts.of(block["text"]), b" \n")
        actual += words.vocabulary.take(words.codes).to_pylist()
    assert actual == [word for text in texts for word in text.encode().lower().split()]


@pytest.mark.parametrize("fan_out", [3, 100])
def test_routes_each_record_to_its_destination_exactly_once(spark, fan_out):
    routes = Routes(11, fan_out)

    def pack_records(batches):
        for sender in (
            sender for batch in batches for sender in batch["id"].to_pylist()
        ):
            values = np.arange(100 * sender, 100 * sender + 10 * sender)
            packed = routes.parcels(sender, values % 11, values)
            assert len(packed) <= fan_out
            yield from packed.to_batches()

    def unpack_records(key, packed):
        (values,) = read_parcels(packed, 1)
        return pa.table(
            {"address": np.full(len(values), key[0].as_py()), "value": values}
        )

    grouped = routes.deliver(
        spark.range(8, numPartitions=2).mapInArrow(pack_records, PARCEL_SCHEMA)
    )
    rows = grouped.applyInArrow(unpack_records, "address long, value long").collect()
    sent_values = [
        100 * sender + offset for sender in range(8) for offset in range(10 * sender)
    ]
    assert Counter(map(tuple, rows)) == Counter(
        (value % 11, value) for value in sent_values
    )
