"""Test that word hashes do not depend on how a batch is sliced."""

import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from accountlens.llm import batches
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text


@pytest.mark.parametrize("slice_bytes", [1, 50, 1 << 20])
def test_word_hashes_are_independent_of_slice_size(monkeypatch, slice_bytes):
    monkeypatch.setattr(batches, "SLICE_BYTES", slice_bytes)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        " a\x1cb\xa0c  d ",
        *(random_text(n, n) for n in range(20)),
        "",
    ]
    hashes = [
        word_hashes.tolist() for word_hashes in batches.hash_words(pa.array(texts))
    ]
    assert hashes == [
        list(map(xxh3_64_intdigest, text.encode().split())) for text in texts
    ]
