"""Tests that token counts match the tokenizers library."""

import os
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from accountlens.llm import tokens
from accountlens.llm.corpus import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, count_rows

FRAGMENTS = [
    "the",
    " the",
    "'s",
    "'LL",
    "  ",
    "42",
    "<|endoftext|>",
    *" \n\x85\x1c\ufffd",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    return tokens.TokenCounter.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def library_count(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join))
def test_count_matches_library_for_arbitrary_text(counter, library_count, text):
    assert counter.count(text)[0] == library_count(text)


def test_common_words_skip_bpe_merges(counter):
    assert counter.count("The cat sat on the mat.") == (7, 7)
    assert counter.count(" zqxjkvbwp")[1] == 0


def test_whole_tokens_exclude_vocabulary_unreachable_by_merges(
    tokenizer_file, tmp_path
):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    vocabulary = {
        token: id_ for id_, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer.model = type(tokenizer.model)(
        vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]
    )
    tokenizer.save(str(tmp_path / "small.json"))
    small_counter = tokens.TokenCounter.from_file(tmp_path / "small.json")
    assert small_counter.whole_tokens == {"a", "b", "c", "ab", "bc"}
    assert small_counter.count("abc") == (2, 0)


def test_count_matches_library_for_recent_unicode_letters(counter, library_count):
    text = " ".join(
        f"a{chr(code)}'s" for code in (0x558, 0x88F, 0xA7CE, 0x10940, 0x323B0)
    )
    assert counter.count(text)[0] == library_count(text)


def test_segmentation_and_full_cache_do_not_affect_count(
    counter, library_count, monkeypatch
):
    monkeypatch.setattr(tokens, "SEGMENT_CHARS", 7)
    monkeypatch.setattr(tokens, "CACHED_PIECES", 3)
    text = random_text(1, 300).replace("the ", "it's  \n \n")
    assert counter.count(text)[0] == library_count(text)


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        tokens.TokenCounter.from_file(tokenizer_file.with_name("word_bpe_49k.json"))


def test_count_tokens_handles_edge_cases(make_docs, tokenizer_file, library_count):
    texts = [*EDGE_CASE_TEXTS, "x" * 200_000, random_text(2, 200_000)]
    rows = [*enumerate(texts), (None, "no id"), (3, "word")]
    result = tokens.count_tokens(make_docs(rows), tokenizer_file)
    expected = [
        (id_, len((text or "").encode()), library_count(text)) for id_, text in rows
    ]
    assert count_rows(result, "doc_id", "n_bytes", "n_tokens") == Counter(expected)
    assert tokens.count_tokens(make_docs([]), tokenizer_file).collect() == []


def test_token_counts_match_library_on_sample_corpus(spark, sample_dir, library_count):
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = [(doc.doc_id, n := library_count(doc.text), n > 1024) for doc in docs]
    result = tokens.token_counts(spark, sample_dir)
    assert count_rows(result, "doc_id", "n_tokens", "over_limit") == Counter(expected)
