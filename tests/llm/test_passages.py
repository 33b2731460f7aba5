"""Tests for content-defined chunking and passage-level deduplication."""

import random
from collections import Counter

import numpy as np
import pytest

from accountlens.llm import chunking, passages
from accountlens.llm.corpus import read_table
from tests.comparing import column
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, count_rows

PASSAGE = random_text("passage", 60)


def remaining_words_by_brute_force(rows, width=50):
    """Map each document ID to the words not covered by a repeat of an earlier window."""
    seen, remaining = set(), {}
    for doc_id, text in sorted(rows):
        words, covered = text.encode().split(), set()
        for start in range(len(words) - width + 1):
            if (window_hash := hash(tuple(words[start : start + width]))) in seen:
                covered.update(range(start, start + width))
            seen.add(window_hash)
        remaining[doc_id] = [
            word for position, word in enumerate(words) if position not in covered
        ]
    return remaining


def get_remaining_words(result):
    return {
        id_: text.encode().split()
        for id_, text in column(result, "text", by="doc_id").items()
    }


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(random.Random(0).randbytes(200), np.uint8)
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(chunking.GEAR_TABLE[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert chunking.compute_gear_hashes(data).tolist() == expected


def test_chunks_cover_text_and_vary_in_size_up_to_limit():
    text = random_text(1, 2000).encode()
    chunks = chunking.chunk_text(text, 16)
    chunk_texts = [text[start:end] for start, end in zip(chunks.start, chunks.end)]
    assert b"".join(chunk_texts) == text
    assert [len(chunk.split()) for chunk in chunk_texts] == chunks.words.tolist()
    assert set(chunks.words) == set(range(1, 17))


def test_insertion_changes_only_nearby_chunks():
    text = random_text(1, 2000).encode()
    before = chunking.chunk_text(text, 16)
    after = chunking.chunk_text(text[:500] + b"some new words" + text[500:], 16)
    assert before.words[~np.isin(before.digest, after.digest)].sum() <= 2 * 16 + 8


@pytest.mark.parametrize("letters", ["abcdefgh", "a"])
def test_shared_passage_always_produces_shared_chunks(letters):
    for seed in range(300):
        passage = random_text(seed, 50, letters)
        left, right = (
            chunking.chunk_text(
                f"{random_text((seed, n), n)} {passage} {random_text(n, 30)}".encode(),
                16,
            )
            for n in (7, 40)
        )
        is_shared = np.repeat(np.isin(left.digest, right.digest), left.words)
        assert is_shared[7:][chunking.HASH_WORDS + 15 : 50 - 16].sum() == 11


def test_digest_covers_chunk_and_overlap():
    words = random_text(1, 500).encode().split()
    before = chunking.chunk_text(b" ".join([*words, b"one"]), 16, overlap=49)
    after = chunking.chunk_text(b" ".join([*words, b"two"]), 16, overlap=49)
    assert np.array_equal(
        before.digest != after.digest, before.words.cumsum() + 49 > 500
    )


def test_removes_exact_span_of_repeats_with_at_least_fifty_words(make_docs):
    rows, expected = [], {}
    for case in range(120):
        length = (30, 49, 50, 51, 75, 400)[case % 6]
        passage = random_text(("shared", case), length)
        for copy_index in range(3):
            doc_id = 3 * case + copy_index
            prefix = f"{random_text(doc_id, case % 40)} é{doc_id}".lstrip()
            suffix = f"é{doc_id} {random_text(-doc_id - 1, 20)}"
            rows.append((doc_id, f"{prefix} {passage}\n{suffix}"))
            expected[doc_id] = (
                f"{prefix}\n{suffix}" if copy_index and length >= 50 else rows[-1][1]
            )
    assert (
        column(passages.cut_repeated_passages(make_docs(rows)), "text", by="doc_id")
        == expected
    )


def test_removed_spans_are_byte_offsets_into_original_text(make_docs):
    text = f"über {PASSAGE} à {PASSAGE} fin"
    (row,) = passages.cut_repeated_passages(make_docs([(1, text)])).collect()
    ((start, end, n_words),) = row.removed
    assert (text.encode()[start:end].decode(), n_words) == (PASSAGE, 60)
    assert row.text == f"über {PASSAGE} à fin"


def test_edge_case_rows(make_docs):
    long_text = random_text("long", 150_000)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, PASSAGE),
        (10, PASSAGE),
        (11, long_text),
        (12, "word"),
    ]
    partial_duplicates = [
        (None, f"{PASSAGE} one"),
        (20, f"two {long_text}"),
        (21, f"x {PASSAGE}"),
        (21, f"x {PASSAGE}"),
    ]
    full_duplicates = [(100 + n, PASSAGE) for n in range(300)]
    docs = make_docs(
        [*unchanged_rows, *partial_duplicates, (21, "other"), *full_duplicates]
    )
    result = passages.drop_repeated_passages(docs)
    assert result.columns == docs.columns
    remaining_rows = [(None, "one"), (20, "two"), (21, "x"), (21, "x"), (21, "other")]
    assert count_rows(result, "doc_id", "text") == Counter(
        [*unchanged_rows, *remaining_rows]
    )
    assert passages.cut_repeated_passages(make_docs([])).collect() == []


def test_earlier_fragments_cause_no_false_negatives_or_positives(make_docs):
    rows, expected = [], {}
    for case in range(40):
        words = random_text(("whole", case), 60).split()
        head = " ".join(words[:45])
        tail = " ".join(words[15:])
        rewrapped = "x " + " \r\n".join(words) + " y"
        texts = [head, tail, " ".join(words), rewrapped]
        rows += enumerate(texts, 4 * case)
        expected |= dict(enumerate([*texts[:3], "x y"], 4 * case))
    assert (
        column(passages.cut_repeated_passages(make_docs(rows)), "text", by="doc_id")
        == expected
    )


@pytest.mark.parametrize("width", [20, 50])
def test_deduplication_of_spliced_texts_matches_brute_force(make_docs, width):
    rng = random.Random(width)
    sources = [
        random_text(n, 400, letters).split()
        for n, letters in enumerate(["abcdef"] * 30 + ["a"])
    ]
    sources += [["x"] * 400, ["to", "and", "fro"] * 134, rng.choices("01", k=400)]

    def sample_fragment():
        start = rng.choice([0, rng.randrange(400)])
        length = rng.randint(1, 3 * width)
        return rng.choice([" ", "\n", " \t"]).join(
            rng.choice(sources)[start : start + length]
        )

    texts = [
        " ".join(sample_fragment() for _ in range(rng.randint(0, 4)))
        for _ in range(300)
    ]
    rows = list(enumerate(rng.choices(texts, k=400)))
    result = passages.cut_repeated_passages(make_docs(rows), width)
    assert get_remaining_words(result) == remaining_words_by_brute_force(rows, width)


def test_deduplication_of_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    result = passages.deduplicated_passages(spark, sample_dir)
    assert get_remaining_words(result) == remaining_words_by_brute_force(rows)
