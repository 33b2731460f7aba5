"""Test positional-index phrase search and contamination metrics against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from accountlens.llm import decontamination
from accountlens.llm.corpus import read_table
from accountlens.llm.postings import build_postings, find_phrases
from tests.llm.corpora import (
    LOWER_ASCII,
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    count_rows,
)

BENCHMARK_TEXT = random_text("item", 25)
BENCHMARK_ITEMS = [
    (9, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (2, "Ça va?"),
    (None, "nameless"),
    (3, None),
    (4, "?!"),
]


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def brute_force_contamination(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = split(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def brute_force_phrase_matches(words, phrase, slop):
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        end = start
        try:
            for word in phrase:
                end = words.index(word, end, start + len(phrase) + slop) + 1
        except ValueError:
            continue
        yield start, end, end - start - len(phrase)


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("slop", [0, 3])
def test_phrase_and_proximity_matches(spark, make_docs, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(1, 150)) for _ in range(12)
    ]
    phrases = [rng.choices("abcde", k=rng.randint(1, 5)) for _ in range(25)] + [
        ["a", "absent"]
    ]
    postings = build_postings(make_docs(list(enumerate(map(" ".join, texts)))))
    queries_df = spark.createDataFrame(
        [*enumerate(phrases), (99, [])], "phrase_id int, words array<string>"
    )
    expected = [
        (doc_id, phrase_id, *match)
        for doc_id, words in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for match in brute_force_phrase_matches(words, phrase, slop)
    ]
    result = find_phrases(postings, queries_df, slop)
    assert count_rows(
        result, "doc.doc_id", "phrase_id", "start", "end", "gaps"
    ) == Counter(expected)


def test_finds_phrases_spanning_blocks_in_digit_only_text(spark, make_docs):
    digits = random.Random(0).choices("0123456789", k=2000)
    phrases = [
        digits[:150],
        digits[-70:],
        digits[500:560] + digits[562:640],
        digits[63:65],
    ]
    postings = build_postings(make_docs([(1, " ".join(digits))]))
    queries_df = spark.createDataFrame(
        list(enumerate(phrases)), "phrase_id int, words array<string>"
    )
    expected = [
        (phrase_id, *match)
        for phrase_id, phrase in enumerate(phrases)
        for match in brute_force_phrase_matches(digits, phrase, 2)
    ]
    result = find_phrases(postings, queries_df, 2)
    assert count_rows(result, "phrase_id", "start", "end", "gaps") == Counter(expected)


def test_injected_contamination_and_edge_case_rows(make_docs, benchmark):
    item_words = BENCHMARK_TEXT.split()
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"{random_text(1, 100_000)} {BENCHMARK_TEXT.upper().replace(' ', ', ')}"),
        (11, " ".join(item_words[:9])),
        (11, " ".join(item_words[3:13])),
        (12, "Ça VA ça va"),
        (12, "Ça VA ça va"),
        (None, "a nameless one"),
        (13, " ".join([*item_words[:5], "slipped", "in", *item_words[5:10]])),
    ]
    rows = decontamination.measure_contamination(make_docs(docs), benchmark).collect()
    expected = list(brute_force_contamination(docs, BENCHMARK_ITEMS))
    actual = [(row.doc_id, row.n_words, row.n_hit, tuple(row["items"])) for row in rows]
    assert Counter(actual) == Counter(expected)
    assert [(row.n_hit, row.n_near_hit) for row in rows if row.doc_id == 13] == [
        (0, 12)
    ]

    clean_df = decontamination.drop_contaminated(make_docs(docs), benchmark)
    assert clean_df.columns == make_docs(docs).columns
    expected_clean = [doc for doc, (_, _, n_hit, _) in zip(docs, expected) if not n_hit]
    assert count_rows(clean_df, "doc_id", "text") == Counter(expected_clean)


def test_empty_tables(make_docs, benchmark):
    assert (
        decontamination.measure_contamination(make_docs([]), benchmark).collect() == []
    )
    assert (
        decontamination.drop_contaminated(
            make_docs([(1, BENCHMARK_TEXT)]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    items = read_table(spark, sample_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_contamination(docs, items)
    ]
    result = decontamination.benchmark_contamination(spark, sample_dir)
    assert any(row[-1] for row in expected)
    assert count_rows(result, *result.columns[:6]) == Counter(expected)
