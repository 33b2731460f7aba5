"""Test the sharded, compressed language model's scores against a dictionary-based reference."""

import math
import random
import zlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accountlens.llm import language_model as lm
from accountlens.llm.corpus import read_table
from accountlens.llm.elias_fano import EliasFano
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text

SMALL_TASK_OPTIONS = {"shard_tokens": 600, "block_bytes": 1500}
NUMBERS = st.integers(0, 200) | st.integers(0, 2**63 - 1)


class ReferenceLanguageModel:
    """N-gram model with interpolated absolute discounting. None is the start and end token."""

    def __init__(self, texts, order=3, quantised=True):
        self.order, self.quantised = order, quantised
        self.counts = Counter()
        self.totals = Counter()
        self.successors = Counter()
        for text in texts:
            for contexts, token in self.events(text):
                self.counts.update((context, token) for context in contexts)
        for (context, _), count in self.counts.items():
            self.totals[context] += count
            self.successors[context] += 1

    def events(self, text):
        tokens = [None, *(text or "").encode().lower().split(), None]
        for i in range(1, len(tokens)):
            sizes = range(min(self.order, i + 1))
            yield [tuple(tokens[i - size : i]) for size in sizes], tokens[i]

    def stored(self, value):
        return (
            10 ** (round(64 * math.log10(value)) / 64)
            if self.quantised and value
            else value
        )

    def scores(self, text):
        n_tokens = n_known = unigram_score = ngram_score = 0
        for contexts, token in self.events(text):
            count = self.counts[(), token]
            prob = (count + 0.1) / (self.totals[()] + 0.1 * (self.successors[()] + 1))
            n_tokens = n_tokens + 1
            n_known = n_known + (count > 0)
            unigram_score = unigram_score + math.log10(prob)
            for context in filter(self.totals.get, contexts[1:]):
                discounted_prob = (
                    max(self.counts[context, token] - 0.75, 0) / self.totals[context]
                )
                backoff = 0.75 * self.successors[context] / self.totals[context]
                prob = self.stored(discounted_prob) + self.stored(backoff) * prob
            ngram_score += math.log10(prob)
        return n_tokens, n_known, unigram_score, ngram_score


def generate_skewed_texts(seed, count):
    """Generate texts where one hot bigram is a third of the words and many others occur once."""
    rng = random.Random(seed)
    words = (
        ["Hot pair"] * 12 + [*"aaaabbbccdef", "É", "é"] + random_text(seed, 20).split()
    )
    return [
        " ".join([*rng.choices(words, k=rng.randrange(30)), f"once{seed}{i}"])
        for i in range(count)
    ]


def assert_scores(result, reference_model, rows):
    expected = [(doc_id, *reference_model.scores(text)) for doc_id, text in rows]
    assert_same_rows(result.drop("perplexity").collect(), expected)


@settings(deadline=None, database=None)
@given(st.lists(NUMBERS, max_size=300).map(sorted), st.lists(NUMBERS))
def test_elias_fano_indexing_and_search_match_sorted_list(values, queries):
    sequence = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    assert sequence[np.arange(len(values))].tolist() == values
    indices, is_equal = sequence.successor(np.array(values + queries, np.int64))
    assert indices.tolist() == [
        bisect_left(values, target) for target in values + queries
    ]
    assert is_equal.tolist() == [target in values for target in values + queries]


def test_elias_fano_stays_within_space_bound():
    values = np.sort(np.random.default_rng(1).integers(1 << 24, size=1 << 16))
    encoded = EliasFano.encode(values)
    assert 64 * len(encoded) / len(values) < 2 + 8 + 0.1
    assert np.array_equal(EliasFano(encoded)[np.arange(len(values))], values)


@pytest.mark.parametrize("order", [2, 3, 5])
def test_scores_match_reference_across_shards_and_edge_cases(
    spark, make_docs, tmp_path, order
):
    training = [
        *enumerate([*generate_skewed_texts(1, 150), *EDGE_CASE_TEXTS, "x " * 400]),
        *[(None, "a b")] * 170,
    ]
    unseen = [
        *enumerate(
            [*generate_skewed_texts(2, 40), "new " * 300, "hot", "pair hot"], 1000
        )
    ]
    model = lm.fit_language_model(
        make_docs(training), tmp_path / "a b", order, **SMALL_TASK_OPTIONS
    )
    assert model.shards > 5 and len(model.hot.keys) > order + 1

    reference = ReferenceLanguageModel([text for _, text in training], order)
    assert (model.train_tokens, model.vocabulary) == (
        reference.totals[()],
        reference.successors[()],
    )
    loaded_model = lm.load_language_model(spark, tmp_path / "a b")
    scores_df = lm.score_texts(
        make_docs(training + unseen), loaded_model, **SMALL_TASK_OPTIONS
    )
    assert_scores(scores_df, reference, training + unseen)


def test_long_text_is_scored_in_full_and_approximates_unquantised_model(make_docs):
    rows = [(1, random_text(1, 150_000, "abc")), (2, random_text(2, 500, "abc"))]
    model = lm.fit_language_model(make_docs(rows[:1]))
    reference = ReferenceLanguageModel([rows[0][1]], quantised=False)
    for row in lm.score_texts(make_docs(rows), model, shard_tokens=40_000).collect():
        n_tokens, *_, score = reference.scores(dict(rows)[row.doc_id])
        assert row.n_tokens == n_tokens
        assert row.perplexity == pytest.approx(10 ** (-score / n_tokens), rel=0.02)


def test_empty_tables_and_invalid_order(make_docs):
    model = lm.fit_language_model(make_docs([]))
    assert lm.score_texts(make_docs([]), model).collect() == []
    assert lm.score_texts(make_docs([(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    with pytest.raises(ValueError, match="order"):
        lm.fit_language_model(make_docs([]), order=1)


def test_context_skewed_only_at_scoring_time_is_balanced_across_readers():
    shards = np.sort(np.append(np.arange(2000) % 100, np.full(1000, 7)))
    readers = np.concatenate(
        [lm._assign_readers(shards, block, 100, 100) for block in range(500)]
    )
    assert np.bincount(readers).max() < 2 * len(readers) / 100


def test_sample_corpus_matches_reference(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceLanguageModel(
        text for doc_id, text in docs if doc_id not in held_out_ids
    )
    result = lm.language_model_scores(spark, sample_dir)
    assert_scores(result.drop("held_out", "train_tokens"), reference, docs)
    held_out_rows = result.where("held_out").select("doc_id", "train_tokens").collect()
    assert dict(held_out_rows) == dict.fromkeys(held_out_ids, reference.totals[()])


def test_unseen_texts_have_lower_perplexity_than_shuffled_copies(make_docs):
    rng = random.Random(4)
    phrases = [random_text(seed, 4) for seed in range(20)]
    texts = [" ".join(rng.choices(phrases, k=8)) for _ in range(120)]
    model = lm.fit_language_model(make_docs(list(enumerate(texts[20:]))))
    shuffled = [" ".join(rng.sample(text.split(), 32)) for text in texts[:20]]
    rows = sorted(
        lm.score_texts(make_docs([*enumerate(texts[:20] + shuffled)]), model).collect()
    )
    for original_row, shuffled_row in zip(rows[:20], rows[20:], strict=True):
        assert original_row.unigram_score == pytest.approx(shuffled_row.unigram_score)
        assert 10 * original_row.perplexity < shuffled_row.perplexity
