"""Tests that fitted sampling rates meet the mixture targets, including with soft domain memberships."""

from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from accountlens.llm import mixing
from accountlens.llm.corpus import read_table
from accountlens.llm.domains import DomainClassifier, fit_domain_classifier
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, random_text, count_rows

DOMAIN_ALPHABETS = {"code": "ab", "law": "cd", "news": "ef"}
TARGETS = {"code": 3, "law": 3, "news": 4}


def generate_single_domain_rows():
    domains = ["news"] * 120 + ["law"] * 50 + ["code"] * 30
    return [
        (n, random_text(n, 30 + n % 50, DOMAIN_ALPHABETS[domain]), domain)
        for n, domain in enumerate(domains)
    ]


def expected_tokens(rows, weight_column="rate"):
    domains = rows[0].membership
    return {
        d: sum(row[weight_column] * row.n_tokens * row.membership[d] for row in rows)
        for d in domains
    }


@pytest.fixture(scope="module")
def docs(make_docs):
    mixed_rows = [
        (1000 + n, f"{random_text(n, 20, 'ab')} {random_text(n, 20, 'ef')}")
        for n in range(60)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 2000),
        (None, random_text(0, 40, "cd")),
        *[(3000, random_text(1, 40, "cd"))] * 2,
    ]
    return make_docs(
        [
            *(row[:2] for row in generate_single_domain_rows()),
            *mixed_rows,
            *edge_case_rows,
        ]
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [
        (doc_id, domain) for doc_id, _, domain in generate_single_domain_rows()[::2]
    ]
    labels += [labels[0], (None, "nameless"), (1, None), (-7, "absent")]
    return fit_domain_classifier(
        docs, make_df(spark, labels, "doc_id long, domain string")
    )


@pytest.fixture(scope="module")
def fitted(docs, classifier):
    return mixing.fit_mixture(docs, classifier, TARGETS).collect()


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write a 20,000-token corpus that is 90% English, 4% German, 4% French and 2% Spanish."""
    # The texts and language labels are synthetic test data.
    alphabets = {"en": "ab", "de": "cd", "fr": "ef", "es": "gh"}
    languages = ["en"] * 180 + ["de"] * 8 + ["fr"] * 8 + ["es"] * 4
    rows = [
        (n, random_text(n, 100, alphabets[lang]), lang, 1)
        for n, lang in enumerate(languages)
    ]
    corpus = make_df(spark, rows, "doc_id long, text string, lang string, quality int")
    corpus_dir = tmp_path_factory.mktemp("skewed")
    corpus.select("doc_id", "text", "lang").write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    corpus.select("doc_id", "quality").write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_classifies_held_out_documents(classifier, fitted):
    assert classifier.domains == list(DOMAIN_ALPHABETS)
    domains = {row.doc_id: row.domain for row in fitted}
    assert (
        np.mean(
            [
                domains[id_] == domain
                for id_, _, domain in generate_single_domain_rows()[1::2]
            ]
        )
        > 0.95
    )


def test_expected_tokens_meet_targets(fitted):
    assert sum(max(row.membership.values()) < 0.9 for row in fitted) > 20
    budget = sum(row.n_tokens for row in fitted)
    target_tokens = {domain: budget * weight / 10 for domain, weight in TARGETS.items()}
    assert expected_tokens(fitted) == pytest.approx(target_tokens, rel=2e-3)
    assert expected_tokens(fitted, "copies") == pytest.approx(target_tokens, rel=0.2)
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in fitted)
    assert {row.copies for row in fitted if not row.n_tokens} == {0}


def test_upsamples_rare_domain_to_target(spark, skewed_dir):
    targets = mixing.LANGUAGE_TARGETS
    rows = mixing.mixture_rates(spark, skewed_dir, targets).collect()
    shares = {
        d: sum(r.rate * r.n_tokens * r[f"p_{d}"] for r in rows) / 20_000
        for d in targets
    }
    assert shares == pytest.approx(targets, rel=2e-3)


def test_mixing_stage_fills_budget_from_skewed_corpus(spark, skewed_dir):
    mixed_df = corpus_pipeline.mixing(
        spark, read_table(spark, skewed_dir, "documents"), skewed_dir
    )
    shares = {
        lang: count / 200 for (lang,), count in count_rows(mixed_df, "lang").items()
    }
    assert shares == pytest.approx(mixing.LANGUAGE_TARGETS, abs=0.05)


def compute_ambiguous_domain_rates(make_docs, targets):
    """Return sampling rates for two one-word documents, each with 50.8% membership in its own domain."""
    code_prob = F.when(F.col("words")[0] == "code", 0.508).otherwise(0.492)
    classifier = SimpleNamespace(
        domains=["code", "law"],
        add_posteriors=lambda df: df.withColumn(
            "posterior", F.array(code_prob, 1 - code_prob)
        ),
    )
    docs = make_docs([(1, "code"), (2, "law")]).coalesce(1)
    return {
        row.domain: row.rate
        for row in mixing.fit_mixture(docs, classifier, targets).collect()
    }


def test_slowly_converging_fit_meets_targets(make_docs):
    rates = compute_ambiguous_domain_rates(make_docs, {"code": 0.504, "law": 0.496})
    assert rates == pytest.approx({"code": 1.5, "law": 0.5}, abs=0.02)


def test_fit_terminates_on_infeasible_targets(make_docs, caplog):
    rates = compute_ambiguous_domain_rates(make_docs, {"code": 1})
    assert rates == pytest.approx({"code": 2.03, "law": 0}, abs=0.02)
    assert "misses a target" in caplog.text


def test_infeasible_targets_are_approximated_within_rate_bounds(
    docs, classifier, caplog
):
    rows = mixing.fit_mixture(
        docs, classifier, {"code": 1, "unknown": 0}, max_rate=2
    ).collect()
    rates = {row.doc_id: row.rate for row in rows}
    assert all(0 <= row.rate <= 2 for row in rows)
    for domain, rate in (("code", 2), ("law", 0)):
        domain_rates = [
            rates[doc_id]
            for doc_id, _, label in generate_single_domain_rows()
            if label == domain
        ]
        assert np.median(domain_rates) == pytest.approx(rate, abs=0.05)
    assert "misses a target" in caplog.text


def test_sampled_row_counts_match_fitted_copies(docs, classifier, fitted):
    sample = mixing.sample_mixture(docs, classifier, TARGETS)
    assert sample.columns == docs.columns
    assert count_rows(sample, "doc_id") == Counter(
        (r.doc_id,) for r in fitted for _ in range(r.copies)
    )


def test_rates_depend_only_on_budget_without_domains(spark, make_docs):
    docs = make_docs(
        [(100, random_text(1, 200_000)), (300, "short"), (None, "uncounted")]
    )
    untrained = fit_domain_classifier(
        docs, make_df(spark, [], "doc_id long, domain string")
    )
    result = mixing.fit_mixture(docs, untrained, {}, budget=200, token_column="doc_id")
    expected = [(100, None, 0.5), (300, None, 0.5), (None, None, 0.0)]
    assert count_rows(result, "doc_id", "domain", "rate") == Counter(expected)


def test_empty_table_and_negative_weights(make_docs, classifier):
    assert mixing.fit_mixture(make_docs([]), classifier, TARGETS).collect() == []
    with pytest.raises(ValueError, match="negative"):
        mixing.fit_mixture(make_docs([]), DomainClassifier([], None), {"news": -1})
    with pytest.raises(ValueError, match="negative"):
        mixing.fit_mixture(make_docs([]), classifier, TARGETS, budget=-1)


def test_unlabelled_target_raises_unless_filtered_out(docs, classifier, caplog):
    with pytest.raises(ValueError, match="poetry"):
        mixing.fit_mixture(docs, classifier, TARGETS | {"poetry": 1})
    assert mixing.filter_trained_targets(classifier, TARGETS | {"poetry": 1}) == TARGETS
    assert "poetry" in caplog.text


def test_totals_for_infeasible_targets_match_brute_force_least_squares(make_docs):
    posteriors = np.random.default_rng(3).dirichlet([2, 2, 2], size=7)
    tokens = np.arange(1, 8)
    targets = {"code": 18, "law": 1, "news": 1}
    posterior_col = F.lit(posteriors.tolist())[F.size("words") - 1]
    classifier = SimpleNamespace(
        domains=list(targets),
        add_posteriors=lambda df: df.withColumn("posterior", posterior_col),
    )
    docs = make_docs([(size, "w " * size) for size in tokens.tolist()]).coalesce(1)
    shares = mixing.compute_mixture_shares(
        mixing.fit_mixture(docs, classifier, targets), targets
    )

    # The optimal nonnegative solution needs at most three documents, so try every such subset.
    scale = np.sqrt(tokens @ posteriors)
    scaled_targets = np.array([0.9, 0.05, 0.05]) * tokens.sum() / scale
    solutions = []
    for subset in (
        subset for size in (1, 2, 3) for subset in combinations(range(7), size)
    ):
        design_matrix = (posteriors[list(subset)] / scale).T
        if (
            coefficients := np.linalg.lstsq(design_matrix, scaled_targets)[0]
        ).min() >= 0:
            solutions.append(design_matrix @ coefficients)
    best = (
        min(solutions, key=lambda totals: np.linalg.norm(totals - scaled_targets))
        * scale
    )
    expected = np.column_stack([best, [0.9, 0.05, 0.05], best / best.sum()])
    assert np.allclose(
        [row[1:] for row in sorted(shares.collect())], expected, rtol=0.01
    )


@pytest.mark.parametrize("spanish_texts", [21, 200], ids=["0.2%", "2%"])
def test_rare_language_in_sample_corpus_meets_target_by_ground_truth(
    spark, large_dir, spanish_texts
):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    max_spanish_id = (
        docs.where("lang = 'es'").orderBy("doc_id").take(spanish_texts)[-1].doc_id
    )
    docs = docs.where(f"lang != 'es' OR doc_id <= {max_spanish_id}")
    targets = mixing.LANGUAGE_TARGETS
    rates = mixing.fit_mixture(
        docs, mixing.fit_classifier_from_labels(docs, labels, targets), targets
    )
    by_lang = rates.join(docs, "doc_id").groupBy("lang")
    tokens = dict(by_lang.agg(F.expr("sum(rate * n_tokens)")).collect())
    shares = {lang: count / sum(tokens.values()) for lang, count in tokens.items()}
    assert shares == pytest.approx(targets, abs=0.02)


def test_sample_corpus_meets_language_targets_by_ground_truth(spark, sample_dir):
    rates = mixing.mixture_rates(spark, sample_dir, mixing.LANGUAGE_TARGETS)
    joined_df = rates.join(read_table(spark, sample_dir, "documents"), "doc_id")
    tokens = dict(
        joined_df.groupBy("lang").agg(F.expr("sum(rate * n_tokens)")).collect()
    )
    shares = {lang: count / sum(tokens.values()) for lang, count in tokens.items()}
    assert shares == pytest.approx(mixing.LANGUAGE_TARGETS, abs=0.05)
