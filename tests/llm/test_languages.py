"""Tests for language identification from text, URL and declared-language signals."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountlens.llm.corpus import read_table
from accountlens.llm.languages import (
    corpus_languages,
    extract_declared_language,
    identify_languages,
)
from accountlens.llm.trigrams import fit_trigram_model
from tests.llm.corpora import make_df, random_text, count_rows

LANGUAGE_ALPHABETS = {"de": "abcdefgh", "en": "ijklmnop", "fr": "qrstuvwx"}
DOCUMENT_SCHEMA = "doc_id long, text string, url string, declared string"


def generate_text(lang, seed=0, n_words=30):
    return random_text(seed, n_words, LANGUAGE_ALPHABETS[lang])


def posteriors_by_brute_force(model, rows):
    """Yield the posterior for each (text, site, declared) row, where site is (suffix, domain, host)."""
    codes = np.array(model.languages)
    text_probs = np.exp([model.log_likelihoods(text.encode()) for text, _, _ in rows])
    text_probs /= text_probs.sum(axis=1, keepdims=True)
    votes = text_probs * (np.ptp(text_probs, axis=1, keepdims=True) > 0)
    declared_counts = {
        code: votes[[row[2] == code for row in rows]].sum(axis=0)
        + 4 * (codes == code)
        + 1 / 3
        for code in model.languages
    }
    for index, (_, site, declared) in enumerate(rows):
        prior = (1 + votes.sum(axis=0)) / (3 + votes.sum())
        if country_lang := site and {"de": "de", "uk": "en"}.get(site[0]):
            prior = 0.3 * prior + 0.7 * (codes == country_lang)
        for depth in range(1, len(site) + 1):
            peers = [
                n != index and row[1][:depth] == site[:depth]
                for n, row in enumerate(rows)
            ]
            prior = (votes[peers].sum(axis=0) + 5 * prior) / (votes[peers].sum() + 5)
        joint = text_probs[index] * prior
        if declared in declared_counts:
            joint *= declared_counts[declared] / sum(declared_counts.values())
        yield joint / joint.sum()


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_text(lang, seed), lang)
        for lang in LANGUAGE_ALPHABETS
        for seed in range(20)
    ]
    examples += [(None, "xx"), ("123", "yy"), ("unlabelled", None)]
    return fit_trigram_model(make_df(spark, examples, "text string, lang string"))


@pytest.fixture(scope="module")
def verdicts(spark, model):
    # These URLs are synthetic test data.
    urls = {
        "en": "http://www.example.com/",
        "fr": "https://user@Blog.example.org:8080/a",
        "de": "http://shop.example.org/",
    }
    background = [(-1, generate_text("en", n), urls["en"], "en") for n in range(200)]
    background += [(-1, generate_text("fr", n), urls["fr"], "fr") for n in range(60)]
    background += [(-1, generate_text("de", n), urls["de"], "de") for n in range(20)]
    cases = [
        (1, generate_text("de"), urls["en"], "en"),
        (2, None, None, "de"),
        (3, "", "http://example.de/", None),
        (4, "404", "http://shop.example.org./x", None),
        (5, " ", "http://new.example.org", None),
        (6, None, "not an address", "zz"),
        (None, generate_text("fr", n_words=200_000), None, None),
    ]
    result = identify_languages(
        make_df(spark, background + cases, DOCUMENT_SCHEMA), model
    ).collect()
    assert len(result) == len(background + cases)
    return {row.doc_id: row for row in result}


@pytest.mark.parametrize(
    "doc_id, lang",
    [
        pytest.param(1, "de", id="a long text outweighs markup and host"),
        pytest.param(2, "de", id="markup settles an empty text"),
        pytest.param(3, "de", id="a country suffix settles an unseen host"),
        pytest.param(4, "de", id="a host outweighs its domain"),
        pytest.param(5, "fr", id="a new host leans on its domain"),
        pytest.param(6, "und", id="no evidence"),
        pytest.param(None, "fr", id="a very long text without an id"),
    ],
)
def test_combines_text_url_and_markup_signals(verdicts, doc_id, lang):
    assert verdicts[doc_id].lang == lang


def test_confidence_reflects_signal_strength(verdicts):
    assert 1 / 3 < verdicts[5].confidence < 0.9 < verdicts[1].confidence <= 1
    assert verdicts[6].confidence is None
    assert (verdicts[5].text_lang, verdicts[1].text_lang) == (None, "de")


def test_combined_posteriors_match_brute_force(spark, model):
    # These hostnames are synthetic test data.
    sites = [
        ("org", "example.org", "a.example.org"),
        ("org", "example.org", "b.example.org"),
        ("org", "sample.org", "sample.org"),
        ("uk", "example.co.uk", "www.example.co.uk"),
        ("uk", "sample.co.uk", "sample.co.uk"),
        ("de", "example.de", "example.de"),
    ]
    texts = ["", "ab", "ij", "qr", "ai"]
    declared_langs = [*LANGUAGE_ALPHABETS, "zz", None]
    rng = random.Random(1)
    rows = [
        (rng.choice(texts), rng.choice(sites), rng.choice(declared_langs))
        for _ in range(80)
    ]
    rows += [("abc", (), None), ("", (), "fr")]
    doc_rows = [
        (doc_id, text, f"http://{site[2]}/" if site else None, declared)
        for doc_id, (text, site, declared) in enumerate(rows)
    ]
    result = sorted(
        identify_languages(make_df(spark, doc_rows, DOCUMENT_SCHEMA), model).collect()
    )
    expected = np.array(list(posteriors_by_brute_force(model, rows)))
    assert (expected.max(axis=1) < 0.9).sum() > 20
    assert [row.lang for row in result] == [
        model.languages[n] for n in expected.argmax(axis=1)
    ]
    assert [row.confidence for row in result] == pytest.approx(
        expected.max(axis=1), abs=1e-9
    )


def test_breaks_ties_by_first_code_and_renames_conflicting_id_column(spark, model):
    docs = make_df(
        spark,
        [(1, "", "http://example.org/", None, "given")],
        f"{DOCUMENT_SCHEMA}, lang string",
    )
    (row,) = identify_languages(docs, model, ["lang"]).collect()
    assert (row.input_lang, row.lang, row.confidence) == (
        "given",
        "de",
        pytest.approx(1 / 3),
    )


def test_extracts_declared_language(make_pages):
    lang_by_html = {
        '<HTML class="a" LANG="pt-BR">': "pt",
        "<html xml:lang=fr>": "fr",
        '<html><meta http-equiv="Content-Language" content="de">': "de",
        '<html lang="english"><p lang="es">': None,
        None: None,
    }
    pages = make_pages([(n, "", html) for n, html in enumerate(lang_by_html)])
    assert (
        dict(pages.select("html", extract_declared_language()).collect())
        == lang_by_html
    )


def test_empty_tables(spark, model):
    assert model.languages == list(LANGUAGE_ALPHABETS)
    assert (
        identify_languages(make_df(spark, [], DOCUMENT_SCHEMA), model).collect() == []
    )
    untrained = fit_trigram_model(make_df(spark, [], "text string, lang string"))
    (row,) = identify_languages(
        make_df(spark, [(1, "text", None, "en")], DOCUMENT_SCHEMA), untrained
    ).collect()
    assert row.lang == "und"


def test_held_out_accuracy(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").withColumn("truth", F.col("lang"))
    is_held_out = F.hash("text") % 2 == 0
    null_string = F.lit(None).cast("string")
    held_out_df = docs.where(is_held_out).withColumns(
        {"url": null_string, "declared": null_string}
    )
    result = identify_languages(
        held_out_df, fit_trigram_model(docs.where(~is_held_out), 30), ["truth"]
    )
    assert result.where("lang = truth").count() > 0.98 * result.count()


def test_every_page_and_document_gets_a_language(spark, tiny_dir):
    result = corpus_languages(spark, tiny_dir)
    for table, key in (("documents", "doc_id"), ("pages", "page_id")):
        assert count_rows(result.dropna(subset=key), key) == count_rows(
            read_table(spark, tiny_dir, table), key
        )
