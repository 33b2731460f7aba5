"""Tests for license signatures, keyword prefiltering and overlap resolution on synthetic notices."""

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from accountlens.llm.corpus import read_table
from accountlens.llm.license_rules import SIGNATURES, Signature
from accountlens.llm.licenses import LicenseScanner, license_findings, scan_licenses
from tests.llm.corpora import LOWER_ASCII, EDGE_CASE_TEXTS, random_text, count_rows

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def get_unsuppressed_labels(text, signatures=SIGNATURES):
    _, detections = LicenseScanner(signatures).scan(text.encode())
    return [detection.label for detection in detections if not detection.suppressed]


def match_base_phrases_by_brute_force(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )
    matches = {
        start: label
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    position_bounds = min(matches, default=None), max(matches, default=None)
    return (
        len(words),
        len(matches),
        *position_bounds,
        ",".join(sorted(set(matches.values()))),
    )


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
        (
            "Creative Commons Attribution-NonCommercial 4.0",
            ["creative-commons", "cc-by-nc"],
        ),
        ("under the GNU General Public License, version 3.", ["gpl-3.0"]),
        ("the GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("Dual: MIT License or Apache License, Version 2.0", ["mit", "apache-2.0"]),
        ("// SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("© 2020. Tous droits réservés.", ["copyright", "all-rights-reserved"]),
        ("Sie fährt mit Lizenz; permit licenses; gcc by hand", []),
    ],
)
def test_most_specific_signature_takes_precedence(text, labels):
    assert get_unsuppressed_labels(text) == labels


def test_equal_priority_matches_may_overlap_but_not_nest():
    signatures = [
        Signature("left", "b", "a b", 50),
        Signature("right", "b", "b c", 50),
        Signature("inner", "b", "b", 50),
        Signature("weak", "d", "c d", 10),
        Signature("apart", "e", "e", 10),
    ]
    assert get_unsuppressed_labels("a b c d e", signatures) == [
        "left",
        "right",
        "apart",
    ]


@settings(
    deadline=None,
    database=None,
    max_examples=10,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    assert len(SIGNATURES) > 200
    for signature in SIGNATURES:
        pattern = signature.pattern.replace(r"\S+", "x").replace(r"\d", "7")
        example = data.draw(st.from_regex(pattern, fullmatch=True))
        assert get_unsuppressed_labels(example, [signature]) == [signature.label]


def test_base_columns_match_brute_force(spark, make_docs, sample_dir, tmp_path):
    samples = (
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    notice = "CC BY cc_by, the MIT\nLicense; ßcc by; cc by-nd"
    long_text = f"{random_text(1, 100_000)} {'Apache License 2.0 ' * 3000}"
    rows = [
        *samples,
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, notice),
        (None, notice),
    ]
    make_docs(rows).write.parquet(str(tmp_path / "documents"))
    result = license_findings(spark, tmp_path)
    expected = [
        (doc_id, *match_base_phrases_by_brute_force(text)) for doc_id, text in rows
    ]
    assert count_rows(result, *result.columns[:6]) == Counter(expected)
    for row in result.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_empty_table(make_docs):
    assert scan_licenses(make_docs([])).collect() == []


@pytest.mark.parametrize(
    "typeset, plain",
    [
        ("Under the “MIT License”.", 'Under the "MIT License".'),
        ("Shared as CC\u00a0BY\u2011NC — enjoy", "Shared as CC BY-NC - enjoy"),
        ("The «Apache» License… applies", "The Apache License... applies"),
    ],
)
def test_unicode_and_ascii_punctuation_yield_same_labels(typeset, plain):
    assert get_unsuppressed_labels(typeset) == get_unsuppressed_labels(plain) != []


def test_unicode_punctuation_is_not_normalized_for_base_columns(
    spark, make_docs, tmp_path
):
    text = "The “MIT License” or the Apache License"
    make_docs([(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    row = license_findings(spark, tmp_path).first()
    assert row[1:6] == match_base_phrases_by_brute_force(text)
    assert row.labels == "apache,mit"
