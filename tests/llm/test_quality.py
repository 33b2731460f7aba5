"""Tests for text quality metrics and threshold-based filtering rules."""

import random
import re
from collections import Counter

from accountlens.llm.corpus import read_table
from accountlens.llm.quality import (
    QualityRule,
    assess_quality,
    filter_by_quality,
    quality_verdicts,
)
from tests.comparing import column, physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, count_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts_by_brute_force(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(make_docs):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "b# ", " \n"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{random_text(1, 150_000)} {random_text(1, 30)}",
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    expected = [(id_, *counts_by_brute_force(text or "")) for id_, text in rows]
    assert count_rows(
        assess_quality(make_docs(rows)), "doc_id", *COUNT_COLUMNS
    ) == Counter(expected)


def test_each_rule_flags_only_its_own_violation(make_docs):
    valid_text = random_text(1, 100)
    lines = [random_text(seed, 10) for seed in range(10)]
    violations = {
        "too_short": random_text(1, 19),
        "repeated_passages": f"{valid_text} {valid_text}",
        "word_length": " ".join(
            word if word == "the" else word * 4 for word in valid_text.split()
        ),
        "symbols": valid_text.replace(" the ", "$ the "),
        "few_letters": valid_text.replace(" the ", " the 1234567890123456 "),
        "shouting": valid_text.upper(),
        "few_stop_words": valid_text.replace(" the ", " "),
        "repeated_lines": f"{valid_text}\nmore\nmore\nmore",
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    result = assess_quality(
        make_docs(list(enumerate([valid_text, *violations.values()])))
    )
    expected = [[], *([name] for name in violations)]
    assert column(result, "failed_rules", by="doc_id") == dict(enumerate(expected))


def test_ratio_threshold_is_inclusive(make_docs):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", at_most=0.57)]
    docs = make_docs([(n, "# " * n + "a " * (100 - n)) for n in (57, 58)])
    assert column(assess_quality(docs, rules), "kept", by="doc_id") == {
        57: True,
        58: False,
    }


def test_filter_preserves_valid_rows_and_schema(make_docs):
    valid_rows = [
        (1, random_text(1, 20)),
        (1, random_text(1, 20)),
        (None, random_text(2, 100_000)),
    ]
    docs = make_docs([*valid_rows, *enumerate(EDGE_CASE_TEXTS)])
    filtered_df = filter_by_quality(docs)
    assert filtered_df.schema == docs.schema
    assert count_rows(filtered_df, "doc_id", "text") == Counter(valid_rows)
    assert filter_by_quality(make_docs([])).collect() == []


def test_results_agree_with_labels_without_shuffle_or_python_udfs(spark, sample_dir):
    result = quality_verdicts(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", physical_plan(result))
    labelled_df = result.where("n_words >= 20").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = count_rows(labelled_df, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_stop_word_rule_skips_languages_without_stop_word_list(spark):
    # Synthetic test data: random words, none of which is a stop word.
    text = random_text("foreign", 60, "абвгдежзиклмн").replace("the", "или")
    languages = ["ru", "fi", "en", "EN-gb", "und", "", None]
    rows = [(doc_id, text, lang) for doc_id, lang in enumerate(languages)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(row.lang for row in filter_by_quality(docs).collect()) == ["fi", "ru"]
