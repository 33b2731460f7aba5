"""Test that fill-in-the-middle examples match a string-based reference and are reversible."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accountlens.llm.exception_index import Utf8OffsetIndex
from accountlens.llm.infilling import (
    Sentinels,
    fill_in_middle,
    infilling_examples,
    restore_text,
)
from tests.comparing import physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, count_rows

LONG_SENTINELS = Sentinels("<|前|>", "<|suffix|>", "<|middle|>")


def infill_by_brute_force(doc_id, text, unit, rate_pct, sentinels):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(
        f"7:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hashes = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or hashes[2] % 100 >= rate_pct
    ):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    parts = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    mode, parts = ("spm", parts[::-1]) if hashes[3] % 100 < 50 else ("psm", parts)
    output = "".join([*parts, sentinels.middle, middle])
    return doc_id, len(units), mode, len(prefix), len(middle), output, text


@settings(deadline=None, database=None)
@given(st.text())
def test_index_converts_all_offsets_and_stores_only_multibyte_characters(text):
    index = Utf8OffsetIndex(text.encode())
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert np.array_equal(index.to_bytes(char_offsets), byte_offsets)
    assert np.array_equal(index.to_chars(byte_offsets), char_offsets)
    assert len(index) == sum(not char.isascii() for char in text)


@pytest.mark.parametrize(
    "unit, rate_pct, sentinels",
    [
        ("line", 100, Sentinels()),
        ("character", 100, Sentinels()),
        ("line", 60, LONG_SENTINELS),
    ],
)
def test_examples_match_brute_force_and_restore_original_text(
    make_docs, unit, rate_pct, sentinels
):
    rng = random.Random(3)
    fragments = [
        "\n",
        "\n",
        "\r\n",
        "a",
        "é",
        "第",
        "😀",
        " ",
        "<",
        "P",
        "S>",
        "<M",
        ">",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS, "\n", "a<P>b", "<|前|>", "añb😀\n" * 300_000]
    rows = [*enumerate(texts, -5), (None, "no\nid\n"), *[(7000, "twice\nover")] * 2]
    examples_df = fill_in_middle(make_docs(rows), unit, rate_pct, sentinels=sentinels)
    examples_df = examples_df.withColumn("restored", restore_text(sentinels))
    expected = Counter(
        infill_by_brute_force(*row, unit, rate_pct, sentinels) for row in rows
    )
    assert count_rows(examples_df, *examples_df.columns) == expected
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


def test_replaces_invalid_utf8_bytes(spark):
    # The invalid UTF-8 text is synthetic test data.
    docs_df = (
        spark.range(1)
        .toDF("doc_id")
        .withColumn("text", F.lit(b"a\xe9b").cast("string"))
    )
    example = fill_in_middle(docs_df, "character").select("n", restore_text()).first()
    assert tuple(example) == (3, "a�b")


def test_empty_table_and_invalid_options(make_docs):
    assert fill_in_middle(make_docs([])).collect() == []
    with pytest.raises(ValueError, match="unit"):
        fill_in_middle(make_docs([]), "word")
    for sentinels in (Sentinels("|P|"), Sentinels("<S>"), Sentinels("")):
        with pytest.raises(ValueError, match="overlap"):
            fill_in_middle(make_docs([]), sentinels=sentinels)


def test_plan_has_single_python_udf_and_no_shuffle(spark, tiny_dir):
    plan = physical_plan(infilling_examples(spark, tiny_dir))
    assert plan.count("find_cuts") == 1 and "Exchange" not in plan
