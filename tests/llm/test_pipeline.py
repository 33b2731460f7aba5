"""Tests that each pipeline stage affects only the test documents designed to trigger it."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from accountlens import TableStore
from tests.comparing import column
from tests.llm.corpora import edited, make_df, random_text, count_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = random_text("passage", 70, "abc")
QUESTION = random_text("question", 12)

# All of these documents, including the spam, are synthetic test data.
CLEAN_TEXTS = {n: random_text(n, 80, "abc" if n % 4 else "xyz") for n in range(200)}
DIRTY_TEXTS = {
    200: None,
    201: "",
    202: "BUY NOW!!! " * 40,
    203: CLEAN_TEXTS[1],
    204: edited(CLEAN_TEXTS[2], 1, 0),
    205: f"{random_text(205, 60, 'abc')} one {PASSAGE}",
    206: f"{random_text(206, 60, 'abc')} two {PASSAGE}",
    207: f"{random_text(207, 60, 'abc')} {QUESTION}",
    208: PASSAGE,
    None: random_text("no id", 80, "abc"),
}


def write_corpus(spark, corpus_dir, texts):
    docs = [
        (id_, text, "de" if text and "x" in text[:50] else "en", None, len(text or ""))
        for id_, text in texts
    ]
    labels = [(id_, 1, 0) for id_, _ in texts[:100]]
    tables = {
        "documents": make_df(spark, docs, DOCUMENT_SCHEMA),
        "labels": make_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": make_df(spark, [(1, QUESTION)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return tables["documents"]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = write_corpus(
        spark,
        corpus_dir,
        [*CLEAN_TEXTS.items(), *DIRTY_TEXTS.items(), (3, CLEAN_TEXTS[3])],
    )
    corpus_pipeline.run(spark, str(corpus_dir), corpus_dir / "stages")
    store = TableStore(spark, corpus_dir / "stages")
    return {"input": docs} | {
        name: store.read(name) for name, _ in corpus_pipeline.STAGES
    }


@pytest.mark.parametrize(
    "before, stage, dropped",
    [
        ("input", "quality_rules", [200, 201, 202]),
        ("quality_rules", "near_duplicates", [3, 203, 204]),
        ("near_duplicates", "repeated_passages", [208]),
        ("repeated_passages", "decontamination", [207]),
    ],
)
def test_each_stage_drops_expected_documents(stages, before, stage, dropped):
    assert stages[stage].dtypes == stages["input"].dtypes
    dropped_counts = count_rows(stages[before], "doc_id") - count_rows(
        stages[stage], "doc_id"
    )
    assert sorted(doc_id for (doc_id,) in dropped_counts.elements()) == dropped
    assert stages[stage].count() == stages[before].count() - len(dropped)


def test_removes_only_later_occurrence_of_repeated_passage(stages):
    result = stages["decontamination"]
    texts = column(result, "text", by="doc_id")
    assert texts.pop(206) == DIRTY_TEXTS[206].removesuffix(f" {PASSAGE}")
    assert texts.items() <= (CLEAN_TEXTS | DIRTY_TEXTS).items()
    assert result.where(F.col("n_chars") != F.length("text")).isEmpty()


def test_mixing_upsamples_minority_language_to_target_share(stages):
    lang_counts = count_rows(stages["mixing"], "lang")
    assert lang_counts["de",] / lang_counts.total() == pytest.approx(1 / 3, abs=0.05)


def test_empty_corpus(spark, tmp_path):
    docs = write_corpus(spark, tmp_path, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.collect()) == (docs.columns, [])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_null_empty_and_very_long_texts(
    spark, tiny_dir, name, stage
):
    long_text = random_text("long", 60_000)
    texts = {-1: None, -2: "", -3: " \n", -4: long_text}
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs = make_df(spark, rows, DOCUMENT_SCHEMA)
    result = stage(spark, docs, str(tiny_dir))
    assert result.columns == docs.columns
    expected = {-4: long_text} if name in ("quality_rules", "mixing") else texts
    assert sorted(result.select("doc_id", "text").collect()) == sorted(expected.items())
