"""Turn a raw corpus into a training mixture: filter, deduplicate, decontaminate and mix.

Each stage takes the previous stage's output and the directory containing the corpus tables.
All stages process full texts of any length, pass extra columns through, and return empty output
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.corpus import read_table
from accountlens.llm.decontamination import drop_contaminated
from accountlens.llm.mixing import (
    LANGUAGE_TARGETS,
    fit_classifier_from_labels,
    filter_trained_targets,
    sample_mixture,
)
from accountlens.llm.near_duplicates import drop_near_duplicates
from accountlens.llm.passages import drop_repeated_passages
from accountlens.llm.quality import filter_by_quality
from accountlens.sources.scratch import releases_scratch
from accountlens.sources.store import TableStore, Target


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages seen earlier, drop documents left empty, and recompute ``n_chars``.

    Documents whose text was already null or empty have no passages and are kept.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each language reaches its target token share.

    Texts with no words are dropped, and duplicate rows are treated identically. A language with no
    labelled documents triggers a warning and gets no target; if no language has any, every text
    with words is kept exactly once.
    """
    classifier = fit_classifier_from_labels(
        docs, read_table(spark, sf_dir, "labels"), LANGUAGE_TARGETS
    )
    return sample_mixture(
        docs, classifier, filter_trained_targets(classifier, LANGUAGE_TARGETS)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str, target: Target = None) -> DataFrame:
    """Run all stages on the corpus documents, writing each stage's output to ``target``."""
    store = TableStore(spark, target)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.replace(name, stage(spark, docs, sf_dir))
    return docs
