"""Tag calls with business themes by keyword matching."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.columns import explode_matching_labels
from accountlens.sources.tables import Source, open_tables
from accountlens.transcripts.terms import words

# Lowercase keywords for each theme.
THEME_TERMS = {
    "competitive": ("competitor", "alternative"),
    "fiscal": ("budget", "fiscal", "procurement"),
    "restructuring": ("reorg", "merger", "layoffs", "restructuring"),
    "tech_change": ("migration", "containers", "modernization"),
    "positive": ("delighted", "reliable", "impressed"),
    "negative": ("outage", "frustrated", "latency"),
}


def transcript_theme_tags(
    spark: SparkSession,
    source: Source,
    *,
    themes: Mapping[str, Sequence[str]] = THEME_TERMS
) -> DataFrame:
    """Count the mentions and distinct matched keywords per call and theme.

    Matching is case-insensitive and on whole words only.
    """
    term = F.col("term")
    theme = explode_matching_labels(
        {name: term.isin(*keywords) for name, keywords in themes.items()}
    )
    return (
        open_tables(spark, source)
        .call_files.select("file_path", F.explode(words("content")).alias("word"))
        .withColumn("term", F.lower("word"))
        .where(
            term.isin([keyword for keywords in themes.values() for keyword in keywords])
        )
        .withColumn("theme", theme)
        .groupBy("file_path", "theme")
        .agg(
            F.count("*").alias("mentions"),
            F.size(F.collect_set(term)).cast("long").alias("distinct_terms"),
        )
    )
