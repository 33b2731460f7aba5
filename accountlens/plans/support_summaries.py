"""Distinct account counts and close-time percentiles for cases, from pre-aggregated summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions import cases
from accountlens.operators.accounts import with_account
from accountlens.operators.unions import labelled_union
from accountlens.plans.summaries import (
    SummaryTable,
    count_of,
    count_distinct_ids,
    percentile_of,
)
from accountlens.reports.service_levels import CLOSE_TIME_PERCENTILES
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Folder, Source, Tables, open_tables

SUPPORT_SUMMARIES = SummaryTable(
    name="support_summaries",
    dimensions=("month", "region", "priority"),
    id_column="account_id",
    metrics={
        "cases": count_of("cases"),
        "accounts": count_distinct_ids(),
        "timed_cases": count_of("timed_cases", "close_minutes"),
        **{
            f"p{pct}_min": percentile_of("close_minutes", pct)
            for pct in CLOSE_TIME_PERCENTILES
        },
    },
)


def support_summary_rollup(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Aggregate cases into ``support_summaries`` and return rollups by each dimension and overall.

    If ``delivery`` is given, the source's cases are loaded as an incremental batch: they are added
    to the stored summaries without reading historical cases. Counts are exact, and accounts are
    deduplicated across summaries. Percentiles of minutes to close have a rank error well below 1%.
    """
    store = TableStore(spark, target)
    cases_df = _cases_with_dimensions(open_tables(spark, source))
    if delivery is None:
        SUPPORT_SUMMARIES.replace(store, cases_df)
    else:
        SUPPORT_SUMMARIES.add(store, cases_df, delivery)
    metrics = list(SUPPORT_SUMMARIES.metrics)
    rollups = {
        name: SUPPORT_SUMMARIES.query(store, [name], metrics).withColumnRenamed(
            name, "segment"
        )
        for name in SUPPORT_SUMMARIES.dimensions
    }
    rollups["all"] = SUPPORT_SUMMARIES.query(store, [], metrics)
    return labelled_union("dimension", rollups).where(F.col("cases") > 0)


def query_support_summaries(
    spark: SparkSession,
    source: Folder,
    *,
    dimensions: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Query the summaries stored in ``source`` by any combination of month, region and priority."""
    return SUPPORT_SUMMARIES.query(TableStore(spark, source), dimensions, metrics)


def _cases_with_dimensions(tables: Tables) -> DataFrame:
    month = F.substring(F.col("created_at").cast("string"), 1, len("YYYY-MM"))
    enriched_df = with_account(tables.support_cases, tables, "region")
    return enriched_df.withColumns(
        {"month": month, "close_minutes": cases.close_minutes()}
    )
