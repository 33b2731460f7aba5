"""Rebuild the derived tables in one run."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from accountlens.builds import assets, deals, support, teams, territories
from accountlens.concurrency import run_concurrently
from accountlens.config import DEFAULT_AS_OF
from accountlens.sources.census import row_counts
from accountlens.sources.scratch import releases_scratch
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, open_tables


@releases_scratch
def derived_tables_rebuild(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild the support, deal, asset and territory tables and return row counts per job.

    ``workers`` is also rebuilt, but not counted. Each table depends only on the source and is fully
    overwritten, so the builds run concurrently and an interrupted run is safe to retry.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    build_jobs = {
        "case_metrics_build": support.case_metrics_build,
        "case_flat_rebuild": partial(support.case_flat_rebuild, as_of=as_of),
        "rma_orders_build": support.rma_orders_build,
        "customer_assets_build": assets.customer_assets_build,
        "line_items_flat_build": deals.line_items_flat_build,
        "weekly_deal_snapshots": partial(deals.weekly_deal_snapshots, as_of=as_of),
        "quotes_build": deals.quotes_build,
        "territory_hierarchy_build": territories.territory_hierarchy_build,
        "territory_access_build": territories.territory_access_build,
    }
    output_dfs = run_concurrently(
        spark, lambda job: job(spark, tables, store.folder), build_jobs.values()
    )
    store.replace(teams.WORKERS, teams.workers(tables))
    return row_counts(dict(zip(build_jobs, output_dfs)))
