"""Publish the account tables to the session catalog, bucketed for joins on ``account_id``."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.concurrency import run_concurrently
from accountlens.functions.numbers import zero_if_null
from accountlens.functions.timing import start_of_day
from accountlens.operators.accounts import aggregate_per_account
from accountlens.operators.joins import join_summaries
from accountlens.operators.unions import labelled_union
from accountlens.sources import catalog
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, open_tables

ACCOUNT_ACTIVITY = "account_activity"

# Incrementally loaded tables, each mapped to its creation or load timestamp column.
BATCH_TIMESTAMP_COLUMNS = {
    "opportunities": "created_at",
    "support_cases": "created_at",
    "telemetry_daily": "loaded_at",
}
PUBLISHED_TABLES = ("accounts", *BATCH_TIMESTAMP_COLUMNS)


def publish_account_tables(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    database: str,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite a database's account, deal, case and telemetry tables and return row counts.

    All four are bucketed identically on ``account_id``, so joins and aggregations by account need
    no shuffle. All rows are written unchanged, including those with a null or unknown account.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    buckets = buckets or catalog.choose_bucket_count(
        *(tables[name] for name in PUBLISHED_TABLES)
    )

    def publish(name: str) -> None:
        catalog.publish_table(
            store, f"{database}.{name}", tables[name], "account_id", buckets
        )

    run_concurrently(spark, publish, PUBLISHED_TABLES)
    return _count_table_rows(spark, database)


def append_account_tables(
    spark: SparkSession, source: Source, *, database: str
) -> DataFrame:
    """Append a batch of deals, cases and telemetry to a database and return table row counts.

    Existing files are not rewritten. This is not idempotent: appending a batch twice duplicates
    its rows, so republish the tables after a partial failure.
    """
    tables = open_tables(spark, source)
    run_concurrently(
        spark,
        lambda name: catalog.append_to_table(f"{database}.{name}", tables[name]),
        BATCH_TIMESTAMP_COLUMNS,
    )
    return _count_table_rows(spark, database)


def account_activity(
    spark: SparkSession, database: str, appended_since: date
) -> DataFrame:
    """Summarize deals, cases, telemetry and recently appended rows per published account.

    No shuffle is needed unless a skewed account makes a bucket too large for one task. That table
    is then scanned in regular file splits, and only its aggregates are shuffled.
    """

    def aggregate_table(name: str, count_alias: str, *agg_exprs: Column) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        if catalog.has_skewed_bucket(spark, f"{database}.{name}"):
            # Grouping by a computed key makes Spark skip the bucketed scan.
            df = df.withColumn("account_id", F.col("account_id").bitwiseOR(0))
        is_appended = F.col(BATCH_TIMESTAMP_COLUMNS[name]) >= start_of_day(
            appended_since
        )
        count_exprs = [
            F.count("*").alias(count_alias),
            F.count_if(is_appended).alias(f"new_{name}"),
        ]
        return aggregate_per_account(df, *count_exprs, *agg_exprs)

    return join_summaries(
        spark.table(f"{database}.accounts"),
        aggregate_table("opportunities", "deals", F.sum("arr").alias("total_arr")),
        aggregate_table("support_cases", "cases"),
        aggregate_table(
            "telemetry_daily",
            "telemetry_rows",
            F.max("observation_date").alias("last_day"),
        ),
    ).select(
        "account_id",
        "account_name",
        *(
            zero_if_null(name).alias(name)
            for name in ("deals", "cases", "telemetry_rows")
        ),
        sum(zero_if_null(f"new_{name}") for name in BATCH_TIMESTAMP_COLUMNS).alias(
            "appended_rows"
        ),
        "total_arr",
        F.col("last_day").alias("last_observation"),
    )


def publish_account_activity(
    store: TableStore, database: str, appended_since: date
) -> DataFrame:
    """Publish the :func:`account_activity` table with the same bucketing as its source tables."""
    activity_df = account_activity(store.spark, database, appended_since)
    bucket_spec = catalog.get_bucket_spec(store.spark, f"{database}.accounts")
    return catalog.publish_table(
        store, f"{database}.{ACCOUNT_ACTIVITY}", activity_df, *bucket_spec
    )


def _count_table_rows(spark: SparkSession, database: str) -> DataFrame:
    counts_by_table = {
        name: spark.table(f"{database}.{name}").agg(F.count("*").alias("row_count"))
        for name in PUBLISHED_TABLES
    }
    return labelled_union("table_name", counts_by_table)
