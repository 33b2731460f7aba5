"""Load Parquet files from a staging directory into tables with declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from accountlens.concurrency import run_concurrently
from accountlens.sources.census import row_counts
from accountlens.sources.schemas import DATE_COLUMNS, SCHEMAS, TABLE_NAMES
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Folder, read_parquet_stream, resolve_table_path


def load_table(
    store: TableStore, table: str, staging_path: str, by_date: bool = False
) -> DataFrame:
    """Incrementally append new files under ``staging_path`` to a table, and return the table.

    The table is created with its declared schema on the first load. Columns are matched by name,
    regardless of order or case; missing columns load as null and unknown columns are ignored.

    The load runs as a file stream with an ``availableNow`` trigger. The checkpoint tracks input
    files and the sink log tracks output files, so a rerun or restart loads each file exactly once.
    """
    spark = store.spark
    if spark.conf.get("spark.sql.caseSensitive").lower() == "true":
        raise ValueError(
            "matching columns in any letter case needs spark.sql.caseSensitive=false"
        )
    writer = read_parquet_stream(spark, staging_path, table).writeStream.format(
        "parquet"
    )
    if by_date and table in DATE_COLUMNS:
        writer = writer.partitionBy(DATE_COLUMNS[table])
    (
        writer.option("checkpointLocation", store.path(f"_checkpoints/load_{table}"))
        .trigger(availableNow=True)
        .start(store.path(table))
        .awaitTermination()
    )
    return store.read(table, SCHEMAS[table])


def load_staged_tables(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    tables: Sequence[str] = TABLE_NAMES,
    by_date: bool = False,
) -> DataFrame:
    """Load each table's newly staged files, and return the row counts of the loaded tables.

    ``by_date`` partitions the time-series tables by date, enabling partition pruning for lookback
    windows. It is intended for large tables, and must be the same for every load into a target.
    """
    store = TableStore(spark, target)

    def load(table: str) -> DataFrame:
        return load_table(
            store, table, resolve_table_path(spark, source, table), by_date
        )

    return row_counts(dict(zip(tables, run_concurrently(spark, load, tables))))
