"""Export the source tables for use in another environment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.concurrency import run_concurrently
from accountlens.functions.columns import explode_records
from accountlens.operators.unions import labelled_union
from accountlens.sources.jvm import qualify_path
from accountlens.sources.schemas import TABLE_NAMES
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, open_tables


def export_tables_to_folders(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write each table to a Parquet folder of the same name, overwriting any previous export.

    Returns row and null counts per column, read back from the output, for downstream validation.
    The target can be used as the ``source`` of any other job. An export that would overwrite one
    of its input tables is rejected before anything is written.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    if tables is not source and qualify_path(spark, str(source)) == qualify_path(
        spark, store.folder
    ):
        raise ValueError(
            "an export into its own source folder would overwrite the tables"
        )
    store.require_apart(TABLE_NAMES, [tables[name] for name in TABLE_NAMES])

    def export_table(name: str) -> DataFrame:
        return _count_nulls_by_column(store.replace(name, tables[name]))

    counts = run_concurrently(spark, export_table, TABLE_NAMES)
    return labelled_union("table_name", dict(zip(TABLE_NAMES, counts)))


def _count_nulls_by_column(df: DataFrame) -> DataFrame:
    non_null_counts = df.agg(
        F.count("*").alias("_rows"), *(F.count(name).alias(name) for name in df.columns)
    )
    row_count = F.col("_rows")
    return non_null_counts.select(
        explode_records(
            {
                "column_name": name,
                "row_count": row_count,
                "null_count": row_count - F.col(name),
            }
            for name in df.columns
        )
    )
