"""Manage catalog tables, bucketed so that they can be joined without a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.sources.jvm import qualify_path, input_bytes
from accountlens.sources.store import TableStore

BUCKET_BYTES = 256 << 20
MIN_BUCKETS = 8
# A bucket larger than BUCKET_BYTES is skewed if it exceeds this multiple of the mean bucket size.
BUCKET_SKEW_FACTOR = 2


def choose_bucket_count(*tables: DataFrame) -> int:
    """Return a bucket count sized for the largest table. Joined tables must use the same count."""
    required_buckets = max(map(input_bytes, tables)) // BUCKET_BYTES
    max_buckets = int(
        tables[0].sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    return min(max(1 << required_buckets.bit_length(), MIN_BUCKETS), max_buckets)


def publish_table(
    store: TableStore,
    table: str,
    df: DataFrame,
    bucket_by: str | None = None,
    buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Create or overwrite the table ``database.name``, located in ``store``, and return it."""
    spark, (database, _, name) = store.spark, table.rpartition(".")
    store.require_apart([name], [df])
    folder = qualify_path(spark, store.folder)
    if database:
        statement = (
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER({database}) LOCATION {folder}"
        )
        spark.sql(statement, database=database, folder=folder)
    writer = df.write
    if bucket_by:
        writer = _repartition_by_bucket(df, bucket_by, buckets).write.bucketBy(
            buckets, bucket_by
        )
        writer = writer.sortBy(bucket_by)
    writer.saveAsTable(table, "parquet", "overwrite", path=f"{folder}/{name}")
    return spark.table(table)


def append_to_table(table: str, df: DataFrame) -> None:
    """Append rows as new files, preserving the table's bucketing. Columns are matched by name."""
    spark = df.sparkSession
    columns = spark.table(table).columns
    if unknown_columns := set(df.columns) - set(columns):
        raise ValueError(f"{table} has no column {', '.join(sorted(unknown_columns))}")
    df = df.select(*columns)
    if bucket_spec := get_bucket_spec(spark, table):
        df = _repartition_by_bucket(df, *bucket_spec)
    df.write.insertInto(table)


def get_bucket_spec(spark: SparkSession, table: str) -> tuple[str, int] | None:
    """Return the table's bucket column and bucket count, or None if it is not bucketed."""
    describe_rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER({table})", table=table
    ).collect()
    metadata = {row.col_name: row.data_type for row in describe_rows}
    if "Num Buckets" not in metadata:
        return None
    return metadata["Bucket Columns"].strip("[`]"), int(metadata["Num Buckets"])


def has_skewed_bucket(spark: SparkSession, table: str) -> bool:
    """Return whether any bucket of the table is too large for the single task that reads it."""
    df = spark.table(table)
    total_bytes = input_bytes(df)
    if total_bytes <= BUCKET_BYTES:
        return False
    files = df.select("_metadata.file_name", "_metadata.file_size").distinct()
    bucket_sizes = files.groupBy(F.regexp_extract("file_name", r"_(\d+)\.c\d+", 1)).agg(
        F.sum("file_size").alias("bytes")
    )
    _, buckets = get_bucket_spec(spark, table)
    skew_threshold = max(BUCKET_BYTES, BUCKET_SKEW_FACTOR * total_bytes / buckets)
    return not bucket_sizes.where(F.col("bytes") > skew_threshold).isEmpty()


def _repartition_by_bucket(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """Rebalance by bucket ID to avoid small files and split skewed buckets across tasks.

    A task writes one file per bucket in its partition, so each task should get few buckets.
    """
    bucket_id = F.pmod(F.hash(column), F.lit(buckets))
    return (
        df.withColumn("_bucket", bucket_id).hint("rebalance", "_bucket").drop("_bucket")
    )
