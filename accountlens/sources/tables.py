"""Read the source tables from Parquet files or the session catalog."""

import os
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from accountlens.sources.jvm import is_partitioned, path_exists
from accountlens.sources.schemas import SCHEMAS, TABLE_NAMES, column_names

Folder = str | os.PathLike


class Tables:
    """Lazily loaded source tables, exposed as DataFrame attributes such as ``tables.accounts``.

    When the tables are filtered for one user, ``shared`` holds the unfiltered tables. Models and
    indexes shared by all users are built from those.
    """

    def __init__(
        self, open_table: Callable[[str], DataFrame], shared: "Tables | None" = None
    ):
        self._open_table = cache(open_table)
        self.shared = shared or self

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: Folder) -> "Tables":
        """Read tables from Parquet, using the declared schemas to skip schema inference."""

        def open_table(name: str) -> DataFrame:
            df = spark.read.schema(SCHEMAS[name]).parquet(
                resolve_table_path(spark, folder, name)
            )
            return _restore_column_order(df, name)

        return cls(open_table)

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> "Tables":
        """Read tables from a database in the session catalog."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    def replacing(self, **replacements: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            lambda name: replacements[name] if name in replacements else self[name],
            shared=None if self.shared is self else self.shared,
        )

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name, for use in ``spark.sql``."""
        for name in TABLE_NAMES:
            self[name].createOrReplaceTempView(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name!r}")
        return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"unknown table {name!r}")
        return self._open_table(name)


Source = Folder | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's ``source`` argument to a :class:`Tables` instance."""
    return source if isinstance(source, Tables) else Tables.in_folder(spark, source)


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that processes each new file once, regardless of its age."""
    # By default Spark silently skips a file whose timestamp is a week older than the newest seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or under ``path`` using the table's declared schema."""
    reader = file_stream_reader(spark, SCHEMAS[name], files_per_batch)
    df = reader.parquet(path, recursiveFileLookup=not is_partitioned(spark, path))
    return _restore_column_order(df, name)


def resolve_table_path(spark: SparkSession, folder: Folder, name: str) -> str:
    """Return a table's path in ``folder``: ``<name>.parquet`` if it exists, else ``<name>``."""
    path = f"{os.fspath(folder).rstrip('/')}/{name}"
    return f"{path}.parquet" if path_exists(spark, f"{path}.parquet") else path


def _restore_column_order(df: DataFrame, name: str) -> DataFrame:
    """Restore the declared column order, since Spark moves partition columns to the end."""
    declared_columns = column_names(name)
    return df if df.columns == declared_columns else df.select(*declared_columns)
