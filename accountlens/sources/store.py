"""Parquet storage for a job's output tables."""

import logging
import os
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from accountlens.sources.jvm import (
    qualify_path,
    get_input_paths,
    glob_paths,
    path_exists,
)
from accountlens.sources.scratch import new_scratch_path
from accountlens.sources.tables import Folder

Target = Folder | None

logger = logging.getLogger(__name__)

# Recovery relies on the _SUCCESS marker, which some clusters disable by default.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class TableStore:
    """A collection of named tables, each stored as a plain Parquet directory under ``folder``.

    If ``folder`` is omitted, a new scratch directory is used.
    """

    def __init__(self, spark: SparkSession, folder: Target = None):
        self.spark = spark
        self.folder = (
            new_scratch_path(spark) if folder is None else os.fspath(folder).rstrip("/")
        )

    def path(self, name: str) -> str:
        """Return a table's directory path."""
        return f"{self.folder}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a table exists, even if it is only partially written."""
        return path_exists(self.spark, self.path(name))

    def is_complete(self, name: str) -> bool:
        """Return whether the last full write of a table completed successfully."""
        return self.exists(f"{name}/_SUCCESS")

    def complete_parts(self, name: str) -> set[str]:
        """Return the names of the fully written tables directly under the directory ``name``."""
        markers = glob_paths(self.spark, self.path(name), "*/_SUCCESS")
        return {marker.split("/")[-2] for marker in markers}

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. If a schema is given, a missing table returns an empty DataFrame."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not self.exists(name):
            return self.spark.read.schema(schema).parquet().limit(0)
        # Restore the schema's column order, since Spark moves partition columns to the end.
        quoted_columns = [
            "`" + column.replace("`", "``") + "`" for column in schema.names
        ]
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*quoted_columns)
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back.

        This is idempotent, even after a partial failure. A DataFrame that reads from the table
        itself is rejected; use :meth:`update` in that case.
        """
        self.require_apart([name], [df])
        self._overwrite(name, df, partition_by, "static")
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Not idempotent: repeating the call writes duplicates."""
        df.write.parquet(self.path(name), mode="append")

    def require_apart(self, names: Iterable[str], inputs: Iterable[DataFrame]) -> None:
        """Raise ``ValueError`` if overwriting any of these tables would destroy an input."""
        input_paths = [
            f"{location}/" for df in inputs for location in get_input_paths(df)
        ]
        for name in names:
            table_path = f"{qualify_path(self.spark, self.path(name))}/"
            if any(input_path.startswith(table_path) for input_path in input_paths):
                raise ValueError(
                    f"writing {self.path(name)} would overwrite its own source"
                )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._overwrite(name, df, partition_by, "dynamic")

    def update(
        self, name: str, transform: Callable[[DataFrame], DataFrame], initial: DataFrame
    ) -> DataFrame:
        """Overwrite a table with ``transform(table)``, starting from ``initial`` if it is missing.

        The table is backed up before it is overwritten, so a complete copy always exists. A retry
        after a partial failure recovers from that backup.
        """
        backup_name = f"_previous/{name}"
        if self.is_complete(name):
            previous_df = self.replace(backup_name, self.read(name))
        elif self.is_complete(backup_name):
            previous_df = self.read(backup_name)
        elif self.exists(name):
            raise ValueError(
                f"{self.path(name)} is incomplete or was not written by this store"
            )
        else:
            previous_df = self.replace(backup_name, initial)
        return self.replace(name, transform(previous_df))

    def publish(self, name: str, database: str = "default") -> None:
        """Register an unpartitioned table in the session catalog without copying its data."""
        catalog = self.spark.catalog
        qualified_name = f"{database}.{name}"
        if not catalog.tableExists(qualified_name):
            catalog.createTable(
                qualified_name, qualify_path(self.spark, self.path(name)), "parquet"
            )
        catalog.refreshTable(qualified_name)

    def _overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
    ) -> None:
        writer = df.write.options(
            partitionOverwriteMode=overwrite_mode, **_SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )
        logger.info("wrote %s", self.path(name))
