"""Read a directory of text files as a table with one row per file."""

import os
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.operators.unions import union_all
from accountlens.sources.jvm import qualify_path, path_exists
from accountlens.sources.literals import create_literal_df
from accountlens.sources.scratch import materialize
from accountlens.sources.tables import Folder, file_stream_reader

MANIFEST = "_manifest"
ENTRIES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_text_files(
    spark: SparkSession,
    folder: Folder,
    manifest: DataFrame | None = None,
    file_system: FileSystem | None = None,
) -> DataFrame:
    """Read all UTF-8 files under ``folder`` using the ``call_files`` schema plus ``size_bytes``.

    Paths are relative to ``folder``. Files are only opened if the query uses ``content``. Spark's
    readers skip empty files, but validation must detect empty uploads, so these are taken from the
    uploader's ``manifest`` (file_path, modified_at, size_bytes). The manifest may also be stored in
    ``folder`` as the Parquet table ``_manifest``.

    Without a manifest, empty files are found by a distributed directory listing. Mounted
    directories are scanned lazily, so they can hold any number of entries. Other file systems are
    listed through Arrow, which ignores Spark's Hadoop configuration: if credentials or an endpoint
    are required, pass a ``file_system`` rooted at ``folder``.
    """
    folder = qualify_path(spark, os.fspath(folder))
    non_empty_df = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True
    )
    if manifest is None and path_exists(spark, f"{folder}/{MANIFEST}"):
        manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    if manifest is None:
        return _to_call_files(
            non_empty_df.unionByName(_empty_files(spark, folder, file_system)), folder
        )
    files_df = _to_call_files(non_empty_df, folder)
    empty_files_df = manifest.where(F.col("size_bytes") == 0).withColumn(
        "content", F.lit("")
    )
    return files_df.union(
        empty_files_df.select(
            *(F.col(name).cast(dtype) for name, dtype in files_df.dtypes)
        )
    )


def read_text_file_stream(
    spark: SparkSession, folder: Folder, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as :func:`read_text_files`, excluding empty files."""
    folder = qualify_path(spark, os.fspath(folder))
    reader = file_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    return _to_call_files(reader.load(folder, recursiveFileLookup=True), folder)


def _empty_files(
    spark: SparkSession, folder: str, rooted: FileSystem | None
) -> DataFrame:
    """Find empty files with a distributed breadth-first listing, without collecting to the driver."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def list_dirs_and_empty_files(parent: str) -> Iterator[tuple[str, bool, int]]:
        """Yield ``(name, is_file, mtime_ns)`` for each subdirectory and empty file."""
        if rooted is None:
            file_system, path = FileSystem.from_uri(
                quote(parent, ":/@").replace("s3a:", "s3:", 1)
            )
        else:
            file_system = rooted
            path = parent[len(folder) + 1 :]
        if isinstance(file_system, LocalFileSystem):
            with os.scandir(path) as listing:
                for entry in listing:
                    if entry.is_dir() or (entry.is_file() and not entry.stat().st_size):
                        yield entry.name, entry.is_file(), entry.stat().st_mtime_ns
        else:
            for entry in file_system.get_file_info(FileSelector(path)):
                if not entry.size:
                    yield entry.base_name, entry.is_file, entry.mtime_ns or 0

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            {
                "path": f"{parent}/{name}",
                "is_file": is_file,
                "millis": mtime_ns // 1_000_000,
            }
            for batch in batches
            for parent in batch["path"].to_pylist()
            for name, is_file, mtime_ns in list_dirs_and_empty_files(parent)
            if not name.startswith(("_", "."))
        )
        while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    dirs_df = create_literal_df(spark, [{"path": folder}], "path string")
    level_dfs = []
    while dir_count := dirs_df.count():
        partitioned_df = dirs_df.repartition(
            min(dir_count, spark.sparkContext.defaultParallelism)
        )
        listing_df = partitioned_df.mapInArrow(
            list_directories, "path string, is_file boolean, millis bigint"
        )
        level_dfs.append(materialize(listing_df))
        dirs_df = level_dfs[-1].where(~F.col("is_file")).select("path")
    files_df = union_all(level_dfs).where("is_file")
    return files_df.select(
        "path",
        F.timestamp_millis("millis").alias("modificationTime"),
        F.lit(0).alias("length"),
        F.lit(b"").alias("content"),
    )


def _to_call_files(files_df: DataFrame, folder: str) -> DataFrame:
    return files_df.select(
        F.substr("path", F.lit(len(folder) + 2)).alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("content").cast("string").alias("content"),
        F.col("length").alias("size_bytes"),
    )
