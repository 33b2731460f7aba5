"""Py4J wrappers for APIs that PySpark does not expose. No other module accesses the JVM."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists, on any file system that Spark can read."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_partitioned(spark: SparkSession, path: str) -> bool:
    """Return whether a folder has Hive-style ``column=value`` partition directories."""
    file_system, pattern = _get_filesystem_and_path(spark, f"{path}/*=*")
    return len(file_system.globStatus(pattern) or ()) > 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark reports it."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it on exit."""
    path = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern.

    Each match requires a round trip to the JVM, so the pattern should match few paths.
    """
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, glob_path = _get_filesystem_and_path(
        spark, f"{escaped_folder}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    ]


def get_input_paths(rows: DataFrame) -> list[str]:
    """Return the fully qualified root paths of the file-based tables that a DataFrame reads."""
    root_paths = []
    for leaf in _leaves(rows):
        if leaf.nodeName() == "LogicalRelation":
            if leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
                root_paths += (
                    leaf.relation().location().rootPaths().mkString("\n").splitlines()
                )
    return root_paths


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, using Spark's cached file listing.

    Inputs of unknown size are treated as very large.
    """
    return sum(int(str(leaf.stats().sizeInBytes())) for leaf in _leaves(rows))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def truncate_gbt_model(
    spark: SparkSession, model: GBTClassificationModel, num_trees: int
) -> GBTClassificationModel:
    """Return a copy of a GBT model that keeps only its first ``num_trees`` trees."""
    java_model = model._java_obj
    truncated_model = (
        spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            java_model.uid(),
            java_model.trees()[:num_trees],
            java_model.treeWeights()[:num_trees],
        )
    )
    return GBTClassificationModel(truncated_model)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]
