"""Row count checks for validating that a load or rebuild is complete."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.numbers import zero_if_null
from accountlens.operators.bloom import might_match
from accountlens.operators.unions import labelled_union
from accountlens.sources.schemas import TABLE_NAMES
from accountlens.sources.tables import Source, open_tables


def row_counts(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return one row per table, with its name and ``row_count``."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return labelled_union(label_col, counts)


def load_census_check(
    spark: SparkSession, source: Source, *, expected: Mapping[str, int] | None = None
) -> DataFrame:
    """Compare each table's actual and expected row counts, listing failures first.

    ``expected`` holds the counts reported by the upstream system. Tables without an entry are
    checked against their distinct row count, which detects duplicate rows.
    """
    expected = expected or {}
    unknown_tables = set(expected) - set(TABLE_NAMES)
    if unknown_tables:
        raise ValueError(
            f"counts expected for unknown tables: {sorted(unknown_tables)}"
        )
    tables = open_tables(spark, source)
    counts = {
        name: _actual_and_expected_counts(tables[name], expected.get(name))
        for name in TABLE_NAMES
    }
    status = F.when(F.col("actual_rows") == F.col("expected_rows"), "PASS").otherwise(
        "FAIL"
    )
    results = labelled_union("table_name", counts).withColumn("status", status)
    return results.orderBy("status", "table_name")


def _actual_and_expected_counts(df: DataFrame, expected_count: int | None) -> DataFrame:
    if expected_count is not None:
        return df.agg(
            F.count("*").alias("actual_rows"),
            F.lit(expected_count).cast("long").alias("expected_rows"),
        )
    duplicate_count = (
        _count_duplicate_rows(df).agg(zero_if_null(F.sum(F.col("count") - 1))).scalar()
    )
    actual = df.agg(F.count("*").alias("actual_rows"))
    return actual.withColumn("expected_rows", F.col("actual_rows") - duplicate_count)


def _count_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the ``count`` of each candidate duplicate. For other rows, only a hash is shuffled."""
    hashed = df.withColumn("_digest", F.xxhash64(*df.columns))
    duplicate_hashes = hashed.groupBy("_digest").count().where(F.col("count") > 1)
    return (
        might_match(hashed, duplicate_hashes, ["_digest"]).groupBy(*df.columns).count()
    )
