"""Helpers for comparing Spark results against DuckDB and against each other."""

import math
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from statistics import fmean

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from accountlens.sources.schemas import TABLE_NAMES


def run_sql(source_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the source tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result: DataFrame, source_dir: Path, sql: str) -> None:
    expected_columns, expected_rows = run_sql(source_dir, sql)
    assert result.columns == expected_columns
    assert_same_rows(result.collect(), expected_rows)


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if tuple(actual_row) != tuple(expected_row):
            assert list(actual_row) == [_approx(value) for value in expected_row]


def assert_valid_explanations(
    rows: list, scores: dict[tuple, float], n_features: int
) -> dict[tuple, list]:
    """Assert that feature contributions reproduce each score and the top feature varies by key.

    Returns the ranked feature names for each key.
    """
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row.contribution, row.feature)):
        rows_by_key[row[: len(next(iter(scores)))]].append(row)
    (base_value,) = {row.base_value for row in rows}
    assert rows_by_key.keys() == scores.keys()
    for key, key_rows in rows_by_key.items():
        log_odds = base_value + sum(row.contribution for row in key_rows)
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(scores[key], abs=1e-9)
        assert [row.reason_rank for row in key_rows] == list(range(1, n_features + 1))
    assert len({key_rows[0].feature for key_rows in rows_by_key.values()}) > 1
    return {
        key: [row.feature for row in key_rows] for key, key_rows in rows_by_key.items()
    }


def column(result: DataFrame, name: str, by: str) -> dict:
    """Collect column ``name`` into a dict keyed by column ``by``."""
    return dict(result.select(by, name).collect())


def area_under_roc(scores_and_labels: list[tuple[float, int]]) -> float:
    """Compute ROC AUC as the fraction of (positive, negative) pairs that are ranked correctly."""
    positives = [score for score, label in scores_and_labels if label == 1]
    negatives = [score for score, label in scores_and_labels if label == 0]
    return fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        result.explain()
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    """Temporarily override Spark session config values."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _sort_key(row) -> tuple:
    non_floats = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_floats,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _approx(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
