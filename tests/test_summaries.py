"""Test that rollups of stored summaries match aggregates computed from the raw support cases."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from accountlens import Tables
from accountlens.plans.support_summaries import (
    query_support_summaries,
    support_summary_rollup,
)
from tests.comparing import assert_matches_sql, run_sql

CASES_SUBQUERY = """(
    SELECT account_id, strftime(created_at, '%Y-%m') AS month, region, priority,
        date_diff('minute', opened_at, closed_at) AS minutes
    FROM support_cases LEFT JOIN accounts USING (account_id)
)"""


def assert_rollup_matches(rollup_df, source_dir):
    rows = {row[:2]: row for row in rollup_df.collect()}
    for dimension in ("month", "region", "priority", "all"):
        sql = f"""
            SELECT {"NULL" if dimension == "all" else dimension}, count(*),
                count(DISTINCT account_id), count(minutes), list(minutes) FILTER (minutes NOTNULL)
            FROM {CASES_SUBQUERY} GROUP BY ALL
        """
        for segment, *counts, minutes in run_sql(source_dir, sql)[1]:
            row = rows.pop((dimension, segment))
            assert list(row[2:5]) == counts
            if not minutes:
                assert set(row[5:]) == {None}
                continue
            assert list(row[5:]) == sorted(row[5:])
            for percentile, estimate in zip((50, 75, 90, 95), row[5:]):
                assert 100 * np.mean(np.array(minutes) <= estimate) >= percentile - 1
                assert 100 * np.mean(np.array(minutes) < estimate) <= percentile + 1
    assert not rows


def test_incremental_loads_accumulate_idempotently(spark, rough_dir, tmp_path):
    tables = Tables.in_folder(spark, rough_dir)
    old, new = (
        tables.replacing(
            support_cases=tables.support_cases.where(f"case_id % 2 = {parity}")
        )
        for parity in (0, 1)
    )
    support_summary_rollup(spark, old, tmp_path)
    support_summary_rollup(spark, new, tmp_path, delivery="007")
    assert_rollup_matches(
        support_summary_rollup(spark, new, tmp_path, delivery="007"), rough_dir
    )

    query = {"dimensions": ["region", "priority"], "metrics": ["accounts"]}
    sql = f"SELECT region, priority, count(DISTINCT account_id) accounts FROM {CASES_SUBQUERY} GROUP BY ALL"
    assert_matches_sql(
        query_support_summaries(spark, tmp_path, **query), rough_dir, sql
    )
    with pytest.raises(ValueError, match="industry"):
        query_support_summaries(
            spark, tmp_path, dimensions=["industry"], metrics=["cases"]
        )


def test_extreme_ids_count_exactly_and_full_sketches_bound_rank_error(
    spark, make_source
):
    rng = np.random.default_rng(9)
    opened_at = datetime(2026, 1, 1)
    ids = [
        None,
        0,
        1,
        -1,
        32_768,
        32_769,
        -32_768,
        2**63 - 1,
        -(2**63),
        *range(2, 90_000, 7),
    ]
    cases = [
        {
            "case_id": case_id,
            "account_id": ids[case_id % len(ids)],
            "priority": "ab"[case_id % 2] if case_id else "never closed",
            "opened_at": opened_at,
            "closed_at": opened_at + timedelta(minutes=minutes) if case_id else None,
        }
        for case_id, minutes in enumerate(rng.lognormal(7, 1.5, 40_000) - 100)
    ]
    source = make_source(support_cases=cases)
    assert_rollup_matches(support_summary_rollup(spark, source), source)


def test_rollup_is_empty_without_cases(spark, make_source):
    assert support_summary_rollup(spark, make_source()).collect() == []
