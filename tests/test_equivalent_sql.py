"""Tests that each job with equivalent SQL returns the same rows as that SQL does in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from accountlens.jobs import all_jobs, load_equivalent_sql, parameters
from tests.comparing import assert_same_rows, physical_plan, run_sql, settings

JOBS = {name: job for name, job in all_jobs().items() if load_equivalent_sql(job)}

# The rough_dir dataset runs with cluster-like settings: broadcast joins and shuffle partition
# coalescing are disabled, and the session time zone observes daylight saving time.
SESSION_SETTINGS = {
    "sample_dir": {},
    "rough_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
    },
}


@pytest.fixture(scope="module", params=SESSION_SETTINGS)
def started_jobs(request, spark):
    """Run the selected jobs in a thread pool; yield the source directory and futures by name."""
    source_dir = request.getfixturevalue(request.param)
    selected_jobs = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )

    def run_job(name):
        result = JOBS[name](spark, source_dir)
        return result, result.collect()

    with settings(spark, SESSION_SETTINGS[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield source_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(started_jobs, name):
    source_dir, futures = started_jobs
    result, rows = futures[name].result()
    expected_columns, expected_rows = run_sql(
        source_dir, load_equivalent_sql(JOBS[name])
    )
    assert expected_rows
    assert result.columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if "target" not in parameters(JOBS[name])]
)
def test_report_uses_equi_joins_and_avoids_python_udfs_and_rdds(started_jobs, name):
    _, futures = started_jobs
    result, _ = futures[name].result()
    plan = physical_plan(result)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|ExistingRDD", plan)
