"""Test that jobs with an equivalent SQL query return the same rows as that query in DuckDB."""

import duckdb
import pytest

from accountlens.jobs import load_equivalent_sql
from accountlens.llm.archive_writer import archive_round_trip
from accountlens.llm.collocations import top_collocations
from accountlens.llm.infilling import infilling_examples
from accountlens.llm.near_duplicates import near_duplicate_groups
from accountlens.llm.quality import quality_verdicts
from tests.comparing import assert_same_rows

JOBS = [
    quality_verdicts,
    near_duplicate_groups,
    archive_round_trip,
    infilling_examples,
    top_collocations,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_equivalent_sql(spark, sample_dir, job):
    result = job(spark, sample_dir)
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = conn.sql(load_equivalent_sql(job))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
