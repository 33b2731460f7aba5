"""Test that appends to published tables preserve rows and shuffle-free joins on account_id."""

from collections import Counter
from datetime import date

import pytest

from accountlens import Tables, TableStore
from accountlens.builds import warehouse
from accountlens.sources import catalog
from tests.comparing import assert_same_rows, physical_plan, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SINCE = date(2026, 6, 1)


@pytest.fixture(scope="module")
def published(spark, rough_dir, tiny_dir, tmp_path_factory):
    """Publish and append to database "twice"; return its pre-append files and its directory."""
    target = tmp_path_factory.mktemp("published")
    warehouse.publish_account_tables(spark, rough_dir, target, database="twice")
    initial_files = set(target.rglob("*.parquet"))
    warehouse.append_account_tables(spark, tiny_dir, database="twice")
    return initial_files, target


def test_append_preserves_all_rows_and_existing_files(
    spark, rough_dir, tiny_dir, published
):
    initial_files, target = published
    assert initial_files < set(target.rglob("*.parquet"))
    initial, appended = (
        Tables.in_folder(spark, folder) for folder in (rough_dir, tiny_dir)
    )
    for name in warehouse.BATCH_TIMESTAMP_COLUMNS:
        actual_df = Tables.in_database(spark, "twice")[name]
        expected_df = initial[name].union(appended[name])
        assert actual_df.dtypes == expected_df.dtypes
        assert (
            actual_df.count() == expected_df.count()
            and expected_df.exceptAll(actual_df).isEmpty()
        )


def test_bucketed_account_joins_avoid_shuffle(spark, published):
    with settings(spark, NO_BROADCAST):
        tables = Tables.in_database(spark, "twice")
        joined_df = tables.support_cases.join(tables.accounts, "account_id")
        for df in (joined_df, warehouse.account_activity(spark, "twice", SINCE)):
            assert "SortMergeJoin" in physical_plan(
                df
            ) and "Exchange" not in physical_plan(df)


def test_skewed_bucket_falls_back_to_non_bucketed_scan(spark, published, monkeypatch):
    expected = warehouse.account_activity(spark, "twice", SINCE).collect()
    monkeypatch.setattr(catalog, "BUCKET_BYTES", 1000)
    assert not catalog.has_skewed_bucket(spark, "twice.accounts")
    with settings(spark, NO_BROADCAST):
        activity_df = warehouse.account_activity(spark, "twice", SINCE)
        assert "Bucketed: false" in physical_plan(activity_df)
        assert_same_rows(activity_df.collect(), expected)


def test_arbitrary_dataframe_can_be_republished_and_appended_to(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a b")
    for size in (5, 2):
        df = spark.range(size).selectExpr("id", "string(-id) AS name")
        table = catalog.publish_table(store, "results.small", df)
    catalog.append_to_table("results.small", df.select("name", "id"))
    assert Counter(spark.table("results.small").collect()) == {
        (0, "0"): 2,
        (1, "-1"): 2,
    }
    with pytest.raises(ValueError, match="no column extra"):
        catalog.append_to_table("results.small", df.selectExpr("*", "1 AS extra"))
    with pytest.raises(ValueError, match="own source"):
        catalog.publish_table(store, "results.small", table)
