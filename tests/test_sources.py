"""Test reading, writing, loading and exporting tables."""

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from accountlens import Tables, TableStore
from accountlens.concurrency import run_steps_concurrently
from accountlens.sources.census import load_census_check
from accountlens.sources.export import export_tables_to_folders
from accountlens.sources.schemas import TABLE_NAMES
from accountlens.sources.scratch import materialize, releases_scratch, new_scratch_path
from accountlens.sources.staged import load_staged_tables, load_table
from tests.comparing import assert_same_rows, column
from tests.datasets import deliver


def stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving the scratch directory."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        applicationId="app-1",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    session = stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session).startswith("hdfs:///shared/accountlens-app-1/")
    assert new_scratch_path(session) != new_scratch_path(session)


def test_local_session_gets_default_checkpoint_dir_when_unset():
    session = stub_session("local[2]", {})
    assert new_scratch_path(session).startswith(session.sparkContext.getCheckpointDir())


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(stub_session("yarn", {}))


def test_tables_can_be_queried_with_sql_and_read_from_a_database(spark, tiny_dir):
    tables = Tables.in_folder(spark, tiny_dir)
    tables.create_views()
    spark.sql("SELECT * FROM accounts LIMIT 3").createOrReplaceGlobalTempView(
        "accounts"
    )
    assert Tables.in_database(spark, "global_temp").accounts.count() == 3
    with pytest.raises(KeyError):
        tables["acounts"]


def test_published_table_reflects_latest_overwrite(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for row_count in (2, 3):
        store.replace("published", spark.range(row_count))
        store.publish("published")
        assert spark.sql("SELECT * FROM published").count() == row_count


def test_missing_table_reads_as_empty_dataframe(spark, tmp_path):
    empty_df = TableStore(spark, tmp_path).read("nothing", "id bigint")
    assert (empty_df.columns, empty_df.count()) == (["id"], 0)


def test_update_recovers_from_failed_write_without_data_loss(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    initial_df = spark.range(3)

    def add_ten(df):
        return df.withColumn("id", F.col("id") + 10)

    def fail_while_writing(df):
        return df.where(F.assert_true(F.col("id") < 0).isNull())

    store.update("numbers", add_ten, initial_df)
    with pytest.raises(PySparkException):
        store.update("numbers", fail_while_writing, initial_df)
    assert not store.is_complete("numbers")
    assert_same_rows(
        store.update("numbers", add_ten, initial_df).collect(), [(20,), (21,), (22,)]
    )


def test_update_rejects_directory_not_written_by_store(spark, tmp_path):
    deliver(tmp_path, "numbers", pa.table({"id": [7]}))
    store = TableStore(spark, tmp_path)
    with pytest.raises(ValueError, match="not written by this store"):
        store.update("numbers", lambda df: df, spark.range(3))
    assert store.read("numbers").collect() == [(7,)]


def test_export_overwrites_previous_export_with_exact_copy(
    spark, tiny_dir, rough_dir, tmp_path
):
    export_tables_to_folders(spark, tiny_dir, tmp_path)
    export_tables_to_folders(spark, rough_dir, tmp_path)
    original = Tables.in_folder(spark, rough_dir)
    exported = Tables.in_folder(spark, tmp_path)
    for name in TABLE_NAMES:
        assert_same_rows(exported[name].collect(), original[name].collect())


def test_export_rejects_source_path_as_target(spark, tmp_path):
    with pytest.raises(ValueError, match="own source"):
        export_tables_to_folders(spark, tmp_path, f"file:{tmp_path}/")


def test_export_over_source_tables_fails_before_any_write(spark, tiny_dir, tmp_path):
    export_tables_to_folders(spark, tiny_dir, tmp_path)
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="own source"):
        export_tables_to_folders(spark, Tables.in_folder(spark, tmp_path), tmp_path)
    assert set(tmp_path.rglob("*")) == files_before


def test_job_cleans_up_only_its_own_scratch_tables(spark, tmp_path):
    def get_input_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    @releases_scratch
    def job(spark):
        (inner_df,) = run_steps_concurrently(spark, lambda: materialize(outer_df))
        scratch_dirs.append(get_input_dir(inner_df))
        return TableStore(spark, tmp_path).replace("result", inner_df)

    outer_df = materialize(spark.range(3))
    scratch_dirs = [get_input_dir(outer_df)]
    assert job(spark).count() == 3
    assert [path.exists() for path in scratch_dirs] == [True, False]


def test_load_matches_columns_by_name_and_ingests_each_file_once(spark, tmp_path):
    stage = tmp_path / "stage"
    store = TableStore(spark, tmp_path / "warehouse")
    input_path = str(stage / "sales_users")
    deliver(
        stage, "sales_users", pa.table({"REGION": ["West"] * 2, "User_Id": ["a", "a"]})
    )
    load_table(store, "sales_users", input_path)
    deliver(stage, "sales_users", pa.table({"user_id": ["b"], "shoe_size": [41]}))
    os.utime(stage / "sales_users" / "delivery-1.parquet", (1e9, 1e9))
    load_table(store, "sales_users", input_path)

    users_df = load_table(store, "sales_users", input_path)
    assert users_df.columns == [
        "user_id",
        "full_name",
        "email",
        "role_name",
        "territory",
        "region",
    ]
    expected = [("a", "West"), ("a", "West"), ("b", None)]
    assert_same_rows(users_df.select("user_id", "region").collect(), expected)


def test_load_resumes_after_corrupt_file_is_repaired(spark, tmp_path):
    stage = tmp_path / "stage"
    target = tmp_path / "warehouse"
    for user_id in "abc":
        deliver(stage, "sales_users", pa.table({"user_id": [user_id]}))
    last_file = stage / "sales_users" / "delivery-2.parquet"
    original_bytes = last_file.read_bytes()
    # Deliberately corrupt the file so that the load fails.
    last_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(PySparkException):
        load_staged_tables(spark, stage, target, tables=["sales_users"])

    last_file.write_bytes(original_bytes)
    counts_df = load_staged_tables(spark, stage, target, tables=["sales_users"])
    assert counts_df.collect() == [("sales_users", 3)]


def test_row_count_check_lists_failing_tables_first(spark, make_source):
    unit = {"serial_num": "S1"}
    source = make_source(install_base=[unit, unit], accounts=[{"account_id": 1}])
    checks_df = load_census_check(
        spark, source, expected={"accounts": 1, "products": 40}
    )
    assert checks_df.take(3) == [
        ("install_base", 2, 1, "FAIL"),
        ("products", 0, 40, "FAIL"),
        ("accounts", 1, 1, "PASS"),
    ]
    assert set(column(checks_df, "status", by="table_name")) == set(TABLE_NAMES)
    with pytest.raises(ValueError, match="unknown tables"):
        load_census_check(spark, source, expected={"acounts": 1})
