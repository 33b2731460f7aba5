"""Tests that the daily feed keeps published days immutable, loses no rows and bounds its state."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from accountlens import TableStore
from accountlens.jobs import load_equivalent_sql
from accountlens.sources import scratch
from accountlens.streaming.day_feed import stream_bot_day_feed
from tests.comparing import assert_matches_sql, assert_same_rows, physical_plan
from tests.datasets import arrow_table, deliver
from tests.stopping import stopped_after_writing


def test_feed_matches_batch_after_restart_and_evicts_old_state(
    spark, tiny_dir, tmp_path
):
    source = tmp_path / "source"
    store = TableStore(spark, tmp_path / "target")
    rows = pq.read_table(tiny_dir / "bot_traffic.parquet").sort_by("loaded_at")
    chunk_size = len(rows) // 3

    # Each file starts with a duplicate of the previous file's last row.
    deliver(source, "bot_traffic", rows.slice(0, chunk_size))
    stream_bot_day_feed(spark, source, store.folder)
    published = set(store.read("bot_day_feed").collect())
    deliver(source, "bot_traffic", rows.slice(chunk_size - 1, chunk_size + 1))
    with stopped_after_writing("bot_day_feed"):
        stream_bot_day_feed(spark, source, store.folder)
    deliver(source, "bot_traffic", rows.slice(2 * chunk_size - 1))

    result = stream_bot_day_feed(spark, source, store.folder)
    assert_matches_sql(result, tiny_dir, load_equivalent_sql(stream_bot_day_feed))
    assert set() < published < set(store.read("bot_day_feed").collect())
    checkpoint_path = store.path("_checkpoints/bot_day_feed")
    for operator_id in (0, 1):
        state_df = spark.read.format("statestore").load(
            checkpoint_path, operatorId=operator_id
        )
        assert state_df.select(F.count_distinct("key.load_day")).first()[0] == 1


def test_out_of_order_file_emits_correction_without_changing_published_day(
    spark, tmp_path
):
    source = tmp_path / "source"
    target = tmp_path / "target"

    def ingest(*records):
        rows = [
            {
                "tenant_id": "t",
                "event_date": date(2026, 3, event_day),
                "loaded_at": datetime(2026, 3, load_day, 23, 59),
                "txn_count": count,
            }
            for event_day, load_day, count in records
        ]
        deliver(source, "bot_traffic", arrow_table("bot_traffic", rows))
        feed = stream_bot_day_feed(spark, source, target, grace_days=2).collect()
        return [
            (r.event_date.day, r.loaded_on and r.loaded_on.day, r.total) for r in feed
        ]

    expected = [(1, None, 3), (1, 4, 10), (8, None, 100)]
    assert_same_rows(
        ingest((1, 1, 1), (1, 3, 2), (1, 3, 2), (1, 4, 10), (8, 9, 100)), expected
    )
    assert [
        row.total for row in TableStore(spark, target).read("bot_day_feed").collect()
    ] == [3]

    updated_feed = ingest(
        (1, 3, 2), (1, 3, 5), (1, 4, 10), (1, 4, 20), (8, 8, 7), (8, 9, 100)
    )
    assert_same_rows(
        updated_feed, [(1, None, 3), (1, 3, 5), (1, 4, 30), (8, None, 107)]
    )


def test_writes_totals_without_shuffle_and_deduplicates_rows_with_nulls(
    spark, tmp_path, monkeypatch
):
    plans, original_write = [], scratch._written

    def capture_plan_and_write(df, folder):
        plans.append(physical_plan(df))
        return original_write(df, folder)

    monkeypatch.setattr(scratch, "_written", capture_plan_and_write)
    day = date(2026, 3, 1)
    on_time = datetime(2026, 3, 2)
    late = datetime(2026, 3, 5)
    columns = "tenant_id", "action_type", "txn_count", "loaded_at"
    records = [
        ("a", "block", 3, on_time),
        ("a", None, 4, on_time),
        ("a", "allow", None, late),
        ("b", "allow", None, late),
        (None, "allow", 5, on_time),
    ]
    rows = [dict(zip(columns, record), event_date=day) for record in records]
    deliver(tmp_path / "source", "bot_traffic", arrow_table("bot_traffic", rows * 2))

    feed = stream_bot_day_feed(
        spark, tmp_path / "source", tmp_path / "target"
    ).collect()
    expected = [
        ("a", day, "final", None, 2, 3, 0, 7),
        ("a", day, "correction", late.date(), 1, 0, 0, 0),
        ("b", day, "correction", late.date(), 1, 0, 0, 0),
        (None, day, "final", None, 1, 0, 5, 5),
    ]
    assert_same_rows(feed, expected)
    assert plans and not any("Exchange" in plan for plan in plans)


def test_empty_file_adds_no_rows_and_null_loaded_at_fails_query(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    deliver(source, "bot_traffic", arrow_table("bot_traffic", []))
    assert stream_bot_day_feed(spark, source, target).collect() == []

    row_without_loaded_at = {"tenant_id": "t", "event_date": date(2026, 3, 1)}
    deliver(source, "bot_traffic", arrow_table("bot_traffic", [row_without_loaded_at]))
    with pytest.raises(StreamingQueryException):
        stream_bot_day_feed(spark, source, target)
