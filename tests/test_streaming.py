"""Test that streaming results match batch results regardless of arrival order or restarts."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from accountlens import Tables, TableStore
from accountlens.jobs import load_equivalent_sql
from accountlens.operators.merging import sum_by_key
from accountlens.sources.staged import load_staged_tables
from accountlens.streaming import bot_traffic, revised_table, telemetry
from accountlens.streaming.runner import StreamTrigger
from accountlens.streaming.transcripts import (
    stream_topic_watch,
    stream_transcript_index,
)
from accountlens.transcripts.search import search_transcripts
from tests.comparing import assert_matches_sql, assert_same_rows, column
from tests.datasets import arrow_table, copy_tables, deliver, make_df

STREAMS = {
    telemetry.stream_telemetry_upsert: "telemetry_daily",
    telemetry.stream_rolling_signal: "telemetry_daily",
    telemetry.stream_signal_detections: "telemetry_daily",
    telemetry.stream_telemetry_gaps: "telemetry_daily",
    bot_traffic.stream_bot_traffic_ingest: "bot_traffic",
    bot_traffic.stream_daily_block_rate: "bot_traffic",
    stream_transcript_index: "call_files",
}


def inject_failure_after_write(monkeypatch):
    """Make a micro-batch fail after it writes to a table but before Spark commits the batch."""

    def wrap_with_failure(write):
        def write_then_fail(store, name, *args):
            result = write(store, name, *args)
            if not name.startswith("_"):
                raise RuntimeError("stopped for the test")
            return result

        return write_then_fail

    for method in ("replace", "replace_partitions"):
        monkeypatch.setattr(
            TableStore, method, wrap_with_failure(getattr(TableStore, method))
        )


def deliver_readings(source_dir, *readings, accounts=(1,)):
    rows = [
        {
            "tenant_id": f"t{account_id}",
            "account_id": account_id,
            "observation_date": day,
            "waf": waf_rules,
            "loaded_at": datetime(2026, 7, 1),
        }
        for day, waf_rules in readings
        for account_id in accounts
    ]
    deliver(source_dir, "telemetry_daily", arrow_table("telemetry_daily", rows))


def test_first_batch_retry_does_not_double_count(
    spark, tiny_dir, tmp_path, monkeypatch
):
    stream = bot_traffic.stream_daily_block_rate
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_after_write(patch)
        stream(spark, tiny_dir, tmp_path)
    assert_matches_sql(
        stream(spark, tiny_dir, tmp_path), tiny_dir, load_equivalent_sql(stream)
    )


def test_date_partitioned_table_supports_batch_and_streaming_reads(spark, tmp_path):
    landing = tmp_path / "landing"
    raw = tmp_path / "raw"
    deliver_readings(landing, (date(2026, 3, 1), 30), (date(2026, 3, 2), 10))
    load_staged_tables(spark, landing, raw, tables=["telemetry_daily"], by_date=True)
    assert (raw / "telemetry_daily" / "observation_date=2026-03-02").is_dir()

    staged, loaded = (Tables.in_folder(spark, folder) for folder in (landing, raw))
    assert_same_rows(loaded.telemetry_daily.collect(), staged.telemetry_daily.collect())
    means = column(
        telemetry.stream_rolling_signal(spark, raw), "avg_waf", by="observation_date"
    )
    assert means == {date(2026, 3, 1): 30, date(2026, 3, 2): 20}


def test_continuous_stream_writes_gaps_table_while_running(spark, tiny_dir, tmp_path):
    options = {
        "as_of": lambda: date(2026, 8, 1),
        "pace": StreamTrigger(every="1 second"),
    }
    store = TableStore(spark, tmp_path)
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            telemetry.stream_telemetry_gaps, spark, tiny_dir, tmp_path, **options
        )
        while not any(query.lastProgress for query in spark.streams.active):
            if future.done() or time.monotonic() > deadline:
                break
            time.sleep(0.2)
        written_while_running = (
            store.is_complete("telemetry_gaps") and not future.done()
        )
        for query in spark.streams.active:
            query.stop()
    assert written_while_running
    assert future.result().count() > 0


def test_late_row_retracts_detection(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    deliver_readings(source, (date(2026, 3, 1), 30))
    detections = telemetry.stream_signal_detections(spark, source, target)
    assert detections.collect() == [(1, date(2026, 3, 1), "waf", None, 30)]

    deliver_readings(source, (date(2025, 12, 31), 0))
    assert telemetry.stream_signal_detections(spark, source, target).count() == 1
    deliver_readings(source, (date(2026, 1, 1), 0))
    assert telemetry.stream_signal_detections(spark, source, target).count() == 0


def test_batch_reads_earlier_months_without_rewriting_them(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    deliver_readings(source, (date(2026, 1, 1), 10))
    telemetry.stream_rolling_signal(spark, source, target)
    january_files = set(target.rglob("*.parquet"))

    deliver_readings(source, (date(2026, 3, 1), 50))
    means = telemetry.stream_rolling_signal(spark, source, target).orderBy(
        "observation_date"
    )
    assert means.select("window_rows", "avg_waf").collect() == [(1, 10), (2, 30)]
    assert january_files and january_files < set(target.rglob("*.parquet"))


@pytest.mark.parametrize(
    ("stream", "rows_written"),
    [
        (telemetry.stream_telemetry_upsert, 1),
        (telemetry.stream_telemetry_gaps, 1),
        # One daily totals row, plus the rolling means for June 28-30.
        (telemetry.stream_rolling_signal, 1 + 3),
        # One daily totals row, plus the signal clearing on June 28 and firing again on June 30.
        (telemetry.stream_signal_detections, 1 + 2),
    ],
)
def test_late_row_does_not_rewrite_other_accounts(
    spark, tiny_dir, tmp_path, stream, rows_written
):
    source = tmp_path / "source"
    target = tmp_path / "target"
    copy_tables(tiny_dir, source, "accounts", "tenant_subscriptions")
    deliver_readings(
        source, *((date(2026, 6, day), 26) for day in range(1, 31)), accounts=range(50)
    )
    stream(spark, source, target)
    old_files = set(target.rglob("*.parquet"))

    deliver_readings(source, (date(2026, 6, 28), -4))
    stream(spark, source, target)
    new_files = set(target.rglob("*.parquet")) - old_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == rows_written


def test_snapshot_compaction_is_idempotent_under_batch_replay(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revised_table, "BATCHES_PER_SNAPSHOT", 2)
    table = revised_table.MergeOnReadTable(
        "counts", "id bigint, n bigint", lambda df: sum_by_key(df.drop("batch"), ["id"])
    )
    store = TableStore(spark, tmp_path)
    expected = Counter()
    for batch_id, size in enumerate([0, 2, 3, 0, 1, 4, 2]):
        for _ in range(2):
            table.append(store, spark.range(size).selectExpr("id", "1L AS n"), batch_id)
        assert dict(table.read(store, before=batch_id).collect()) == expected
        expected.update(range(size))
        assert dict(table.read(store).collect()) == expected
    assert len(list((tmp_path / "counts").iterdir())) == 4


def test_snapshots_are_written_only_for_changed_months(spark, tmp_path):
    table = revised_table.MergeOnReadTable(
        "days", "day date, n int", revised_table.latest_revision("day"), dated_by="day"
    )
    store, expected = TableStore(spark, tmp_path), {}
    dates = [date(2025, 1, 1) + timedelta(days) for days in range(365)]
    interval = revised_table.BATCHES_PER_SNAPSHOT
    for batch_id in (0, 1, interval, interval + 1, 2 * interval + 1):
        old_files = set(tmp_path.rglob("*.parquet"))
        updates = dict.fromkeys(
            [date(2025, 2, 1 + batch_id % 28)] if batch_id else dates, batch_id
        )
        table.append(store, make_df(spark, updates.items(), table.schema), batch_id)
        expected |= updates
        changed_months = {
            file.parent.name for file in set(tmp_path.rglob("*.parquet")) ^ old_files
        }
        assert batch_id == 0 or changed_months == {"month=2025-02-01"}
    assert dict(table.read(store).collect()) == expected
    assert len(list(tmp_path.glob("days/snapshot-2025-02-01-*"))) == 2


def test_topic_watch_with_late_calls_matches_single_run(
    spark, sample_dir, tmp_path, monkeypatch
):
    source = tmp_path / "source"
    target = tmp_path / "target"
    topics = ["Reorg", "unheardof"]
    calls = pq.read_table(sample_dir / "call_files.parquet")
    deliver(source, "call_files", calls.slice(0, 60))
    stream_transcript_index(spark, source, target)
    deliver(source, "call_files", calls.slice(50))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_after_write(patch)
        stream_topic_watch(spark, source, target, topics=topics)

    hits = stream_topic_watch(spark, source, target, topics=topics).collect()
    assert_same_rows(
        hits, stream_topic_watch(spark, sample_dir, topics=topics).collect()
    )
    hit_counts = Counter((hit.request_id, hit.wording, hit.score > 0) for hit in hits)
    assert hit_counts == {
        (1, "same", True): 5,
        (1, "other", True): 5,
        (2, "other", False): 5,
    }


def test_gaps_increase_as_time_advances_without_new_data(spark, tiny_dir, tmp_path):
    initial_count = telemetry.stream_telemetry_gaps(spark, tiny_dir, tmp_path).count()
    later_df = telemetry.stream_telemetry_gaps(
        spark, tiny_dir, tmp_path, as_of=date(2026, 8, 1)
    )
    assert later_df.count() > initial_count


def test_duplicate_call_is_indexed_once_and_searchable(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    uploaded_at = datetime(2026, 1, 2)
    call = {
        "file_path": "Oak_2026-01-01.txt",
        "modified_at": uploaded_at,
        "content": "A a",
    }
    for _ in range(2):
        deliver(source, "call_files", arrow_table("call_files", [call, call]))
        vocabulary = stream_transcript_index(spark, source, target)
        assert vocabulary.collect() == [("a", 1, 2, uploaded_at)]
    assert (
        search_transcripts(spark, source, target, text="a").first().account_name
        == "Oak"
    )


def test_uploaded_text_files_are_indexed_incrementally(spark, tmp_path):
    uploads = tmp_path / "uploads"
    target = tmp_path / "target"
    (uploads / "june").mkdir(parents=True)
    # Both transcripts are synthetic test data.
    for name, text in {
        "Oak Inc_2026-06-01.txt": "Zoë",
        "Elm_2026-06-02.txt": "ZOË\nlate",
    }.items():
        (uploads / "june" / name).write_bytes(text.encode())
        vocabulary = stream_transcript_index(
            spark, uploads, target, from_text_files=True
        )
    assert column(vocabulary, "files", by="term") == {"zoë": 2, "late": 1}
    hit = search_transcripts(
        spark, uploads, target, text="zoë", from_text_files=True
    ).first()
    assert (hit.file_path, hit.call_date) == (
        "june/Oak Inc_2026-06-01.txt",
        date(2026, 6, 1),
    )
