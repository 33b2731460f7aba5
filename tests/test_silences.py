"""Silence episodes open by the clock alone, and follow rows in any order."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq

from accountlens import TableStore
from accountlens.jobs import load_equivalent_sql
from accountlens.streaming.silences import SILENCE_ALERT_SCHEMA, stream_silence_episodes
from tests.comparing import assert_matches_sql
from tests.datasets import arrow_table, copy_tables, deliver
from tests.stopping import stopped_after_writing


def test_an_episode_opens_alerts_closes_and_is_revised(spark, tmp_path):
    source = tmp_path / "source"
    store = TableStore(spark, tmp_path / "target")
    subscription = {"tenant_id": "t", "account_id": 1, "received_flag": "Y"}
    deliver(source, "accounts", arrow_table("accounts", [{"account_id": 1}]))
    deliver(
        source,
        "tenant_subscriptions",
        arrow_table("tenant_subscriptions", [subscription]),
    )

    def report(*days):
        rows = [
            {"tenant_id": tenant, "observation_date": date(2026, 3, day)}
            for day in days
            for tenant in ("t", "t", "unwatched")
        ]
        deliver(source, "telemetry_daily", arrow_table("telemetry_daily", rows))

    def episodes(today):
        rows = stream_silence_episodes(
            spark, source, store.folder, as_of=date(2026, 3, today)
        )
        return {row.last_observation.day: row[3:] for row in rows.collect()}

    def alerts():
        rows = store.read("silence_alerts", SILENCE_ALERT_SCHEMA).collect()
        return [
            (row.tenant_id, row.last_observation.day, row.alerted_on.day)
            for row in rows
        ]

    report(1, 3)
    assert episodes(today=4) == {1: (2, "closed", False)}
    assert episodes(today=10)[3] == (7, "open", False)
    assert alerts() == []
    assert episodes(today=11)[3] == (8, "open", True)
    assert alerts() == [("t", 3, 11)]

    report(2, 12, 15)
    assert episodes(today=16) == {3: (9, "closed", True), 12: (3, "closed", False)}
    assert alerts() == [("t", 3, 11)]


def test_episodes_survive_rows_in_any_order_and_a_stop(spark, tiny_dir, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    copy_tables(tiny_dir, source, "accounts", "tenant_subscriptions")
    rows = pq.read_table(tiny_dir / "telemetry_daily.parquet")
    delivery = np.random.default_rng(3).integers(3, size=len(rows))

    deliver(source, "telemetry_daily", rows.filter(delivery == 0))
    with stopped_after_writing("silence_episodes"):
        stream_silence_episodes(spark, source, target)
    for number in (1, 2):
        deliver(source, "telemetry_daily", rows.filter(delivery == number))
    result = stream_silence_episodes(spark, source, target, files_per_batch=1)
    assert_matches_sql(result, tiny_dir, load_equivalent_sql(stream_silence_episodes))
