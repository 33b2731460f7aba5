"""Day-by-day tests of the streaming feedback loop and daily run against hand-computed results."""

from datetime import date, datetime

from accountlens import TableStore
from accountlens.reports.alerts import alert_feedback_rates, signal_threshold_tuning
from accountlens.streaming.feedback import (
    find_late_confirmations,
    stream_alert_outcomes,
)
from accountlens.streaming.telemetry import stream_signal_detections
from accountlens.sync.crm import crm_case_comments, crm_proactive_cases
from accountlens.sync.daily_run import proactive_support_run
from tests.datasets import arrow_table, deliver
from tests.stopping import stopped_after_writing


def deliver_detections(source, dates_by_account):
    rows = [
        {"tenant_id": "t", "account_id": account_id, "observation_date": day, "waf": 99}
        for account_id, day in dates_by_account.items()
    ]
    deliver(source, "telemetry_daily", arrow_table("telemetry_daily", rows))


def deliver_cases(source, *cases, sku="CLD-WAF"):
    rows = [
        {
            "case_id": case_id,
            "account_id": account_id,
            "created_at": created_at,
            "sku": sku,
        }
        for case_id, account_id, created_at in cases
    ]
    deliver(source, "support_cases", arrow_table("support_cases", rows))


def test_detections_resolve_exactly_once_across_runs_and_driver_failure(
    spark, tmp_path
):
    source = tmp_path / "source"
    target = tmp_path / "target"

    def run_stream(as_of):
        rows = stream_alert_outcomes(spark, source, target, as_of=as_of).collect()
        return {
            row.account_id: (row.outcome, row.case_id, row.lead_days) for row in rows
        }

    pending = ("pending", None, None)
    expired = ("expired", None, None)
    deliver_detections(
        source, {**dict.fromkeys([1, 2, 3], date(2026, 3, 1)), 4: date(2026, 3, 2)}
    )
    noon = datetime(2026, 3, 2, 12)
    deliver_cases(
        source, (12, 1, noon), (11, 1, noon), (10, 1, datetime(2026, 3, 1, 23, 59))
    )
    deliver_cases(source, (50, 5, datetime(2026, 1, 9)))
    deliver_cases(source, (30, 3, noon), sku="CLD-DNS")
    expected = {1: ("confirmed", 11, 1), 2: pending, 3: pending, 4: pending}
    assert run_stream(date(2026, 3, 10)) == expected

    # Account 5's detection arrives long after its case, and account 3 has no new events.
    deliver_detections(source, {5: date(2026, 1, 2)})
    deliver_cases(
        source, (13, 1, datetime(2026, 3, 20)), (20, 2, datetime(2026, 3, 31, 23, 59))
    )
    with stopped_after_writing("alert_outcomes"):
        run_stream(date(2026, 4, 1))
    expected |= {2: ("confirmed", 20, 30), 3: expired, 5: ("confirmed", 50, 7)}
    assert run_stream(date(2026, 4, 1)) == expected

    deliver_cases(source, (31, 3, noon), (40, 4, datetime(2026, 4, 2)))
    assert run_stream(date(2026, 7, 1)) == expected | {4: expired}
    store = TableStore(spark, target)
    assert sorted(row.account_id for row in store.read("alert_outcomes").collect()) == [
        *expected
    ]
    assert [row.case_id for row in find_late_confirmations(store).collect()] == [31]
    checkpoint = store.path("alert_outcomes_inputs/_checkpoints/alert_outcomes")
    for side in ("left", "right"):
        assert spark.read.format("statestore").load(checkpoint, joinSide=side).isEmpty()
