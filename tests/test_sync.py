"""Tests for the CRM and ticket tracker outboxes and for case number write-back."""

from datetime import date, datetime

import pytest

from accountlens import TableStore
from accountlens.sync.crm import (
    crm_case_comments,
    crm_case_sync,
    crm_proactive_cases,
    upsert_crm_accounts,
)
from accountlens.sync.tracker import ticket_tracker_sync, write_back_case_numbers
from tests.comparing import assert_same_rows, column
from tests.datasets import make_df

# The companies and case titles in this module are synthetic test data.
SPECIAL_CHARS_TITLE = ' "quoted" \\ back\r\nslash   🙂' + "é" * 300


@pytest.fixture
def source(make_source):
    def make_case(case_id, case_num, account_id, status, title=None):
        fields = {
            "case_num": case_num,
            "account_id": account_id,
            "status": status,
            "title": title,
        }
        return {"case_id": case_id, **fields}

    def make_reading(account_id):
        time_fields = {
            "observation_date": date(2026, 6, 1),
            "loaded_at": datetime(2026, 6, 2),
        }
        return {"tenant_id": "t", "account_id": account_id, **time_fields}

    names = {1: "Alder", 2: "Alder", 3: "Birch", 4: None}
    return make_source(
        accounts=[
            {"account_id": key, "account_name": name} for key, name in names.items()
        ],
        telemetry_daily=[
            make_reading(account_id) for account_id in (1, 1, 2, 3, 4, 99)
        ],
        support_cases=[
            make_case(1, "C-1", 1, "Open", SPECIAL_CHARS_TITLE),
            make_case(2, "0002", 1, "Closed"),
            make_case(3, "TKT-3", 3, None),
            make_case(4, "C-4", 99, "Open"),
            make_case(5, None, 3, "Open"),
        ],
    )


def collect_case_ids(df):
    return sorted(row.case_id for row in df.collect())


def test_crm_resume_skips_sent_cases_and_reports_orphans(spark, source, tmp_path):
    assert collect_case_ids(crm_case_sync(spark, source, tmp_path, mode="full")) == [
        1,
        2,
        3,
        5,
    ]
    outbox = crm_case_sync(spark, source, tmp_path)
    assert column(outbox, "subject", by="case_id") == {
        1: SPECIAL_CHARS_TITLE[:255],
        3: "",
    }
    assert collect_case_ids(TableStore(spark, tmp_path).read("crm_skipped_cases")) == [
        4
    ]


def test_rejects_unknown_mode(spark, source):
    with pytest.raises(ValueError, match="mode"):
        crm_case_sync(spark, source, mode="everything")


def test_tickets_round_trip_through_json_and_are_partitioned_by_batch(
    spark, source, tmp_path
):
    assert collect_case_ids(
        ticket_tracker_sync(spark, source, tmp_path, mode="full")
    ) == [1, 2, 3, 5]
    tickets = ticket_tracker_sync(spark, source, tmp_path)
    assert column(tickets, "description", by="case_id")[1].endswith(
        f"Issue: {SPECIAL_CHARS_TITLE}"
    )
    for batch, expected in {"open": [1], "closed": [2]}.items():
        assert (
            collect_case_ids(
                spark.read.json(f"{tmp_path}/tracker_outbox/batch={batch}")
            )
            == expected
        )


def test_account_upsert_is_idempotent(spark, source, tmp_path):
    existing = make_df(
        spark, [("Birch",), ("Birch",), ("Cedar",), (None,)], "account_name string"
    )
    other_rows = [("Birch", "matched", 1, 3), ("Cedar", "untouched", 0, None)]
    for action in ("created", "matched"):
        result = upsert_crm_accounts(spark, source, tmp_path, existing=existing)
        assert_same_rows(result.collect(), [("Alder", action, 2, 1), *other_rows])


def test_receipts_accumulate_and_update_flat_table(spark, source, tmp_path):
    def write_back(*receipts):
        receipts_df = make_df(spark, receipts, "case_id bigint, case_num string")
        return write_back_case_numbers(spark, source, tmp_path, receipts=receipts_df)

    write_back((1, "TKT-1"), (4, None), (77, "TKT-77"))
    merged_df = write_back((5, "TKT-5"), (5, "TKT-5"))
    expected = {1: "TKT-1", 2: "0002", 3: "TKT-3", 4: "C-4", 5: "TKT-5"}
    assert_same_rows(
        merged_df.select("case_id", "case_num").collect(), list(expected.items())
    )
    assert collect_case_ids(merged_df.where("renumbered")) == [1, 5]
    flat_df = TableStore(spark, tmp_path).read("case_flat")
    assert column(flat_df, "case_num", by="case_id") == expected


def test_write_back_handles_new_and_updated_source_rows(spark, make_source, tmp_path):
    def write_back(statuses, *receipts):
        rows = [
            {"case_id": id_, "case_num": f"C-{id_}", "status": s}
            for id_, s in statuses.items()
        ]
        receipts_df = make_df(spark, receipts, "case_id bigint, case_num string")
        write_back_case_numbers(
            spark, make_source(support_cases=rows), tmp_path, receipts=receipts_df
        )

    store = TableStore(spark, tmp_path)
    write_back({1: "Open", 2: "Open"}, (1, "TKT-1"), (2, "TKT-9"), (3, "TKT-3"))
    assert store.read("unmatched_receipts").collect() == [(3, "TKT-3")]

    write_back({1: "Closed", 2: "Open", 3: "Open", 4: "Open"}, (1, None), (2, "TKT-2"))
    expected = [
        (1, "TKT-1", "Closed"),
        (2, "TKT-2", "Open"),
        (3, "TKT-3", "Open"),
        (4, "C-4", "Open"),
    ]
    for table in ("support_cases", "case_flat"):
        assert_same_rows(
            store.read(table).select("case_id", "case_num", "status").collect(),
            expected,
        )
    assert store.read("unmatched_receipts").isEmpty()


def test_elevated_signal_creates_case_or_comments_but_not_both(
    spark, make_source, tmp_path
):
    zone_counts = {date(2026, 6, 28): 7, date(2026, 6, 29): 7, date(2026, 6, 30): 8}
    cases = [
        (1, 1, "Closed", "01"),
        (2, 2, "Waiting on Customer", "02"),
        (3, 2, "Open", None),
    ]
    source = make_source(
        accounts=[{"account_id": 1}, {"account_id": 2}],
        telemetry_daily=[
            {
                "tenant_id": "t",
                "account_id": account_id,
                "observation_date": day,
                "dns_zones": count,
                "loaded_at": datetime(2026, 7, 1),
            }
            for account_id in (1, 2, 99)
            for day, count in zone_counts.items()
        ],
        support_cases=[
            dict(
                zip(("case_id", "account_id", "status", "case_num"), case),
                sku="CLD-DNS",
            )
            for case in cases
        ],
    )
    finding = (
        "Elevated dns signal: the recent mean of dns_zones is 7.3333 against a threshold of 7, "
        "and changes by 0.5000 a day."
    )
    requests = column(
        crm_proactive_cases(spark, source), "description", by="request_key"
    )
    assert requests == {"2026-07/1/dns": f"{finding} Earlier cases of this kind: 1."}

    for _ in range(2):
        comments = crm_case_comments(spark, source, tmp_path)
        assert column(comments, "comment", by="case_id") == {2: finding, 3: finding}
        assert collect_case_ids(
            TableStore(spark, tmp_path).read("crm_comment_outbox")
        ) == [2]
