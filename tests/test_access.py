"""Tests for row-level access control."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from accountlens import Tables
from accountlens.reports.access import (
    row_level_access_totals,
    filter_visible_rows,
    filter_visible_tables,
)
from accountlens.reports.case_volume import cases_by_area
from accountlens.transcripts.meaning import ask_transcripts
from accountlens.transcripts.search import search_for_all_users, search_transcripts
from tests.comparing import column

VISIBLE_CASES = {
    "executive": [1],
    "manager": [1, 2],
    "head": [1, 2, 3],
    "operations": [1, 2, 3, 4, 5, 6],
    "unplaced": [],
    "roleless": [],
}


@pytest.fixture
def tables(spark, make_source):
    now = datetime(2026, 6, 2)
    source = make_source(
        sales_users=[
            {"user_id": "executive", "role_name": "AE - West 1", "territory": "W2"},
            {"user_id": "manager", "role_name": "MGR - West 1", "territory": "W1"},
            {"user_id": "head", "role_name": "RVP - West", "region": "West"},
            {"user_id": "operations", "role_name": "OPS"},
            {"user_id": "unplaced", "role_name": "MGR - Nowhere"},
            {"user_id": "roleless", "region": "West"},
        ],
        accounts=[
            {
                "account_id": 1,
                "account_name": "A&B Ltd.",
                "territory": "W1",
                "region": "West",
                "ae_user_id": "executive",
                "csm_user_id": "executive",
            },
            {
                "account_id": 2,
                "territory": "W1",
                "region": "West",
                "se_user_id": "roleless",
            },
            {"account_id": 3, "territory": "W2", "region": "West"},
            {"account_id": 4},
        ],
        support_cases=[
            {"case_id": case_id, "account_id": account_id}
            for case_id, account_id in enumerate([1, 2, 3, 4, 99, None], 1)
        ],
        tenant_subscriptions=[
            {"tenant_id": f"t{key}", "account_id": key} for key in (1, 1, 2)
        ],
        bot_traffic=[
            {"tenant_id": tenant, "event_date": date(2026, 6, 1), "loaded_at": now}
            for tenant in ("t1", "t2")
        ],
        call_files=[
            {"file_path": path, "modified_at": now, "content": "an outage"}
            for path in ("x/AandB_Ltd_2026-06-01.txt", "x/Other_2026-06-01.txt")
        ],
    )
    return Tables.in_folder(spark, source)


@pytest.mark.parametrize(
    ("user", "expected"), [*VISIBLE_CASES.items(), ("stranger", [])]
)
def test_filters_rows_by_user_role(tables, user, expected):
    visible_df = filter_visible_rows(tables.support_cases, tables, user)
    assert visible_df.columns == tables.support_cases.columns
    assert sorted(row.case_id for row in visible_df.collect()) == expected


def test_access_totals_match_visible_row_counts(spark, tables):
    totals = column(row_level_access_totals(spark, tables), "cases", by="user_id")
    assert totals == {user: len(cases) for user, cases in VISIBLE_CASES.items()}


def test_access_filter_applies_to_all_tables_and_reports(spark, tables):
    restricted = filter_visible_tables(tables, "executive")
    assert cases_by_area(spark, restricted).first().total_cases == 1
    assert restricted.bot_traffic.select("tenant_id").collect() == [("t1",)]
    assert restricted.call_files.select("file_path").collect() == [
        ("x/AandB_Ltd_2026-06-01.txt",)
    ]


@pytest.mark.parametrize(
    ("search", "request_"),
    [
        (search_transcripts, {"text": "outage"}),
        (ask_transcripts, {"question": "Any downtime?"}),
    ],
)
def test_shared_index_filters_by_user_and_ingests_new_calls(
    spark, tables, tmp_path, search, request_
):
    def get_scores(source, **options):
        return column(
            search(spark, source, tmp_path, **request_, **options),
            "score",
            by="file_path",
        )

    visible = get_scores(filter_visible_tables(tables, "executive"))
    unfiltered = get_scores(tables)
    assert (
        list(visible) == ["x/AandB_Ltd_2026-06-01.txt"]
        and visible.items() < unfiltered.items()
    )

    new_df = tables.call_files.withColumn(
        "file_path", F.regexp_replace("file_path", "^x", "y")
    )
    updated = tables.replacing(call_files=tables.call_files.union(new_df))
    assert set(get_scores(updated, user_id="executive")) == {
        *visible,
        "y/AandB_Ltd_2026-06-01.txt",
    }


def test_search_for_all_users_counts_visible_matches(spark, tables):
    matches = column(
        search_for_all_users(spark, tables, text="OUTAGE"), "visible_matches", "user_id"
    )
    assert matches == {"executive": 1, "manager": 1, "head": 1, "operations": 2}
