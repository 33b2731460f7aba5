"""Tests for the output and idempotency of table builds."""

from datetime import date

from accountlens import Tables, TableStore
from accountlens.builds import assets, deals, support, teams, territories
from accountlens.builds.fiscal import fiscal_calendar_bookings
from accountlens.builds.rebuild import derived_tables_rebuild
from accountlens.jobs import load_equivalent_sql
from tests.comparing import assert_matches_sql, assert_same_rows, column

REBUILT_TABLES = {
    "case_metrics": support.case_metrics_build,
    "case_flat": support.case_flat_rebuild,
    "rma_orders": support.rma_orders_build,
    "customer_assets": assets.customer_assets_build,
    "line_items_flat": deals.line_items_flat_build,
    "deal_snapshots": deals.weekly_deal_snapshots,
    "quotes": deals.quotes_build,
    "territory_hierarchy": territories.territory_hierarchy_build,
    "territory_access": territories.territory_access_build,
}


def test_rebuild_overwrites_previous_output(spark, tiny_dir, sample_dir, tmp_path):
    deals.weekly_deal_snapshots(spark, sample_dir, tmp_path, as_of=date(2026, 6, 1))
    support.case_flat_rebuild(spark, sample_dir, tmp_path)
    derived_tables_rebuild(spark, tiny_dir, tmp_path)
    store = TableStore(spark, tmp_path)
    for table, job in REBUILT_TABLES.items():
        assert_matches_sql(store.read(table), tiny_dir, load_equivalent_sql(job))
    assert (
        store.read("workers").count()
        == Tables.in_folder(spark, tiny_dir).sales_users.count()
    )


def test_workers_maps_role_to_job_family(spark, make_source):
    roles = ["AE - West 1", "SE - East 2", "SDR - East 2", "MGR - West 1", None]
    users = [{"user_id": f"u{i}", "role_name": role} for i, role in enumerate(roles)]
    workers_df = teams.workers(Tables.in_folder(spark, make_source(sales_users=users)))
    assert column(workers_df, "job_family", by="employee_id") == {
        "EMP-00001": "Sales",
        "EMP-00002": "Pre-Sales Engineering",
        "EMP-00003": "Sales Development",
        "EMP-00004": "Sales Operations",
        "EMP-00005": "Sales Operations",
    }


def test_territory_update_is_idempotent_and_preserves_other_columns(
    spark, tiny_dir, tmp_path
):
    first = territories.territory_code_update(spark, tiny_dir, tmp_path).collect()
    assert_same_rows(
        territories.territory_code_update(spark, tiny_dir, tmp_path).collect(), first
    )
    accounts_df = Tables.in_folder(spark, tiny_dir).accounts
    stored_df = TableStore(spark, tmp_path).read("accounts")
    assert_same_rows(
        stored_df.select(*accounts_df.columns).collect(), accounts_df.collect()
    )


def test_territory_update_inserts_new_accounts(spark, make_source, tmp_path):
    def update_codes(*ids):
        source = make_source(
            accounts=[{"account_id": id_, "region": "West"} for id_ in ids]
        )
        updated_df = territories.territory_code_update(spark, source, tmp_path)
        return dict(updated_df.select("account_id", "territory_code").collect())

    # The MD5 digests of "1" and "2" begin with c4ca4238 and c81e728d.
    assert update_codes(1) == {1: f"AMER-West-00{0xC4CA4238 % 5 + 1}"}
    assert update_codes(1, 2)[2] == f"AMER-West-00{0xC81E728D % 5 + 1}"


def test_team_coverage_sums_to_assigned_account_count(spark, sample_dir, tmp_path):
    assigned_count = teams.account_team_assignment(spark, sample_dir, tmp_path).count()
    total_count = Tables.in_folder(spark, sample_dir).accounts.count()
    coverage = TableStore(spark, tmp_path).read("team_coverage").collect()
    assert sum(team.accounts for team in coverage) == assigned_count
    assert {team.coverage_pct for team in coverage} == {
        100 * assigned_count / total_count
    }


def test_weekly_snapshots_end_at_as_of_date(spark, make_source):
    source = make_source(
        accounts=[{"account_id": 1}],
        opportunities=[
            {
                "opportunity_id": 1,
                "account_id": 1,
                "stage": "Negotiation",
                "is_closed": False,
            }
        ],
        opportunity_lines=[{"line_id": 1, "opportunity_id": 1}],
    )
    sunday = date(2025, 3, 30)
    snapshots_df = deals.weekly_deal_snapshots(spark, source, as_of=sunday).orderBy(
        "snapshot_date"
    )
    stages = column(snapshots_df, "stage", by="snapshot_date")
    assert max(stages) == sunday
    expected = ["Discovery"] * 3 + ["Technical Evaluation"] * 4 + ["Negotiation"] * 5
    assert list(stages.values()) == expected


def test_fiscal_year_starts_in_february(spark, make_source, tmp_path):
    fiscal_calendar_bookings(spark, make_source(), tmp_path, as_of=date(2024, 2, 29))
    days = TableStore(spark, tmp_path).read("fiscal_calendar").collect()
    months = {day.calendar_date: day.fiscal_month for day in days}
    assert months[date(2024, 1, 31)] == "FY2024-M12"
    assert months[date(2024, 2, 29)] == "FY2025-M01"
    days_per_period = {"week": 7, "month": 29, "quarter": 29 + 31 + 30, "year": 366}
    for period, n_days in days_per_period.items():
        assert sum(day[f"is_current_{period}"] for day in days) == n_days
