"""Test reports against hand-computed rows. All accounts, people, cases and deals are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from accountlens.jobs import all_jobs
from tests.comparing import assert_same_rows

P1 = "P1 - Critical"
P2 = "P2 - High"
P3 = "P3 - Medium"
P4 = "P4 - Low"


def records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def case(
    case_id,
    account_id,
    status,
    priorities,
    opened_at,
    responded_at=None,
    resolved_at=None,
):
    """Build a 2026 support case, using the cloud product for account 2, otherwise the appliance."""
    opened_at, responded_at, resolved_at = (
        timestamp and datetime.fromisoformat(f"2026-{timestamp}")
        for timestamp in (opened_at, responded_at, resolved_at)
    )
    return {
        "case_id": case_id,
        "account_id": account_id,
        "status": status,
        "initial_priority": priorities[0],
        "priority": priorities[-1],
        "product_name": "Cloud" if account_id == 2 else "Box",
        "sku": "CLD-1" if account_id == 2 else "APL-1",
        "area": "Software",
        "created_at": opened_at,
        "opened_at": opened_at,
        "first_response_at": responded_at,
        "resolved_at": resolved_at,
        "closed_at": resolved_at if status == "Closed" else None,
    }


TABLES = {
    "accounts": records(
        "account_id account_name region territory ae_user_id se_user_id",
        (1, "Alder", "West", "W1", "ae", "se"),
        (2, "Birch", "West", "W1", "ae", "se"),
        (3, "Cedar", "East", "E1", "ae", None),
        (4, "Alder", "East", None, None, None),
    ),
    "sales_users": records("user_id full_name", ("ae", "Ari Example")),
    # June 1st is a Monday. Cases 1, 2 and 5 took 240, 1,441 and 1,440 minutes to resolve.
    "support_cases": [
        case(1, 1, "Closed", [P1], "06-01 08:00", "06-01 09:00:59", "06-01 12:00:30"),
        case(2, 1, "Closed", [P3, P1], "06-01 08:00:59", "06-01 09:01", "06-02 08:01"),
        case(3, 1, "Open", [P2], "06-28 23:59"),
        case(4, 1, "Open", [P4, P2], "06-29 00:00"),
        case(5, 2, "Resolved", [P3], "01-01 10:00", None, "01-02 10:00"),
        case(6, None, None, [None], "06-22 10:00"),
    ],
    "opportunities": records(
        "opportunity_id account_id deal_type stage is_closed is_won amount arr",
        (
            1,
            1,
            "Renewal",
            "Closed Won",
            True,
            True,
            Decimal("1250000.50"),
            Decimal(700),
        ),
        (2, 1, "Expansion", "Closed Lost", True, False, Decimal("1.50"), Decimal(700)),
        (3, 1, "Expansion", "Negotiation", False, False, Decimal(900), Decimal(1400)),
        (4, 2, "Expansion", "Closed Lost", True, False, None, Decimal(0)),
        (5, 2, "Expansion", None, True, None, Decimal(999), None),
        (6, 99, "Expansion", "Closed Lost", True, False, Decimal(5000), Decimal(5)),
    ),
    "install_base": records(
        "serial_num account_id family software_version",
        ("s1", 1, "Appliance", "1.0"),
        ("s1", 1, "Appliance", "1.0"),
        ("s2", 1, "Appliance", "1.0"),
        ("s3", 2, "Appliance", "1.0"),
        ("s4", 3, "Appliance", "1.0"),
        ("s5", 2, "Appliance", "2.0"),
        (None, 4, "Appliance", "2.0"),
    ),
    "tenant_subscriptions": records(
        "tenant_id account_id consumption_pattern utilization_pct",
        ("t1", 2, "Declining", Decimal(10)),
        ("t1", 2, "Declining", Decimal(10)),
        ("t2", 2, "Declining", Decimal(55)),
        ("t3", 3, "Stable", Decimal(30)),
    ),
}

EXAMPLES = {
    "weekday_case_load": (
        "day_name position cases_created high_pct",
        [("Mon", 1, 4, 75.0), ("Thu", 4, 1, 0.0), ("Sun", 7, 1, 100.0)],
    ),
    "escalation_audit": (
        "case_id finding hours_open response_min",
        [
            (2, "slow_response", 712, 61),
            (2, "escalated", 712, 61),
            (3, "stale", 49, None),
            (4, "escalated", 48, None),
        ],
    ),
    "case_drivers": (
        "product_name sub_area case_count affected_accounts avg_days_to_resolve",
        [("Box", None, 5, 1, (0 + 1 + 3 + 2 + 9) / 5)],
    ),
    "product_reliability_scorecard": (
        "product_name total_cases open_cases high_cases avg_resolution_hours sla_breach_pct",
        [("Box", 5, 2, 4, (240 + 1441) / 120, 50.0), ("Cloud", 1, 0, 0, 24.0, 0.0)],
    ),
    "customer_effort_by_account": (
        "account_id total_cases avg_days_open priority_changes repeat_caller one_day_pct",
        [(1, 4, (0 + 1 + 3 + 2) / 4, 2, False, 50.0)],
    ),
    "team_workload": (
        "region ae_name se_name accounts_covered total_cases open_high_cases cases_per_account",
        [
            ("West", "Ari Example", None, 2, 5, 2, 2.5),
            ("East", "Ari Example", None, 1, 0, 0, 0.0),
        ],
    ),
    "cases_per_asset_top": (
        "rank account_id total_cases installed_assets cases_per_asset",
        [(1, 1, 4, 2, 2.0), (2, 2, 1, 2, 0.5), (3, 3, 0, 1, 0.0), (4, 4, 0, 0, None)],
    ),
    "version_case_rates": (
        "software_version deployed case_count appliance_cases case_rate_pct",
        [("1.0", 4, 5, 4, 125.0)],
    ),
    "account_deal_history": (
        "opportunity_id result amount_text position",
        [
            (1, "Won", "$1,250,000", 1),
            (2, "Lost", "$2", 2),
            (5, "Lost", "$999", 1),
            (4, "Lost", None, 2),
        ],
    ),
    "support_cost_vs_arr": (
        "account_id support_cost account_arr cost_pct_of_arr won_arr_per_case",
        [
            (1, 1400, Decimal(2800), 50.0, 175.0),
            (2, 350, Decimal(0), None, None),
            (3, 0, None, None, None),
            (4, 0, None, None, None),
        ],
    ),
    "churn_risk_indicators": (
        "account_id consumption_pattern recent_cases avg_utilization lost_deals",
        [(1, None, 4, None, 1), (2, "Declining", 0, 25.0, 1)],
    ),
    "semantic_failed_expansions": (
        "rank opportunity_id account_name",
        [(1, 2, "Alder"), (2, 4, "Birch")],
    ),
    "account_lifecycle_summary": (
        "account_id ae_name lifetime_cases open_cases lost_deals lost_amount peak_utilization",
        [
            (1, "Ari Example", 4, 2, 1, Decimal("1.50"), None),
            (2, "Ari Example", 1, 0, 1, None, Decimal(55)),
        ],
    ),
    "top_accounts_rankings": (
        "measure rank account_id value",
        [
            ("open_cases", 1, 1, Decimal(2)),
            ("sla_breaches", 1, 1, Decimal(1)),
            ("arr", 1, 1, Decimal(2800)),
        ],
    ),
}

# The dashboard's 90-day lookback window starts on April 2nd.
FIRST_DAY = date(2026, 4, 2)
LAST_DAY = date(2026, 6, 30)
NOW = datetime(2026, 7, 1)

DASHBOARD_TABLES = TABLES | {
    "products": records("sku product_name", ("APL-1", "Box")),
    "opportunity_lines": records(
        "line_id opportunity_id account_id sku total_price",
        (1, 1, 1, "APL-1", Decimal(100)),
        (2, 2, 1, "APL-1", Decimal(-30)),
        (3, 3, 1, None, Decimal(5)),
        (4, 4, 2, "UNLISTED", None),
    ),
    "install_base": records(
        "serial_num account_id sku service_end_at",
        ("s1", 1, "APL-1", NOW),
        ("s1", 1, "APL-1", NOW),
        ("s2", 1, "APL-1", datetime(2026, 6, 30, 23, 59)),
        (None, 3, "APL-1", None),
        ("s9", 99, "APL-1", NOW),
    ),
    "telemetry_daily": records(
        "tenant_id account_id observation_date waf http_lb loaded_at",
        ("t8", 1, date(2026, 4, 1), 0, 0, NOW),
        ("t8", 1, FIRST_DAY, 20, None, NOW),
        ("t8", 1, FIRST_DAY, 20, None, NOW),
        ("t9", 1, FIRST_DAY, 38, 3, NOW),
        ("t1", 2, LAST_DAY, 25, None, NOW),
        ("t7", None, LAST_DAY, 99, 99, NOW),
    ),
}

DASHBOARD_EXAMPLES = {
    "account_overview": (
        "account_id revenue products open_cases resolved_cases open_amount win_rate_pct signal",
        [
            (1, Decimal(75), 1, 2, 0, Decimal(900), 50.0, "waf"),
            (2, Decimal(0), 1, 0, 1, Decimal(0), 0.0, "load-balancer"),
            (3, Decimal(0), 0, 0, 0, Decimal(0), 0.0, None),
            (4, Decimal(0), 0, 0, 0, Decimal(0), 0.0, None),
        ],
    ),
    "account_portfolio": (
        "account_id sku product_name investment deployed_units next_service_end",
        [
            (1, "APL-1", "Box", Decimal(70), 2, NOW),
            (2, "UNLISTED", None, Decimal(0), 0, None),
            (3, "APL-1", "Box", Decimal(0), 0, None),
        ],
    ),
    "account_usage_trend": (
        "account_id observation_date series value readings",
        [
            (1, FIRST_DAY, "Security Rules", 26.0, 3),
            (1, FIRST_DAY, "Load Balancers", 3.0, 1),
            (2, LAST_DAY, "Security Rules", 25.0, 1),
        ],
    ),
}


@pytest.mark.parametrize("report", EXAMPLES)
def test_report_matches_expected_rows(spark, make_source, report):
    columns, expected = EXAMPLES[report]
    result = all_jobs()[report](spark, make_source(**TABLES))
    assert_same_rows(result.select(*columns.split()).collect(), expected)


@pytest.mark.parametrize("panel", DASHBOARD_EXAMPLES)
def test_dashboard_panel_matches_expected_rows(spark, make_source, panel):
    columns, expected = DASHBOARD_EXAMPLES[panel]
    result = all_jobs()[panel](spark, make_source(**DASHBOARD_TABLES))
    assert_same_rows(result.select(*columns.split()).collect(), expected)
