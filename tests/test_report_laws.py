"""Test reports on small synthetic inputs against hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

from accountlens.builds.deals import quotes_build
from accountlens.builds.support import (
    case_dedup_first_per_month,
    case_metrics_build,
    rma_orders_build,
)
from accountlens.builds.usage import monthly_usage_build
from accountlens.ml import prior_features
from accountlens.ml.prior_features import expansion_deal_prior_features
from accountlens.reports.account_health import (
    account_family_rollup,
    account_risk_scorecard,
)
from accountlens.reports.alerts import alert_feedback_rates
from accountlens.reports.attacks import (
    bot_block_anomalies,
    bot_blocks_vs_cases,
    security_cases_near_telemetry,
)
from accountlens.reports.case_volume import backlog_ageing, monthly_case_trend
from accountlens.reports.growth import appliance_accounts_without_cloud
from accountlens.reports.install_base import expiring_service_open_cases
from accountlens.reports.reconciliation import workload_reconciliation
from accountlens.reports.revenue import (
    open_cases_with_open_deals,
    renewal_win_rate_by_p1,
    revenue_at_risk,
)
from accountlens.reports.service_levels import sla_by_priority
from accountlens.reports.signals import account_dominant_signal
from accountlens.reports.usage import entitlement_pressure, heavy_users_without_cases
from tests.comparing import assert_same_rows, physical_plan

CRITICAL, HIGH = "P1 - Critical", "P2 - High"
LOADED_AT = datetime(2026, 7, 1)


def table(columns, *rows, numbered=None, **constants):
    """Build row dicts from tuples, adding constant columns and an optional sequential ID column."""
    return [
        dict(zip(columns.split(), row), **constants)
        | ({numbered: row_id} if numbered else {})
        for row_id, row in enumerate(rows, 1)
    ]


def telemetry(columns, *rows, **constants):
    return table(columns, *rows, tenant_id="t", loaded_at=LOADED_AT, **constants)


def at(hour, minute=0, second=0):
    return datetime(2026, 6, 1, hour, minute, second)


def test_scorecard_counts_each_case_once_with_multiple_subscriptions(
    spark, make_source
):
    source = make_source(
        accounts=table("account_name", ["Oak"], ["Elm"], numbered="account_id"),
        support_cases=table(
            "account_id status priority opened_at resolved_at",
            (1, "Waiting on Customer", HIGH, at(8), None),
            (1, "Closed ", CRITICAL, at(8, 0, 59), at(12, 1)),
            (1, "Resolved", CRITICAL, at(8), at(11, 59, 59)),
            (1, None, None, None, None),
            (2, "Closed", CRITICAL, at(8), at(20)),
            numbered="case_id",
        ),
        tenant_subscriptions=table(
            "consumption_pattern utilization_pct",
            ("Stable", Decimal(40)),
            ("Declining", Decimal(90)),
            (None, None),
            tenant_id="t",
            account_id=1,
        ),
    )
    expected = [(1, "Oak", None, None, 2, 4, 4.0, 1, "Stable", 90)]
    assert_same_rows(account_risk_scorecard(spark, source).collect(), expected)


def test_sla_target_includes_its_last_minute(spark, make_source):
    cases = table(
        "priority opened_at first_response_at resolved_at",
        (CRITICAL, at(8), at(8, 10), at(12, 0, 59)),
        (CRITICAL, at(8, 0, 59), None, at(12, 1)),
        (CRITICAL, at(8), at(9), None),
        (None, at(8), None, at(7)),
        numbered="case_id",
    )
    expected = [
        (CRITICAL, 2, 1, 1, 50.0, 10.0, 481 / 120),
        (None, 1, 1, 0, 100.0, None, -1.0),
    ]
    assert_same_rows(
        sla_by_priority(spark, make_source(support_cases=cases)).collect(), expected
    )


def test_monthly_trend_compares_with_previous_month_with_cases(spark, make_source):
    source = make_source(
        support_cases=table(
            "created_at priority",
            (datetime(2026, 3, 31, 23, 59), HIGH),
            (datetime(2026, 3, 1), None),
            *[(at(0), CRITICAL)] * 3,
            (None, HIGH),
            numbered="case_id",
        ),
        telemetry_daily=telemetry(
            "observation_date bot_txn waf",
            *[(date(2026, 3, 5), 10, None)] * 2,
            (date(2026, 3, 6), 40, 3),
            (date(2026, 5, 6), 999, 999),
        ),
    )
    expected = [
        (date(2026, 3, 1), 2, 1, 20.0, 3.0, None, None, None, None, None),
        (date(2026, 6, 1), 3, 3, None, None, None, 2, 20.0, 3.0, 50.0),
    ]
    assert_same_rows(monthly_case_trend(spark, source).collect(), expected)


def test_monthly_usage_keeps_duplicate_readings_but_deduplicates_billing_rows(
    spark, make_source
):
    june = date(2026, 6, 1)
    source = make_source(
        telemetry_daily=telemetry(
            "observation_date waf sites",
            *[(june, 10, None)] * 2,
            (date(2026, 6, 30), 40, 2),
        ),
        usage_monthly=table(
            "feature entitled_qty months_left",
            ("waf", Decimal(50), 3),
            ("waf", Decimal(80), 7),
            ("sites", Decimal(0), None),
            ("tcp_lb", Decimal(5), 1),
            tenant_id="t",
            month_start=june,
        ),
    )
    expected = [
        ("t", june, "waf", 2, 20.0, 40, Decimal("80.00"), 3, 25.0),
        ("t", june, "sites", 1, 2.0, 2, Decimal("0.00"), None, None),
    ]
    assert_same_rows(monthly_usage_build(spark, source).collect(), expected)


def test_case_and_subscription_joins_do_not_fan_out_bot_blocks(spark, make_source):
    source = make_source(
        accounts=table(
            "account_name", ["Oak"], ["Elm"], ["Ash"], numbered="account_id"
        ),
        support_cases=table(
            "account_id",
            [1],
            [1],
            [2],
            [3],
            numbered="case_id",
            sub_area="Bot Management",
        ),
        tenant_subscriptions=table(
            "tenant_id account_id", ("a", 1), ("a", 1), ("a", 2), ("b", 3)
        ),
        bot_traffic=table(
            "action_type txn_count",
            *[("block", 7)] * 2,
            ("BLOCK", 100),
            ("block", None),
            tenant_id="a",
            event_date=date(2026, 6, 1),
            loaded_at=LOADED_AT,
        ),
    )
    expected = [(1, "Oak", 2, 14), (2, "Elm", 1, 14)]
    assert_same_rows(bot_blocks_vs_cases(spark, source).collect(), expected)


def test_revenue_at_risk_counts_each_deal_once(spark, make_source):
    source = make_source(
        accounts=table(
            "account_name", ["Busy"], ["Weak"], ["Calm"], numbered="account_id"
        ),
        support_cases=table(
            "account_id", *[[1]] * 6, [2], *[[3]] * 5, numbered="case_id", status="Open"
        ),
        tenant_subscriptions=table(
            "account_id consumption_pattern",
            *[(1, "Stable"), (1, "Growing"), (2, "New")],
            tenant_id="t",
        ),
        opportunities=table(
            "close_date arr",
            *[(date(2025, 7, 1), Decimal(100))] * 2,
            (date(2025, 6, 30), Decimal(5)),
            numbered="opportunity_id",
            account_id=1,
        ),
    )
    expected = [(1, "Busy", None, 6, False, 200), (2, "Weak", None, 1, True, None)]
    assert_same_rows(revenue_at_risk(spark, source).collect(), expected)


def test_workload_reconciliation_flags_duplicate_names_and_territory_mismatches(
    spark, make_source
):
    source = make_source(
        accounts=table(
            "territory se_user_id",
            ("W1", "se"),
            ("W1", None),
            (None, "se"),
            numbered="account_id",
        ),
        sales_users=table("user_id territory", ("se", "W2")),
        support_cases=table(
            "account_id", [1], [1], [2], [3], [99], numbered="case_id", status="Open"
        ),
    )
    expected = [
        ("case_volume", 1, None, 4, 2, -2),
        ("case_volume", 2, None, 4, 1, -3),
        ("case_volume", 3, None, 4, 1, -3),
        ("territory_load", None, "W1", 0, 3, 3),
        ("territory_load", None, "W2", 2, 0, -2),
        ("territory_load", None, None, 1, 2, 1),
    ]
    assert_same_rows(workload_reconciliation(spark, source).collect(), expected)


def test_prior_features_exclude_own_deal_and_data_on_or_after_creation_date(
    spark, make_source
):
    may, june = datetime(2026, 5, 1), date(2026, 6, 1)
    source = make_source(
        accounts=table("account_id", [1]),
        products=table("sku family", ("A", "Proxy"), ("B", "Cloud"), ("C", "Cloud")),
        opportunities=table(
            "deal_type created_at close_date",
            ("New Business", may, date(2026, 5, 31)),
            ("New Business", may, june),
            ("Expansion", at(15), date(2026, 1, 1)),
            numbered="opportunity_id",
            stage="Closed Won",
        ),
        opportunity_lines=table(
            "opportunity_id sku",
            (1, "A"),
            (2, "B"),
            (3, "C"),
            numbered="line_id",
            account_id=1,
        ),
        support_cases=table(
            "created_at", [may], [at(9)], numbered="case_id", account_id=1
        ),
        telemetry_daily=telemetry(
            "observation_date waf",
            (date(2026, 4, 1), 900),
            (date(2026, 4, 2), 30),
            (june, 900),
            account_id=1,
        ),
    )
    features_df = expansion_deal_prior_features(spark, source).select(
        "candidate_sku",
        "as_of",
        "products_owned",
        "owns_same_family",
        "case_count",
        "avg_waf",
    )
    assert features_df.collect() == [("C", june, 1, 0, 1, 30.0)]


def test_prior_features_prefilter_telemetry_or_shuffle_it_once(
    spark, make_source, monkeypatch
):
    calls = []
    original_totals_before = prior_features.totals_before

    def spy_totals_before(cutoffs_df, daily_df, *args):
        if "day_rows" in daily_df.columns:
            row_count = sum(row.day_rows for row in daily_df.collect())
            calls.append((row_count, "Exchange" in physical_plan(daily_df)))
        return original_totals_before(cutoffs_df, daily_df, *args)

    monkeypatch.setattr(prior_features, "totals_before", spy_totals_before)
    start, end = date(2026, 4, 2), date(2026, 5, 31)
    included = (1, start, 30), (1, start, 30), (1, end, 0), (1, end, None)
    excluded = (
        (1, date(2025, 5, 31), 900),
        (1, None, 900),
        (2, end, 900),
        (None, end, 900),
    )
    source = make_source(
        accounts=table("account_id", [1], [2]),
        products=table("sku", ["A"]),
        opportunities=table(
            "opportunity_id",
            [1],
            deal_type="Expansion",
            stage="Closed Lost",
            created_at=at(15),
        ),
        opportunity_lines=table(
            "line_id", [1], opportunity_id=1, account_id=1, sku="A"
        ),
        telemetry_daily=telemetry(
            "account_id observation_date waf", *included, *excluded
        ),
    )
    assert expansion_deal_prior_features(spark, source).select("avg_waf").collect() == [
        (20.0,)
    ]
    assert calls == [(len(included), True)]

    monkeypatch.setattr(prior_features, "MAX_FILTERED_MOMENTS", 0)
    assert expansion_deal_prior_features(spark, source).select("avg_waf").collect() == [
        (20.0,)
    ]
    assert calls[1:] == [(7, False)]


def test_age_buckets_include_upper_bound_and_null_dates_go_in_oldest_bucket(
    spark, make_source
):
    opened_times = (
        [datetime(2026, 6, 24, 0, 1)],
        [datetime(2026, 6, 23, 23, 59)],
        [None],
    )
    cases = table("opened_at", *opened_times, numbered="case_id", status="open")
    expected = [("0-7 days", 1, 1, 7), ("8-14 days", 2, 1, 8), ("60+ days", 3, 1, None)]
    assert_same_rows(
        backlog_ageing(spark, make_source(support_cases=cases)).collect(), expected
    )


def test_bot_anomaly_requires_daily_block_rate_above_50_percent(spark, make_source):
    day = date(2026, 6, 1)
    traffic = table(
        "tenant_id action_type txn_count",
        *[("over", "block", 3)] * 2,
        ("over", "BLOCK", 4),
        ("half", "block", 50),
        ("half", "monitor", 50),
        ("idle", "block", None),
        event_date=day,
        loaded_at=LOADED_AT,
    )
    anomalies_df = bot_block_anomalies(spark, make_source(bot_traffic=traffic))
    assert anomalies_df.collect() == [(1, "over", day, 6, 0, 60.0)]


def test_case_dedup_keeps_lowest_id_and_treats_nulls_as_equal(spark, make_source):
    cases = (
        ("Down", at(9)),
        ("Down", at(8)),
        ("down", at(8)),
        (None, None),
        (None, None),
    )
    source = make_source(
        support_cases=table("title created_at", *cases, numbered="case_id")
    )
    deduped_df = case_dedup_first_per_month(spark, source).select("case_id", "filings")
    assert_same_rows(deduped_df.collect(), [(1, 2), (3, 1), (4, 2)])


def test_case_durations_count_minute_boundaries_and_can_be_negative(spark, make_source):
    timestamps = (at(10, 0, 59), at(10, 1), at(9, 59, 59), None)
    cases = table(
        "opened_at first_response_at resolved_at closed_at", timestamps, case_id=1
    )
    metrics_df = case_metrics_build(spark, make_source(support_cases=cases))
    assert metrics_df.collect() == [(1, None, 1, -1, None, -2881)]


def test_entitlement_pressure_requires_usage_above_80_percent_in_latest_month(
    spark, make_source
):
    june, hundred = date(2026, 6, 1), Decimal(100)
    usage = table(
        "month_start used_qty entitled_qty months_left",
        *[(june, Decimal("80.01"), hundred, 6)] * 2,
        (june, Decimal(120), hundred, None),
        (june, Decimal(80), hundred, 1),
        (june, hundred, Decimal(0), 1),
        (date(2026, 5, 1), hundred, hundred, 1),
        tenant_id="t",
        feature="waf",
    )
    rows = entitlement_pressure(spark, make_source(usage_monthly=usage)).collect()
    assert_same_rows(
        [row[-2:] for row in rows], [(80.01, True), (80.01, True), (120.0, False)]
    )


def test_anti_joins_ignore_null_account_ids(spark, make_source):
    source = make_source(
        accounts=table(
            "account_name", ["Oak"], ["Elm"], numbered="account_id", territory="W1"
        ),
        support_cases=table(
            "account_id", [2], [None], numbered="case_id", sku="APL-H100"
        ),
        tenant_subscriptions=table("account_id", [None], tenant_id="t"),
        telemetry_daily=telemetry(
            "account_id http_lb",
            *[(1, 21), (1, 21), (1, 20), (2, 99)],
            current_flag="Y",
            observation_date=date(2026, 6, 30),
        ),
    )
    assert heavy_users_without_cases(spark, source).collect() == [(1, 21, None, "Oak")]
    leads_df = appliance_accounts_without_cloud(spark, source)
    assert leads_df.collect() == [(2, "Elm", None, None, None, 1)]


def test_critical_case_joins_do_not_fan_out_renewals_or_open_deals(spark, make_source):
    source = make_source(
        accounts=table("account_id", [1]),
        support_cases=table(
            "case_id", [1], [2], account_id=1, priority=CRITICAL, status="Open"
        ),
        opportunities=table(
            "account_id is_closed is_won",
            *[(1, True, True), (1, True, None), (None, True, True)],
            *[(1, False, False)] * 3,
            numbered="opportunity_id",
            deal_type="Renewal",
            amount=Decimal(10),
        ),
    )
    expected = [("Has P1 Cases", 2, 1, 50.0), ("No P1 Cases", 1, 1, 100.0)]
    assert_same_rows(renewal_win_rate_by_p1(spark, source).collect(), expected)
    assert open_cases_with_open_deals(spark, source).collect() == [
        (1, None, 2, 3, 30, 10)
    ]


def test_family_rollup_stops_at_unknown_parent_and_returns_null_for_cycles(
    spark, make_source
):
    source = make_source(
        accounts=table(
            "parent_account_id", [99], [1], [2], [5], [4], [5], numbered="account_id"
        ),
        opportunities=table(
            "account_id arr", (3, Decimal(7)), opportunity_id=1, is_won=True
        ),
    )
    family = [
        (account_id, 1, account_id - 1, 3, Decimal("7.00"), 0)
        for account_id in (1, 2, 3)
    ]
    cycle = [(account_id, *[None] * 5) for account_id in (4, 5, 6)]
    assert_same_rows(account_family_rollup(spark, source).collect(), family + cycle)


def test_security_cases_match_telemetry_within_one_calendar_day(spark, make_source):
    days = [date(2026, 5, 30), date(2026, 5, 31), date(2026, 6, 2), date(2026, 6, 3)]
    source = make_source(
        accounts=table("account_id", [1]),
        support_cases=table(
            "created_at", [at(23)], case_id=1, account_id=1, sub_area="DDoS"
        ),
        telemetry_daily=telemetry(
            "observation_date bot_txn", *zip(days, [9, 5, 5, 9]), account_id=1
        ),
    )
    (row,) = security_cases_near_telemetry(spark, source).collect()
    assert row[-4:] == (2, 5, None, date(2026, 5, 31))


def test_service_expiry_window_ends_at_start_of_day_90_inclusive(spark, make_source):
    cutoff = datetime(2026, 9, 29)
    units = (
        ("S1", cutoff),
        ("S1", cutoff),
        (None, cutoff),
        ("S2", datetime(2026, 9, 29, 0, 1)),
    )
    source = make_source(
        accounts=table("account_id", [1]),
        support_cases=table("case_id", [1], account_id=1, priority=HIGH, status="Open"),
        install_base=table("serial_num service_end_at", *units, account_id=1),
    )
    (row,) = expiring_service_open_cases(spark, source).collect()
    assert row[-3:] == (1, cutoff, 90)


def test_alerts_match_cases_created_in_next_30_days(spark, make_source):
    case_times = [[datetime(2026, 5, day, 12)] for day in (1, 2, 31)] + [[at(0)]]
    source = make_source(
        telemetry_daily=telemetry(
            "account_id", [1], [2], waf=30, observation_date=date(2026, 5, 1)
        ),
        support_cases=table(
            "created_at", *case_times, numbered="case_id", account_id=1, sku="CLD-WAF"
        ),
    )
    rates = {
        row.signal: row[1:] for row in alert_feedback_rates(spark, source).collect()
    }
    assert (rates["waf"], rates["dns"]) == (
        (2, 1, 4, 2, 0.5, 0.5),
        (0, 0, 0, 0, None, None),
    )


def test_quotes_and_rma_orders_are_numbered_without_gaps(spark, make_source):
    source = make_source(
        accounts=table("account_id", [1]),
        opportunities=table(
            "stage is_closed is_won",
            *[
                ("Closed Lost", True, None),
                ("Discovery", False, False),
                ("Negotiation", None, True),
            ],
            numbered="opportunity_id",
        ),
        support_cases=table(
            "account_id", [1], [99], [1], numbered="case_id", area="Hardware"
        ),
    )
    quotes_df = quotes_build(spark, source).select(
        "opportunity_id", "quote_num", "status"
    )
    assert_same_rows(
        quotes_df.collect(), [(1, "QT00000001", "Draft"), (3, "QT00000002", "Accepted")]
    )
    orders_df = rma_orders_build(spark, source).select("case_id", "order_num")
    assert_same_rows(orders_df.collect(), [(1, "RMA000001"), (3, "RMA000002")])


def test_mean_equal_to_threshold_does_not_trigger_signal(spark, make_source):
    readings = telemetry(
        "account_id observation_date waf dns_zones",
        (1, date(2026, 5, 2), 25, 8),
        (1, date(2026, 5, 1), 999, 0),
        (2, date(2026, 6, 1), None, None),
    )
    rows = account_dominant_signal(
        spark, make_source(telemetry_daily=readings)
    ).collect()
    assert {row.account_id: row.dominant_signal for row in rows} == {
        1: "dns",
        2: "load-balancer",
    }
