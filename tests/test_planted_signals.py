"""Test that the ML jobs learn known patterns from a small synthetic dataset with edge cases.

Every third account is declining, and its falling endpoint count is the only predictive feature.
Even-numbered accounts buy FILTER and reject RELAY; odd-numbered accounts, which have low WAF
usage, do the opposite.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from accountlens.ml import churn, cross_sell, playbook
from accountlens.ml.churn_features import churn_features_prepared
from accountlens.ml.training import Grid
from accountlens.reports.catalogue import analyst_catalogue_run
from tests.comparing import column
from tests.datasets import write_tables

BUYERS, PROSPECTS = range(200), range(200, 220)
ONE_DAY_ONLY = 300
OWNS_EVERYTHING = 301
UNKNOWN = 999
GRID = Grid(trees=[2], learning_rates=[0.2], depths=[3])


def make_reading(account_id, day, **metrics):
    dates = {"observation_date": date(2026, 6, day), "loaded_at": datetime(2026, 7, 1)}
    return {"tenant_id": f"t{account_id}", "account_id": account_id, **dates, **metrics}


def telemetry():
    for account in (*BUYERS, *PROSPECTS):
        trend = -1 if account % 3 == 0 else 1
        for day in (5, 15, 25):
            waf_rules = 5 if account % 2 else 50
            yield make_reading(
                account, day, waf=waf_rules, endpoints=100 + trend * (day - 15)
            )
    yield from [make_reading(ONE_DAY_ONLY, 1)] * 3
    yield from (make_reading(UNKNOWN, 1, waf=1), make_reading(None, 1, waf=1))


def generate_closed_expansions():
    """Yield an (account_id, sku, is_won) tuple for each closed expansion deal."""
    for account in BUYERS:
        yield from (
            (account, "FILTER", account % 2 == 0),
            (account, "RELAY", account % 2 == 1),
        )
    yield from ((OWNS_EVERYTHING, "FILTER", True), (OWNS_EVERYTHING, "FILTER", False))
    yield from (
        (OWNS_EVERYTHING, "RELAY", True),
        (UNKNOWN, "UNLISTED", True),
        (None, None, True),
    )


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory):
    deals, lines = [], []
    for key, (account, sku, is_won) in enumerate(generate_closed_expansions()):
        stage = "Closed Won" if is_won else "Closed Lost"
        deals.append({"opportunity_id": key, "deal_type": "Expansion", "stage": stage})
        lines.append(
            {"line_id": key, "opportunity_id": key, "account_id": account, "sku": sku}
        )
    account_ids = (*BUYERS, *PROSPECTS, ONE_DAY_ONLY, OWNS_EVERYTHING)
    rows_by_table = {
        "accounts": [{"account_id": account} for account in account_ids],
        "products": [
            {
                "sku": "FILTER",
                "family": "Cloud",
                "line_type": "SaaS",
                "list_price": Decimal(900),
            },
            {"sku": "RELAY", "family": "Proxy"},
            {"sku": "SUP-GOLD"},
        ],
        "opportunities": deals,
        "opportunity_lines": lines,
        "telemetry_daily": list(telemetry()),
        "tenant_subscriptions": [
            {
                "tenant_id": "t",
                "account_id": account,
                "consumption_pattern": "Declining",
            }
            for account in range(0, PROSPECTS.stop, 3)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("company"), rows_by_table)


def test_churn_model_identifies_declining_accounts_in_holdout_set(spark, company):
    predictions_df = churn.churn_risk_scoring(spark, company, grid=GRID)
    patterns = column(predictions_df, "predicted_pattern", by="account_id")
    assert set(patterns) == {*BUYERS, *PROSPECTS, ONE_DAY_ONLY}
    holdout = {row.account_id for row in predictions_df.where("held_out").collect()} - {
        ONE_DAY_ONLY
    }
    assert len(holdout) > 20
    assert all(
        (patterns[account] == "At Risk") == (account % 3 == 0) for account in holdout
    )


def test_churn_feature_importance_ranks_endpoint_slope_first(spark, company):
    top_row = churn.churn_feature_importance(spark, company, grid=GRID).first()
    assert (top_row.feature, top_row.importance) == (
        "slope_endpoints",
        pytest.approx(1),
    )


def test_churn_evaluation_has_perfect_f1_on_separable_data(spark, company):
    metrics = churn.churn_model_evaluation(spark, company, grid=GRID).first()
    assert (metrics.total_rows, metrics.positive_rows, metrics.f1) == (222, 74, 1)


def test_prepared_features_preserve_nulls_and_scale_constants_to_zero(spark, company):
    prepared_df = churn_features_prepared(spark, company)
    values = {(row.account_id, row.feature): row.value for row in prepared_df.collect()}
    assert [values[account, "avg_waf"] for account in (0, UNKNOWN, ONE_DAY_ONLY)] == [
        1,
        0,
        None,
    ]
    assert [values[account, "slope_endpoints"] for account in (0, ONE_DAY_ONLY, 1)] == [
        0,
        0.5,
        1,
    ]
    assert (values[0, "avg_endpoints"], values[0, "avg_bot_txn"]) == (0, None)
    assert {feature for _, feature in values if feature.startswith("signal")} == {
        "signal_waf"
    }


def test_cross_sell_recommends_products_bought_by_similar_accounts(
    spark, company, tmp_path
):
    grid = Grid(trees=[8], learning_rates=[0.1], depths=[5])
    recs_df = cross_sell.cross_sell_recommendations(spark, company, tmp_path, grid=grid)
    top_skus = column(
        recs_df.where("priority_rank = 1"), "recommended_sku", by="account_id"
    )
    assert set(top_skus) == {*PROSPECTS, ONE_DAY_ONLY}
    assert all(
        top_skus[account] == ("RELAY" if account % 2 else "FILTER")
        for account in PROSPECTS
    )

    review_rows = playbook.recommendation_risk_review(
        spark, company, tmp_path
    ).collect()
    assert {row.recommendation_count for row in review_rows} == {2}
    declining_ids = {row.account_id for row in review_rows if row.is_declining}
    assert declining_ids == {account for account in PROSPECTS if account % 3 == 0}

    leads_df = playbook.top_expansion_leads(spark, company, tmp_path, account_id=201)
    assert column(leads_df, "recommended_sku", by="rank") == {1: "RELAY", 2: "FILTER"}


def test_catalogue_handles_mostly_null_columns(spark, company):
    row_counts = column(analyst_catalogue_run(spark, company), "row_count", by="report")
    assert (row_counts["account_dominant_signal"], row_counts["backlog_ageing"]) == (
        222,
        0,
    )
