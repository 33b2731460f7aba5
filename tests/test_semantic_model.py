"""Test queries against the sales and support semantic models."""

import pytest

from accountlens import Tables
from accountlens.plans.model import Dimension, Relationship, RequestError
from accountlens.plans.sales import sales_model
from accountlens.plans.support import query_support_model
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def model(spark, rough_dir):
    return sales_model(Tables.in_folder(spark, rough_dir))


def test_synonyms_resolve_case_insensitively(model):
    result_df = model.query(["Vertical", "se", "products.type"], ["LINE VALUE"])
    assert result_df.columns == ["industry", "se_name", "line_type", "total_line_value"]


def test_query_resolves_table_synonyms_and_filters_by_team_time_zone(model, rough_dir):
    result_df = model.query(
        ["Opps.type"], ["deals.deal_count"], where={"time zone": "Pacific"}
    )
    sql = """
        SELECT deal_type, count(*) AS deal_count FROM opportunities JOIN accounts USING (account_id)
        WHERE region = 'West' AND territory IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(result_df, rough_dir, sql)


@pytest.mark.parametrize(
    ("request_fields", "complaint"),
    [
        ({"dimensions": ["colour"], "metrics": ["deal_count"]}, "unknown name"),
        ({"dimensions": ["region"], "metrics": ["region"]}, "unknown name"),
        ({"dimensions": ["type"], "metrics": ["line_count"]}, "ambiguous name"),
        ({"dimensions": ["brand"], "metrics": ["deal_count"]}, "count twice"),
        (
            {"dimensions": ["stage"], "metrics": ["deal_count", "account_count"]},
            "count twice",
        ),
        ({"metrics": ["total_arr"], "where": {"family": "Cloud"}}, "count twice"),
        ({"dimensions": ["region"], "limit": 3}, "needs an order"),
        ({}, "needs a dimension or a metric"),
    ],
)
def test_invalid_queries_raise_request_error(model, request_fields, complaint):
    with pytest.raises(RequestError, match=complaint):
        model.query(**request_fields)


@pytest.mark.parametrize(
    ("declaration", "complaint"),
    [
        (Relationship("lines", ["account_id"], "accounts"), "twice"),
        (Relationship("accounts", ["parent_account_id"], "accounts"), "twice"),
        (Relationship("products", ["sku", "brand"], "engineers"), "whole key"),
        (Dimension("invoices", "due_date"), "undeclared"),
        (Dimension("opportunities", "region"), "same name"),
    ],
)
def test_invalid_declarations_raise_value_error(model, declaration, complaint):
    with pytest.raises(ValueError, match=complaint):
        model.extended(declaration)


def test_query_filters_on_parent_table_with_order_by_and_limit(model, rough_dir):
    result_df = model.query(
        ["sales rep"],
        ["bookings", "close rate"],
        where={
            "region": lambda region: region.isin("West", "East"),
            "competitor": None,
        },
        order_by=["-bookings", "sales rep"],
        limit=4,
    )
    sql = """
        SELECT row_number() OVER (ORDER BY sum(booking) DESC, full_name) AS rank,
            full_name AS ae_name, sum(booking) AS total_bookings,
            avg(if(is_won, 1, 0)) FILTER (is_closed) AS win_rate
        FROM opportunities JOIN accounts a USING (account_id)
        LEFT JOIN sales_users ON user_id = ae_user_id
        WHERE a.region IN ('West', 'East') AND competitor IS NULL
        GROUP BY full_name QUALIFY rank <= 4
    """
    assert_matches_sql(result_df, rough_dir, sql)


def test_query_groups_by_computed_and_parent_dimensions(spark, rough_dir):
    result_df = query_support_model(
        spark,
        rough_dir,
        dimensions=["telemetry.month", "region"],
        metrics=["firewall rules"],
    )
    sql = """
        SELECT date_trunc('month', observation_date)::DATE AS observed_month, region,
            avg(waf) AS avg_waf
        FROM telemetry_daily LEFT JOIN accounts USING (account_id) GROUP BY ALL
    """
    assert_matches_sql(result_df, rough_dir, sql)
