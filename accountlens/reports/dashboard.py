"""Account dashboard datasets, computed in batch for all accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF, QUARTER_DAYS
from accountlens.functions import cases, deals
from accountlens.functions.columns import explode_records
from accountlens.functions.numbers import zero_if_null, percent, sum_if
from accountlens.functions.text import format_dollars
from accountlens.functions.timing import start_of_day
from accountlens.operators.accounts import (
    select_accounts,
    aggregate_per_account,
    subscription_health,
    with_known_account,
    with_staff_names,
)
from accountlens.operators.joins import join_summaries, lookup_join
from accountlens.operators.ranking import number_rows_per_group
from accountlens.operators.telemetry import (
    account_signals,
    latest_usage,
    recent_telemetry,
)
from accountlens.operators.unions import union_all
from accountlens.sources.tables import Source, Tables, open_tables

# Maps each gauge to its chart series label.
CHART_SERIES = {
    "http_lb": "Load Balancers",
    "waf": "Security Rules",
    "endpoints": "Endpoints",
    "dns_zones": "DNS Zones",
}


def account_overview(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return per-account KPIs: revenue, products, cases, deals and dominant usage signal.

    On the dashboard, ``open_cases`` counts only active cases (those awaiting action from support).
    """
    tables = open_tables(spark, source)
    purchase_metrics = aggregate_per_account(
        tables.opportunity_lines,
        F.sum("total_price").alias("revenue"),
        F.count_distinct("sku").alias("products"),
    )
    case_metrics = aggregate_per_account(
        tables.support_cases,
        cases.total_cases(),
        F.count_if(cases.is_active()).alias("open_cases"),
        F.count_if(F.col("status") == "Resolved").alias("resolved_cases"),
    )
    won_count = F.count_if(deals.is_won())
    deal_metrics = aggregate_per_account(
        tables.opportunities,
        deals.open_amount(),
        sum_if(deals.is_won(), "amount").alias("won_amount"),
        deals.lost_deals(),
        percent(won_count, won_count + deals.lost_deals()).alias("win_rate_pct"),
    )
    dominant_signals = account_signals(tables, as_of, QUARTER_DAYS).select(
        "account_id", F.col("dominant_signal").alias("signal")
    )
    accounts = with_staff_names(tables.accounts, tables, "ae").select(
        "account_id", "account_name", "ae_name"
    )
    return join_summaries(
        accounts, purchase_metrics, case_metrics, deal_metrics, dominant_signals
    ).fillna(0)


def account_health_snapshot(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return utilisation, consumption pattern, 90-day gauge means and dominant signal by account."""
    tables = open_tables(spark, source)
    signals = account_signals(tables, as_of, QUARTER_DAYS)
    return join_summaries(select_accounts(tables), subscription_health(tables), signals)


def account_portfolio(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return total opportunity line value and deployed unit count per account and product.

    ``investment`` includes credits and deals that were not won. ``next_service_end`` is the
    earliest support contract end date on or after ``as_of``.
    """
    tables = open_tables(spark, source)
    line_items = tables.opportunity_lines.select("account_id", "sku", "total_price")
    deployed_units = tables.install_base.select(
        "account_id", "sku", "serial_num", "service_end_at"
    )
    upcoming_end = F.when(
        F.col("service_end_at") >= start_of_day(as_of), F.col("service_end_at")
    )
    portfolio = (
        union_all([line_items, deployed_units])
        .where(F.col("sku").isNotNull())
        .groupBy("account_id", "sku")
        .agg(
            zero_if_null(F.sum("total_price")).alias("investment"),
            F.count_distinct("serial_num").alias("deployed_units"),
            F.min(upcoming_end).alias("next_service_end"),
        )
        .join(tables.accounts.select("account_id"), "account_id")
    )
    return lookup_join(
        portfolio, tables.products.select("sku", "product_name"), "sku"
    ).select(
        "account_id",
        "sku",
        "product_name",
        "investment",
        "deployed_units",
        "next_service_end",
    )


def account_usage_trend(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = QUARTER_DAYS,
) -> DataFrame:
    """Return chart series of daily mean usage across each account's tenants, with no gap filling."""
    daily_usage = (
        recent_telemetry(open_tables(spark, source), days, as_of)
        .groupBy("account_id", "observation_date")
        .agg(
            *(F.avg(gauge).alias(f"mean_{gauge}") for gauge in CHART_SERIES),
            *(F.count(gauge).alias(f"readings_{gauge}") for gauge in CHART_SERIES),
        )
    )
    data_points = explode_records(
        {
            "series": label,
            "value": F.col(f"mean_{gauge}"),
            "readings": F.col(f"readings_{gauge}"),
        }
        for gauge, label in CHART_SERIES.items()
    )
    return daily_usage.select("account_id", "observation_date", data_points).where(
        F.col("readings") > 0
    )


def account_feature_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entitlement's usage percentage in the latest billing month, with months left."""
    tables = open_tables(spark, source)
    return with_known_account(latest_usage(tables), tables).select(
        "account_id",
        "tenant_id",
        "sku",
        "feature",
        percent("used_qty", "entitled_qty").alias("usage_pct"),
        "months_left",
    )


def account_active_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's active cases, ranked by priority with the most urgent first."""
    tables = open_tables(spark, source)
    active_cases = with_known_account(
        tables.support_cases.where(cases.is_active()), tables
    ).select(
        "case_id",
        "account_id",
        "case_num",
        "priority",
        "title",
        "product_name",
        "created_at",
    )
    order_by = [F.asc_nulls_last("priority"), "case_id"]
    return number_rows_per_group(active_cases, "account_id", *order_by, name="position")


def account_open_deals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's open deals, ranked by descending amount."""
    tables = open_tables(spark, source)
    return _build_deal_list(
        tables, tables.opportunities.where(deals.is_open()), "stage", "close_date"
    )


def account_deal_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's closed deals, labelled won or lost based on their stage.

    ``position`` ranks by descending numeric amount; ``amount_text`` is formatted for display.
    """
    tables = open_tables(spark, source)
    outcome = F.when(F.col("stage").contains("Won"), "Won").otherwise("Lost")
    closed_deals = tables.opportunities.where(deals.is_closed()).withColumn(
        "result", outcome
    )
    return _build_deal_list(tables, closed_deals, "result")


def _build_deal_list(
    tables: Tables, opportunities: DataFrame, *extra_columns: str
) -> DataFrame:
    columns = [
        "opportunity_id",
        "account_id",
        "opportunity_name",
        "deal_type",
        *extra_columns,
        "amount",
    ]
    account_deals = with_known_account(opportunities, tables).select(*columns)
    order_by = [F.desc("amount"), "opportunity_id"]
    return number_rows_per_group(
        account_deals, "account_id", *order_by, name="position"
    ).select(
        *columns,
        format_dollars("amount").alias("amount_text"),
        F.col("position").cast("int"),
    )
