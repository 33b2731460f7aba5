"""The support and telemetry semantic model and its predefined query."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions import cases
from accountlens.functions.signals import case_category
from accountlens.functions.timing import start_of_month
from accountlens.plans.model import (
    Dimension,
    Entity,
    Metric,
    Relationship,
    SemanticModel,
    Test,
)
from accountlens.plans.sales import account_model
from accountlens.sources.tables import Source, Tables, open_tables


def support_model(tables: Tables) -> SemanticModel:
    """Build the model of support cases, telemetry and subscriptions, each joined to accounts."""
    return account_model(tables).extended(
        Entity("cases", tables.support_cases, key=["case_id"]),
        Entity("telemetry", tables.telemetry_daily),
        Entity("subscriptions", tables.tenant_subscriptions),
        Relationship("cases", ["account_id"], "accounts"),
        Relationship("telemetry", ["account_id"], "accounts"),
        Relationship("subscriptions", ["account_id"], "accounts"),
        Dimension("cases", "status"),
        Dimension("cases", "priority", ["severity"]),
        Dimension("cases", "product_name", ["product"]),
        Dimension("cases", "area"),
        Dimension("cases", "sub_area"),
        Dimension("cases", "service_level", ["support tier"]),
        Dimension("cases", "case_category", value=case_category()),
        Dimension("cases", "created_month", ["month"], start_of_month("created_at")),
        Dimension("telemetry", "tenant_id", ["tenant"]),
        Dimension("telemetry", "observation_date"),
        Dimension(
            "telemetry", "observed_month", ["month"], start_of_month("observation_date")
        ),
        Dimension("subscriptions", "consumption_pattern", ["usage trend"]),
        Metric("cases", "case_count", "count", F.lit(1), ["case volume"]),
        Metric(
            "cases", "open_case_count", "count", F.when(cases.is_open(), 1), ["backlog"]
        ),
        Metric("cases", "avg_response_min", "mean", cases.response_minutes()),
        Metric(
            "cases", "avg_resolution_hours", "mean", cases.resolution_minutes() / 60
        ),
        Metric("cases", "sla_breach_rate", "mean", cases.is_sla_breach().cast("int")),
        Metric("telemetry", "avg_bot_transactions", "mean", "bot_txn", ["bot traffic"]),
        Metric("telemetry", "avg_waf", "mean", "waf", ["firewall rules"]),
        Metric("telemetry", "avg_endpoints", "mean", "endpoints"),
        Metric("telemetry", "avg_http_lb", "mean", "http_lb", ["load balancers"]),
        Metric("telemetry", "avg_dns_zones", "mean", "dns_zones"),
        Metric("subscriptions", "avg_utilization_pct", "mean", "utilization_pct"),
    )


def query_support_model(
    spark: SparkSession,
    source: Source,
    *,
    dimensions: Sequence[str],
    metrics: Sequence[str] = (),
    where: Mapping[str, Test] | None = None,
    order_by: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Run an ad hoc query on the support model using dimension and metric names."""
    model = support_model(open_tables(spark, source))
    return model.query(dimensions, metrics, where, order_by, limit)


def semantic_support_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return backlog, resolution time, SLA breach rate and bot traffic for each industry.

    Cases and telemetry are aggregated separately to avoid join fan-out, so an account's row count
    in one table does not affect its weight in the other.
    """
    metrics = [
        "open_case_count",
        "avg_resolution_hours",
        "sla_breach_rate",
        "avg_bot_transactions",
    ]
    return query_support_model(spark, source, dimensions=["industry"], metrics=metrics)
