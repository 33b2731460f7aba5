"""Support load reports by product and product area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF
from accountlens.functions import cases
from accountlens.functions.numbers import percent_of_non_null, percent_of_rows
from accountlens.functions.timing import days_between, coalesce_as_of
from accountlens.operators.ranking import top_n
from accountlens.sources.tables import Source, Tables, open_tables

MIN_CASES_PER_AREA = 5
HOSTED_SKU_PATTERN = "^(CLD|PRX)-"

_PRODUCT_AREA_COLUMNS = ("product_name", "area", "sub_area")


def product_reliability_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise case volume, affected accounts, severity and SLA breaches by product.

    ``sla_breach_pct`` considers only cases with a resolution time, so a large backlog does not
    dilute a product's breach rate.
    """
    support_cases = open_tables(spark, source).support_cases
    return support_cases.groupBy("product_name").agg(
        cases.total_cases(),
        cases.affected_accounts(),
        cases.open_cases(),
        cases.high_cases(),
        cases.avg_resolution_hours(),
        percent_of_non_null(cases.is_sla_breach()).alias("sla_breach_pct"),
    )


def product_severity_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the high-severity case percentage and average resolution minutes by product."""
    support_cases = open_tables(spark, source).support_cases
    return support_cases.groupBy("product_name").agg(
        cases.total_cases(),
        F.avg(cases.resolution_minutes()).alias("avg_resolution_min"),
        cases.high_cases(),
        percent_of_rows(cases.is_high_or_critical()).alias("high_pct"),
    )


def security_cases_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Count security cases by product."""
    security_cases = open_tables(spark, source).support_cases.where(cases.is_security())
    return security_cases.groupBy("product_name").agg(
        F.count("*").alias("security_cases")
    )


def cases_by_delivery_model(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarise support load by delivery model: cloud/SaaS, appliance or other."""
    delivery_model = (
        F.when(F.col("sku").rlike(HOSTED_SKU_PATTERN), "Cloud/SaaS")
        .when(cases.is_appliance_case(), "Appliance")
        .otherwise("Other")
    )
    support_cases = open_tables(spark, source).support_cases
    return support_cases.groupBy(delivery_model.alias("delivery_model")).agg(
        cases.total_cases(),
        F.avg(cases.hours_to_resolution_or_now(as_of)).alias("avg_hours_open"),
        cases.high_cases(),
    )


def case_drivers(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return case count, affected accounts and average days to resolve by product area.

    Shows product managers where a fix would save the most effort. Areas with fewer than five cases
    are excluded, and unresolved cases are measured up to ``as_of``.
    """
    area_metrics = _effort_by_area(open_tables(spark, source), as_of)
    return area_metrics.where(F.col("case_count") >= MIN_CASES_PER_AREA)


def busiest_product_areas(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF, limit: int = 25
) -> DataFrame:
    """Return the top product areas by case count, for a heat map of support effort."""
    area_metrics = _effort_by_area(open_tables(spark, source), as_of).drop(
        "affected_accounts"
    )
    return top_n(
        area_metrics,
        limit,
        F.desc("case_count"),
        *map(F.asc_nulls_last, _PRODUCT_AREA_COLUMNS)
    )


def _effort_by_area(tables: Tables, as_of: date) -> DataFrame:
    days_to_resolve = days_between("opened_at", coalesce_as_of("resolved_at", as_of))
    return tables.support_cases.groupBy(*_PRODUCT_AREA_COLUMNS).agg(
        F.count("*").alias("case_count"),
        cases.affected_accounts(),
        F.avg(days_to_resolve).alias("avg_days_to_resolve"),
    )
