"""Support case volume, trend and backlog reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF
from accountlens.functions import cases, signals
from accountlens.functions.columns import case_when
from accountlens.functions.numbers import percent, percent_of_rows
from accountlens.functions.timing import days_between, in_last_months, start_of_month
from accountlens.sources.tables import Source, open_tables

# Inclusive upper bound in days for each backlog age band.
AGE_BANDS = {7: "0-7 days", 14: "8-14 days", 30: "15-30 days", 60: "31-60 days"}
OLDEST_BAND = "60+ days"


def executive_support_kpis(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return a single row of support KPIs for cases created in the last 12 months.

    Resolution time is measured in clock hours rather than minutes, to match board reporting.
    """
    support_cases = open_tables(spark, source).support_cases
    return support_cases.where(in_last_months("created_at", 12, as_of)).agg(
        cases.total_cases(),
        cases.open_cases(),
        F.count_if(cases.is_open() & cases.is_critical()).alias("open_p1_cases"),
        F.avg(cases.resolution_clock_hours()).alias("avg_resolution_hours"),
    )


def active_cases_by_priority(spark: SparkSession, source: Source) -> DataFrame:
    """Count active cases (those awaiting action from support) by priority."""
    active_cases = open_tables(spark, source).support_cases.where(cases.is_active())
    return active_cases.groupBy("priority").agg(F.count("*").alias("active_cases"))


def cases_by_area(spark: SparkSession, source: Source) -> DataFrame:
    """Count all cases by area and sub-area."""
    support_cases = open_tables(spark, source).support_cases
    return support_cases.groupBy("area", "sub_area").agg(cases.total_cases())


def cases_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and high-severity cases by creation month; undated cases get a null month."""
    support_cases = open_tables(spark, source).support_cases
    return support_cases.groupBy(start_of_month("created_at").alias("month")).agg(
        F.count("*").alias("cases_opened"), cases.high_cases()
    )


def monthly_case_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly case counts and percentage growth over the previous month with cases."""
    case_delta = F.col("cases_opened") - F.col("prev_cases")
    return (
        cases_per_month(spark, source)
        .where(F.col("month").isNotNull())
        .withColumn("prev_cases", F.lag("cases_opened").over(Window.orderBy("month")))
        .withColumn("growth_pct", percent(case_delta, "prev_cases"))
    )


def monthly_case_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Join monthly case growth to current and lagged telemetry, a possible leading indicator.

    Returns one row per month with cases. The ``prev_`` columns lag by one row, so they skip any
    months without cases.
    """
    tables = open_tables(spark, source)
    gauge_avgs = tables.telemetry_daily.groupBy(
        start_of_month("observation_date").alias("month")
    ).agg(*signals.gauge_means(["bot_txn", "waf", "endpoints"]))
    month_window = Window.orderBy("month")
    monthly_metrics = monthly_case_growth(spark, tables).join(
        gauge_avgs, "month", "left"
    )
    return monthly_metrics.select(
        "month",
        "cases_opened",
        "high_cases",
        "avg_bot_txn",
        "avg_waf",
        "avg_endpoints",
        "prev_cases",
        F.lag("avg_bot_txn").over(month_window).alias("prev_bot_txn"),
        F.lag("avg_waf").over(month_window).alias("prev_waf"),
        "growth_pct",
    )


def weekday_case_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return case volume and high-severity percentage by weekday, for shift planning."""
    dated_cases = open_tables(spark, source).support_cases.where(
        F.col("created_at").isNotNull()
    )
    return dated_cases.groupBy(
        F.dayname("created_at").alias("day_name"),
        (F.weekday("created_at") + 1).alias("position"),
    ).agg(
        F.count("*").alias("cases_created"),
        percent_of_rows(cases.is_high_or_critical()).alias("high_pct"),
    )


def backlog_ageing(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count open cases by age band, ranked by ascending age. Null ages go in the oldest band."""
    age_days = days_between("opened_at", F.lit(as_of))
    age_band = case_when(
        ((age_days <= max_days, label) for max_days, label in AGE_BANDS.items()),
        OLDEST_BAND,
    )
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("min_age_days")))
    return (
        open_tables(spark, source)
        .support_cases.where(cases.is_open())
        .groupBy(age_band.alias("age_band"))
        .agg(F.count("*").alias("case_count"), F.min(age_days).alias("min_age_days"))
        .select("age_band", position.alias("position"), "case_count", "min_age_days")
    )
