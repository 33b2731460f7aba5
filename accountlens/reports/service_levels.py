"""Reports on support response times, resolution times and SLA compliance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions import cases
from accountlens.functions.columns import explode_records
from accountlens.functions.numbers import percent, percent_of_rows
from accountlens.operators.joins import join_summaries
from accountlens.sources.tables import Source, open_tables

CLOSE_TIME_PERCENTILES = (50, 75, 90, 95)


def sla_by_priority(spark: SparkSession, source: Source) -> DataFrame:
    """Return SLA compliance and average response and resolution times by priority.

    The resolution SLA is 4, 8, 24 or 48 hours depending on priority. Only cases with a resolution
    time are counted, including those that have since been reopened.
    """
    return (
        _resolved_cases(spark, source)
        .groupBy("priority")
        .agg(
            *_sla_compliance_aggregates(),
            cases.avg_response_min(),
            cases.avg_resolution_hours()
        )
    )


def overall_sla_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Return SLA compliance across all resolved cases, as a proxy for customer satisfaction."""
    return _resolved_cases(spark, source).agg(*_sla_compliance_aggregates())


def service_level_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return resolved case count, average resolution hours and SLA breaches by service level."""
    return (
        _resolved_cases(spark, source)
        .groupBy("service_level")
        .agg(cases.total_cases(), cases.avg_resolution_hours(), cases.sla_breaches())
        .withColumn("breach_pct", percent("sla_breaches", "total_cases"))
    )


def response_targets_by_priority(spark: SparkSession, source: Source) -> DataFrame:
    """Return average response time and response SLA compliance by priority."""
    return (
        open_tables(spark, source)
        .support_cases.groupBy("priority")
        .agg(
            cases.avg_response_min(),
            cases.total_cases(),
            F.count_if(cases.met_response_sla()).alias("met_target"),
        )
        .withColumn("met_target_pct", percent("met_target", "total_cases"))
    )


def first_response_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of cases with a first response within one hour, by region.

    Cases of unknown accounts are grouped under a null region.
    """
    tables = open_tables(spark, source)
    by_account = tables.support_cases.groupBy("account_id").agg(
        cases.total_cases(),
        F.count_if(cases.responded_within_hour()).alias("within_hour"),
    )
    return (
        join_summaries(by_account, tables.accounts)
        .groupBy("region")
        .agg(
            F.sum("total_cases").alias("total_cases"),
            F.sum("within_hour").alias("within_hour"),
        )
        .withColumn("hour_response_pct", percent("within_hour", "total_cases"))
    )


def case_durations_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return average hours to resolution (overall and P1 only) and to close, by product."""
    p1_resolution_minutes = F.when(cases.is_critical(), cases.resolution_minutes())
    support_cases = open_tables(spark, source).support_cases
    return support_cases.groupBy("product_name").agg(
        cases.total_cases(),
        cases.avg_resolution_hours(),
        (F.avg(p1_resolution_minutes) / 60).alias("avg_p1_resolution_hours"),
        F.count("closed_at").alias("closed_cases"),
        cases.avg_close_hours(),
    )


def close_time_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the median and upper percentiles of case close time, in minutes.

    Percentiles are approximated with a mergeable sketch whose rank error is at most 0.01%.
    """
    quantiles = [percentile / 100 for percentile in CLOSE_TIME_PERCENTILES]
    summary = open_tables(spark, source).support_cases.agg(
        F.percentile_approx(cases.close_minutes(), quantiles).alias("estimates"),
        F.count(cases.close_minutes()).alias("cases"),
    )
    estimates = explode_records(
        {
            "percentile": percentile,
            "close_min": F.col("estimates")[index].cast("double"),
        }
        for index, percentile in enumerate(CLOSE_TIME_PERCENTILES)
    )
    return summary.select(estimates, "cases")


def _resolved_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cases that have a resolution time, regardless of their current status."""
    support_cases = open_tables(spark, source).support_cases
    return support_cases.where(
        F.col("opened_at").isNotNull() & F.col("resolved_at").isNotNull()
    )


def _sla_compliance_aggregates() -> list[Column]:
    is_breach = cases.is_sla_breach()
    return [
        cases.total_cases(),
        F.count_if(~is_breach).alias("within_sla"),
        F.count_if(is_breach).alias("breached"),
        percent_of_rows(~is_breach).alias("sla_compliance_pct"),
    ]
