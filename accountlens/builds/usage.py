"""Monthly usage aggregated from telemetry and compared with entitlements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.columns import explode_records
from accountlens.functions.numbers import percent
from accountlens.functions.signals import GAUGES
from accountlens.functions.timing import start_of_month
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, Tables, open_tables

MEASURED_USAGE = "measured_usage"


def measured_usage(tables: Tables) -> DataFrame:
    """Return each gauge's mean, peak and entitlement utilization per tenant and month.

    Conflicting billing rows resolve to the largest entitlement and the earliest renewal.
    """
    join_keys = ["tenant_id", "month_start", "feature"]
    entitlements_df = tables.usage_monthly.groupBy(*join_keys).agg(
        F.max("entitled_qty").alias("entitled_qty"),
        F.min("months_left").alias("months_left"),
    )
    return (
        _aggregate_monthly_usage(tables.telemetry_daily)
        .join(entitlements_df, join_keys, "left")
        .withColumn("utilization_pct", percent("mean_qty", "entitled_qty"))
    )


def monthly_usage_build(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write ``measured_usage``: usage versus entitlement per tenant, month and feature.

    Usage comes from telemetry, so it is independent of the usage reported by billing. Duplicate
    rows are included in the mean, but ``days_reported`` counts distinct days.
    """
    usage_df = measured_usage(open_tables(spark, source))
    return TableStore(spark, target).replace(MEASURED_USAGE, usage_df)


def _aggregate_monthly_usage(telemetry_df: DataFrame) -> DataFrame:
    # Use a day-of-month bitmask to count distinct days for all gauges in a single aggregation.
    day_bit = F.expr("shiftleft(1L, day(observation_date))")
    agg_exprs = [
        agg_expr
        for gauge in GAUGES
        for agg_expr in (
            F.bit_or(F.when(F.col(gauge).isNotNull(), day_bit)).alias(f"days_{gauge}"),
            F.avg(gauge).alias(f"mean_{gauge}"),
            F.max(gauge).alias(f"peak_{gauge}"),
        )
    ]
    unpivoted_gauges = explode_records(
        {
            "feature": gauge,
            "days_reported": F.bit_count(f"days_{gauge}").cast("long"),
            "mean_qty": F.col(f"mean_{gauge}"),
            "peak_qty": F.col(f"peak_{gauge}"),
        }
        for gauge in GAUGES
    )
    return (
        telemetry_df.groupBy(
            "tenant_id", start_of_month("observation_date").alias("month_start")
        )
        .agg(*agg_exprs)
        .select("tenant_id", "month_start", unpivoted_gauges)
        .where(F.col("days_reported") > 0)
    )
