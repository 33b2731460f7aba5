"""Fiscal date dimension. A fiscal year starts in February and is named for the year it ends in."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF
from accountlens.functions import deals
from accountlens.functions.text import format_template, format_serial_code
from accountlens.functions.timing import start_of_month
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, Tables, open_tables

FISCAL_CALENDAR = "fiscal_calendar"
FIRST_DAY = date(2023, 2, 1)
LAST_DAY = date(2027, 1, 31)

# Adding this many months to a date aligns its fiscal year, quarter and month with calendar periods.
_FISCAL_OFFSET_MONTHS = 11


def fiscal_calendar(
    spark: SparkSession,
    as_of: date,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Return one row per date, with week and fiscal period attributes."""
    date_col = F.col("calendar_date")
    shifted_date = F.add_months(date_col, _FISCAL_OFFSET_MONTHS)
    quarter_start = F.add_months(
        F.trunc(shifted_date, "quarter"), -_FISCAL_OFFSET_MONTHS
    )
    quarter_end = F.last_day(F.add_months(quarter_start, 2))
    month_label = format_serial_code("M", F.month(shifted_date), 2)
    return (
        spark.range((end_date - start_date).days + 1, numPartitions=1)
        .select(
            F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(
                "calendar_date"
            )
        )
        .select(
            date_col,
            F.date_format(date_col, "yyyyMMdd").cast("int").alias("date_key"),
            F.dayname(date_col).alias("day_name"),
            F.weekofyear(date_col).alias("iso_week"),
            (F.weekday(date_col) < 5).alias("is_weekday"),
            F.year(shifted_date).alias("fiscal_year"),
            format_template(
                "FY{year}-{month}", year=F.year(shifted_date), month=month_label
            ).alias("fiscal_month"),
            format_template("Q{number}", number=F.quarter(shifted_date)).alias(
                "fiscal_quarter"
            ),
            quarter_start.alias("quarter_start"),
            quarter_end.alias("quarter_end"),
            (F.ceil(F.datediff(date_col, quarter_start) / 7) + 1)
            .cast("int")
            .alias("quarter_week"),
            F.lit(as_of)
            .between(quarter_start, quarter_end)
            .alias("is_current_quarter"),
        )
    )


def with_calendar_attributes(calendar_df: DataFrame, as_of: date) -> DataFrame:
    """Add the date parts and current-period flags that reporting tools filter on."""
    date_col = F.col("calendar_date")
    as_of_col = F.lit(as_of)
    return calendar_df.withColumns(
        {
            "day_of_week": F.dayofweek(date_col) - 1,
            "day_of_month": F.day(date_col),
            "month": F.month(date_col),
            "month_name": F.monthname(date_col),
            "quarter": F.quarter(date_col),
            "year": F.year(date_col),
            "is_current_week": F.trunc(date_col, "week") == F.trunc(as_of_col, "week"),
            "is_current_month": start_of_month(date_col) == start_of_month(as_of_col),
            "is_current_year": F.col("fiscal_year")
            == F.year(F.add_months(as_of_col, _FISCAL_OFFSET_MONTHS)),
        }
    )


def fiscal_calendar_bookings(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write ``fiscal_calendar`` and return it with daily won deal counts and bookings."""
    calendar_df = fiscal_calendar(spark, as_of)
    enriched_df = with_calendar_attributes(calendar_df, as_of)
    stored_df = TableStore(spark, target).replace(FISCAL_CALENDAR, enriched_df)
    return _with_bookings(
        stored_df.select(*calendar_df.columns), open_tables(spark, source)
    )


def bookings_by_fiscal_quarter(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the day count, won deal count and total bookings per fiscal quarter."""
    return (
        _with_bookings(fiscal_calendar(spark, as_of), open_tables(spark, source))
        .groupBy("fiscal_year", "fiscal_quarter", "is_current_quarter")
        .agg(
            F.count("*").alias("days"),
            F.sum("won_deals").alias("won_deals"),
            F.sum("bookings").cast("decimal(28,2)").alias("bookings"),
        )
    )


def _with_bookings(calendar_df: DataFrame, tables: Tables) -> DataFrame:
    daily_bookings_df = (
        tables.opportunities.where(deals.is_won())
        .groupBy(F.col("close_date").alias("calendar_date"))
        .agg(F.count("*").alias("won_deals"), F.sum("booking").alias("bookings"))
    )
    return calendar_df.join(daily_bookings_df, "calendar_date", "left").fillna(
        0, ["won_deals", "bookings"]
    )
