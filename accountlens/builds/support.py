"""Tables derived from support cases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF
from accountlens.functions import cases
from accountlens.functions.text import format_template, format_serial_code
from accountlens.functions.timing import start_of_month
from accountlens.operators.accounts import with_known_account, with_staff_names
from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import number_rows
from accountlens.sources.scratch import releases_scratch
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, Tables, open_tables

CASE_METRICS = "case_metrics"
CASE_FLAT = "case_flat"
RMA_ORDERS = "rma_orders"
DAYS_TO_SHIP = 3


def case_metrics(tables: Tables) -> DataFrame:
    """Return each case's response, resolution and close times and SLA delta, in minutes."""
    return tables.support_cases.select(
        "case_id",
        "account_id",
        cases.response_minutes().alias("response_min"),
        cases.resolution_minutes().alias("resolution_min"),
        cases.close_minutes().alias("close_min"),
        cases.sla_delta_minutes().alias("sla_delta_min"),
    )


def case_flat(tables: Tables, as_of: date) -> DataFrame:
    """Return every case with its sales territory, account executive and days open."""
    territories_df = with_staff_names(tables.accounts, tables, "ae").select(
        "account_id",
        "territory",
        "district",
        "region",
        F.col("ae_name").alias("territory_owner"),
    )
    return lookup_join(tables.support_cases, territories_df, "account_id").select(
        "case_id",
        "case_num",
        "account_id",
        "title",
        "status",
        "priority",
        "sku",
        "opened_at",
        "closed_at",
        "territory",
        "district",
        "region",
        "territory_owner",
        cases.days_open(as_of).alias("open_days"),
    )


def get_hardware_returns(tables: Tables) -> DataFrame:
    """Return the cases that generate RMA orders, with the account's ship-to ``city``."""
    hardware_cases_df = tables.support_cases.where(cases.is_hardware_return())
    return with_known_account(hardware_cases_df, tables, "city")


def rma_orders(tables: Tables) -> DataFrame:
    """Return one RMA order per hardware case, numbered without gaps in case ID order."""
    orders_df = get_hardware_returns(tables).select(
        "case_id",
        "case_num",
        "account_id",
        F.col("created_at").alias("ordered_at"),
        F.date_add("created_at", DAYS_TO_SHIP).alias("ship_date"),
        F.col("sku").alias("system_part"),
        format_template("{sku}-APL").alias("appliance_part"),
        F.col("sub_area").alias("symptom"),
        F.col("city").alias("ship_to_city"),
    )
    return number_rows(orders_df, "case_id", name="number").select(
        "case_id",
        format_serial_code("RMA", "number", 6).alias("order_num"),
        *orders_df.columns[1:]
    )


def case_metrics_build(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write ``case_metrics``: handling times and the SLA delta for each case."""
    return TableStore(spark, target).replace(
        CASE_METRICS, case_metrics(open_tables(spark, source))
    )


def case_flat_rebuild(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write ``case_flat``: cases denormalized with their territory, for tools that cannot join."""
    cases_df = case_flat(open_tables(spark, source), as_of)
    return TableStore(spark, target).replace(CASE_FLAT, cases_df)


@releases_scratch
def rma_orders_build(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write ``rma_orders``: a sequentially numbered RMA order for each hardware case."""
    return TableStore(spark, target).replace(
        RMA_ORDERS, rma_orders(open_tables(spark, source))
    )


def case_dedup_first_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate cases by account, title and month, and count the cases in each group.

    The case with the lowest ID is kept. Titles must match exactly.
    """
    return (
        open_tables(spark, source)
        .support_cases.groupBy(
            "account_id", "title", start_of_month("created_at").alias("month")
        )
        .agg(
            F.min("case_id").alias("case_id"),
            F.min_by("created_at", "case_id").alias("created_at"),
            F.count("*").alias("filings"),
        )
        .select("case_id", "account_id", "title", "created_at", "month", "filings")
    )
