"""Install base reports: support contracts, hardware returns and case rates for deployed units.

Cases have no serial number, so they are joined to units on ``account_id``. A case is therefore
counted once in every group in which its account has a unit.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.builds.support import get_hardware_returns
from accountlens.config import DEFAULT_AS_OF, QUARTER_DAYS
from accountlens.functions import cases
from accountlens.functions.numbers import zero_if_null, percent, safe_divide
from accountlens.functions.timing import days_between, start_of_day
from accountlens.operators.accounts import (
    count_per_account,
    select_accounts,
    aggregate_per_account,
)
from accountlens.operators.joins import join_summaries, join_null_safe, lookup_join
from accountlens.operators.merging import sum_by_key
from accountlens.operators.ranking import top_n
from accountlens.sources.tables import Source, Tables, open_tables

MIN_UNITS_PER_PLATFORM = 6
MIN_UNITS_PER_VERSION = 3


def cases_per_asset_top(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """Return the top accounts by cases per deployed unit.

    A unit is a distinct serial number. Accounts without units have a null ratio and rank last.
    """
    tables = open_tables(spark, source)
    case_counts = count_per_account(tables.support_cases, "total_cases")
    unit_counts = aggregate_per_account(
        tables.install_base, F.count_distinct("serial_num").alias("installed_assets")
    )
    accounts = (
        join_summaries(select_accounts(tables, "region"), case_counts, unit_counts)
        .fillna(0, ["total_cases", "installed_assets"])
        .withColumn("cases_per_asset", safe_divide("total_cases", "installed_assets"))
    )
    return top_n(accounts, limit, F.desc("cases_per_asset"), "account_id")


def rma_rate_by_platform(spark: SparkSession, source: Source) -> DataFrame:
    """Compute hardware returns per 100 deployed units, by product family and platform.

    Groups with fewer than six units are excluded as too noisy. The rate can exceed 100 because an
    account's returns are attributed to every platform it runs.
    """
    tables = open_tables(spark, source)
    rma_counts = _returns_per_account(tables)
    return (
        _units_with_totals(tables.install_base, rma_counts, "family", "platform_code")
        .where(F.col("deployed") >= MIN_UNITS_PER_PLATFORM)
        .withColumn("rma_rate_pct", percent("rma_count", "deployed"))
    )


def version_case_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cases per 100 deployed units by software version, to identify problem releases.

    Results are grouped by version and product family. Groups with under three units are excluded.
    """
    tables = open_tables(spark, source)
    case_counts = aggregate_per_account(
        tables.support_cases,
        F.count("*").alias("case_count"),
        F.count_if(cases.is_appliance_case()).alias("appliance_cases"),
    )
    return (
        _units_with_totals(
            tables.install_base, case_counts, "software_version", "family"
        )
        .where(F.col("deployed") >= MIN_UNITS_PER_VERSION)
        .withColumn("case_rate_pct", percent("case_count", "deployed"))
    )


def appliance_cases_by_version(spark: SparkSession, source: Source) -> DataFrame:
    """Count appliance cases filed by the accounts running each software version."""
    tables = open_tables(spark, source)
    appliance_cases = tables.support_cases.where(cases.is_appliance_case())
    case_counts = count_per_account(appliance_cases, "appliance_cases")
    return _sum_account_counts_by_group(
        tables.install_base, case_counts, "software_version"
    )


def returns_by_symptom(spark: SparkSession, source: Source) -> DataFrame:
    """Count hardware returns and affected accounts by symptom."""
    return (
        get_hardware_returns(open_tables(spark, source))
        .groupBy(F.col("sub_area").alias("symptom"))
        .agg(F.count("*").alias("rma_count"), cases.affected_accounts())
    )


def service_coverage_and_returns(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count units, accounts and hardware returns by contract status (active or lapsed).

    A unit with a null end date is treated as lapsed. An account with both active and lapsed units
    is counted in both rows, as are its returns.
    """
    tables = open_tables(spark, source)
    is_covered = F.col("service_end_at") > start_of_day(as_of)
    status = (
        F.when(is_covered, "Active Support").otherwise("Lapsed").alias("support_status")
    )
    unit_counts = tables.install_base.groupBy("account_id", status).count()
    return (
        join_summaries(unit_counts, _returns_per_account(tables))
        .groupBy("support_status")
        .agg(
            F.sum("count").alias("asset_rows"),
            F.count("account_id").alias("account_count"),
            zero_if_null(F.sum("rma_count")).alias("rma_count"),
        )
    )


def expiring_service_open_cases(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = QUARTER_DAYS
) -> DataFrame:
    """Return open high-severity cases at accounts with a contract expiring within ``days`` days.

    Returns one row per case, with the account's number of expiring units and the earliest expiry
    date.
    """
    tables = open_tables(spark, source)
    expiry_cutoff = start_of_day(as_of + timedelta(days=days))
    expiring_accounts = aggregate_per_account(
        tables.install_base.where(
            F.col("service_end_at").between(start_of_day(as_of), expiry_cutoff)
        ),
        F.count_distinct("serial_num").alias("expiring_assets"),
        F.min("service_end_at").alias("first_service_end"),
    ).join(select_accounts(tables), "account_id")
    severe_cases = tables.support_cases.where(
        cases.is_open() & cases.is_high_or_critical()
    )
    return lookup_join(severe_cases, expiring_accounts, "account_id", "inner").select(
        "case_id",
        "case_num",
        "account_id",
        "account_name",
        "priority",
        "title",
        "expiring_assets",
        "first_service_end",
        days_between(F.lit(as_of), "first_service_end").alias("days_to_expiry"),
    )


def _returns_per_account(tables: Tables) -> DataFrame:
    rma_counts = count_per_account(
        tables.support_cases.where(cases.is_hardware_return()), "rma_count"
    )
    return rma_counts.join(tables.accounts.select("account_id"), "account_id")


def _sum_account_counts_by_group(
    units: DataFrame, account_counts: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum ``account_counts`` by ``group_cols`` over the distinct accounts with a unit in each group."""
    account_groups = units.select("account_id", *group_cols).distinct()
    return sum_by_key(
        account_groups.join(account_counts, "account_id").drop("account_id"), group_cols
    )


def _units_with_totals(
    units: DataFrame, account_counts: DataFrame, *group_cols: str
) -> DataFrame:
    unit_counts = units.groupBy(*group_cols).agg(
        F.count_distinct("serial_num").alias("deployed")
    )
    totals = _sum_account_counts_by_group(units, account_counts, *group_cols)
    return join_null_safe(unit_counts, totals, group_cols).fillna(0)
