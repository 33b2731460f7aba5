"""Reports on product usage and telemetry gaps."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF
from accountlens.functions import cases
from accountlens.functions.columns import is_true
from accountlens.functions.numbers import percent
from accountlens.operators.accounts import (
    count_per_account,
    select_accounts,
    aggregate_per_account,
    with_account,
)
from accountlens.operators.joins import join_summaries, lookup_join
from accountlens.operators.ranking import top_n
from accountlens.operators.telemetry import (
    last_observations,
    latest_usage,
    silent_tenants,
)
from accountlens.sources.tables import Source, Tables, open_tables

HEAVY_HTTP_LB_THRESHOLD = 20
HIGH_UTILIZATION = Decimal("0.8")
RENEWAL_SOON_MONTHS = 6


def heavy_users_without_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts with a high current load balancer count and no support cases.

    These are candidates for proactive outreach. An account has one row per distinct
    ``(http_lb, waf)`` pair in its tenants' latest daily telemetry.
    """
    tables = open_tables(spark, source)
    heavy_usage = _current_telemetry(tables).where(
        F.col("http_lb") > HEAVY_HTTP_LB_THRESHOLD
    )
    case_account_ids = tables.support_cases.select("account_id").distinct()
    accounts_without_cases = select_accounts(tables).join(
        case_account_ids, "account_id", "anti"
    )
    readings = heavy_usage.select("account_id", "http_lb", "waf").distinct()
    return lookup_join(readings, accounts_without_cases, "account_id", "inner")


def waf_use_vs_security_cases(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """The reporting accounts with the most security cases, beside their firewall rules today."""
    tables = open_tables(spark, source)
    waf_usage = aggregate_per_account(
        _current_telemetry(tables), F.avg("waf").alias("avg_waf")
    )
    case_counts = count_per_account(
        tables.support_cases.where(cases.is_security()), "security_cases"
    )
    accounts = join_summaries(
        select_accounts(tables).join(waf_usage, "account_id"), case_counts
    )
    accounts = accounts.fillna(0, ["security_cases"])
    return top_n(accounts, limit, F.desc("security_cases"), "account_id")


def entitlement_pressure(spark: SparkSession, source: Source) -> DataFrame:
    """Return features above 80% of their entitlement in the latest billing month.

    These are candidates for a capacity upgrade. Billing rows are not deduplicated.
    ``renewal_soon`` flags rows with at most six months left until renewal.
    """
    tables = open_tables(spark, source)
    high_utilization = latest_usage(tables).where(
        F.col("utilization") > HIGH_UTILIZATION
    )
    return with_account(high_utilization, tables, "account_name").select(
        "tenant_id",
        "account_id",
        "account_name",
        "sku",
        "feature",
        "entitled_qty",
        "used_qty",
        "months_left",
        percent("used_qty", "entitled_qty").alias("utilization_pct"),
        is_true(F.col("months_left") <= RENEWAL_SOON_MONTHS).alias("renewal_soon"),
    )


def telemetry_gaps(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return tenants that are expected to report but have no stored telemetry for over a week."""
    tables = open_tables(spark, source)
    return silent_tenants(last_observations(tables.telemetry_daily), tables, as_of)


def _current_telemetry(tables: Tables) -> DataFrame:
    return tables.telemetry_daily.where(F.col("current_flag") == "Y")
