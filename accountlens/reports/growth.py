"""Cross-sell lead and expansion win rate reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF
from accountlens.functions import cases, deals, signals
from accountlens.functions.columns import is_true, explode_matching_labels
from accountlens.functions.numbers import zero_if_null, safe_divide
from accountlens.functions.text import format_template
from accountlens.operators.accounts import (
    count_per_account,
    covered_accounts,
    select_accounts,
    aggregate_per_account,
    with_staff_names,
)
from accountlens.operators.joins import join_summaries, lookup_join
from accountlens.operators.telemetry import account_signals
from accountlens.sources.tables import Source, Tables, open_tables
from accountlens.transcripts.calls import with_call_summary

BOT_PRODUCT_SKU = "CLD-BOT"


def appliance_accounts_without_cloud(spark: SparkSession, source: Source) -> DataFrame:
    """Return cross-sell leads: accounts with an assigned team and appliance cases but no tenant."""
    tables = open_tables(spark, source)
    appliance_cases = tables.support_cases.where(cases.is_appliance_case())
    cloud_accounts = tables.tenant_subscriptions.select("account_id").distinct()
    leads = (
        with_staff_names(covered_accounts(tables), tables, "ae")
        .join(count_per_account(appliance_cases, "appliance_cases"), "account_id")
        .join(cloud_accounts, "account_id", "anti")
    )
    return leads.select(
        "account_id", "account_name", "industry", "region", "ae_name", "appliance_cases"
    )


def product_gap_accounts(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per account and product gap, with supporting telemetry and call metrics.

    ``hardware_no_cloud`` accounts own hardware but no Cloud family product. ``waf_no_bot``
    accounts have elevated WAF usage but do not own the bot product.
    """
    tables = open_tables(spark, source)
    ownership_flags = aggregate_per_account(
        _opportunity_lines_with_product(tables),
        F.bool_or(F.col("line_type") == "Hardware").alias("has_hardware"),
        F.bool_or(F.col("family") == "Cloud").alias("has_cloud"),
        F.bool_or(F.col("sku") == BOT_PRODUCT_SKU).alias("has_bot"),
    )
    gap_rules = {
        "hardware_no_cloud": F.col("has_hardware") & ~is_true(F.col("has_cloud")),
        "waf_no_bot": signals.get_signal_rule("waf").is_elevated()
        & ~is_true(F.col("has_bot")),
    }
    accounts = with_call_summary(
        select_accounts(tables),
        tables.call_files,
        F.max("call_date").alias("latest_call_date"),
        F.count_if(F.col("content").rlike("(?i)security")).alias("security_calls"),
    )
    return join_summaries(
        accounts, ownership_flags, account_signals(tables, as_of)
    ).select(
        "account_id",
        explode_matching_labels(gap_rules).alias("gap"),
        "account_name",
        "avg_waf",
        "latest_call_date",
        zero_if_null("security_calls").alias("security_calls"),
    )


def expansion_outcome_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute expansion win rates and the correlation between winning and account case count.

    Returns one segment for all closed expansion deals and one per product family owned.
    """
    tables = open_tables(spark, source)
    closed_deals = tables.opportunities.where(
        deals.is_of_type(deals.EXPANSION) & deals.is_closed()
    )
    outcomes = join_summaries(
        aggregate_per_account(
            closed_deals,
            F.count("*").alias("deals"),
            F.count_if(deals.is_won()).alias("won"),
        ),
        count_per_account(tables.support_cases, "cases"),
        aggregate_per_account(
            _opportunity_lines_with_product(tables),
            F.collect_set(format_template("owns {family}")).alias("owns"),
        ),
    )
    segments = F.array_append(F.coalesce("owns", F.array()), "all")
    return (
        outcomes.withColumn("segment", F.explode(segments))
        .groupBy("segment")
        .agg(
            F.sum("deals").alias("deals"),
            safe_divide(F.sum("won"), F.sum("deals")).alias("win_rate"),
            _case_correlation().alias("case_correlation"),
        )
    )


def _case_correlation() -> Column:
    """Aggregate per-account totals into a deal-level Pearson's r of case count and outcome."""
    case_count = zero_if_null("cases").cast("double")
    n, wins = F.sum("deals"), F.sum("won")
    case_sum = F.sum(case_count * F.col("deals"))
    scaled_covariance = n * F.sum(case_count * F.col("won")) - case_sum * wins
    scaled_variance = (
        n * F.sum(case_count * case_count * F.col("deals")) - case_sum * case_sum
    )
    has_variance = F.min(case_count) < F.max(case_count)
    return F.when(
        has_variance,
        safe_divide(scaled_covariance, F.sqrt(scaled_variance * wins * (n - wins))),
    )


def _opportunity_lines_with_product(tables: Tables) -> DataFrame:
    products = tables.products.select("sku", "family", "line_type")
    return lookup_join(
        tables.opportunity_lines.select("account_id", "sku"), products, "sku"
    )
