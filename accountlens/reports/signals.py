"""Reports comparing telemetry signals with the support cases they are expected to predict."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF, SIGNAL_LOOKBACK_DAYS
from accountlens.functions import cases
from accountlens.functions.columns import explode_records
from accountlens.functions.numbers import percent
from accountlens.functions.signals import (
    SIGNAL_MEAN_COLUMNS,
    case_category,
    get_signal_rule,
    build_signal_rules,
)
from accountlens.operators.accounts import select_accounts, aggregate_per_account
from accountlens.operators.joins import join_summaries, lookup_join
from accountlens.operators.telemetry import account_signals
from accountlens.sources.tables import Source, Tables, open_tables

Thresholds = Mapping[str, float] | None


def signal_open_cases(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = SIGNAL_LOOKBACK_DAYS,
    thresholds: Thresholds = None,
    all_gauges: bool = False,
) -> DataFrame:
    """Return active cases joined with their account's dominant telemetry signal.

    The signal is derived from gauge means over the last ``days`` days; ``thresholds`` overrides
    the default threshold per signal. The output includes the means of the first three gauges, or
    of all five if ``all_gauges`` is set.
    """
    tables = open_tables(spark, source)
    signals = _signals_with_account_names(tables, as_of, days, thresholds)
    active_cases = tables.support_cases.where(cases.is_active())
    return lookup_join(active_cases, signals, "account_id", "inner").select(
        "case_id",
        "account_id",
        "account_name",
        "dominant_signal",
        *(SIGNAL_MEAN_COLUMNS if all_gauges else SIGNAL_MEAN_COLUMNS[:3]),
        "product_name",
        "sub_area",
        "priority",
        "title",
    )


def account_dominant_signal(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = SIGNAL_LOOKBACK_DAYS,
    thresholds: Thresholds = None,
) -> DataFrame:
    """Return each account's recent gauge means, dominant signal and that signal's account count.

    There is one row per account ID with telemetry in the window, even if the account is unknown.
    """
    tables = open_tables(spark, source)
    signals = _signals_with_account_names(tables, as_of, days, thresholds)
    signal_counts = accounts_per_signal(
        spark, tables, as_of=as_of, days=days, thresholds=thresholds
    )
    # Safe to broadcast: one row per signal, so at most five rows.
    return signals.join(F.broadcast(signal_counts), "dominant_signal").select(
        "account_id",
        "account_name",
        *SIGNAL_MEAN_COLUMNS,
        "dominant_signal",
        "accounts_with_signal",
    )


def accounts_per_signal(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = SIGNAL_LOOKBACK_DAYS,
    thresholds: Thresholds = None,
) -> DataFrame:
    """Count accounts by dominant signal."""
    signals = account_signals(
        open_tables(spark, source), as_of, days, build_signal_rules(thresholds)
    )
    return signals.groupBy("dominant_signal").agg(
        F.count("*").alias("accounts_with_signal")
    )


def signal_case_match_matrix(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count accounts by dominant signal and most frequent case category.

    The match percentages measure how often the two agree, and so how well signals predict cases.
    """
    tables = open_tables(spark, source)
    category = F.coalesce(case_category(), F.lit("other")).alias("category")
    most_frequent_category = F.min(F.struct(-F.col("count"), "category"))["category"]
    top_categories = aggregate_per_account(
        tables.support_cases.groupBy("account_id", category).count(),
        most_frequent_category.alias("top_category"),
    )
    matrix = (
        account_signals(tables, as_of)
        .join(top_categories, "account_id")
        .groupBy("dominant_signal", "top_category")
        .agg(F.count("*").alias("accounts"))
    )
    is_match = F.col("dominant_signal") == F.col("top_category")
    matched = F.sum(F.when(is_match, F.col("accounts")).otherwise(0))
    total = F.sum("accounts")
    windows = {
        "signal_match_pct": Window.partitionBy("dominant_signal"),
        "overall_match_pct": Window.partitionBy(),
    }
    return matrix.withColumns(
        {
            name: percent(matched.over(spec), total.over(spec))
            for name, spec in windows.items()
        }
    )


def elevated_signal_case_coverage(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    thresholds: Thresholds = None,
) -> DataFrame:
    """Return one row per account and elevated signal, with total and active matching case counts.

    Rows with no active matching case are candidates for proactive outreach by support.
    """
    tables = open_tables(spark, source)
    threshold_checks = explode_records(
        {
            "signal": rule.signal,
            "mean_value": rule.mean(),
            "elevated": rule.is_elevated(),
        }
        for rule in build_signal_rules(thresholds)
    )
    elevated_signals = (
        select_accounts(tables)
        .join(account_signals(tables, as_of), "account_id")
        .select("account_id", "account_name", threshold_checks)
        .where("elevated")
        .drop("elevated")
    )
    case_counts = tables.support_cases.groupBy(
        "account_id", case_category().alias("signal")
    ).agg(
        F.count("*").alias("matching_cases"),
        F.count_if(cases.is_active()).alias("open_matching_cases"),
    )
    coverage = elevated_signals.join(case_counts, ["account_id", "signal"], "left")
    return coverage.fillna(0, ["matching_cases", "open_matching_cases"])


def signal_support_history(
    spark: SparkSession,
    source: Source,
    *,
    signal: str = "dns",
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Summarize the support history of each account that exceeds the threshold for ``signal``."""
    tables = open_tables(spark, source)
    history = aggregate_per_account(
        tables.support_cases,
        cases.total_cases(),
        cases.open_cases(),
        cases.sla_breaches(),
        cases.avg_resolution_hours(),
        F.max("created_at").alias("latest_case_at"),
    )
    accounts = join_summaries(_accounts_above_threshold(tables, signal, as_of), history)
    return accounts.fillna(0, ["total_cases", "open_cases", "sla_breaches"])


def heavy_waf_without_security_case(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Accounts that use many firewall rules but have no security case open."""
    tables = open_tables(spark, source)
    open_security_cases = tables.support_cases.where(
        cases.is_open() & cases.is_security()
    )
    return _accounts_above_threshold(tables, "waf", as_of).join(
        open_security_cases.select("account_id").distinct(), "account_id", "anti"
    )


def _signals_with_account_names(
    tables: Tables, as_of: date, days: int, thresholds: Thresholds
) -> DataFrame:
    signals = account_signals(tables, as_of, days, build_signal_rules(thresholds))
    return join_summaries(signals, select_accounts(tables))


def _accounts_above_threshold(tables: Tables, signal: str, as_of: date) -> DataFrame:
    rule = get_signal_rule(signal)
    elevated_signals = account_signals(tables, as_of).where(rule.is_elevated())
    return select_accounts(tables).join(
        elevated_signals.select("account_id", rule.mean().alias("mean_value")),
        "account_id",
    )
