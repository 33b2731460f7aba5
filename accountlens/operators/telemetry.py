"""Aggregations of telemetry, bot traffic and billed usage, shared by batch and streaming jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountlens.config import SIGNAL_LOOKBACK_DAYS
from accountlens.functions import signals
from accountlens.functions.columns import is_true
from accountlens.functions.numbers import zero_if_null, percent, safe_divide, sum_if
from accountlens.functions.signals import SIGNAL_GAUGES, SIGNAL_RULES, SignalRule
from accountlens.functions.timing import days_between, in_last_days
from accountlens.operators.accounts import aggregate_per_account, with_known_account
from accountlens.operators.joins import MAX_HOT_KEYS, lookup_join
from accountlens.operators.unions import union_all
from accountlens.sources.tables import Tables

MAX_SILENT_DAYS = 7
ANOMALOUS_BLOCK_PCT = 50

# Maps each bot-screening action to the output column that holds its total.
ACTION_TOTALS = {
    "block": "blocked",
    "allow": "allowed",
    "challenge": "challenged",
    "monitor": "monitored",
}


def recent_telemetry(tables: Tables, days: int, as_of: date) -> DataFrame:
    """Return the telemetry rows in the lookback window that have a non-null ``account_id``."""
    is_recent = in_last_days("observation_date", days, as_of)
    return tables.telemetry_daily.where(is_recent & F.col("account_id").isNotNull())


def account_signals(
    tables: Tables,
    as_of: date,
    days: int = SIGNAL_LOOKBACK_DAYS,
    rules: Sequence[SignalRule] = SIGNAL_RULES,
) -> DataFrame:
    """Compute each account's recent gauge means and ``dominant_signal`` across all its tenants."""
    means = aggregate_per_account(
        recent_telemetry(tables, days, as_of), *signals.gauge_means()
    )
    return means.withColumn("dominant_signal", signals.dominant_signal(rules))


def account_day_totals(telemetry: DataFrame) -> DataFrame:
    """Aggregate row counts and gauge sums per account and day. Totals are additive across batches."""
    sums = [F.sum(gauge).alias(f"sum_{gauge}") for gauge in SIGNAL_GAUGES]
    reading_counts = [
        F.count(gauge).alias(f"readings_{gauge}") for gauge in SIGNAL_GAUGES
    ]
    return (
        telemetry.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "observation_date")
        .agg(F.count("*").alias("day_rows"), *sums, *reading_counts)
    )


def account_day_partial_totals(telemetry: DataFrame) -> DataFrame:
    """Like :func:`account_day_totals`, but an account-day may span several rows of partial totals.

    Use this when the next step shuffles by account. Pre-aggregating shuffles each account-day
    twice, so it only pays off for accounts with more than two rows per day. Rows of other accounts
    pass through unshuffled, each as its own partial total. A first pass over the keys classifies
    accounts using fixed-size sketches; estimation errors can affect performance, but not the sums.
    """
    df = telemetry.where(F.col("account_id").isNotNull())
    date_col = F.col("observation_date")
    row_count, account_day_count, span_days, top_accounts = df.agg(
        F.count("*"),
        F.approx_count_distinct(F.xxhash64("account_id", date_col)),
        zero_if_null(days_between(F.min(date_col), F.max(date_col))) + 1,
        F.expr(f"approx_top_k(account_id, {MAX_HOT_KEYS}, {MAX_HOT_KEYS})"),
    ).first()
    hot_accounts = {
        account: count for account, count in top_accounts if count > 2 * span_days
    }
    if row_count - sum(hot_accounts.values()) > 2 * account_day_count:
        return account_day_totals(df)

    is_hot = F.col("account_id").isin(list(hot_accounts))
    unaggregated = df.where(~is_hot).select(
        "account_id",
        date_col,
        F.lit(1).alias("day_rows"),
        *(F.col(g).alias(f"sum_{g}") for g in SIGNAL_GAUGES),
        *(
            F.col(g).isNotNull().cast("int").alias(f"readings_{g}")
            for g in SIGNAL_GAUGES
        ),
    )
    return union_all([account_day_totals(df.where(is_hot)), unaggregated])


def rolling_means(day_totals: DataFrame, days: int = SIGNAL_LOOKBACK_DAYS) -> DataFrame:
    """Compute gauge means over the trailing ``days`` calendar days for each day an account reported.

    The window runs over daily totals, so even the largest account has one row per day in it. A day
    with several partial totals yields one identical output row for each. Each sum is the difference
    of two running totals, because Spark would recompute a sliding frame for every row.
    """
    account_window = Window.partitionBy("account_id").orderBy("day")
    running_window = account_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_window = account_window.rangeBetween(Window.unboundedPreceding, -days)
    total_cols = [
        name
        for name in day_totals.columns
        if name not in ("account_id", "observation_date")
    ]
    rolling_totals = day_totals.withColumn(
        "day", F.unix_date("observation_date")
    ).withColumns(
        {
            name: F.sum(name).over(running_window)
            - zero_if_null(F.sum(name).over(expired_window))
            for name in total_cols
        }
    )
    return rolling_totals.select(
        "account_id",
        "observation_date",
        F.col("day_rows").alias("window_rows"),
        *(
            safe_divide(f"sum_{g}", f"readings_{g}").alias(f"avg_{g}")
            for g in SIGNAL_GAUGES
        ),
    )


def signal_changes(
    daily_means: DataFrame,
    rules: Sequence[SignalRule] = SIGNAL_RULES,
    earlier_changes: DataFrame | None = None,
) -> DataFrame:
    """Return the days on which an account's signal (or null) differs from its previous reported day.

    The changes capture all the state needed for incremental processing: pass a previous result as
    ``earlier_changes`` along with the means of later days. Duplicate rows for a day count once.
    """
    daily_signals = daily_means.select(
        "account_id",
        F.col("observation_date").alias("detected_on"),
        signals.elevated_signal(rules).alias("signal"),
        signals.elevated_mean(rules).alias("mean_value"),
    )
    if earlier_changes is not None:
        daily_signals = daily_signals.unionByName(
            earlier_changes.drop("previous_signal")
        )
    previous_signal = F.lag("signal").over(
        Window.partitionBy("account_id").orderBy("detected_on")
    )
    return daily_signals.select(
        "account_id",
        "detected_on",
        "signal",
        previous_signal.alias("previous_signal"),
        "mean_value",
    ).where(~F.col("signal").eqNullSafe(F.col("previous_signal")))


def signal_detections(changes: DataFrame) -> DataFrame:
    """Return the signal changes that raise an alert: those whose new signal is not null."""
    return changes.where(F.col("signal").isNotNull())


def last_observations(telemetry: DataFrame) -> DataFrame:
    """Return the latest observation date per tenant. Also supports streaming DataFrames."""
    return telemetry.groupBy("tenant_id").agg(
        F.max("observation_date").alias("last_observation")
    )


def silent_tenants(
    last_seen: DataFrame,
    tables: Tables,
    as_of: date,
    max_silent_days: int = MAX_SILENT_DAYS,
) -> DataFrame:
    """Return tenants expected to report whose last observation is over ``max_silent_days`` old.

    Tenants that have never reported are excluded.
    """
    silent = last_seen.withColumn(
        "days_silent", days_between("last_observation", F.lit(as_of))
    ).where(F.col("days_silent") > max_silent_days)
    monitored = (
        tables.tenant_subscriptions.where(F.col("received_flag") == "Y")
        .select("tenant_id", "account_id")
        .distinct()
    )
    overdue = lookup_join(monitored, silent, "tenant_id", "inner")
    return with_known_account(overdue, tables, "account_name").select(
        "tenant_id", "account_id", "account_name", "last_observation", "days_silent"
    )


def tenant_day_traffic(bot_traffic: DataFrame) -> DataFrame:
    """Sum screened requests per tenant and day, by action. Totals are additive across batches."""
    action_sums = [
        zero_if_null(sum_if(F.col("action_type") == action, "txn_count")).alias(name)
        for action, name in ACTION_TOTALS.items()
    ]
    return bot_traffic.groupBy("tenant_id", "event_date").agg(
        *action_sums, zero_if_null(F.sum("txn_count")).alias("total")
    )


def with_block_rate(day_traffic: DataFrame) -> DataFrame:
    """Add the percentage of each day's traffic that was blocked, and an anomaly flag."""
    block_rate = percent("blocked", "total")
    return day_traffic.withColumns(
        {
            "block_rate_pct": block_rate,
            "is_anomaly": is_true(block_rate > ANOMALOUS_BLOCK_PCT),
        }
    )


def latest_usage(tables: Tables) -> DataFrame:
    """Return the latest month's billing rows with ``utilization`` (used / entitled) as a decimal."""
    usage = tables.usage_monthly
    latest_month = usage.agg(F.max("month_start")).scalar()
    return usage.where(F.col("month_start") == latest_month).withColumn(
        "utilization", F.try_divide("used_qty", "entitled_qty")
    )
