"""Backtests of signal alerts against subsequent support cases."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF, SIGNAL_LOOKBACK_DAYS
from accountlens.functions.columns import explode_records, is_true
from accountlens.functions.numbers import zero_if_null, safe_divide, sum_if
from accountlens.functions.signals import (
    SIGNAL_RULES,
    SignalRule,
    case_category,
    gauge_means,
)
from accountlens.functions.timing import start_of_day
from accountlens.operators.accounts import aggregate_per_account
from accountlens.operators.joins import join_summaries
from accountlens.operators.telemetry import (
    account_day_partial_totals,
    recent_telemetry,
    rolling_means,
    signal_changes,
    signal_detections,
)
from accountlens.operators.unions import union_all
from accountlens.sources.literals import create_literal_df
from accountlens.sources.tables import Source, Tables, open_tables

FOLLOW_UP_DAYS = 30
THRESHOLD_PERCENTAGES = list(range(50, 151, 10))


def alert_feedback_rates(
    spark: SparkSession, source: Source, *, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Compute the precision and recall of each signal's detections against matching cases.

    A case matches a detection if it is created 1 to ``follow_up_days`` days later. Detections and
    daily case counts are unioned and windowed per account and signal, which avoids a range join
    and counts each only once.
    """
    signal_window = Window.partitionBy("account_id", "signal").orderBy("day")
    cases_after = F.sum("cases").over(signal_window.rangeBetween(1, follow_up_days))
    detections_before = F.sum("detections").over(
        signal_window.rangeBetween(-follow_up_days, -1)
    )
    events_df = _union_detections_and_cases(open_tables(spark, source)).select(
        "signal",
        "detections",
        F.when(cases_after > 0, F.col("detections")).alias("confirmed"),
        "cases",
        F.when(detections_before > 0, F.col("cases")).alias("foreseen"),
    )
    return (
        union_all([events_df, _signal_placeholder_rows(spark)])
        .groupBy("signal")
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in events_df.columns[1:]))
        .withColumns(
            {
                "precision": safe_divide("confirmed", "detections"),
                "recall": safe_divide("foreseen", "cases"),
            }
        )
    )


def signal_threshold_tuning(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    follow_up_days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Backtest each signal at 50% to 150% of its threshold against recent cases.

    The last ``follow_up_days`` days are the holdout period. Accounts are flagged using the 60 days
    before it and evaluated against the cases filed during it. ``is_best`` marks the lowest
    threshold with the highest F1 score.
    """
    counts_df = _back_test_groups(open_tables(spark, source), as_of, follow_up_days)
    is_flagged = is_true(F.col("highest_pct") >= F.col("threshold_pct"))
    outcome_conditions = {
        "tp": is_flagged & F.col("filed"),
        "fp": is_flagged & ~F.col("filed"),
        "fn": ~is_flagged & F.col("filed"),
    }
    f1_numerator = 2 * F.col("tp")
    rank_window = Window.partitionBy("signal").orderBy(F.desc("f1"), "threshold_pct")
    return (
        union_all([counts_df, _signal_placeholder_rows(spark)])
        .withColumn("threshold_pct", F.explode(F.lit(THRESHOLD_PERCENTAGES)))
        .groupBy("signal", "threshold_pct")
        .agg(
            *(
                zero_if_null(sum_if(condition, "count")).alias(name)
                for name, condition in outcome_conditions.items()
            )
        )
        .withColumn(
            "f1",
            zero_if_null(
                safe_divide(f1_numerator, f1_numerator + F.col("fp") + F.col("fn"))
            ),
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def _union_detections_and_cases(tables: Tables) -> DataFrame:
    rolling_means_df = rolling_means(account_day_partial_totals(tables.telemetry_daily))
    detections_df = signal_detections(signal_changes(rolling_means_df)).select(
        "account_id",
        "signal",
        F.unix_date("detected_on").alias("day"),
        F.lit(1).alias("detections"),
    )
    daily_cases_df = (
        tables.support_cases.select(
            "account_id",
            case_category().alias("signal"),
            F.unix_date(F.col("created_at").cast("date")).alias("day"),
        )
        .dropna()
        .groupBy("account_id", "signal", "day")
        .agg(F.count("*").alias("cases"))
    )
    return union_all([detections_df, daily_cases_df])


def _back_test_groups(tables: Tables, as_of: date, follow_up_days: int) -> DataFrame:
    """Count accounts by signal, highest threshold exceeded and whether a matching case was filed."""
    cutoff_date = as_of - timedelta(days=follow_up_days)
    lookback_telemetry_df = recent_telemetry(
        tables, SIGNAL_LOOKBACK_DAYS, cutoff_date
    ).where(F.col("observation_date") < F.lit(cutoff_date))
    holdout_cases_df = tables.support_cases.where(
        (F.col("created_at") >= start_of_day(cutoff_date))
        & (F.col("created_at") < start_of_day(as_of))
    )
    accounts_df = join_summaries(
        aggregate_per_account(lookback_telemetry_df, *gauge_means()),
        aggregate_per_account(
            holdout_cases_df, F.collect_set(case_category()).alias("categories")
        ),
    )
    exploded_signals = explode_records(
        {
            "signal": rule.signal,
            "highest_pct": _highest_threshold_pct_exceeded(rule),
            "filed": is_true(F.array_contains("categories", rule.signal)),
        }
        for rule in SIGNAL_RULES
    )
    return (
        accounts_df.select(exploded_signals)
        .groupBy("signal", "highest_pct", "filed")
        .count()
    )


def _highest_threshold_pct_exceeded(rule: SignalRule) -> Column:
    exceeded_pcts = F.filter(
        F.lit(THRESHOLD_PERCENTAGES),
        lambda pct: rule.mean() > pct * rule.threshold / 100,
    )
    return F.array_max(exceeded_pcts)


def _signal_placeholder_rows(spark: SparkSession) -> DataFrame:
    """Return one placeholder row per signal so that signals with no events are still reported."""
    return create_literal_df(
        spark, ({"signal": rule.signal} for rule in SIGNAL_RULES), "signal string"
    )
