"""Feature engineering for the churn model, which predicts declining consumption."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import (
    DEFAULT_AS_OF,
    HALF_YEAR_DAYS,
    QUARTER_DAYS,
    SIGNAL_LOOKBACK_DAYS,
)
from accountlens.functions import cases, signals
from accountlens.functions.columns import explode_records
from accountlens.functions.timing import in_last_days
from accountlens.ml.encoding import FeatureEncoder
from accountlens.ml.registry import DEFAULT_VERSION, FeatureRegistry, FeatureSet
from accountlens.ml.splitting import assign_holdout
from accountlens.ml.training import ModelSpec
from accountlens.operators.accounts import aggregate_per_account, subscription_health
from accountlens.operators.joins import join_summaries
from accountlens.operators.telemetry import recent_telemetry
from accountlens.sources.scratch import materialize
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, Tables, open_tables

CHURN_FEATURES = "churn_features"
CHURN_TRAINING_SET = "churn_training_set"
CHURN_ENCODER = "churn_encoder"
CHURN_PATTERN = "Declining"

_STDDEV_GAUGES = ("http_lb", "waf", "bot_txn", "endpoints")
_GAUGES = (*_STDDEV_GAUGES, "dns_zones")
_MEAN_COLUMNS = [f"avg_{gauge}" for gauge in _GAUGES]
_ZERO_IF_MISSING = [
    *(f"stddev_{gauge}" for gauge in _STDDEV_GAUGES),
    *(f"slope_{gauge}" for gauge in _GAUGES),
    "total_cases",
    "open_cases",
    "escalations",
    "avg_resolution_hours",
    "sla_breaches",
    "utilization_pct",
]

CHURN_FEATURE_SET = FeatureSet(
    name="churn",
    keys=["account_id"],
    description="Telemetry levels, spreads and trends, support history and utilisation.",
)
CHURN_MODEL = ModelSpec(
    name="churn",
    comment="Chance that an account's consumption is declining.",
    keys=["account_id"],
    numeric=[*_MEAN_COLUMNS, *_ZERO_IF_MISSING],
    categorical={"dominant_signal": "signal"},
    tuned_for="accuracy",
)


def churn_features(tables: Tables, as_of: date) -> DataFrame:
    """Return features and the ``target`` label for accounts with telemetry in the last 60 days.

    The mean of a gauge with no readings stays null; all other numeric nulls are filled with 0.
    """
    case_stats = aggregate_per_account(
        tables.support_cases.where(cases.created_in_last_days(HALF_YEAR_DAYS, as_of)),
        cases.total_cases(),
        F.count_if(cases.is_active()).alias("open_cases"),
        F.count_if(cases.is_high_or_critical()).alias("escalations"),
        cases.avg_resolution_hours(),
        cases.sla_breaches(),
    )
    health = subscription_health(tables).select(
        "account_id",
        F.col("utilization_pct").cast("double"),
        (F.col("consumption_pattern") == CHURN_PATTERN).cast("int").alias("target"),
    )
    return (
        join_summaries(_telemetry_features(tables, as_of), case_stats, health)
        .fillna(0, [*_ZERO_IF_MISSING, "target"])
        .select("account_id", "dominant_signal", *CHURN_MODEL.numeric, "target")
    )


def churn_features_build(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Write ``churn_features``, register the feature set, and write the versioned training set.

    The ``target`` label is 1 when the account's subscription health shows declining consumption.
    It is excluded from the registered features.
    """
    store = TableStore(spark, target)
    features = store.replace(
        CHURN_FEATURES, churn_features(open_tables(spark, source), as_of)
    )
    registry = FeatureRegistry(store)
    registry.register(CHURN_FEATURE_SET, version, features.drop("target"))
    labels = assign_holdout(features.select("account_id", "target"), CHURN_MODEL.keys)
    training_set = registry.with_features(labels, CHURN_FEATURE_SET, version)
    store.replace(f"{CHURN_TRAINING_SET}/{version}", training_set)
    return features


def churn_features_prepared(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the churn features encoded and scaled to [0, 1], one row per account and feature.

    The fitted encoder is saved as ``churn_encoder``; use ``FeatureEncoder.load`` to encode new data.
    """
    features = materialize(churn_features(open_tables(spark, source), as_of))
    encoder = FeatureEncoder.fitted_on(
        features, CHURN_MODEL.numeric, CHURN_MODEL.categorical
    )
    encoder.write().overwrite().save(TableStore(spark, target).path(CHURN_ENCODER))
    encoded = zip(encoder.feature_names(), encoder.feature_values())
    return features.select(
        "account_id",
        explode_records({"feature": name, "value": value} for name, value in encoded),
    )


def _telemetry_features(tables: Tables, as_of: date) -> DataFrame:
    """Compute 60-day means and standard deviations, and 90-day slopes, in a single pass."""
    is_recent = in_last_days("observation_date", SIGNAL_LOOKBACK_DAYS, as_of)
    recent = {gauge: F.when(is_recent, F.col(gauge)) for gauge in _GAUGES}
    summary = aggregate_per_account(
        recent_telemetry(tables, QUARTER_DAYS, as_of),
        F.bool_or(is_recent).alias("reports_recently"),
        *(F.avg(recent[gauge]).alias(f"avg_{gauge}") for gauge in _GAUGES),
        *(
            F.stddev_samp(recent[gauge]).alias(f"stddev_{gauge}")
            for gauge in _STDDEV_GAUGES
        ),
        *(signals.daily_slope(gauge).alias(f"slope_{gauge}") for gauge in _GAUGES),
    ).where("reports_recently")
    return summary.withColumn("dominant_signal", signals.dominant_signal())
