"""Explain each account's model predictions with per-feature attributions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF
from accountlens.functions.columns import recode
from accountlens.ml import churn, cross_sell
from accountlens.ml.attribution import explode_reasons, strongest_reasons
from accountlens.ml.churn_features import CHURN_FEATURES, CHURN_MODEL
from accountlens.ml.pitch import FEATURE_DESCRIPTIONS
from accountlens.ml.registry import DEFAULT_VERSION, ModelRegistry
from accountlens.ml.training import Grid
from accountlens.operators.accounts import with_known_account
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, open_tables

EXPLAINED_PREDICTIONS_TABLE = "churn_predictions_explained"
EXPLAINED_RECOMMENDATIONS_TABLE = "cross_sell_recommendations_explained"
MAX_REASONS = 3


def churn_risk_reasons(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    grid: Grid = churn.QUICK_GRID,
    version: str = DEFAULT_VERSION,
    use_model: str | None = None,
) -> DataFrame:
    """Score churn risk and return each feature's contribution to each account's log-odds.

    Takes the same options as ``churn_risk_scoring``. Each prediction is written to
    ``churn_predictions_explained`` with all its ``reasons`` and its top three as
    ``top_risk_factors``.
    """
    store = TableStore(spark, target)
    predictions = churn.churn_risk_scoring(
        spark,
        source,
        store.folder,
        as_of=as_of,
        grid=grid,
        version=version,
        use_model=use_model,
    )
    explainer = ModelRegistry(store).explainer(CHURN_MODEL, use_model or version)
    features = store.read(CHURN_FEATURES).select("account_id", *CHURN_MODEL.numeric)
    explained = explainer.explain(predictions.join(features, "account_id"))
    top_factors = F.array_join(strongest_reasons(MAX_REASONS), ", ")
    stored = store.replace(
        EXPLAINED_PREDICTIONS_TABLE,
        explained.withColumn("top_risk_factors", top_factors),
    )

    feature_values = {name: F.col(name).cast("double") for name in CHURN_MODEL.numeric}
    return explode_reasons(stored).select(
        "account_id",
        "feature",
        recode("feature", feature_values).alias("feature_value"),
        "churn_risk_score",
        "base_value",
        "contribution",
        "reason_rank",
    )


def cross_sell_reasons(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    grid: Grid = cross_sell.QUICK_GRID,
    version: str = DEFAULT_VERSION,
    use_model: str | None = None,
) -> DataFrame:
    """Recommend products and return each feature's contribution to each recommendation's log-odds.

    Takes the same options as ``cross_sell_recommendations``. Each recommendation is written to
    ``cross_sell_recommendations_explained`` with all its ``reasons`` and human-readable
    descriptions of its top three as ``top_reasons``.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    options = {"as_of": as_of, "grid": grid, "version": version, "use_model": use_model}
    recommendations = cross_sell.cross_sell_recommendations(
        spark, tables.shared, store.folder, **options
    )
    explainer = ModelRegistry(store).explainer(
        cross_sell.CROSS_SELL_MODEL, use_model or version
    )
    candidates = store.read(cross_sell.INFERENCE_SET)
    features = candidates.withColumnRenamed("candidate_sku", "recommended_sku")
    explained = explainer.explain(
        recommendations.join(features, ["account_id", "recommended_sku"])
    )
    descriptions = F.transform(
        strongest_reasons(MAX_REASONS), lambda name: recode(name, FEATURE_DESCRIPTIONS)
    )
    top_reasons = F.array_join(descriptions, "; ").alias("top_reasons")
    output_cols = [*recommendations.columns, top_reasons, "base_value", "reasons"]
    stored = store.replace(
        EXPLAINED_RECOMMENDATIONS_TABLE,
        explained.select(*output_cols).drop("rationale"),
    )
    return explode_reasons(with_known_account(stored, tables)).select(
        "account_id",
        "priority_rank",
        "feature",
        "recommended_sku",
        "confidence_score",
        "base_value",
        "contribution",
        "reason_rank",
    )
