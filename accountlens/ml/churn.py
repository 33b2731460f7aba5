"""Train the churn classifier and score accounts with it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF
from accountlens.ml.churn_features import (
    CHURN_FEATURES,
    CHURN_MODEL,
    CHURN_TRAINING_SET,
    churn_features,
    churn_features_build,
)
from accountlens.ml.registry import DEFAULT_VERSION, ModelRegistry
from accountlens.ml.splitting import assign_holdout
from accountlens.ml.training import Classifier, Grid
from accountlens.operators.accounts import select_accounts
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, Tables, open_tables

CHURN_PREDICTIONS = "churn_predictions"
AT_RISK_ABOVE = 0.5

# Hyperparameter grids: a small default, and a larger one for an occasional full search.
QUICK_GRID = Grid(trees=[10], learning_rates=[0.2], depths=[3, 4])
FULL_GRID = Grid(
    trees=[100, 200, 300], learning_rates=[0.05, 0.1, 0.2], depths=[3, 4, 5]
)


def churn_model_evaluation(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    grid: Grid = QUICK_GRID,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Train and register the churn model, and return its metrics on the holdout set.

    About 20% of accounts are held out. Hyperparameters are selected from ``grid`` by 5-fold
    cross-validated accuracy on the remaining accounts.
    """
    store = TableStore(spark, target)
    _train(open_tables(spark, source), store, as_of, grid, version)
    return ModelRegistry(store).metrics(CHURN_MODEL.name, version).drop("auc")


def churn_feature_importance(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    grid: Grid = QUICK_GRID,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Train and register the churn model, and return its top ten features by importance."""
    store = TableStore(spark, target)
    _train(open_tables(spark, source), store, as_of, grid, version)
    return ModelRegistry(store).top_features(CHURN_MODEL.name, version)


def churn_risk_scoring(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    grid: Grid = QUICK_GRID,
    version: str = DEFAULT_VERSION,
    use_model: str | None = None,
) -> DataFrame:
    """Run the churn pipeline and write a risk score per account to ``churn_predictions``.

    A new model is trained and registered as ``version``, unless ``use_model`` names a registered
    version to score with. Accounts marked ``held_out`` are always excluded from training.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    if use_model:
        classifier = ModelRegistry(store).load(CHURN_MODEL.name, use_model)
        store.replace(CHURN_FEATURES, churn_features(tables, as_of))
    else:
        classifier = _train(tables, store, as_of, grid, version)
    features = assign_holdout(store.read(CHURN_FEATURES), CHURN_MODEL.keys)
    risk_label = F.when(F.col("churn_risk_score") > AT_RISK_ABOVE, "At Risk").otherwise(
        "Stable"
    )
    scored = classifier.score(features, "churn_risk_score")
    predictions = scored.join(select_accounts(tables), "account_id").select(
        "account_id",
        "account_name",
        "dominant_signal",
        "held_out",
        "churn_risk_score",
        risk_label.alias("predicted_pattern"),
        F.lit(", ".join(classifier.leading_features())).alias("top_risk_factors"),
        F.lit(as_of).alias("prediction_date"),
    )
    return store.replace(CHURN_PREDICTIONS, predictions)


def _train(
    tables: Tables, store: TableStore, as_of: date, grid: Grid, version: str
) -> Classifier:
    churn_features_build(
        store.spark, tables, store.folder, as_of=as_of, version=version
    )
    training_set = store.read(f"{CHURN_TRAINING_SET}/{version}")
    return ModelRegistry(store).train(CHURN_MODEL, version, training_set, grid)
