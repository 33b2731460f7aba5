"""Tune, train and evaluate a gradient-boosted classifier.

Examples are rows with the model's keys and features, a ``target`` of 0 or 1, and ``held_out``.
"""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.concurrency import MAX_CONCURRENT_ACTIONS, run_concurrently
from accountlens.config import SEED
from accountlens.ml.encoding import FeatureEncoder
from accountlens.ml.splitting import assign_folds
from accountlens.operators.partitioning import merged_partitions
from accountlens.sources.jvm import truncate_gbt_model
from accountlens.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

FOLDS = 5
TREES_PER_CHECKPOINT = 20
ROWS_PER_TASK = 25_000

EVALUATION_SCHEMA = """
    total_rows bigint, positive_rows bigint, test_rows bigint,
    trees int, learning_rate double, max_depth int,
    tp bigint, fp bigint, fn bigint, tn bigint,
    accuracy double, precision double, recall double, f1 double, auc double
"""


@dataclass(frozen=True)
class ModelSpec:
    """A model's input columns and the metric (``accuracy`` or ``f1``) it is tuned for.

    ``tree_options`` are additional ``GBTClassifier`` parameters, which are not tuned.
    """

    name: str
    comment: str
    keys: Sequence[str]
    numeric: Sequence[str]
    categorical: Mapping[str, str]
    tuned_for: str
    weight: str | None = None
    tree_options: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class BoostingParams:
    """One combination of boosting hyperparameters."""

    trees: int
    learning_rate: float
    max_depth: int


@dataclass(frozen=True)
class Grid:
    """The grid search values for each boosting hyperparameter."""

    trees: Sequence[int]
    learning_rates: Sequence[float]
    depths: Sequence[int]

    def settings(self) -> list[BoostingParams]:
        """Return every hyperparameter combination in the grid."""
        combinations = product(self.trees, self.learning_rates, self.depths)
        return [BoostingParams(*values) for values in combinations]


@dataclass(frozen=True)
class Classifier:
    """A fitted encoder and GBT model, as one Spark ML pipeline that can be saved and loaded."""

    model: PipelineModel

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's positive-class probability as the column ``name``."""
        probability = vector_to_array(F.col("probability"))[1]
        return self.model.transform(df).select(*df.columns, probability.alias(name))

    def setting(self) -> BoostingParams:
        """Return the hyperparameters the model was trained with."""
        gbt_model = self.model.stages[-1]
        return BoostingParams(
            gbt_model.getMaxIter(), gbt_model.getStepSize(), gbt_model.getMaxDepth()
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature with its normalized importance, in descending order of importance."""
        encoder, gbt_model = self.model.stages
        importances = zip(
            encoder.feature_names(), gbt_model.featureImportances.toArray().tolist()
        )
        return sorted(importances, key=lambda pair: (-pair[1], pair[0]))

    def leading_features(self) -> list[str]:
        """Return the names of the three most important features."""
        return [feature for feature, _ in self.importances()[:3]]


def train_classifier(examples: DataFrame, spec: ModelSpec, grid: Grid) -> Classifier:
    """Fit a classifier with the grid's best cross-validated setting, ignoring holdout rows.

    Ties go to the first setting. Raises ``ValueError`` if there are too few rows for the folds.
    """
    train_df = examples.where(~F.col("held_out"))
    settings = grid.settings()
    num_rows = len(train_df.take(FOLDS))
    if not num_rows:
        raise ValueError(f"there are no rows to train {spec.name} on")
    if num_rows < FOLDS and len(settings) > 1:
        raise ValueError(
            f"{num_rows} rows cannot fill {FOLDS} folds; give {spec.name} a single setting"
        )
    encoder = FeatureEncoder.fitted_on(train_df, spec.numeric, spec.categorical)

    # Split points are sampled per partition, so deterministic partitioning makes fits reproducible.
    folds_df = assign_folds(train_df, [*spec.keys, "target"], FOLDS, ROWS_PER_TASK)
    weight = (F.col(spec.weight) if spec.weight else F.lit(1.0)).alias("weight")
    vectors = checkpoint(
        encoder.transform(folds_df).select("features", "target", "fold", weight)
    )

    best_setting = settings[0]
    if len(settings) > 1:
        best_setting = max(settings, key=cross_validate(vectors, spec, grid).get)
    return Classifier(PipelineModel([encoder, _fit_trees(vectors, spec, best_setting)]))


def cross_validate(
    vectors: DataFrame, spec: ModelSpec, grid: Grid
) -> dict[BoostingParams, float]:
    """Return each setting's mean score across the folds of (features, target, fold, weight).

    Boosting is additive, so only the largest tree count is fitted and smaller counts are scored by
    truncating that model. ``CrossValidator`` would refit each one and run the folds sequentially.

    A fit launches two tasks per partition for every level of every tree, and scheduling overhead
    dominates their runtime. Concurrent fits therefore share the task count of a single fit.
    """
    spark = vectors.sparkSession

    def run_trial(
        df: DataFrame, trial: tuple[float, int, int]
    ) -> dict[BoostingParams, float]:
        learning_rate, depth, fold = trial
        largest_setting = BoostingParams(max(grid.trees), learning_rate, depth)
        model = _fit_trees(df.where(F.col("fold") != fold), spec, largest_setting)
        validation_df = df.where(F.col("fold") == fold)
        scores = {}
        for num_trees in grid.trees:
            metrics = classification_metrics(
                truncate_gbt_model(spark, model, num_trees).transform(validation_df)
            )
            scores[BoostingParams(num_trees, learning_rate, depth)] = metrics[
                spec.tuned_for
            ]
        return scores

    trials = list(product(grid.learning_rates, grid.depths, range(FOLDS)))
    with merged_partitions(vectors, min(len(trials), MAX_CONCURRENT_ACTIONS)) as df:
        trial_scores = run_concurrently(spark, partial(run_trial, df), trials)
    mean_scores = {
        setting: fmean(scores[setting] for scores in trial_scores if setting in scores)
        for setting in grid.settings()
    }
    logger.info("cross-validated %s: %s", spec.tuned_for, mean_scores)
    return mean_scores


def evaluate(classifier: Classifier, examples: DataFrame) -> dict[str, float | None]:
    """Return the ``EVALUATION_SCHEMA`` fields: row counts, hyperparameters and holdout metrics."""
    class_counts = Counter(dict(examples.groupBy("target").count().collect()))
    predictions = classifier.model.transform(examples.where("held_out"))
    metrics = classification_metrics(predictions)
    positives = metrics["tp"] + metrics["fn"]
    negatives = metrics["fp"] + metrics["tn"]
    auc_evaluator = BinaryClassificationEvaluator(labelCol="target", numBins=0)
    return {
        "total_rows": class_counts.total(),
        "positive_rows": class_counts[1],
        "test_rows": positives + negatives,
        **asdict(classifier.setting()),
        **metrics,
        "auc": auc_evaluator.evaluate(predictions) if positives and negatives else None,
    }


def classification_metrics(predictions: DataFrame) -> dict[str, float]:
    """Compute the confusion matrix and its derived metrics. Undefined metrics are 0."""
    cells = predictions.groupBy("target", "prediction").count().collect()
    counts = Counter(
        {(target, int(predicted)): count for target, predicted, count in cells}
    )
    tp = counts[1, 1]
    fp = counts[0, 1]
    fn = counts[1, 0]
    tn = counts[0, 0]
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "accuracy": _safe_divide(tp + tn, counts.total()),
        "precision": _safe_divide(tp, tp + fp),
        "recall": _safe_divide(tp, tp + fn),
        "f1": _safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def _fit_trees(
    vectors: DataFrame, spec: ModelSpec, setting: BoostingParams
) -> GBTClassificationModel:
    return GBTClassifier(
        labelCol="target",
        weightCol="weight",
        maxIter=setting.trees,
        stepSize=setting.learning_rate,
        maxDepth=setting.max_depth,
        checkpointInterval=TREES_PER_CHECKPOINT,
        seed=SEED,
        **spec.tree_options,
    ).fit(vectors)


def _safe_divide(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0
