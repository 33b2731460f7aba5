"""Registries of named, versioned feature sets and models, stored in a job's target folder."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.concurrency import run_steps_concurrently
from accountlens.ml.attribution import Explainer
from accountlens.ml.training import (
    EVALUATION_SCHEMA,
    Classifier,
    Grid,
    ModelSpec,
    evaluate,
    train_classifier,
)
from accountlens.sources.jvm import glob_paths
from accountlens.sources.literals import create_literal_df
from accountlens.sources.store import TableStore

DEFAULT_VERSION = "v1"

_FEATURE_REGISTRY_TABLE = "feature_registry"
_FEATURE_SET_SCHEMA = """
    name string, version string, keys array<string>, features array<string>, description string
"""
_MODEL_REGISTRY_TABLE = "model_registry"
_MODEL_SCHEMA = f"""
    name string, version string, comment string, metrics struct<{EVALUATION_SCHEMA}>,
    importances array<struct<rank int, feature string, importance double>>
"""


@dataclass(frozen=True)
class FeatureSet:
    """A group of features for one entity, identified by ``keys``."""

    name: str
    keys: Sequence[str]
    description: str


class FeatureRegistry:
    """Feature tables by name and version. Registering an existing version overwrites it."""

    def __init__(self, store: TableStore):
        self._store = store

    def register(
        self, feature_set: FeatureSet, version: str, df: DataFrame
    ) -> DataFrame:
        """Write ``df``, which must not contain the label, and return the stored table."""
        if "target" in df.columns:
            raise ValueError("features must be registered without their target")
        stored = self._store.replace(f"features/{feature_set.name}/{version}", df)
        features = [name for name in df.columns if name not in feature_set.keys]
        entry = {**asdict(feature_set), "version": version, "features": features}
        _upsert_entry(self._store, _FEATURE_REGISTRY_TABLE, entry, _FEATURE_SET_SCHEMA)
        return stored

    def with_features(
        self, df: DataFrame, feature_set: FeatureSet, version: str
    ) -> DataFrame:
        """Left join a registered version's features to ``df`` on the feature set's keys."""
        features = self._store.read(f"features/{feature_set.name}/{version}")
        return df.join(features, list(feature_set.keys), "left")

    def entries(self) -> DataFrame:
        """Return one row per registered feature set and version."""
        return self._store.read(_FEATURE_REGISTRY_TABLE, _FEATURE_SET_SCHEMA)


class ModelRegistry:
    """Trained classifiers by name and version. Retraining an existing version overwrites it."""

    def __init__(self, store: TableStore):
        self._store = store

    def train(
        self, spec: ModelSpec, version: str, examples: DataFrame, grid: Grid
    ) -> Classifier:
        """Tune and save a model, then register it with its holdout metrics and importances."""
        classifier = train_classifier(examples, spec, grid)
        metrics, _ = run_steps_concurrently(
            self._store.spark,
            lambda: evaluate(classifier, examples),
            lambda: classifier.model.write()
            .overwrite()
            .save(self._folder(spec.name, version)),
        )
        importances = [
            {"rank": rank, "feature": feature, "importance": importance}
            for rank, (feature, importance) in enumerate(classifier.importances(), 1)
        ]
        entry = {
            "name": spec.name,
            "version": version,
            "comment": spec.comment,
            "metrics": metrics,
            "importances": importances,
        }
        _upsert_entry(self._store, _MODEL_REGISTRY_TABLE, entry, _MODEL_SCHEMA)
        return classifier

    def load(self, name: str, version: str) -> Classifier:
        """Load a registered model for scoring."""
        return Classifier(PipelineModel.load(self._folder(name, version)))

    def explainer(self, spec: ModelSpec, version: str) -> Explainer:
        """Build an explainer that splits a registered model's scores into feature contributions."""
        spark = self._store.spark
        tree_paths = glob_paths(
            spark, self._folder(spec.name, version), "stages/1_*/data"
        )
        nodes = spark.read.parquet(*tree_paths)
        return Explainer(spec, self.load(spec.name, version), nodes.collect())

    def entries(self) -> DataFrame:
        """Return one row per registered model and version."""
        return self._store.read(_MODEL_REGISTRY_TABLE, _MODEL_SCHEMA)

    def metrics(self, name: str, version: str) -> DataFrame:
        """Return one row with a model's row counts, hyperparameters and holdout metrics."""
        return self._entry(name, version).select("metrics.*")

    def top_features(self, name: str, version: str, limit: int = 10) -> DataFrame:
        """Return a model's most important features, ranked from 1."""
        return self._entry(name, version).select(
            F.inline(F.slice("importances", 1, limit))
        )

    def _entry(self, name: str, version: str) -> DataFrame:
        return self.entries().where(
            (F.col("name") == name) & (F.col("version") == version)
        )

    def _folder(self, name: str, version: str) -> str:
        return self._store.path(f"models/{name}/{version}")


def _upsert_entry(store: TableStore, table: str, entry: Mapping, schema: str) -> None:
    store.replace_partitions(
        table, create_literal_df(store.spark, [entry], schema), ["name", "version"]
    )
