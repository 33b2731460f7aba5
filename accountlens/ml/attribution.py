"""Decompose a gradient-boosted model's log-odds into per-feature contributions (Saabas, 2014).

Each tree node stores the mean prediction of the rows that reached it. Along a row's decision path,
each change in that mean is attributed to the split feature. All rows in a leaf share the same path,
so contributions are precomputed once per leaf. Spark then finds each row's leaves and sums their
contributions using column expressions, without a shuffle.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from accountlens.ml.training import Classifier, ModelSpec

# Spark's GBT margin (the weighted sum of tree predictions) is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2


class Explainer:
    """Per-leaf feature contributions for a classifier, built from the node rows saved by Spark."""

    def __init__(self, spec: ModelSpec, classifier: Classifier, nodes: Sequence[Row]):
        self._encoder, gbt_model = classifier.model.stages
        self._nodes = {(tree_id, node.id): node for tree_id, node in nodes}
        self._sources = self._encoder.source_columns()
        self.features = [*spec.numeric, *spec.categorical]
        self.base_value = 0.0
        self._credits: list[np.ndarray] = []
        self._leaf_finders = []
        for tree_id, weight in enumerate(gbt_model.treeWeights):
            scale = _LOG_ODDS_PER_MARGIN * weight
            self.base_value += scale * self._nodes[tree_id, 0].prediction
            self._leaf_finders.append(
                self._descend(tree_id, 0, scale, np.zeros(len(self.features)))
            )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``base_value`` and ``reasons``, the feature contributions in descending order.

        Together they sum to the row's log-odds. A categorical column counts as one feature, unused
        features contribute 0, and ties are broken by feature name.
        """
        inputs = {
            f"_x{n}": value for n, value in enumerate(self._encoder.model_inputs())
        }
        leaf_indices = F.expr(f"array({', '.join(self._leaf_finders)})")
        contributions_json = F.lit(json.dumps(np.array(self._credits).tolist()))
        leaf_contributions = F.from_json(contributions_json, "array<array<double>>")
        totals = F.aggregate(
            "_leaves",
            F.array_repeat(F.lit(0.0), len(self.features)),
            lambda acc, leaf: F.zip_with(
                acc, leaf_contributions[leaf], lambda a, b: a + b
            ),
        )

        def build_reason(total: Column, feature: Column) -> Column:
            output_fields = [feature.alias("feature"), total.alias("contribution")]
            return F.struct((-total).alias("order"), *output_fields)

        sorted_reasons = F.sort_array(
            F.zip_with(totals, F.lit(self.features), build_reason)
        )
        return (
            df.withColumns(inputs)
            .withColumn("_leaves", leaf_indices)
            .select(
                *df.columns,
                F.lit(self.base_value).alias("base_value"),
                F.transform(
                    sorted_reasons, lambda entry: entry.dropFields("order")
                ).alias("reasons"),
            )
        )

    def _descend(
        self, tree_id: int, node_id: int, scale: float, contributions: np.ndarray
    ) -> str:
        """Record a subtree's leaf contributions and return SQL that computes a row's leaf index."""
        node = self._nodes[tree_id, node_id]
        if node.leftChild < 0:
            self._credits.append(contributions)
            return str(len(self._credits) - 1)
        feature_index, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        branches = []
        for child_id in (node.leftChild, node.rightChild):
            child_contributions = contributions.copy()
            delta = self._nodes[tree_id, child_id].prediction - node.prediction
            child_contributions[self.features.index(self._sources[feature_index])] += (
                scale * delta
            )
            branches.append(
                self._descend(tree_id, child_id, scale, child_contributions)
            )
        return f"IF(_x{feature_index} <= {threshold!r}D, {', '.join(branches)})"


def explode_reasons(explained: DataFrame) -> DataFrame:
    """Explode ``reasons`` into one row per ``feature``, with its contribution and reason_rank."""
    exploded = explained.select("*", F.posexplode("reasons").alias("_place", "_reason"))
    passthrough_cols = [name for name in explained.columns if name != "reasons"]
    return exploded.select(
        *passthrough_cols, "_reason.*", (F.col("_place") + 1).alias("reason_rank")
    )


def strongest_reasons(limit: int) -> Column:
    """Return the feature names of an explained row's top ``limit`` reasons."""
    return F.slice(F.col("reasons").feature, 1, limit)
