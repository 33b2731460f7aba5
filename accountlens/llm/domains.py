"""Train a classifier on labelled documents to predict per-domain probabilities for any text."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountlens.llm.corpus import text_or_empty, words
from accountlens.llm.expressions import let
from accountlens.operators.joins import lookup_join

MAX_EXAMPLES = 10_000
EXAMPLES_PER_TASK = 2_000
NUM_FEATURES = 1 << 15
# Additive smoothing on each word's mean weight per domain. Dampens words found in under 2% of texts.
SMOOTHING = 1e-3

# Every n-th example of each domain is held out to calibrate the posteriors.
HOLDOUT_MODULUS = 4

_INVERSE_TEMPERATURE_GRID = 2 ** np.arange(-6, 6, 0.125)


class DomainClassifier(NamedTuple):
    """Sorted domain labels and the fitted model, which is None for fewer than two domains.

    The unnormalized log posterior is the model's raw score times ``sharpness`` (the inverse
    temperature), plus the log prior.
    """

    domains: list[str]
    model: PipelineModel | None
    log_priors: Sequence[float] = ()
    sharpness: float = 1.0

    def add_posteriors(self, df: DataFrame) -> DataFrame:
        """Add a ``posterior`` array of per-domain probabilities, predicted from ``words``."""
        if self.model is None:
            return df.withColumn(
                "posterior", F.array_repeat(F.lit(1.0), len(self.domains))
            )
        logits = F.zip_with(
            vector_to_array(F.col("rawPrediction")),
            F.lit(list(self.log_priors)),
            lambda score, log_prior: self.sharpness * score + log_prior,
        )
        return self.model.transform(df).select(
            *df.columns, _softmax(logits).alias("posterior")
        )


def fit_domain_classifier(
    docs: DataFrame, domain_labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainClassifier:
    """Fit calibrated naive Bayes on the hashed words of at most ``max_examples`` documents.

    ``domain_labels`` has columns (doc_id, domain). Domains are sampled as evenly as their sizes
    allow and weighted equally, so rare domains are learned as well as common ones; class frequency
    is captured by the priors. Labels with a null or no matching document are ignored. A document
    with two labels is an example for both, and empty input returns a classifier with no domains.
    """
    labels = domain_labels.select("doc_id", "domain").dropna().distinct()
    domain_sizes = labels.groupBy("domain").count()
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)).cast("double") * F.col(
        "count"
    )
    sampled = (
        lookup_join(labels, domain_sizes, "domain")
        .orderBy(sample_key, "domain", "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "domain", "count")
        .agg(words(F.min("text")).alias("words"))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("domain").orderBy(sample_key)),
        )
        .repartition(math.ceil(max_examples / EXAMPLES_PER_TASK))
        .persist()
    )
    try:
        domain_counts = dict(
            sorted(examples.select("domain", "count").distinct().collect())
        )
        if len(domain_counts) < 2:
            return DomainClassifier(list(domain_counts), None)
        label = F.array_position(F.lit(list(domain_counts)), F.col("domain")) - 1
        return _fit_calibrated_classifier(
            examples.withColumn("label", label), domain_counts
        )
    finally:
        examples.unpersist()


def _fit_calibrated_classifier(
    examples: DataFrame, domain_counts: dict[str, int]
) -> DomainClassifier:
    is_held_out = F.col("place") % HOLDOUT_MODULUS == 0
    weight = 1 / F.count("*").over(Window.partitionBy("domain"))
    stages = [
        HashingTF(
            inputCol="words", outputCol="present", numFeatures=NUM_FEATURES, binary=True
        ),
        Normalizer(inputCol="present", outputCol="features"),
        NaiveBayes(weightCol="weight", smoothing=SMOOTHING),
    ]
    model = Pipeline(stages=stages).fit(
        examples.where(~is_held_out).withColumn("weight", weight)
    )
    predictions = model.transform(examples.where(is_held_out & (F.size("words") > 0)))
    holdout = predictions.select("rawPrediction", "label", F.size("words")).collect()
    log_priors = np.log(list(domain_counts.values()))
    inv_temperature = (
        _select_inverse_temperature(*map(np.array, zip(*holdout)), log_priors)
        if holdout
        else 1.0
    )
    return DomainClassifier(
        list(domain_counts), model, log_priors.tolist(), inv_temperature
    )


def _select_inverse_temperature(
    scores: np.ndarray, labels: np.ndarray, lengths: np.ndarray, log_priors: np.ndarray
) -> float:
    """Return the smallest inverse temperature whose holdout log loss is within 1/n of the best.

    Domains are weighted equally. Within a domain, examples are weighted by word count, because the
    data mixture is measured in words.
    """
    logits = _INVERSE_TEMPERATURE_GRID[:, None, None] * scores + log_priors
    losses = (
        np.logaddexp.reduce(logits, axis=2) - logits[:, np.arange(len(labels)), labels]
    )
    mean_losses = np.average(
        losses, axis=1, weights=lengths / np.bincount(labels, lengths)[labels]
    )
    return float(
        _INVERSE_TEMPERATURE_GRID[
            np.argmax(mean_losses <= mean_losses.min() + 1 / len(labels))
        ]
    )


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return F.transform(values, lambda x: F.exp(x - F.array_max(values)))

    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return F.transform(values, lambda x: x / total)

    return let(let(logits, shifted_exp), normalize)
