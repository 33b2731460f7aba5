"""Resample a corpus to target domain weights using soft domain assignments.

A document with t tokens, posteriors p and sampling rate r contributes an expected r * t * p[d]
tokens to domain d. Rates are nonnegative, uncapped by default, and fitted to minimise

    sum_d (expected[d] - target[d])^2 / available[d]

using projected gradient descent with Nesterov momentum. In token units, a document's gradient is
dot(p, (expected - target) / available), and a step size of 1 is stable. A rate can therefore be
recomputed from the document's posteriors and the short residual history. Each iteration is a single
distributed aggregation that replays this history, so rates are never persisted or shuffled during
fitting, and failed tasks can simply be retried.
"""

import logging
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import SEED
from accountlens.functions.columns import recode
from accountlens.functions.numbers import zero_if_null, safe_divide
from accountlens.llm.corpus import document_key, read_table, text_or_empty, words
from accountlens.llm.domains import (
    MAX_EXAMPLES,
    DomainClassifier,
    fit_domain_classifier,
)
from accountlens.operators.joins import lookup_join
from accountlens.sources.scratch import intermediates, materialize
from accountlens.sources.tables import Folder

LOW_QUALITY = "low_quality"
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
RAW_CORPUS_TARGETS = {"en": 0.38, "de": 0.19, "fr": 0.19, "es": 0.19, LOW_QUALITY: 0.05}

TOLERANCE = 1e-4

logger = logging.getLogger(__name__)


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    budget: float | None = None,
    max_rate: float | None = None,
    token_column: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Fit a sampling rate for each (doc_id, text) input row.

    Returns doc_id, n_tokens, domain, membership, rate and copies. ``membership`` maps domains to
    posteriors, and ``domain`` is the most probable one, with ties broken by name. ``copies`` is the
    rate stochastically rounded using a document hash, so its expected value equals the rate.

    The weights in ``targets`` allocate ``budget`` tokens (default: the corpus token count) across
    the classifier's domains; domains without a weight are allocated none. Rare domains are
    oversampled as needed, up to ``max_rate`` if set. If that cap or the posteriors make the targets
    infeasible, they are approximated and a warning is logged. A nonzero weight for a domain unknown
    to the classifier raises ``ValueError``. With no weights, all documents get the same rate.

    The token count is the word count of the full text unless ``token_column`` provides one. Texts
    with no tokens, including nulls, get rate 0. Duplicate rows are counted separately and get
    identical results. Empty input returns an empty DataFrame.
    """
    rates_df = _compute_sampling_rates(
        docs, classifier, targets, budget, max_rate, token_column, seed
    )
    domains = F.lit(classifier.domains).cast("array<string>")
    argmax_index = (
        F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
    )
    return rates_df.select(
        "doc.doc_id",
        "n_tokens",
        F.get(domains, argmax_index).alias("domain"),
        F.map_from_arrays(domains, "posterior").alias("membership"),
        "rate",
        "copies",
    )


def sample_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    budget: float | None = None,
    max_rate: float | None = None,
    token_column: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Repeat each row ``copies`` times, as computed by :func:`fit_mixture`, keeping all columns."""
    rates_df = _compute_sampling_rates(
        docs, classifier, targets, budget, max_rate, token_column, seed
    )
    copies_df = (
        rates_df.where(F.col("copies") > 0)
        .groupBy("doc")
        .agg(F.max("copies").alias("copies"))
    )
    keyed_df = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    sampled_df = lookup_join(keyed_df, materialize(copies_df), "doc", "inner").select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return sampled_df.select("row.*")


def compute_mixture_shares(
    rates_df: DataFrame, targets: Mapping[str, float]
) -> DataFrame:
    """Return each domain's target and achieved token share from :func:`fit_mixture` output."""
    exploded_df = rates_df.select(
        "n_tokens", "rate", F.explode("membership").alias("domain", "part")
    )
    tokens_df = exploded_df.groupBy("domain").agg(
        F.expr("sum(n_tokens * rate * part) AS tokens")
    )
    return tokens_df.withColumns(
        {
            "wanted_share": safe_divide(
                recode("domain", targets, 0), F.lit(sum(targets.values()))
            ),
            "reached_share": safe_divide(
                "tokens", tokens_df.agg(F.sum("tokens")).scalar()
            ),
        }
    )


def filter_trained_targets(
    classifier: DomainClassifier, targets: Mapping[str, float]
) -> dict[str, float]:
    """Keep targets for domains with labelled examples, and warn if a nonzero target is dropped."""
    if unknown_domains := _find_unknown_domains(classifier, targets):
        logger.warning(
            "no labelled document is of %s; the other domains fill the budget",
            unknown_domains,
        )
    return {
        domain: targets[domain] for domain in classifier.domains if domain in targets
    }


def fit_classifier_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    max_examples: int = MAX_EXAMPLES,
) -> DomainClassifier:
    """Train a classifier on the target domains.

    A document's class is "low_quality" if any of its quality labels is 0, otherwise its language.
    """
    quality_df = (
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).otherwise(F.col("lang"))
    joined_df = docs.select("doc_id", "lang").distinct().join(quality_df, "doc_id")
    training_df = joined_df.withColumn("domain", domain).where(
        F.col("domain").isin(list(targets))
    )
    return fit_domain_classifier(docs, training_df, max_examples)


def mixture_rates(
    spark: SparkSession, folder: Folder, targets: Mapping[str, float] | None = None
) -> DataFrame:
    """Return each document's domain posteriors and the sampling rate needed to meet the targets.

    Explicit targets must all have labelled examples. Default targets without any are skipped.
    """
    strict, targets = targets is not None, targets or RAW_CORPUS_TARGETS
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    classifier = fit_classifier_from_labels(docs, labels, targets)
    effective_targets = (
        targets if strict else filter_trained_targets(classifier, targets)
    )
    rates_df = fit_mixture(docs, classifier, effective_targets)
    posterior_cols = {
        f"p_{domain}": zero_if_null(F.col("membership")[domain]) for domain in targets
    }
    return rates_df.withColumns(posterior_cols).drop("membership")


def _find_unknown_domains(
    classifier: DomainClassifier, targets: Mapping[str, float]
) -> list[str]:
    return [
        name
        for name, weight in targets.items()
        if weight and name not in classifier.domains
    ]


def _compute_sampling_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    budget: float | None,
    max_rate: float | None,
    token_column: str | None,
    seed: int,
) -> DataFrame:
    if any(weight < 0 for weight in targets.values()):
        raise ValueError("target weights cannot be negative")
    if budget is not None and budget < 0:
        raise ValueError("the budget cannot be negative")
    if unknown_domains := _find_unknown_domains(classifier, targets):
        raise ValueError(
            f"no labelled document is of {unknown_domains}, so their targets cannot be met"
        )
    weights = np.array([targets.get(domain, 0) for domain in classifier.domains], float)
    token_count = (
        F.col(token_column) if token_column else F.size(words(text_or_empty()))
    )
    tokenized_df = docs.select(
        document_key().alias("doc"),
        F.greatest(token_count, F.lit(0)).cast("long").alias("n_tokens"),
        words(text_or_empty()).alias("words"),
    )
    with intermediates(docs.sparkSession) as materializer:
        scored_df = materializer(classifier.add_posteriors(tokenized_df).drop("words"))
        rate = F.when(
            F.col("n_tokens") > 0,
            _fit_sampling_rate(scored_df, weights, budget, max_rate),
        )
        uniform_draw = F.pmod(F.xxhash64("doc", F.lit(seed)), F.lit(1 << 40)) / (
            1 << 40
        )
        rates_df = scored_df.withColumn("rate", F.coalesce(rate, F.lit(0.0)))
        return materialize(
            rates_df.withColumn("copies", F.floor(F.col("rate") + uniform_draw))
        )


def _fit_sampling_rate(
    scored_df: DataFrame,
    weights: np.ndarray,
    budget: float | None,
    max_rate: float | None,
) -> Column:
    """Run gradient descent until it converges or stalls on infeasible targets."""
    corpus_tokens, available = _expected_tokens(scored_df, F.lit(1.0), len(weights))
    budget = corpus_tokens if budget is None else budget
    initial_rate = float(np.clip(budget / max(corpus_tokens, 1), 0, max_rate))
    if not (corpus_tokens and weights.any()):
        return F.lit(initial_rate)

    target_tokens = budget * weights / weights.sum()
    expected = initial_rate * available
    residuals = []
    max_error = np.inf
    while max_error > TOLERANCE * budget:
        residuals.append((expected - target_tokens) / np.maximum(available, 1))
        look_ahead_rate = _replay_rate_updates(
            initial_rate, residuals, max_rate, look_ahead=True
        )
        previous, (_, expected) = expected, _expected_tokens(
            scored_df, look_ahead_rate, len(weights)
        )
        max_error = np.abs(expected - target_tokens).max()
        max_delta = np.abs(expected - previous).max()
        stalled = 10 * max_delta <= TOLERANCE * budget < max_error
        if stalled and (
            max_rate is not None
            or _is_infeasible(scored_df, residuals[-1], target_tokens)
        ):
            logger.warning(
                "the mixture misses a target by %.0f of %.0f tokens", max_error, budget
            )
            break
    return _replay_rate_updates(initial_rate, residuals, max_rate, look_ahead=False)


def _is_infeasible(
    scored_df: DataFrame, residual: np.ndarray, target_tokens: np.ndarray
) -> bool:
    """Check whether the residual proves the targets infeasible, ruling out slow convergence.

    If every document's posteriors project further along the residual than the target shares do, so
    does any mixture of documents.
    """
    gradient = sum(
        F.col("posterior")[i] * value for i, value in enumerate(residual.tolist())
    )
    min_gradient = (
        scored_df.where(F.col("n_tokens") > 0).agg(F.min(gradient)).first()[0]
    )
    return min_gradient * target_tokens.sum() > residual @ target_tokens


def _expected_tokens(
    scored_df: DataFrame, rate: Column, n_domains: int
) -> tuple[float, np.ndarray]:
    """Return the expected total and per-domain token counts at the given sampling rate."""
    tokens = F.col("tokens")
    domain_aggs = [F.sum(tokens * F.col("posterior")[i]) for i in range(n_domains)]
    weighted_df = scored_df.select(
        (rate * F.col("n_tokens")).alias("tokens"), "posterior"
    )
    total, *domain_totals = (
        value or 0.0 for value in weighted_df.agg(F.sum(tokens), *domain_aggs).first()
    )
    return total, np.array(domain_totals)


def _replay_rate_updates(
    initial_rate: float,
    residuals: list[np.ndarray],
    max_rate: float | None,
    look_ahead: bool,
) -> Column:
    """Replay the gradient steps to get each document's rate, or its Nesterov look-ahead point."""
    history = np.array(residuals)

    def compute_rates(posteriors: pa.Array) -> pa.Array:
        memberships = (
            posteriors.flatten().to_numpy().reshape(len(posteriors), history.shape[1])
        )
        rates = look_ahead_rates = np.full(len(posteriors), initial_rate)
        for step, residual in enumerate(history):
            previous = rates
            rates = np.clip(look_ahead_rates - memberships @ residual, 0, max_rate)
            look_ahead_rates = rates + step / (step + 3) * (rates - previous)
        return pa.array(look_ahead_rates if look_ahead else rates)

    return F.arrow_udf(compute_rates, "double")("posterior")
