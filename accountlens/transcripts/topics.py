"""Topic modelling of call transcripts with nonnegative matrix factorization (NMF).

Each call's term vector (see ``term_space``) is approximated by a nonnegative mixture of topics, and
each topic is a nonnegative weighting of terms (Lee and Seung, 1999). Each pass over the calls
solves for their topic weights on the executors and returns only the sufficient statistics needed
to update the topics. Topics are initialized from the singular vectors, so the result is
independent of partitioning and converges in a few passes.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.ml.registry import DEFAULT_VERSION
from accountlens.operators.matrices import sum_batch_matrices, normalize_rows
from accountlens.sources.scratch import materialize, releases_scratch
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, open_tables
from accountlens.transcripts import term_space
from accountlens.transcripts.term_space import (
    MAX_TERMS,
    TermRows,
    TermSpace,
    calls_with_terms,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALL_TOPICS = "call_topics"
TOPIC_MODELS = "topic_models"
DEFAULT_MODEL_NAME = "calls"
NUM_TOPICS = 12
NUM_TOP_TERMS = 10

# Training stops when a pass improves the explained sum of squares by at most this fraction.
TOLERANCE = 1e-3
_COORDINATE_DESCENT_ITERATIONS = 30


def fit_topic_model(
    calls_df: DataFrame, topics: int = NUM_TOPICS, max_terms: int = MAX_TERMS
) -> TermSpace:
    """Fit NMF on the ``terms`` column and return a term space with one axis per topic.

    Some topics are empty if there are too few calls.
    """
    space = term_space.fit_term_space(calls_df, topics, max_terms)
    space = space._replace(axes=_init_nonnegative_axes(space.axes))
    explained = 0.0
    while True:
        term_topic, topic_gram = np.split(
            _sum_topic_weight_products(calls_df, space), [len(space.terms)]
        )
        prev_explained = explained
        explained = np.sum(term_topic.T * space.axes)
        if explained <= prev_explained * (1 + TOLERANCE):
            return space
        space = space._replace(
            axes=normalize_rows(_nonnegative_least_squares(topic_gram, term_topic.T))
        )


def topic_shares(calls_df: DataFrame, space: TermSpace) -> DataFrame:
    """Return each call's ``share`` of each ``topic``, uniform if it has no in-vocabulary terms."""

    def compute_shares(term_matrix: TermRows) -> np.ndarray:
        topic_weights = _solve_topic_weights(term_matrix, space).T
        topic_weights[~topic_weights.any(axis=1)] = 1
        return topic_weights / topic_weights.sum(axis=1, keepdims=True)

    top_indices = (
        np.argsort(-axis.round(9), kind="stable")[:NUM_TOP_TERMS] for axis in space.axes
    )
    top_terms = [
        ", ".join(space.terms.take(indices[axis[indices] > 1e-9]).to_pylist())
        for axis, indices in zip(space.axes, top_indices)
    ]
    shares_df = calls_df.select(
        "file_path", F.posexplode(space.column(compute_shares)).alias("place", "share")
    )
    return shares_df.select(
        "file_path",
        (F.col("place") + 1).alias("topic"),
        "share",
        F.lit(top_terms)[F.col("place")].alias("top_terms"),
    )


@releases_scratch
def transcript_learnt_topics(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    topics: int = NUM_TOPICS,
    name: str = DEFAULT_MODEL_NAME,
    version: str = DEFAULT_VERSION,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Fit and save an unsupervised topic model, and write each call's shares to ``call_topics``.

    Every call with at least one term gets one row per topic, and its shares sum to 1.
    """
    store = TableStore(spark, target)
    calls_df = materialize(calls_with_terms(open_tables(spark, source).call_files))
    space = fit_topic_model(calls_df, topics, max_terms)
    term_space.save_term_space(store, f"{TOPIC_MODELS}/{name}/{version}", space)
    return store.replace(CALL_TOPICS, topic_shares(calls_df, space))


def assign_call_topics(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    version: str,
    name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Compute topic shares for the calls in ``source`` using a model saved in ``target``."""
    store = TableStore(spark, target)
    space = term_space.load_term_space(store, f"{TOPIC_MODELS}/{name}/{version}")
    return topic_shares(calls_with_terms(open_tables(spark, source).call_files), space)


def _init_nonnegative_axes(axes: np.ndarray) -> np.ndarray:
    """Apply a quartimax rotation to make the axes sparse, then clip each to its dominant sign."""
    nonzero_axes = rotated = axes[axes.any(axis=1)]
    for _ in range(_COORDINATE_DESCENT_ITERATIONS):
        u, _, vt = np.linalg.svd(rotated**3 @ nonzero_axes.T)
        rotated = u @ vt @ nonzero_axes
    signs = np.where((rotated**3).sum(axis=1, keepdims=True) < 0, -1, 1)
    initial_axes = np.zeros_like(axes)
    initial_axes[: len(rotated)] = np.maximum(rotated * signs, 0)
    return normalize_rows(initial_axes)


def _solve_topic_weights(term_matrix: TermRows, space: TermSpace) -> np.ndarray:
    return _nonnegative_least_squares(
        space.axes @ space.axes.T, term_matrix.along(space.axes).T
    )


def _sum_topic_weight_products(calls_df: DataFrame, space: TermSpace) -> np.ndarray:
    """Return the term-topic cross products stacked above the Gram matrix of the topic weights."""

    def compute_batch_products(batch: pa.RecordBatch) -> np.ndarray:
        term_matrix = space.rows(batch["terms"])
        topic_weights = _solve_topic_weights(term_matrix, space)
        return np.vstack(
            [
                term_matrix.transposed().along(topic_weights),
                topic_weights @ topic_weights.T,
            ]
        )

    n_topics, n_terms = space.axes.shape
    return sum_batch_matrices(
        calls_df.select("terms"), compute_batch_products, (n_terms + n_topics, n_topics)
    )


def _nonnegative_least_squares(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve the normal equations by nonnegative coordinate descent, for each column of ``targets``."""
    solution = np.zeros(targets.shape)
    for _ in range(_COORDINATE_DESCENT_ITERATIONS):
        for row in np.flatnonzero(gram.diagonal() > 0):
            step = (targets[row] - gram[row] @ solution) / gram[row, row]
            solution[row] = np.maximum(solution[row] + step, 0)
    return solution
