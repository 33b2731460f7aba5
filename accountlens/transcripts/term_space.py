"""Latent semantic analysis (LSA) of calls: IDF-weighted term vectors and their truncated SVD.

Each call's row holds the inverse document frequency (IDF) of its distinct terms, L2-normalized.
The full document-term matrix is never materialized. It is only multiplied by tall-and-skinny
matrices, inside the tasks that read the calls.
"""

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.config import SEED
from accountlens.operators.matrices import sum_batch_matrices, to_list_array, to_matrix
from accountlens.sources.store import TableStore
from accountlens.transcripts.terms import has_terms, tokenize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TERMS = 1 << 16

# Oversampling with extra dimensions lets subspace iteration converge in only a few passes.
_SPARE_DIRECTIONS, _PASSES = 20, 4


class TermRows(NamedTuple):
    """A sparse document-term matrix for a batch of calls, in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def along(self, axes: np.ndarray) -> np.ndarray:
        """Return each row's dot product with each axis. Identical rows give identical results."""
        products = (self.values * axis[self.columns] for axis in axes)
        row_sums = [
            np.bincount(self.rows, product, self.shape[0]) for product in products
        ]
        return np.stack(row_sums, axis=1, dtype=float)

    def transposed(self) -> "TermRows":
        """Return the transposed matrix, with one row per term."""
        return TermRows(self.shape[::-1], self.columns, self.rows, self.values)


class TermSpace(NamedTuple):
    """A vocabulary, its IDF weights, and projection axes with one loading per term."""

    terms: pa.Array
    weights: np.ndarray
    axes: np.ndarray

    def rows(self, terms: pa.Array) -> TermRows:
        """Vectorize lists of distinct terms, ignoring out-of-vocabulary terms."""
        col_indices = (
            pc.index_in(pc.list_flatten(terms), self.terms).fill_null(-1).to_numpy()
        )
        row_indices = pc.list_parent_indices(terms).to_numpy()
        row_indices = row_indices[col_indices >= 0]
        col_indices = col_indices[col_indices >= 0]
        values = self.weights[col_indices]
        values = (
            values / np.sqrt(np.bincount(row_indices, values * values))[row_indices]
        )
        return TermRows((len(terms), len(self.terms)), row_indices, col_indices, values)

    def column(self, func: Callable[[TermRows], np.ndarray]) -> Column:
        """Apply ``func`` to the vectorized ``terms`` column as an Arrow UDF, giving an array per row."""

        def apply(terms: pa.Array) -> pa.Array:
            return to_list_array(func(self.rows(terms)))

        return F.arrow_udf(apply, "array<double>")("terms")


def distinct_terms(text_col: str) -> Column:
    """Return the sorted distinct tokens as the ``terms`` column that ``TermSpace`` expects."""
    return F.sort_array(F.array_distinct(tokenize(text_col))).alias("terms")


def calls_with_terms(files_df: DataFrame) -> DataFrame:
    """Return the file_path and terms of every call file with at least one term."""
    return files_df.where(has_terms("content")).select(
        "file_path", distinct_terms("content")
    )


def fit_term_space(
    calls_df: DataFrame, dimensions: int, max_terms: int = MAX_TERMS
) -> TermSpace:
    """Fit the top singular vectors of the document-term matrix (Deerwester et al., 1990).

    Numeric tokens and terms found in only one call are dropped, as they say nothing about
    similarity between calls. Of the rest, the ``max_terms`` with the highest document frequency are
    kept, which bounds the model size. Axes beyond the rank of the matrix are zero.
    """
    doc_freq_df = (
        calls_df.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    informative_df = doc_freq_df.where(
        (F.col("count") > 1) & ~F.col("term").rlike(r"^\p{N}+$")
    )
    terms, doc_freqs = (
        informative_df.orderBy(F.desc("count"), "term").limit(max_terms).toArrow()
    )
    idf = np.log((calls_df.count() + 1) / doc_freqs.to_numpy())
    space = TermSpace(terms.combine_chunks(), idf, np.zeros((dimensions, len(idf))))
    if not len(idf):
        return space

    subspace = np.random.default_rng(SEED).normal(
        size=(len(idf), dimensions + _SPARE_DIRECTIONS)
    )
    for _ in range(_PASSES):
        subspace = _multiply_by_gram_matrix(
            calls_df, space._replace(axes=np.linalg.qr(subspace).Q.T)
        )
    singular_vectors, singular_values, _ = np.linalg.svd(subspace, full_matrices=False)
    rank = np.count_nonzero(singular_values[:dimensions] > 1e-9 * singular_values[0])
    space.axes[:rank] = singular_vectors.T[:rank]
    return space


def save_term_space(store: TableStore, name: str, space: TermSpace) -> None:
    """Save a term space with one row per term, after a sentinel row that records its dimensions."""
    loadings = np.vstack([np.zeros(len(space.axes)), space.axes.T])
    table = pa.table(
        {
            "place": np.arange(len(loadings)),
            "term": pa.concat_arrays([pa.array([""], space.terms.type), space.terms]),
            "weight": np.append(0.0, space.weights),
            "loadings": to_list_array(loadings),
        }
    )
    store.replace(name, store.spark.createDataFrame(table).coalesce(1))


def load_term_space(store: TableStore, name: str) -> TermSpace:
    """Load a term space written by ``save_term_space``."""
    table = store.read(name).toArrow().sort_by("place")
    loadings = to_matrix(table["loadings"], len(table["loadings"][0]))
    terms = table["term"].combine_chunks()
    weights = table["weight"].to_numpy()
    return TermSpace(terms[1:], weights[1:], loadings[1:].T)


def _multiply_by_gram_matrix(calls_df: DataFrame, space: TermSpace) -> np.ndarray:
    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        term_matrix = space.rows(batch["terms"])
        return term_matrix.transposed().along(term_matrix.along(space.axes).T)

    return sum_batch_matrices(
        calls_df.select("terms"), multiply_batch, space.axes.T.shape
    )
