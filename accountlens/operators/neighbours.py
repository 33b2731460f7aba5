"""Approximate nearest neighbours by cosine similarity, using an inverted file (IVF) index.

See Sivic and Zisserman (2003). Vectors must be unit-length or zero. Each is assigned to the cell of
its nearest centroid, and a query is compared only with the members of its nearest cells. The number
of candidates to scan is calibrated when the index is built. Both queries and members (the indexed
vectors) have ``id`` and ``vector`` columns.
"""

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.config import SEED
from accountlens.operators.matrices import to_matrix, normalize_rows
from accountlens.operators.partitioning import MAX_TASKS
from accountlens.operators.ranking import top_per_group
from accountlens.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The cell count is the square root of the vector count, capped at this value.
MAX_CELLS = 1 << 15
# Approximate number of vectors sampled per cell to fit the centroids. All vectors are then indexed.
SAMPLE_PER_CELL = 64
# Number of queries answered by brute force to calibrate the search, and again to measure recall.
TRAINING_SAMPLES_PER_CELL = 500
SAMPLE_QUERY_COUNT = 0.97  # Default target recall.

# A task compares at most about this many queries with as many members, regardless of cell size.
TILE_SIDE = 2000

_RANKING_BATCH_SIZE = 256
_MAX_CELLS_IN_SCAN_FILTER = 1000
_SIMILARITY_TOLERANCE = 1e-6


class IvfIndex(NamedTuple):
    """An IVF index: the cell centroids and the number of candidates to scan per query."""

    centroids: np.ndarray
    candidates: int

    def with_cells(self, vectors: DataFrame) -> DataFrame:
        """Add a ``cell`` column that assigns each vector to its nearest centroid."""
        nearest_cells = _nearest_cells(
            self.centroids, np.ones(len(self.centroids), int), 1
        )
        return vectors.withColumn("cell", nearest_cells[0])

    def nearest(self, queries: DataFrame, members: DataFrame, limit: int) -> DataFrame:
        """Return each query's most similar members as (id, neighbour, similarity, rank).

        Self-matches are excluded. Members must have a ``cell`` column and may be any subset of the
        index. Cells are probed until they yield enough candidates from that subset, so smaller
        subsets give more exact results.
        """
        cell_sizes = _cell_sizes(members, len(self.centroids))
        probed_cells = _nearest_cells(
            self.centroids, cell_sizes, self.candidates + limit
        )
        probes = materialize(
            queries.select("id", "vector", F.explode(probed_cells).alias("cell"))
        )
        probe_counts = _cell_sizes(probes, len(self.centroids))
        if np.count_nonzero(probe_counts) <= _MAX_CELLS_IN_SCAN_FILTER:
            members = members.where(
                F.col("cell").isin(probe_counts.nonzero()[0].tolist())
            )
        # No query needs more than limit + 1 duplicates of the same vector.
        members = top_per_group(
            members.select(*probes.columns), "vector", limit + 1, "id"
        )
        members = materialize(members.drop("rank"))

        member_counts = _cell_sizes(members, len(self.centroids))
        salt_counts = np.stack([probe_counts, member_counts]) // TILE_SIDE + 1
        dim = self.centroids.shape[1]
        id_type = members.schema["id"].dataType.simpleString()

        def search_tile(tile_queries: pa.Table, tile_members: pa.Table) -> pa.Table:
            return _top_k_similar(tile_queries, tile_members, dim, limit)

        num_comparisons = probe_counts @ member_counts.astype(float)
        num_partitions = min(int(num_comparisons / TILE_SIDE**2) + 1, MAX_TASKS)
        left, right = (
            _salt_and_replicate(df, salt_counts, side)
            .repartition(num_partitions, "tile")
            .groupBy("tile")
            for side, df in enumerate([probes, members])
        )
        return _rank_neighbours(
            left.cogroup(right).applyInArrow(search_tile, _pair_schema(id_type)), limit
        )


def build_ivf_index(
    vectors: DataFrame, dim: int, limit: int, recall: float = SAMPLE_QUERY_COUNT
) -> tuple[IvfIndex, DataFrame]:
    """Build an index calibrated to find about ``recall`` of the ``limit`` nearest neighbours.

    Returns the index and the vectors with their cell assignments.
    """
    index = IvfIndex(_fit_centroids(vectors, dim), 1)
    members = materialize(index.with_cells(vectors))
    queries = _sample_queries(members, "calibrate")
    ground_truth = exact_nearest(queries, members, limit).select("id", "neighbour")
    member_cells = members.select(F.col("id").alias("neighbour"), "cell")
    true_pairs = member_cells.join(F.broadcast(ground_truth), "neighbour").toArrow()
    if not len(true_pairs):
        return index, members

    probe_order = np.vstack(
        list(_cells_by_distance(index.centroids, queries["vector"]))
    )
    cell_offsets = np.empty_like(probe_order)
    cell_sizes = _cell_sizes(members, len(index.centroids))
    np.put_along_axis(
        cell_offsets,
        probe_order,
        _count_preceding_members(probe_order, cell_sizes),
        axis=1,
    )
    scan_depths = cell_offsets[
        pc.index_in(true_pairs["id"], queries["id"]).to_numpy(),
        true_pairs["cell"].to_numpy(),
    ]
    return (
        index._replace(
            candidates=int(np.quantile(scan_depths, recall, method="higher")) + 1
        ),
        members,
    )


def exact_nearest(queries: pa.Table, members: DataFrame, limit: int) -> DataFrame:
    """Compute the exact result of ``nearest`` for a few queries by batched brute-force search."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            dim = len(batch["vector"][0])
            yield from _top_k_similar(queries, pa.table(batch), dim, limit).to_batches()

    schema = _pair_schema(members.schema["id"].dataType.simpleString())
    return _rank_neighbours(
        members.select("id", "vector").mapInArrow(search_partition, schema), limit
    )


def measure_recall(results: DataFrame, members: DataFrame, limit: int) -> float:
    """Return the fraction of true neighbours in ``results``, using sampled members as queries.

    A neighbour that ties with the least similar true neighbour counts as a hit.
    """
    ground_truth = exact_nearest(_sample_queries(members, "measure"), members, limit)
    thresholds = ground_truth.groupBy("id").agg(
        F.min("similarity").alias("bar"), F.count("*").alias("wanted")
    )
    thresholds = materialize(thresholds)
    hits = results.join(F.broadcast(thresholds), "id").where(
        F.col("similarity") >= F.col("bar") - _SIMILARITY_TOLERANCE
    )
    expected_count = thresholds.agg(F.sum("wanted")).first()[0]
    return hits.count() / expected_count if expected_count else 1.0


def _fit_centroids(vectors: DataFrame, dim: int) -> np.ndarray:
    num_vectors = vectors.count()
    num_cells = min(math.isqrt(num_vectors), MAX_CELLS)
    if num_cells < 2:
        return np.zeros((1, dim))
    is_sampled = (
        F.pmod(F.xxhash64("id"), F.lit(num_vectors)) < SAMPLE_PER_CELL * num_cells
    )
    sample = vectors.where(is_sampled).select("vector").distinct()
    num_partitions = math.ceil(SAMPLE_PER_CELL * num_cells**2 / TILE_SIDE**2)
    training_df = sample.repartition(num_partitions, "vector").sortWithinPartitions(
        "vector"
    )
    model = KMeans(k=num_cells, initMode="random", seed=SEED).fit(
        training_df.select(array_to_vector("vector").alias("features"))
    )
    return normalize_rows(np.array(model.clusterCenters()))


def _cells_by_distance(
    centroids: np.ndarray, vectors: pa.Array
) -> Iterator[np.ndarray]:
    """Yield each vector's cell IDs sorted nearest first, one batch of vectors at a time."""
    for start in range(0, len(vectors), _RANKING_BATCH_SIZE):
        batch = to_matrix(vectors.slice(start, _RANKING_BATCH_SIZE), centroids.shape[1])
        yield np.argsort(-batch @ centroids.T, axis=1, kind="stable")


def _nearest_cells(
    centroids: np.ndarray, cell_sizes: np.ndarray, min_candidates: int
) -> Column:
    """Select each vector's nearest non-empty cells until they hold ``min_candidates`` members."""

    def select_cells(vectors: pa.Array) -> pa.Array:
        selected = []
        for cells in _cells_by_distance(centroids, vectors):
            probe_mask = (
                _count_preceding_members(cells, cell_sizes) < min_candidates
            ) & (cell_sizes[cells] > 0)
            selected += map(np.compress, probe_mask, cells.astype(np.int32))
        return pa.array(selected, pa.list_(pa.int32()))

    return F.arrow_udf(select_cells, "array<int>")("vector")


def _sample_queries(members: DataFrame, seed: str) -> pa.Table:
    """Sample members as queries, skipping zero vectors as they are equally similar to any member."""
    nonzero = members.where(F.exists("vector", lambda value: value != 0)).select(
        "id", "vector"
    )
    return (
        nonzero.orderBy(F.xxhash64(F.lit(seed), "id"), "id")
        .limit(TRAINING_SAMPLES_PER_CELL)
        .toArrow()
    )


def _cell_sizes(df: DataFrame, num_cells: int) -> np.ndarray:
    cells, counts = df.groupBy("cell").count().toArrow()
    return np.bincount(cells.to_numpy(), counts.to_numpy(), num_cells).astype(np.int64)


def _count_preceding_members(
    probe_order: np.ndarray, cell_sizes: np.ndarray
) -> np.ndarray:
    return np.cumsum(cell_sizes[probe_order], axis=1) - cell_sizes[probe_order]


def _salt_and_replicate(df: DataFrame, salt_counts: np.ndarray, side: int) -> DataFrame:
    """Salt one side's rows within each cell and replicate them for every salt of the other side."""
    num_salts, num_other_salts = (
        F.from_json(F.lit(str(salt_counts[i].tolist())), "array<int>")[F.col("cell")]
        for i in (side, 1 - side)
    )
    salts = [F.pmod(F.hash("id"), num_salts), F.col("other")]
    tile = F.concat_ws("/", "cell", salts[side], salts[1 - side])
    replicated = df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_other_salts - 1))
    )
    return replicated.select(tile.alias("tile"), "id", "vector")


def _top_k_similar(
    queries: pa.Table, members: pa.Table, dim: int, limit: int
) -> pa.Table:
    """Return the ``limit + 1`` most similar members per query, to allow for a self-match."""
    members = members.sort_by("id")
    similarities = (
        to_matrix(queries["vector"], dim) @ to_matrix(members["vector"], dim).T
    )
    top_indices = np.argsort(-similarities.round(12), axis=1, kind="stable")[
        :, : limit + 1
    ]
    query_indices = np.arange(len(queries)).repeat(top_indices.shape[1])
    return pa.table(
        {
            "id": queries["id"].take(query_indices),
            "neighbour": members["id"].take(top_indices.ravel()),
            "similarity": similarities[query_indices, top_indices.ravel()].round(12),
        }
    )


def _pair_schema(id_type: str) -> str:
    return f"id {id_type}, neighbour {id_type}, similarity double"


def _rank_neighbours(pairs: DataFrame, limit: int) -> DataFrame:
    non_self_pairs = pairs.where(~F.col("id").eqNullSafe(F.col("neighbour")))
    return top_per_group(non_self_pairs, "id", limit, F.desc("similarity"), "neighbour")
