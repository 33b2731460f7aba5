"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.operators.joins import lookup_join
from accountlens.sources.scratch import Materializer


def connected_components(pairs: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each ``node`` in the (one, other) edge list to ``root``, its component's smallest node.

    Root nodes have no output row. The number of iterations is logarithmic in the component
    diameter. Neighbours are only aggregated with ``min``, so high-degree nodes do not skew tasks.
    """
    oriented = pairs.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    edges = materializer(oriented.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materializer(_small_star(materializer(_large_star(edges))))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    root_minima = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    rewired = lookup_join(edges, root_minima, "root").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _find_min_neighbours(edges), "node", "inner")
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root points to another root."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("is_upper") == 1) & (F.col("edges") > 1)).count() == 0
