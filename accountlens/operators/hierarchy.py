"""Resolve each node of a parent-child hierarchy to its root."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.operators.joins import lookup_join
from accountlens.sources.scratch import intermediates, materialize


def find_roots(nodes: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``root`` and ``depth``, for hierarchies of any depth.

    A root's parent is null, unknown or the node itself. Nodes in or below a cycle have no root and
    are dropped.

    Uses pointer jumping: each iteration links every unresolved node to its ancestor's ancestor, so
    a chain of n links takes about log2(n) iterations. The unresolved node nearest to a root always
    resolves in the next iteration, so an iteration that resolves none proves that only cycles
    remain. Each iteration writes only the nodes that were still unresolved.
    """
    with intermediates(nodes.sparkSession) as persist:
        links = persist(_initial_ancestor_links(nodes, key_col, parent_col))
        resolved, prev_unresolved_count = links.where("at_root"), None
        while True:
            unresolved = links.where(~F.col("at_root"))
            unresolved_count = unresolved.count()
            if unresolved_count in (0, prev_unresolved_count):
                break
            links, prev_unresolved_count = (
                persist(_jump_pointers(unresolved, resolved)),
                unresolved_count,
            )
            resolved = resolved.unionByName(links.where("at_root"))
        roots = resolved.select(
            F.col("node").alias(key_col), F.col("ancestor").alias("root"), "depth"
        )
        return materialize(roots)


def _initial_ancestor_links(
    nodes: DataFrame, key_col: str, parent_col: str
) -> DataFrame:
    links = nodes.select(
        F.col(key_col).alias("node"), F.col(parent_col).alias("ancestor")
    )
    known_nodes = nodes.select(
        F.col(key_col).alias("ancestor"), F.lit(True).alias("known")
    )
    is_root = F.col("known").isNull() | (F.col("ancestor") == F.col("node"))
    return lookup_join(links, known_nodes, "ancestor").select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("ancestor")).alias("ancestor"),
        F.when(is_root, 0).otherwise(1).alias("depth"),
        is_root.alias("at_root"),
    )


def _jump_pointers(unresolved: DataFrame, resolved: DataFrame) -> DataFrame:
    ancestors = unresolved.unionByName(resolved).select(
        F.col("node").alias("ancestor"),
        F.col("ancestor").alias("next_ancestor"),
        F.col("depth").alias("further"),
        "at_root",
    )
    return lookup_join(unresolved.drop("at_root"), ancestors, "ancestor").select(
        "node",
        F.col("next_ancestor").alias("ancestor"),
        (F.col("depth") + F.col("further")).alias("depth"),
        "at_root",
    )
