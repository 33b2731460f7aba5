"""Split a similarity join into tasks of bounded size, even for very large near-duplicate clusters.

A task has one row per text, with flags for whether the text ``probes`` the task's tree, is
``indexed`` in it, or both. Each member of a cell (a block of candidate matches) has a text_id,
n_shingles and ``largest_partner``, the maximum size of a text it could match in that cell.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import number_rows_per_group
from accountlens.sources.scratch import Materializer

# Maximum texts and shingles per tile. Tiles that are only self-joined have no replication cost to
# amortize, so they are kept smaller.
TILE_TEXTS = 512
SELF_JOINED_TILE_TEXTS = 40
TILE_SHINGLES = 1_000_000


def assign_cells(texts: DataFrame, materialize: Materializer) -> DataFrame:
    """Assign texts to cells by prefix key so that every similar pair shares at least one cell.

    Each prefix key maps to the cell of the lowest text_id that contains it. Near-duplicates share
    most of their keys, so each is assigned to only a few cells.
    """
    prefix_keys = texts.select(
        "text_id", "n_shingles", F.inline(F.arrays_zip("prefix", "partner_sizes"))
    )
    key_stats = prefix_keys.groupBy("prefix").agg(
        F.min("text_id").alias("cell"),
        F.min("n_shingles").alias("smallest"),
        F.count("*").alias("uses"),
    )
    return (
        lookup_join(
            prefix_keys,
            materialize(key_stats.where(F.col("uses") > 1)),
            "prefix",
            "inner",
        )
        .where(F.col("partner_sizes") >= F.col("smallest"))
        .groupBy("cell", "text_id", "n_shingles")
        .agg(F.max("partner_sizes").alias("largest_partner"))
    )


def find_oversized_cells(members: DataFrame) -> DataFrame:
    """Return cells that need multiple ``tiles``, with their most typical text as ``centre``."""
    n_tiles = F.ceil(F.count("*") / _texts_per_tile(SELF_JOINED_TILE_TEXTS))
    centrality = F.struct(F.col("largest_partner") / F.col("n_shingles"), "text_id")
    cells = members.groupBy("cell").agg(
        n_tiles.alias("tiles"), F.max_by("text_id", centrality).alias("centre")
    )
    return cells.where(F.col("tiles") > 1)


def build_tile_tasks(members: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    """Build tasks that self-join small cells in full and oversized cells within random tiles.

    Each oversized cell is hash-partitioned into tiles twice, with its centre replicated to every
    tile. This connects a near-duplicate cluster at a cost linear in its size.
    """
    n_tiles = F.coalesce("tiles", F.lit(1))
    tile = F.pmod(F.xxhash64("cell", "text_id", "tiling"), n_tiles)
    return (
        lookup_join(members, oversized_cells, "cell")
        .withColumn(
            "tiling", F.explode(F.sequence(F.lit(1), F.least(n_tiles, F.lit(2))))
        )
        .select(
            F.array("cell", "tiling", tile).alias("task"),
            F.explode(F.array_compact(F.array("text_id", "centre"))).alias("label"),
        )
        .distinct()
        .withColumns(
            {"text_id": F.col("label"), "probes": F.lit(True), "indexed": F.lit(True)}
        )
    )


def across_tiles(members: DataFrame, materialize: Materializer) -> DataFrame:
    """Build tasks that compare all pairs of members in a cell.

    Pairs may be skipped if both members are ``settled`` or their sizes rule out a match. Members
    are sorted by their size bounds before tiling, so many tile pairs can be pruned on bounds alone.
    """
    capacities = members.groupBy("cell").agg(
        _texts_per_tile(TILE_TEXTS).alias("capacity")
    )
    sort_key = F.when(F.col("settled"), F.col("n_shingles")).otherwise(
        F.col("largest_partner")
    )
    ranked = number_rows_per_group(
        members, "cell", "settled", sort_key, "text_id", name="place"
    )
    tile = F.floor((F.col("place") - 1) / F.col("capacity"))
    tiled = materialize(
        lookup_join(ranked, capacities, "cell").withColumn("tile", tile)
    )

    bounds = F.struct(
        "tile",
        F.bool_and("settled").alias("settled"),
        F.min("n_shingles").alias("smallest"),
        F.max("largest_partner").alias("largest_partner"),
    )
    tile_bounds = materialize(tiled.groupBy("cell", "tile").agg(bounds.alias("own")))
    own, other = F.col("own"), F.col("other")
    unsettled_tiles = tile_bounds.where(~own.settled).select("cell", own.alias("other"))
    tile_pairs = lookup_join(tile_bounds, unsettled_tiles, "cell", "inner").where(
        (other.tile <= own.tile)
        & (own.largest_partner >= other.smallest)
        & (other.largest_partner >= own.smallest)
    )
    task_tiles = tile_pairs.select(
        "cell",
        F.array("cell", own.tile, other.tile).alias("task"),
        F.explode(F.array_distinct(F.array(own.tile, other.tile))).alias("tile"),
    )
    return lookup_join(
        tiled, materialize(task_tiles), ["cell", "tile"], "inner"
    ).select(
        "task",
        "text_id",
        "label",
        (F.col("tile") == F.col("task")[2]).alias("probes"),
        (F.col("tile") == F.col("task")[1]).alias("indexed"),
    )


def _texts_per_tile(max_texts: int) -> Column:
    """Return an aggregate expression for a cell's tile capacity, based on its largest text."""
    return F.least(F.ceil(TILE_SHINGLES / F.max("n_shingles")), F.lit(max_texts))
