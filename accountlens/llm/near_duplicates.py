"""Cluster near-duplicate documents using an exact Jaccard similarity join on word shingles.

1. Identical texts are deduplicated, then partitioned into cells so that every similar pair shares a
   cell (see ``shingles``). A single tree over the whole corpus would have bounding boxes too wide
   to prune anything.
2. Cells are split into tiles of bounded size (see ``tiling``). For each tile pair, a count-vector
   R-tree (see ``count_tree``) generates candidate pairs, which are verified on their shingle sets.
3. Clustering does not need edges between texts that are already connected. Each tile is therefore
   self-joined first, and cross-tile joins run only for texts still outside their cell's largest
   component. This keeps the cost of a large near-duplicate cluster roughly linear in its size.
4. Cross-tile joins are prefiltered on count vectors alone. Shingles are 8-16x larger, so they are
   joined in only for texts that the R-tree cannot prune.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.batches import flatten_lists, list_lengths
from accountlens.llm.components import connected_components
from accountlens.llm.corpus import WHITESPACE_TOKEN_PATTERN, document_key, read_table
from accountlens.llm.count_tree import (
    CountVectorRTree,
    build_count_vectors,
    reaches,
    unpack_count_vectors,
)
from accountlens.llm.findings import split_by_findings
from accountlens.llm.shingles import profile_texts
from accountlens.llm.tiling import (
    across_tiles,
    assign_cells,
    find_oversized_cells,
    build_tile_tasks,
)
from accountlens.operators.joins import lookup_join
from accountlens.sources.scratch import Materializer, intermediates, materialize
from accountlens.sources.tables import Folder

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and component_size for each (doc_id, text) input row.

    Two documents share an edge if their sets of ``shingle_size``-word shingles have a Jaccard
    similarity of at least ``threshold``. Each connected component is identified by its smallest id.

    Matching is ASCII case-insensitive, and a text with fewer than ``shingle_size`` words forms one
    shingle. Null or blank texts match nothing. Duplicate rows each count towards the component
    size. Null ids are clustered normally, but become the component id only if the component has no
    non-null id. Texts are never truncated, and empty input returns an empty DataFrame.
    """
    return _assign_components(docs, threshold, shingle_size).select(
        "doc.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Deduplicate to one row per component, keeping a row with the smallest id and all columns."""
    duplicates_df = _assign_components(docs, threshold, shingle_size).where(
        F.col("size") > 1
    )
    flags_df = duplicates_df.select(
        "doc", (F.col("doc") == F.col("first")).alias("stays")
    ).distinct()
    unaffected_df, joined_df = split_by_findings(docs, materialize(flags_df))
    singletons_df = joined_df.where(F.col("stays").isNull())
    representatives_df = joined_df.where(
        F.col("stays").eqNullSafe(True)
    ).dropDuplicates(["doc"])
    return unaffected_df.union(singletons_df.union(representatives_df).select("row.*"))


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts and a document-to-representative mapping.

    A text's representative is the smallest doc_id with that text. The first DataFrame has one row
    per similar pair of representatives: doc_id, other_doc_id (the larger id) and similarity. The
    second has doc_id and representative_id for every non-blank row. Edge cases are handled as in
    ``group_near_duplicates``.
    """
    with intermediates(docs.sparkSession) as materializer:
        tiled_join = _TiledJoin(docs, threshold, shingle_size, materializer)
        min_ids_df = tiled_join.copies.groupBy("digest").agg(
            F.min("doc.doc_id").alias("id")
        )
        id_map_df = materializer(
            tiled_join.texts.select("digest", "text_id").join(min_ids_df, "digest")
        )
        pairs_df = tiled_join.all_links()
        for side in ("one", "other"):
            lookup_df = id_map_df.select(
                F.col("text_id").alias(side), F.col("id").alias(f"{side}_id")
            )
            pairs_df = lookup_join(pairs_df, lookup_df, side)
        ids = F.array_sort(F.array("one_id", "other_id"))
        pairs_df = pairs_df.select(
            ids[0].alias("doc_id"), ids[1].alias("other_doc_id"), "similarity"
        )
        members_df = lookup_join(tiled_join.copies, id_map_df, "digest", "inner")
        members_df = members_df.select(
            "doc.doc_id", F.col("id").alias("representative_id")
        )
        return materialize(pairs_df), materialize(members_df)


def near_duplicate_groups(spark: SparkSession, folder: Folder) -> DataFrame:
    """Cluster the documents table using 5-word shingles and a Jaccard threshold of 0.8."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def _assign_components(
    docs: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return doc, n_shingles, and the component's ``first`` doc and ``size`` for each input row."""
    with intermediates(docs.sparkSession) as materializer:
        tiled_join = _TiledJoin(docs, threshold, shingle_size, materializer)
        labels_df = tiled_join.component_labels().select(
            "digest", "n_shingles", "label"
        )
        labelled_df = materializer(
            lookup_join(tiled_join.copies, labels_df, "digest").select(
                "doc", "n_shingles", "label"
            )
        )
        components_df = materializer(
            labelled_df.where(F.col("label").isNotNull())
            .groupBy("label")
            .agg(F.min("doc").alias("first"), F.count("*").alias("size"))
            .where(F.col("size") > 1)
        )
        return materialize(
            lookup_join(labelled_df, components_df, "label").select(
                "doc",
                F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
                F.coalesce("first", "doc").alias("first"),
                F.coalesce("size", F.lit(1)).alias("size"),
            )
        )


class _TiledJoin:
    """A similarity join over materialized row digests, distinct texts and cell assignments."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        shingle_size: int,
        materializer: Materializer,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator()
        self._keep = materializer

        has_words = F.col("text").rlike(WHITESPACE_TOKEN_PATTERN)
        digest = F.substring(F.unhex(F.sha2("text", 256)), 1, 16)
        self.copies = materializer(
            docs.select(
                document_key().alias("doc"),
                F.when(has_words, digest).alias("digest"),
                F.octet_length("text").alias("bytes"),
            )
        )
        total_bytes = self.copies.agg(F.sum("bytes")).first()[0] or 0
        texts_df = docs.where(has_words).select(digest.alias("digest"), "text")
        profiles_df = profile_texts(
            texts_df, total_bytes, shingle_size, self._threshold
        )
        self.texts = materializer(
            profiles_df.withColumn("text_id", F.monotonically_increasing_id())
        )
        self._members = materializer(assign_cells(self.texts, materializer))

    def all_links(self) -> DataFrame:
        """Return the text ids (``one``, ``other``) and similarity of every similar pair."""
        members_df = self._members.withColumns(
            {"label": F.col("text_id"), "settled": F.lit(False)}
        )
        return self._links(
            self._screened_across_tiles(members_df), spanning=False
        ).distinct()

    def component_labels(self) -> DataFrame:
        """Return each distinct text with the ``label`` of its connected component."""
        materializer = self._keep
        texts_df = self.texts.select(
            "digest", "n_shingles", "text_id", F.col("text_id").alias("label")
        )
        oversized_cells_df = materializer(find_oversized_cells(self._members))
        texts_df = self._merged(
            texts_df, build_tile_tasks(self._members, oversized_cells_df)
        )
        if oversized_cells_df.isEmpty():
            return texts_df

        members_df = lookup_join(self._members, oversized_cells_df, "cell", "semi")
        members_df = materializer(
            lookup_join(members_df, texts_df.select("text_id", "label"), "text_id")
        )
        component_sizes_df = members_df.groupBy("cell", "label").count()
        cell_stats_df = component_sizes_df.groupBy("cell").agg(
            F.max(F.struct("count", "label")).label.alias("largest"),
            F.count("*").alias("labels"),
        )
        disconnected_cells_df = materializer(cell_stats_df.where(F.col("labels") > 1))
        if disconnected_cells_df.isEmpty():
            return texts_df

        members_df = lookup_join(members_df, disconnected_cells_df, "cell", "inner")
        members_df = members_df.withColumn(
            "settled", F.col("label") == F.col("largest")
        )
        return self._merged(texts_df, self._screened_across_tiles(members_df))

    def _screened_across_tiles(self, members_df: DataFrame) -> DataFrame:
        """Build the cross-tile tasks, keeping only texts with a candidate match in their task."""
        threshold = self._threshold
        tasks_df = across_tiles(members_df, self._keep)
        columns = tasks_df.columns

        def filter_candidates(task: pa.Table) -> pa.Table:
            return task.filter(_has_candidate_match(task, threshold)).select(columns)

        vectors_df = self.texts.where(F.size("prefix") > 0).select(
            "text_id", "n_shingles", "vector"
        )
        grouped_tasks = lookup_join(tasks_df, vectors_df, "text_id", "inner").groupBy(
            "task"
        )
        return self._keep(
            grouped_tasks.applyInArrow(filter_candidates, tasks_df.schema)
        )

    def _links(self, tasks_df: DataFrame, spanning: bool) -> DataFrame:
        threshold = self._threshold

        def join_tiles(task: pa.Table) -> pa.Table:
            return _verify_candidate_pairs(task.sort_by("label"), threshold, spanning)

        shingles_df = self.texts.where(F.size("prefix") > 0).select(
            "text_id", "shingles"
        )
        return (
            lookup_join(tasks_df, shingles_df, "text_id", "inner")
            .groupBy("task")
            .applyInArrow(join_tiles, "one long, other long, similarity double")
        )

    def _merged(self, texts_df: DataFrame, tasks_df: DataFrame) -> DataFrame:
        """Relabel the texts, merging components connected by the edges found in the tasks."""
        roots_df = connected_components(
            self._links(tasks_df, spanning=True), self._keep
        )
        joined_df = lookup_join(
            texts_df, roots_df.withColumnRenamed("node", "label"), "label"
        )
        return self._keep(
            joined_df.withColumn("label", F.coalesce("root", "label")).drop("root")
        )


def _has_candidate_match(task: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return a mask of the task's texts that have an R-tree candidate with a different label."""
    vectors = unpack_count_vectors(
        task["vector"].to_pylist(), task["n_shingles"].to_numpy()
    )
    labels = task["label"].to_numpy()
    probe_rows, indexed_rows = (
        np.flatnonzero(task[role].to_numpy()) for role in ("probes", "indexed")
    )
    is_candidate = CountVectorRTree(vectors, indexed_rows).candidates(
        vectors, probe_rows, threshold
    )
    is_candidate &= labels[:, None] != labels
    return is_candidate.any(axis=0) | is_candidate.any(axis=1)


def _verify_candidate_pairs(
    task: pa.Table, threshold: Fraction, spanning: bool
) -> pa.Table:
    """Return the labels and similarity of the (probe, indexed) pairs that meet the threshold.

    If ``spanning`` is set, return only a spanning forest of those edges.
    """
    shingles = flatten_lists(task["shingles"])
    sizes = list_lengths(task["shingles"])
    labels = task["label"].to_numpy()
    probe_rows, indexed_rows = (
        np.flatnonzero(task[role].to_numpy()) for role in ("probes", "indexed")
    )
    edges = []
    if len(probe_rows) and len(indexed_rows):
        vectors = build_count_vectors(shingles, sizes)
        is_candidate = CountVectorRTree(vectors, indexed_rows).candidates(
            vectors, probe_rows, threshold
        )
        is_candidate = np.triu(is_candidate | is_candidate.T, 1)
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
        component = labels.copy()
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            others = np.flatnonzero(is_candidate[row] & (component != component[row]))
            overlaps = _intersection_sizes(
                sets[row], [sets[other] for other in others], len(unique_shingles)
            )
            size_sums = sizes[row] + sizes[others]
            is_similar = reaches(overlaps, size_sums, threshold)
            for other, jaccard in zip(
                others[is_similar], (overlaps / (size_sums - overlaps))[is_similar]
            ):
                if component[other] != component[row]:
                    edges.append(
                        {
                            "one": labels[row],
                            "other": labels[other],
                            "similarity": jaccard,
                        }
                    )
                    if spanning:
                        component[component == component[other]] = component[row]
    schema = pa.schema(
        {"one": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
    )
    return pa.Table.from_pylist(edges, schema)


def _intersection_sizes(
    one: np.ndarray, others: list[np.ndarray], universe_size: int
) -> np.ndarray:
    """Return the size of the intersection of ``one`` with each set in ``others``.

    Elements must be integers in ``[0, universe_size)``.
    """
    if not others:
        return np.empty(0, np.int64)
    is_member = np.zeros(universe_size, bool)
    is_member[one] = True
    offsets = np.cumsum([0, *map(len, others[:-1])])
    return np.add.reduceat(is_member[np.concatenate(others)], offsets, dtype=np.int64)
