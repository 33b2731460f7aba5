"""Semantic similarity search over calls, using embeddings trained only on the transcripts."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.concurrency import run_steps_concurrently
from accountlens.operators.matrices import normalize_rows
from accountlens.operators.neighbours import IvfIndex, build_ivf_index, measure_recall
from accountlens.sources.literals import create_literal_df
from accountlens.sources.scratch import materialize, releases_scratch
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source
from accountlens.transcripts import term_space
from accountlens.transcripts.search import (
    HIT_COLUMNS,
    HITS_PER_REQUEST,
    passes_request_filters,
    filter_by_files,
    searchable_files,
)
from accountlens.transcripts.source import with_call_details
from accountlens.transcripts.term_space import MAX_TERMS, TermSpace, distinct_terms

SIMILAR_CALLS = "similar_calls"
SIMILAR_CALLS_QUALITY = "similar_calls_quality"
DIMENSIONS = 48

_SPACE, _VECTORS, _CELLS = (
    f"call_vectors/{part}" for part in ("terms", "vectors", "cells")
)
_CELLS_SCHEMA = "centroids array<array<double>>, candidates bigint"


class CallVectorIndex:
    """Persisted embeddings of all calls with at least one term, sorted by inverted file (IVF) cell."""

    def __init__(self, store: TableStore):
        self._store = store

    def exists(self) -> bool:
        """Return whether a completed index build exists."""
        return (
            self._store.is_complete(_CELLS) and not self._store.read(_CELLS).isEmpty()
        )

    def build(
        self, files_df: DataFrame, dimensions: int, max_terms: int, limit: int
    ) -> None:
        """Rebuild the embeddings and their IVF index.

        The centroids table acts as the commit marker, so it is cleared first and written last.
        """
        store, spark = self._store, self._store.spark
        calls_df = materialize(term_space.calls_with_terms(files_df))
        space = term_space.fit_term_space(calls_df, dimensions, max_terms)
        vectors_df = materialize(
            _embed_rows(calls_df.withColumnRenamed("file_path", "id"), space)
        )
        ivf_index, assignments_df = build_ivf_index(vectors_df, dimensions, limit)
        assignments_df = with_call_details(
            assignments_df.withColumnRenamed("id", "file_path")
        )

        if store.exists(_CELLS):
            store.replace(_CELLS, create_literal_df(spark, [], _CELLS_SCHEMA))
        run_steps_concurrently(
            spark,
            lambda: term_space.save_term_space(store, _SPACE, space),
            lambda: store.replace(
                _VECTORS, assignments_df.orderBy("cell", "file_path")
            ),
        )
        metadata = {
            "centroids": ivf_index.centroids.tolist(),
            "candidates": ivf_index.candidates,
        }
        store.replace(_CELLS, create_literal_df(spark, [metadata], _CELLS_SCHEMA))

    def calls(self) -> DataFrame:
        """Return each call's file_path (also as ``id``), account_name, call_date, vector and cell."""
        return self._store.read(_VECTORS).withColumn("id", F.col("file_path"))

    def inverted_file(self) -> IvfIndex:
        """Load the IVF index, which determines the cells a query has to probe."""
        centroids, candidates = self._store.read(_CELLS, _CELLS_SCHEMA).first()
        return IvfIndex(np.array(centroids), candidates)

    def embed(self, texts_df: DataFrame) -> DataFrame:
        """Embed rows of ``id`` and ``text``, returning ``id`` and ``vector``."""
        space = term_space.load_term_space(self._store, _SPACE)
        return _embed_rows(texts_df.select("id", distinct_terms("text")), space)


@releases_scratch
def similar_calls_index(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    limit: int = HITS_PER_REQUEST,
    dimensions: int = DIMENSIONS,
    max_terms: int = MAX_TERMS,
    from_text_files: bool = False,
) -> DataFrame:
    """Build the vector index and write each call's nearest neighbours to ``similar_calls``.

    Recall is measured against a brute-force search on a sample of the calls and written to
    ``similar_calls_quality``. A call that shares no informative term with any other call gets the
    zero vector, so its similarity to every call is 0.
    """
    store = TableStore(spark, target)
    vector_index = CallVectorIndex(store)
    _, files_df = searchable_files(spark, source, None, from_text_files)
    vector_index.build(files_df, dimensions, max_terms, limit)
    ivf_index = vector_index.inverted_file()
    calls_df = vector_index.calls()
    neighbours_df = materialize(ivf_index.nearest(calls_df, calls_df, limit))

    metrics = {
        "recall": measure_recall(neighbours_df, calls_df, limit),
        "cells": len(ivf_index.centroids),
        "candidates": ivf_index.candidates,
    }
    schema = "recall double, cells int, candidates bigint"
    store.replace(SIMILAR_CALLS_QUALITY, create_literal_df(spark, [metrics], schema))

    ranked = F.sort_array(F.collect_list(F.struct("rank", "neighbour", "similarity")))
    result_df = calls_df.join(
        neighbours_df.groupBy("id").agg(ranked.alias("ranked")), "id", "left"
    ).select(
        "file_path",
        "account_name",
        "call_date",
        "vector",
        F.coalesce("ranked.neighbour", F.array()).alias("neighbours"),
        F.coalesce("ranked.similarity", F.array()).alias("similarities"),
    )
    return store.replace(SIMILAR_CALLS, result_df)


def find_similar_calls(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    like: str,
    account: str | None = None,
    since: date | None = None,
    until: date | None = None,
    limit: int = HITS_PER_REQUEST,
    user_id: str | None = None,
    from_text_files: bool = False,
) -> DataFrame:
    """Return the calls most similar to a query or a call, optionally filtered by account or date.

    ``like`` is either a call's file_path or free text. All users share the index in ``target``,
    which is built if missing; run ``similar_calls_index`` to rebuild it with the latest calls.
    Only the nearest IVF cells are probed, and only calls visible to the user are returned.
    """
    files_df, visible_df = searchable_files(spark, source, user_id, from_text_files)
    vector_index = CallVectorIndex(TableStore(spark, target))
    if not vector_index.exists():
        vector_index.build(files_df, DIMENSIONS, MAX_TERMS, HITS_PER_REQUEST)

    query_df = visible_df.where(F.col("file_path") == like).selectExpr(
        "file_path id", "content text"
    )
    if query_df.isEmpty():
        query_df = create_literal_df(spark, [{"text": like}], "id string, text string")
    filters = {"account": F.lit(account), "since": F.lit(since), "until": F.lit(until)}
    eligible_df = (
        vector_index.calls().withColumns(filters).where(passes_request_filters())
    )
    neighbours_df = vector_index.inverted_file().nearest(
        vector_index.embed(query_df), filter_by_files(eligible_df, visible_df), limit
    )
    hits_df = neighbours_df.withColumnsRenamed(
        {"neighbour": "file_path", "similarity": "score"}
    )
    return with_call_details(hits_df.where(F.col("score") > 0)).select(*HIT_COLUMNS)


def _embed_rows(df: DataFrame, space: TermSpace) -> DataFrame:
    vector = space.column(
        lambda term_matrix: normalize_rows(term_matrix.along(space.axes))
    )
    return df.select("id", vector.alias("vector"))
