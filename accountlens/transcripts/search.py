"""Keyword search over the transcript index, ranked by BM25 (Robertson and Zaragoza, 2009)."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import top_per_group
from accountlens.reports.access import (
    explode_calls_by_scope,
    join_scope_users,
    open_tables_for_user,
)
from accountlens.sources.literals import create_literal_df
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, open_tables
from accountlens.sources.text_files import read_text_files
from accountlens.transcripts.index import TranscriptIndex
from accountlens.transcripts.terms import tokenize

# A request has query text and three optional filters; a null filter matches every call.
REQUEST_SCHEMA = "request_id int, text string, account string, since date, until date"
HIT_SCHEMA = (
    "rank int, file_path string, account_name string, call_date date, score double"
)
HIT_COLUMNS = ("rank", "file_path", "account_name", "call_date", "score")
HITS_PER_REQUEST = 5

SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def build_search_requests(
    spark: SparkSession, requests: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame of search requests, assigning each a ``request_id`` starting from 1.

    Each request is a mapping such as ``{"text": "outage", "since": date(2026, 5, 1)}``.
    """
    records = (
        {"request_id": request_id, **fields}
        for request_id, fields in enumerate(requests, 1)
    )
    return create_literal_df(spark, records, REQUEST_SCHEMA)


def passes_request_filters() -> Column:
    """Return whether a call passes the account and date filters of the request it is joined to."""
    return (
        (F.col("account").isNull() | (F.col("account_name") == F.col("account")))
        & (F.col("since").isNull() | (F.col("call_date") >= F.col("since")))
        & (F.col("until").isNull() | (F.col("call_date") <= F.col("until")))
    )


def search(
    index: TranscriptIndex,
    requests: DataFrame,
    limit: int = HITS_PER_REQUEST,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the top-scoring files for each request in a batch, in one pass over the index.

    If ``among`` is given, only those files are ranked. Neither it nor the request filters affect
    the corpus statistics, so they never change a file's score.
    """
    scores = filter_by_files(_score_matching_files(index, requests), among)
    return rank_top_hits(scores, "request_id", limit).select("request_id", *HIT_COLUMNS)


def score_all_files(index: TranscriptIndex, text: str) -> DataFrame:
    """Return every indexed file with its version, length and score for ``text`` (0 if no match)."""
    files = index.files()
    matches = _score_matching_files(
        index, build_search_requests(files.sparkSession, [{"text": text}])
    )
    return files.join(matches.select("file_path", "score"), "file_path", "left").select(
        "file_path",
        "version",
        "account_name",
        "call_date",
        F.col("length").cast("long").alias("term_count"),
        index.totals().select("files").scalar().alias("indexed_files"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def filter_by_files(df: DataFrame, files: DataFrame | None) -> DataFrame:
    """Keep rows whose ``file_path`` is in ``files``, or all rows if ``files`` is None."""
    return (
        df if files is None else df.join(files.select("file_path"), "file_path", "semi")
    )


def rank_top_hits(scores: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Rank the top files per group. Rounding stops floating-point error from breaking ties."""
    return top_per_group(
        scores, group_col, limit, F.round("score", 9).desc(), "file_path"
    )


def bm25(totals: DataFrame) -> Column:
    """Compute a posting's BM25 weight, given its ``files_with_term`` and the index ``totals``."""
    mean_length = totals.select(F.try_divide("total_length", "files")).scalar()
    term_freq = F.col("occurrences")
    length_norm = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length
    saturated_tf = (SATURATION + 1) * term_freq / (term_freq + SATURATION * length_norm)
    return idf(totals) * saturated_tf


def idf(totals: DataFrame) -> Column:
    """Compute the inverse document frequency from ``files_with_term`` and the index ``totals``."""
    doc_count = totals.select("files").scalar()
    doc_freq = F.col("files_with_term")
    return F.log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def searchable_files(
    spark: SparkSession, source: Source, user_id: str | None, from_text_files: bool
) -> tuple[DataFrame, DataFrame]:
    """Return all call files, which the shared index needs, and the subset visible to the user."""
    if from_text_files:
        if user_id is not None:
            raise ValueError(
                "a folder of text files has no accounts to tell what a user may see"
            )
        files = read_text_files(spark, source)
        return files, files
    tables = open_tables_for_user(spark, source, user_id)
    return tables.shared.call_files, tables.call_files


def hits_to_json(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """Serialize hits to one JSON ``document`` per request, in rank order under ``results``."""
    hit = F.struct(*(name for name in hits.columns if name != "request_id"))
    results = hits.groupBy("request_id").agg(
        F.sort_array(F.collect_list(hit)).alias("results")
    )
    document = F.struct("request_id", F.coalesce("results", F.array()).alias("results"))
    return requests.join(results, "request_id", "left").select(
        "request_id", F.to_json(document).alias("document")
    )


def hits_from_json(documents: DataFrame) -> DataFrame:
    """Parse documents produced by :func:`hits_to_json` back into one row per hit."""
    parsed = F.from_json("document", f"results array<struct<{HIT_SCHEMA}>>")
    return documents.select("request_id", F.inline(parsed["results"]))


def search_transcripts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    text: str,
    account: str | None = None,
    since: date | None = None,
    until: date | None = None,
    limit: int = HITS_PER_REQUEST,
    user_id: str | None = None,
    from_text_files: bool = False,
    as_json: bool = False,
) -> DataFrame:
    """Return the top calls for a keyword query, optionally filtered by account, date or user.

    The index in ``target`` is shared by all users, and is first synced with new, modified and
    deleted calls. If ``as_json`` is set, the hits are returned as a single JSON document.
    """
    all_files, visible_files = searchable_files(spark, source, user_id, from_text_files)
    index = TranscriptIndex(TableStore(spark, target)).catch_up(all_files)
    request = {"text": text, "account": account, "since": since, "until": until}
    requests = build_search_requests(spark, [request])
    hits = search(index, requests, limit, among=visible_files)
    return (hits_to_json(hits, requests) if as_json else hits).drop("request_id")


def search_for_all_users(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    text: str,
    limit: int = HITS_PER_REQUEST,
) -> DataFrame:
    """Return each sales user's top calls for a keyword query, limited to calls they can access.

    Files are scored once and ranked once per access scope, however many users share that scope.
    """
    tables = open_tables(spark, source)
    index = TranscriptIndex(TableStore(spark, target)).catch_up(
        tables.shared.call_files
    )
    matches = _score_matching_files(
        index, build_search_requests(spark, [{"text": text}])
    )
    scoped_matches = explode_calls_by_scope(
        filter_by_files(matches, tables.call_files), tables
    )
    match_counts = scoped_matches.groupBy("scope").agg(
        F.count("*").alias("visible_matches")
    )
    top_hits = rank_top_hits(scoped_matches, "scope", limit).join(match_counts, "scope")
    return join_scope_users(top_hits, tables).select(
        "user_id", *HIT_COLUMNS, "visible_matches"
    )


def _score_matching_files(index: TranscriptIndex, requests: DataFrame) -> DataFrame:
    """Score every file that contains at least one of a request's terms and passes its filters."""
    query_terms = requests.withColumn(
        "term", F.explode(F.array_distinct(tokenize("text")))
    )
    postings = index.postings_of(query_terms)
    doc_freqs = postings.groupBy("term").agg(F.count("*").alias("files_with_term"))
    return (
        lookup_join(postings, query_terms.join(doc_freqs, "term"), "term", "inner")
        .where(passes_request_filters())
        .withColumn("weight", bm25(index.totals()))
        .groupBy("request_id", "file_path", "account_name", "call_date")
        .agg(F.sum("weight").alias("score"))
    )
