"""Semantic search over call transcripts using query expansion.

Each content word in a question is treated as a concept. A call matches a concept directly if it
contains any inflection of the word or of a lexicon synonym, and is scored with BM25. It also gets
partial credit for containing the concept's neighbours: words that frequently co-occur with it in
the calls. No pretrained model is needed.
"""

from datetime import date

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.functions.numbers import zero_if_null, sum_if
from accountlens.operators.joins import lookup_join
from accountlens.sources.literals import create_literal_df
from accountlens.sources.scratch import materialize
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source
from accountlens.transcripts.associations import associated_stems, stem_postings
from accountlens.transcripts.captions import parse_caption_lines
from accountlens.transcripts.index import TranscriptIndex
from accountlens.transcripts.lexicon import QUERY_STOP_WORDS, default_lexicon
from accountlens.transcripts.search import (
    HIT_COLUMNS,
    HITS_PER_REQUEST,
    rank_top_hits,
    bm25,
    passes_request_filters,
    filter_by_files,
    build_search_requests,
    searchable_files,
)
from accountlens.transcripts.terms import extract_stems, tokenize

SYNONYM_WEIGHT = 0.8
NEIGHBOUR_WEIGHT = 0.8

# Neighbour weights are normalized so that the top N sum to 1. Weaker neighbours still add to a
# call's score, but no number of them can dilute the strong ones.
NEIGHBOURS_IN_UNIT_WEIGHT = 20

# Minimum similarity and co-occurrence count (in calls) for a word to qualify as a neighbour.
MIN_SIMILARITY = 0.2
MIN_SHARED_CALLS = 2

# Minimum total neighbour weight for a call to match a concept without any direct term.
MIN_NEIGHBOUR_SHARE = 0.2

_SENTENCE_END = r"(?<=[.?!])\s+"
_CONCEPT_COLUMNS = ["request_id", "concept", "is_topic", "concepts"]
_CALL_COLUMNS = ["file_path", "account_name", "call_date"]


def semantic_search(
    index: TranscriptIndex,
    questions: DataFrame,
    files: DataFrame,
    limit: int = HITS_PER_REQUEST,
    lexicon: DataFrame | None = None,
) -> DataFrame:
    """Return the top indexed ``files`` for each question, with their best-matching sentence.

    ``questions`` has the same schema as keyword search requests, including the filters. To exclude
    incidental single-word matches, a call must match a lexicon topic or a majority of the
    question's concepts.
    """
    lexicon = default_lexicon(questions.sparkSession) if lexicon is None else lexicon
    expanded_terms = _expand_query_terms(index, questions, lexicon)
    scores = filter_by_files(
        _scores(index, questions, expanded_terms).where("is_answer"), files
    )
    hits = materialize(rank_top_hits(scores, "request_id", limit))
    question_texts = questions.select("request_id", F.col("text").alias("question"))
    answers = hits.join(
        _extract_best_sentences(hits, files, expanded_terms),
        ["request_id", "file_path"],
        "left",
    )
    return answers.join(question_texts, "request_id").select(
        "request_id", "question", *HIT_COLUMNS, "answer"
    )


def rank_by_term_overlap_group(
    index: TranscriptIndex,
    requests: DataFrame,
    limit: int = HITS_PER_REQUEST,
    lexicon: DataFrame | None = None,
) -> DataFrame:
    """Rank each request's calls in two groups: those that contain a query term, and the rest.

    The groups have ``wording`` "same" and "other". The latter shows what a keyword search would
    miss, and is padded with zero-score calls if too few are related. Without a lexicon, query
    expansion uses only co-occurrence in the calls.
    """
    if lexicon is None:
        lexicon = create_literal_df(
            requests.sparkSession, [], "topic string, word string"
        )
    scores = _scores(
        index, requests, _expand_query_terms(index, requests, lexicon)
    ).drop("is_answer")
    query_terms = requests.withColumn("term", F.explode(tokenize("text")))
    keyword_matches = (
        lookup_join(index.postings_of(query_terms), query_terms, "term", "inner")
        .where(passes_request_filters())
        .select("request_id", *_CALL_COLUMNS, F.lit("same").alias("wording"))
    )
    related = materialize(
        scores.unionByName(keyword_matches, allowMissingColumns=True)
        .groupBy("request_id", *_CALL_COLUMNS)
        .agg(F.max("score").alias("score"), F.max("wording").alias("wording"))
    )
    candidates = (
        _pad_with_unrelated_calls(related, index, requests, limit)
        .fillna({"score": 0.0, "wording": "other"})
        .withColumn("list", F.struct("request_id", "wording"))
    )
    return rank_top_hits(candidates, "list", limit).select(
        "request_id", "wording", *HIT_COLUMNS
    )


def ask_transcripts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    question: str,
    account: str | None = None,
    since: date | None = None,
    until: date | None = None,
    limit: int = HITS_PER_REQUEST,
    user_id: str | None = None,
    lexicon: DataFrame | None = None,
    from_text_files: bool = False,
) -> DataFrame:
    """Return the top calls for a natural-language question, optionally filtered by account or date.

    The index in ``target`` is shared by all users, and is first synced with new, modified and
    deleted calls. ``lexicon`` has one row per ``topic`` and ``word``, and overrides the default.
    """
    all_files, visible_files = searchable_files(spark, source, user_id, from_text_files)
    index = TranscriptIndex(TableStore(spark, target)).catch_up(all_files)
    request = {"text": question, "account": account, "since": since, "until": until}
    hits = semantic_search(
        index, build_search_requests(spark, [request]), visible_files, limit, lexicon
    )
    return hits.drop("request_id")


def _pad_with_unrelated_calls(
    related: DataFrame, index: TranscriptIndex, requests: DataFrame, limit: int
) -> DataFrame:
    """Add up to ``limit`` unrelated calls to each request with too few non-keyword matches."""
    other_counts = related.where(F.isnull("wording")).groupBy("request_id").count()
    requests_to_pad = requests.join(
        other_counts.where(F.col("count") >= limit), "request_id", "anti"
    )
    calls = index.files().where(F.col("length") > 0)
    padded = related
    for request in requests_to_pad.collect():
        request_calls = calls.withColumns(
            {name: F.lit(value) for name, value in request.asDict().items()}
        )
        eligible = request_calls.where(passes_request_filters()).select(
            "request_id", *_CALL_COLUMNS
        )
        unrelated = eligible.join(related, ["request_id", "file_path"], "anti")
        padding = unrelated.orderBy("file_path").limit(limit)
        padded = padded.unionByName(padding, allowMissingColumns=True)
    return padded


def _is_content_word(stem_col: str) -> Column:
    stop_words = " ".join(
        [*StopWordsRemover.loadDefaultStopWords("english"), QUERY_STOP_WORDS]
    )
    return ~F.array_contains(extract_stems(F.lit(stop_words)), F.col(stem_col))


def _expand_query_terms(
    index: TranscriptIndex, questions: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Expand each concept into stems with a ``weight``; ``direct`` is false for neighbours."""
    direct_terms = materialize(_expand_with_synonyms(questions, lexicon))
    associations = associated_stems(index, direct_terms, MIN_SHARED_CALLS).where(
        (F.col("similarity") >= MIN_SIMILARITY) & _is_content_word("neighbour")
    )
    neighbours = (
        direct_terms.join(associations, "stem")
        .groupBy(*_CONCEPT_COLUMNS, F.col("neighbour").alias("stem"))
        .agg(F.max(F.col("weight") * F.col("similarity") ** 2).alias("closeness"))
        .join(direct_terms, [*_CONCEPT_COLUMNS, "stem"], "anti")
    )
    concept_window = Window.partitionBy(*_CONCEPT_COLUMNS)
    rank = F.row_number().over(concept_window.orderBy(F.desc("closeness"), "stem"))
    normalizer = sum_if(F.col("place") <= NEIGHBOURS_IN_UNIT_WEIGHT, "closeness").over(
        concept_window
    )
    neighbour_terms = neighbours.withColumn("place", rank).select(
        *_CONCEPT_COLUMNS,
        "stem",
        (F.col("closeness") / normalizer).alias("weight"),
        F.lit(False).alias("direct"),
    )
    return materialize(direct_terms.unionByName(neighbour_terms))


def _expand_with_synonyms(questions: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Expand each concept into its own stem and the stems that share a lexicon topic with it."""
    topic_stems = lexicon.select(
        "topic", F.explode(extract_stems("word")).alias("stem")
    )
    synonyms = topic_stems.withColumnRenamed("stem", "concept").join(
        topic_stems, "topic"
    )
    concepts = (
        questions.select(
            "request_id", F.explode(extract_stems("text")).alias("concept")
        )
        .where(_is_content_word("concept"))
        .withColumn("concepts", F.count("*").over(Window.partitionBy("request_id")))
    )
    stem = F.coalesce("stem", "concept")
    expanded_terms = concepts.join(synonyms, "concept", "left").withColumn(
        "is_topic", F.isnotnull("topic")
    )
    return expanded_terms.select(
        *_CONCEPT_COLUMNS,
        stem.alias("stem"),
        F.when(stem == F.col("concept"), 1.0).otherwise(SYNONYM_WEIGHT).alias("weight"),
        F.lit(True).alias("direct"),
    ).distinct()


def _scores(
    index: TranscriptIndex, questions: DataFrame, expanded_terms: DataFrame
) -> DataFrame:
    """Score each related call, reading only the postings for inflections of the expanded terms."""
    postings = materialize(
        stem_postings(index, expanded_terms)
        .groupBy("stem", *_CALL_COLUMNS, "length")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    doc_freqs = postings.groupBy("stem").agg(F.count("*").alias("files_with_term"))
    query_terms = expanded_terms.join(doc_freqs, "stem").join(questions, "request_id")

    is_direct = F.col("direct")
    term_score = F.col("earned")
    matches_concept = F.bool_or(is_direct) | (
        zero_if_null(sum_if(~is_direct, "weight")) >= MIN_NEIGHBOUR_SHARE
    )
    direct_score = zero_if_null(F.max(F.when(is_direct, term_score)))
    neighbour_score = zero_if_null(sum_if(~is_direct, term_score))
    concept_scores = (
        lookup_join(postings, query_terms, "stem", "inner")
        .where(passes_request_filters())
        .withColumn("earned", F.col("weight") * bm25(index.totals()))
        .groupBy(*_CONCEPT_COLUMNS, *_CALL_COLUMNS)
        .agg(
            (direct_score + NEIGHBOUR_WEIGHT * neighbour_score).alias("score"),
            matches_concept.alias("is_expressed"),
        )
    )
    matches_topic = F.bool_or(F.col("is_expressed") & F.col("is_topic"))
    matches_majority = 2 * F.count_if("is_expressed") > F.max("concepts")
    return concept_scores.groupBy("request_id", *_CALL_COLUMNS).agg(
        F.sum("score").alias("score"),
        (matches_topic | matches_majority).alias("is_answer"),
    )


def _extract_best_sentences(
    hits: DataFrame, files: DataFrame, expanded_terms: DataFrame
) -> DataFrame:
    """Return each hit's sentence with the highest total term weight; ties go to the earliest."""
    calls = lookup_join(
        files, hits.select("request_id", "file_path"), "file_path", "inner"
    )
    sentences = parse_caption_lines(calls, "request_id").select(
        "request_id",
        "file_path",
        "line_no",
        F.posexplode(F.split("text", _SENTENCE_END)).alias("sentence_no", "sentence"),
    )
    sort_key = F.struct(-F.col("weight"), "line_no", "sentence_no")
    return (
        sentences.withColumn("stem", F.explode(extract_stems("sentence")))
        .join(expanded_terms, ["request_id", "stem"])
        .groupBy(*sentences.columns)
        .agg(F.round(F.sum("weight"), 9).alias("weight"))
        .groupBy("request_id", "file_path")
        .agg(F.min_by("sentence", sort_key).alias("answer"))
    )
