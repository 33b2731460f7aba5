"""Streaming jobs that index call transcripts incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Folder, file_stream_reader, resolve_table_path
from accountlens.sources.text_files import read_text_file_stream
from accountlens.streaming.runner import (
    AVAILABLE_NOW,
    StreamTrigger,
    read_table_stream,
    run_stream,
)
from accountlens.transcripts.index import (
    CHANGE_SCHEMA,
    TRANSCRIPT_INDEX,
    TranscriptIndex,
)
from accountlens.transcripts.meaning import rank_by_term_overlap_group
from accountlens.transcripts.search import HITS_PER_REQUEST, build_search_requests


def stream_transcript_index(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    from_text_files: bool = False,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Index each new or modified call file once and return the index vocabulary.

    Reads the ``call_files`` table by default. With ``from_text_files``, ``source`` is instead the
    folder that raw text files are uploaded to.
    """
    store = TableStore(spark, target)
    index = TranscriptIndex(store)
    _stream_into_index(index, store, source, from_text_files, pace)
    return index.vocabulary()


def stream_call_changes(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    table: str,
    purge: bool = False,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Apply a change feed of inserts, updates and deletes to the call index and return its files.

    ``table`` names the Parquet change table in ``source``, with the columns file_path, version,
    withdrawn, modified_at and content. The highest version of a file wins regardless of arrival
    order, and search results immediately match those of a rebuilt index. Superseded content is
    physically removed as segments are merged; ``purge`` removes all of it before the run ends.
    """
    store = TableStore(spark, target)
    index = TranscriptIndex(store)
    reader = file_stream_reader(spark, CHANGE_SCHEMA, pace.files_per_batch)
    changes = reader.parquet(
        resolve_table_path(spark, source, table), recursiveFileLookup=True
    )
    run_stream(
        changes, lambda batch, _: index.apply(batch), store, f"changes_in_{table}", pace
    )
    if purge:
        index.compact()
    return index.files().drop("stems")


def stream_topic_watch(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    topics: Sequence[str],
    limit: int = HITS_PER_REQUEST,
    lexicon: DataFrame | None = None,
    from_text_files: bool = False,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Index new calls for semantic search and return the most relevant calls for each topic.

    Each batch extends the index, which ``ask_transcripts`` can query from the same target. Calls
    that contain a topic's terms are ranked separately from those that do not. Term associations
    are derived from the calls alone unless a ``lexicon`` is given.
    """
    store = TableStore(spark, target)
    index = TranscriptIndex(store)
    _stream_into_index(index, store, source, from_text_files, pace)
    requests = build_search_requests(spark, ({"text": topic} for topic in topics))
    return rank_by_term_overlap_group(index, requests, limit, lexicon)


def _stream_into_index(
    index: TranscriptIndex,
    store: TableStore,
    source: Folder,
    from_text_files: bool,
    pace: StreamTrigger,
) -> None:
    if from_text_files:
        files = read_text_file_stream(store.spark, source, pace.files_per_batch)
    else:
        files = read_table_stream(store.spark, source, "call_files", pace)
    run_stream(files, lambda batch, _: index.add(batch), store, TRANSCRIPT_INDEX, pace)
