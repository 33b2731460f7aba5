"""Tests that incremental call index updates match a full rebuild. All calls are synthetic."""

import random
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from accountlens import TableStore
from accountlens.sources.schemas import SCHEMAS
from accountlens.streaming.transcripts import stream_call_changes
from accountlens.transcripts.index import CHANGE_SCHEMA, TranscriptIndex
from accountlens.transcripts.search import (
    score_all_files,
    search,
    build_search_requests,
)
from tests.comparing import column, physical_plan
from tests.datasets import make_df
from tests.stopping import stopped_after_writing
from tests.test_transcripts import brute_force_bm25

WORDS = "oak elm fir yew ash box".split()
UPLOADED_AT = datetime(2026, 6, 1)


def changes(spark, *rows):
    """Build a change DataFrame from (file_path, version, content); None content is a delete."""
    records = [
        (path, version, text is None, UPLOADED_AT, text) for path, version, text in rows
    ]
    return make_df(spark, records, CHANGE_SCHEMA)


def assert_index_matches(spark, index, contents):
    expected = dict.fromkeys(contents, 0.0) | dict(
        brute_force_bm25(contents, "oak elm yew")
    )
    scored_df = score_all_files(index, "oak elm yew")
    assert column(scored_df, "score", by="file_path") == pytest.approx(expected)
    counts_df = index.stem_counts(make_df(spark, zip(WORDS), "stem string")).where(
        "files != 0"
    )
    doc_freqs = Counter(
        word for text in contents.values() for word in {*text.split()} & {*WORDS}
    )
    assert dict(counts_df.collect()) == doc_freqs


def read_stored_terms(folder):
    files = (folder / "transcript_index").rglob("*.parquet")
    return {
        term
        for file in files
        for term in pq.ParquetFile(file).read()["term"].to_pylist()
    }


def test_random_out_of_order_changes_match_full_rebuild(spark, tmp_path):
    rng = random.Random(4)
    index = TranscriptIndex(TableStore(spark, tmp_path))
    latest = {}
    versions = rng.sample(range(1, 1000), 999)
    for paths in [
        range(40),
        *(rng.choices(range(44), k=size) for size in (5, 2, 3, 14, 3)),
    ]:
        rows = [
            (
                f"f{path}",
                versions.pop(),
                " ".join(rng.choices(WORDS, k=rng.randrange(6))),
            )
            for path in paths
        ]
        rows = [(*row[:2], None) if rng.random() < 0.25 else row for row in rows]
        index.apply(changes(spark, *rows, rows[0]))
        for path, *change in rows:
            latest[path] = max(latest.get(path, change), change)
        contents = {
            path: text for path, (_, text) in latest.items() if text is not None
        }
        if len(paths) in (2, 3):
            assert_index_matches(spark, index, contents)
        assert len(list(tmp_path.glob("transcript_index/*/first=*"))) <= 3


def test_small_batch_is_append_only_until_purge(spark, tmp_path):
    landing = TableStore(spark, tmp_path / "landing")
    target = tmp_path / "target"

    def ingest(*rows, purge=False):
        landing.append("changes", changes(spark, *rows))
        files_df = stream_call_changes(
            spark, landing.folder, target, table="changes", purge=purge
        )
        return column(files_df, "version", by="file_path")

    unchanged = {f"f{i}": "oak fir" for i in range(20)}
    first_versions = [("edited", 1, "typo elm"), ("pulled", 1, "private yew")]
    ingest(*first_versions, *((path, 1, text) for path, text in unchanged.items()))
    initial_files = set(target.rglob("*.parquet"))
    ingest(("edited", 2, "elm elm"), ("pulled", 2, None))
    assert initial_files < set(target.rglob("*.parquet"))

    index = TranscriptIndex(TableStore(spark, target))
    with stopped_after_writing("transcript_index"):
        index.compact()
    assert_index_matches(spark, index, unchanged | {"edited": "elm elm"})
    assert ingest(*first_versions, purge=True) == dict.fromkeys(unchanged, 1) | {
        "edited": 2
    }
    assert read_stored_terms(target) == {"oak", "fir", "elm", None}


def test_catch_up_applies_updates_deletes_and_reinserts(spark, tmp_path):
    index = TranscriptIndex(TableStore(spark, tmp_path))

    def sync_and_verify(*files):
        index.catch_up(make_df(spark, files, SCHEMAS["call_files"]))
        assert_index_matches(spark, index, {path: text for path, _, text in files})

    unchanged = ("kept", UPLOADED_AT, "oak")
    reinserted = ("moved", UPLOADED_AT, "oak yew")
    updated = ("edited", datetime(2026, 6, 2), "yew")
    sync_and_verify(unchanged, reinserted, ("edited", UPLOADED_AT, "elm elm"))
    sync_and_verify(unchanged, updated)
    sync_and_verify(unchanged, reinserted, updated)
    plan = physical_plan(index.postings_of(make_df(spark, [("oak",)], "term string")))
    assert "EqualTo(term,oak)" in plan


def test_search_uses_precomputed_totals_without_scanning_entries(spark, tmp_path):
    index = TranscriptIndex(TableStore(spark, tmp_path))
    assert index.totals().collect() == [(0, 0)]
    index.apply(
        changes(
            spark, ("a", 1, "oak elm"), ("b", 1, "oak"), ("c", 1, ""), ("d", 1, None)
        )
    )
    index.apply(
        changes(spark, ("a", 2, "oak elm fir yew"), ("b", 2, None), ("d", 2, "ash"))
    )
    assert index.totals().collect() == [(3, 5)]

    for entry_file in tmp_path.glob("**/kind=entry/*.parquet"):
        entry_file.write_bytes(b"deliberately corrupted for the test")
    hits = search(index, build_search_requests(spark, [{"text": "oak ash"}]))
    expected = brute_force_bm25(
        {"a": "oak elm fir yew", "c": "", "d": "ash"}, "oak ash"
    )
    assert column(hits, "score", by="file_path") == pytest.approx(dict(expected))
