"""Tests for call embeddings, nearest neighbours and topic models. Inline calls are synthetic."""

import random
from collections import defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from accountlens import Tables, TableStore
from accountlens.operators import neighbours
from accountlens.operators.matrices import to_list_array, normalize_rows
from accountlens.transcripts.similar import find_similar_calls, similar_calls_index
from accountlens.transcripts.themes import THEME_TERMS, transcript_theme_tags
from accountlens.transcripts.topics import assign_call_topics, transcript_learnt_topics
from tests.comparing import area_under_roc, assert_same_rows
from tests.test_transcripts import call_files


@pytest.fixture(scope="module")
def themes(spark, large_dir):
    tags = defaultdict(set)
    for row in transcript_theme_tags(spark, large_dir).collect():
        tags[row.file_path].add(row.theme)
    return tags


@pytest.fixture(scope="module")
def indexed(spark, large_dir, tmp_path_factory):
    """Build the similar-calls index and return its target directory and result rows."""
    target = tmp_path_factory.mktemp("similar")
    return target, similar_calls_index(spark, large_dir, target).collect()


def test_neighbours_have_high_recall_and_share_themes(spark, indexed, themes):
    target, calls = indexed
    index_by_path = {call.file_path: i for i, call in enumerate(calls)}
    vectors = normalize_rows(np.array([call.vector for call in calls]))
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -2)
    neighbour_ids = np.array(
        [[index_by_path[path] for path in call.neighbours] for call in calls]
    )
    similarities = np.take_along_axis(cosines, neighbour_ids, axis=1)
    assert np.allclose(
        similarities, [sorted(call.similarities, reverse=True) for call in calls]
    )
    assert all(len(set(call.neighbours)) == 5 for call in calls)

    recall = np.mean(similarities >= np.sort(cosines, axis=1)[:, [-5]] - 1e-6)
    quality = TableStore(spark, target).read("similar_calls_quality").first()
    assert recall >= 0.9 and quality.recall == pytest.approx(recall, abs=0.02)
    assert quality.candidates < len(calls) / 3
    tagged = [call for call in calls if themes[call.file_path]]
    shared = [
        themes[call.file_path] & themes[path]
        for call in tagged
        for path in call.neighbours
    ]
    assert fmean(map(bool, shared)) >= 0.7


def test_similarity_search_by_text_or_call_applies_filters(
    spark, large_dir, indexed, themes
):
    target, calls = indexed
    since = date(2026, 4, 1)
    hits = find_similar_calls(
        spark, large_dir, target, like="Any MERGER?", since=since
    ).collect()
    assert len(hits) == 5
    assert all(
        "restructuring" in themes[hit.file_path] and hit.call_date >= since
        for hit in hits
    )

    query = calls[0]
    account = "Ulvexa and Drommet Hosting"
    candidates = [call for call in calls[1:] if call.account_name == account]
    ranked = sorted(
        candidates, key=lambda c: (-np.dot(c.vector, query.vector), c.file_path)
    )
    hits = find_similar_calls(
        spark, large_dir, target, like=query.file_path, account=account
    )
    assert [hit.file_path for hit in sorted(hits.collect())] == [
        c.file_path for c in ranked[:5]
    ]


def test_oversized_ivf_cell_is_tiled_without_losing_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_SIDE", 60)
    vectors = normalize_rows(np.random.default_rng(2).normal(size=(200, 4)))
    vectors[:70], vectors[-3:] = vectors[0], 0
    df = spark.createDataFrame(
        pa.table({"id": np.arange(200), "vector": to_list_array(vectors)})
    )
    index = neighbours.IvfIndex(np.zeros((1, 4)), candidates=1)
    nearest_df = index.nearest(df, df.withColumn("cell", F.lit(0)), limit=3).orderBy(
        "id", "rank"
    )
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -2)
    expected = -np.sort(-cosines, axis=1)[:, :3]
    assert np.allclose(nearest_df.toArrow()["similarity"].to_numpy(), expected.ravel())


@pytest.mark.parametrize("contents", [{}, {"a": "Alone", "b": "123", "none": "..."}])
def test_handles_calls_with_no_shared_terms(spark, make_source, contents):
    source = make_source(call_files=call_files(contents))
    paths = sorted(contents.keys() - {"none"})
    similar = similar_calls_index(spark, source).select(
        "file_path", "neighbours", "similarities"
    )
    assert sorted(similar.collect()) == [
        (a, [b], [0.0]) for a, b in zip(paths, paths[::-1])
    ]
    shares = transcript_learnt_topics(spark, source, topics=2).collect()
    assert_same_rows(
        shares, [(path, topic, 0.5, "") for path in paths for topic in (1, 2)]
    )


def test_recovers_synthetic_topics_and_assigns_them_to_new_calls(
    spark, make_source, tmp_path
):
    rng = random.Random(8)
    vocabs = [
        [f"{stem}{letter}" for letter in "abcdefghij"] for stem in ("net", "pay", "hr")
    ]
    contents = {
        f"{n % 3}/{n}": " ".join(rng.sample(vocabs[n % 3], 6)) for n in range(90)
    }
    source = make_source(call_files=call_files(contents))
    rows = transcript_learnt_topics(
        spark, source, tmp_path, topics=3, version="a"
    ).collect()
    dominant = [row for row in rows if row.share > 0.99]
    assert len(rows) == 3 * len(dominant) == 270
    assert all(
        sorted(r.top_terms.split(", ")) == vocabs[int(r.file_path[0])] for r in dominant
    )

    new_calls = {
        "loud": contents["0/0"].upper(),
        "both": "neta netb paya payb",
        "alien": "zzz",
    }
    new_source = make_source(call_files=call_files(new_calls))
    assigned_df = assign_call_topics(spark, new_source, tmp_path, version="a")
    shares = defaultdict(list)
    for row in assigned_df.orderBy("share").collect():
        shares[row.file_path].append(row.share)
    assert shares["loud"] == pytest.approx([0, 0, 1], abs=0.01)
    assert shares["both"] == pytest.approx([0, 0.5, 0.5], abs=0.05)
    assert shares["alien"] == pytest.approx([1 / 3] * 3)


def test_learnt_topics_separate_sample_call_themes(spark, large_dir, themes):
    by_topic = defaultdict(list)
    totals = defaultdict(float)
    for row in transcript_learnt_topics(spark, large_dir).collect():
        by_topic[row.topic].append((row.share, themes[row.file_path]))
        totals[row.file_path] += row.share
    assert sorted(by_topic) == list(range(1, 13))
    assert np.allclose(list(totals.values()), 1)

    discriminative_topics = set()
    for theme in THEME_TERMS:
        topic = max(
            by_topic, key=lambda n: sum(s for s, tags in by_topic[n] if theme in tags)
        )
        if (
            area_under_roc([(share, theme in tags) for share, tags in by_topic[topic]])
            >= 0.8
        ):
            discriminative_topics.add(topic)
    assert len(discriminative_topics) >= 5
