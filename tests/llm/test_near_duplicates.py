"""Tests for the Jaccard similarity join and its building blocks against brute-force references."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from accountlens.llm import near_duplicates, tiling
from accountlens.llm.components import connected_components
from accountlens.llm.count_tree import (
    CountVectorRTree,
    build_count_vectors,
    packed_vector,
    unpack_count_vectors,
)
from accountlens.sources.scratch import intermediates
from tests.llm.corpora import (
    LOWER_ASCII,
    EDGE_CASE_TEXTS,
    edited,
    random_text,
    count_rows,
)


def shingles(text, width=5):
    words = (text or "").translate(LOWER_ASCII).encode().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def links_by_brute_force(sets, threshold=Fraction(4, 5)):
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            left
            and (similarity := Fraction(len(left & right), len(left | right)))
            >= threshold
        ):
            yield i, j, float(similarity)


def components_by_brute_force(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for src, dst, *_ in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return components


def groups_by_brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    groups = components_by_brute_force(len(rows), links_by_brute_force(sets))
    for (doc_id, _), doc_shingles, group in zip(rows, sets, groups):
        ids = {rows[node][0] for node in group} - {None}
        yield doc_id, len(doc_shingles), min(ids, default=None), len(group)


def generate_overlapping_texts():
    """Return borderline near-duplicates, an edit chain, nested texts and texts with shared boilerplate."""
    base = random_text("base", 90)
    chain = [random_text("chain", 60)]
    for step in range(25):
        chain.append(edited(chain[-1], 1, step))
    variants = [edited(base, 1 + seed % 3, seed) for seed in range(70)]
    nested = [random_text("nested", length) for length in range(1, 30)]
    with_boilerplate = [
        f"{random_text('notice', 50)} {random_text(seed, 4 + seed)}"
        for seed in range(20)
    ]
    return [*variants, *chain, *nested, *with_boilerplate]


@pytest.mark.parametrize("tile_texts", [3, 256])
def test_groups_match_brute_force(make_docs, monkeypatch, tile_texts):
    monkeypatch.setattr(tiling, "TILE_TEXTS", tile_texts)
    monkeypatch.setattr(tiling, "SELF_JOINED_TILE_TEXTS", tile_texts)
    texts = generate_overlapping_texts()
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    result = near_duplicates.group_near_duplicates(make_docs(rows))
    assert count_rows(result, *result.columns) == Counter(groups_by_brute_force(rows))


@pytest.mark.parametrize("threshold, width", [(Fraction(4, 5), 5), (Fraction(1, 2), 2)])
def test_pairs_match_brute_force(make_docs, monkeypatch, threshold, width):
    monkeypatch.setattr(tiling, "TILE_TEXTS", 5)
    texts = generate_overlapping_texts()
    docs = make_docs([*enumerate(texts), (1000, texts[3]), (1001, None)])
    pairs, members = near_duplicates.find_similar_pairs(docs, float(threshold), width)
    expected = links_by_brute_force(
        [shingles(text, width) for text in texts], threshold
    )
    assert count_rows(pairs, *pairs.columns) == Counter(expected)
    assert dict(members.collect()) == {id_: id_ for id_ in range(len(texts))} | {
        1000: 3
    }


def test_edge_case_rows(make_docs):
    long_text = random_text("long", 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, long_text),
        (21, edited(long_text, 500, 0)),
        (22, "WORD\n"),
        (23, "é ü"),
        (24, "É Ü"),
        (25, "twice the same"),
        (25, "twice the same"),
        (25, "another under that id"),
        (None, "word"),
        (None, "without any id"),
    ]
    docs = make_docs(rows)
    expected = list(groups_by_brute_force(rows))
    groups = near_duplicates.group_near_duplicates(docs)
    assert count_rows(groups, *groups.columns) == Counter(expected)

    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    canonical_rows = {
        row for row, (doc_id, _, min_id, _) in zip(rows, expected) if doc_id == min_id
    }
    assert count_rows(deduplicated_df, "doc_id", "text") == Counter(canonical_rows)


def test_large_near_duplicate_group_skips_cross_tile_join(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "across_tiles", None)
    base = random_text("base", 150)
    rows = [
        (0, base),
        *((doc_id, edited(base, 1 + doc_id % 3, doc_id)) for doc_id in range(1, 3000)),
    ]
    groups = near_duplicates.group_near_duplicates(make_docs(rows))
    assert count_rows(groups, "component_id") == {(0,): 3000}


def generate_templated_texts(count):
    """Generate texts from a template of twelve slots with four variants each.

    The texts overlap heavily, but few pairs reach the similarity threshold.
    """
    rng = random.Random(0)
    slots = [
        [random_text(f"{slot} {choice}", 12) for choice in range(4)]
        for slot in range(12)
    ]
    return [" ".join(map(rng.choice, slots)) for _ in range(count)]


def test_templated_texts_are_pruned_before_cross_tile_verification(
    make_docs, monkeypatch
):
    task_counts = []
    original_links = near_duplicates._TiledJoin._links

    def links_spy(join, tasks, spanning):
        task_counts.append(tasks.count())
        return original_links(join, tasks, spanning)

    monkeypatch.setattr(near_duplicates._TiledJoin, "_links", links_spy)
    texts = generate_templated_texts(1000)
    rows = list(enumerate([*texts, *(edited(text, 2, 0) for text in texts[:10])]))
    result = near_duplicates.group_near_duplicates(make_docs(rows))
    assert count_rows(result, *result.columns) == Counter(groups_by_brute_force(rows))
    _, cross_tile_count = task_counts
    assert cross_tile_count < len(rows) / 4


def test_packed_vectors_of_any_size_unpack_to_same_buckets():
    rng = np.random.default_rng(0)
    sets = [rng.integers(-(2**63), 2**63, size) for size in (40, 64, 5000, 400_000)]
    vectors = unpack_count_vectors(
        list(map(packed_vector, sets)), np.array(list(map(len, sets)))
    )
    assert vectors.tolist() == [
        np.bincount(hashes % 32, minlength=32).tolist() for hashes in sets
    ]


def test_empty_table(make_docs):
    assert near_duplicates.group_near_duplicates(make_docs([])).collect() == []


def test_rtree_keeps_similar_pairs_and_prunes_most_others():
    rng = np.random.default_rng(0)
    bases = rng.integers(-(2**63), 2**63, (10, 120))
    sets = [
        rng.choice(bases[n % 10], rng.integers(90, 120), replace=False)
        for n in range(200)
    ]
    vectors = build_count_vectors(
        np.concatenate(sets), np.array([len(hashes) for hashes in sets])
    )
    indices = np.arange(len(sets))
    candidate_mask = CountVectorRTree(vectors, indices).candidates(
        vectors, indices, Fraction(4, 5)
    )
    similar_pairs = list(links_by_brute_force(list(map(set, sets))))
    assert similar_pairs and all(candidate_mask[i, j] for i, j, _ in similar_pairs)
    assert candidate_mask.mean() < 0.11


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(150), 150)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(150, 200))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    groups = components_by_brute_force(400, edges)
    with intermediates(spark) as materialize:
        roots = connected_components(
            spark.createDataFrame(edges, "one long, other long"), materialize
        )
        expected = [
            (node, min(group))
            for node, group in enumerate(groups)
            if node != min(group)
        ]
        assert count_rows(roots, "node", "root") == Counter(expected)
