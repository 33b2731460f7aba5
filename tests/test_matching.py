"""Tests for the edit-distance join against an all-pairs comparison. All names are fictional."""

import random

import pytest

from accountlens import Tables
from accountlens.operators.edit_distance import candidate_pairs, edit_distance_join
from accountlens.sources.scratch import materialize
from accountlens.transcripts.matching import match_call_accounts
from tests.comparing import assert_same_rows, physical_plan
from tests.datasets import make_df
from tests.test_transcripts import call_files


def distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def extract_label(path):
    return path.rsplit("/", 1)[-1].rsplit("_", 1)[0].lower()


def brute_force_matches(labels, accounts):
    char_map = str.maketrans({" ": "_", "&": "and", "'": "", ".": ""})
    stems = [
        (*row[:2], (row.account_name or "").translate(char_map).lower())
        for row in accounts
    ]
    rows = []
    for path, label in labels.items():
        scored = [
            (*account, distance(label, stem))
            for *account, stem in stems
            if label and stem
        ]
        matches = [match for match in scored if match[-1] <= 2]
        best = [
            match
            for match in matches
            if match[-1] == min(other[-1] for other in matches)
        ]
        status = "matched" if len(best) == 1 else "ambiguous"
        rows += [(path, *match, match in best, status) for match in matches]
        if not matches:
            rows.append((path, None, None, None, False, "unmatched"))
    return rows


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, edits):
    rng = random.Random(edits)

    def add_typos(text):
        for _ in range(rng.randint(0, edits + 1)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "🙂"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    names = ["".join(rng.choices("abé🙂", k=rng.randrange(16))) for _ in range(60)]
    noisy_names = [add_typos(name) for name in names * 3]
    joined = edit_distance_join(
        make_df(spark, zip([*noisy_names, None]), "typed string"),
        make_df(spark, zip([*names, None]), "name string"),
        edits,
    )
    pairs = {(a, b, distance(a, b)) for a in set(noisy_names) for b in set(names)}
    assert sorted(joined.collect()) == sorted(
        pair for pair in pairs if pair[2] <= edits
    )
    assert "NestedLoop" not in physical_plan(
        joined
    ) and "Cartesian" not in physical_plan(joined)


def test_common_suffix_does_not_inflate_candidate_pairs(spark):
    rng = random.Random(1)
    names = [
        "".join(rng.choices("abcdefghijklmnop", k=9)) + "_holdings" for _ in range(1000)
    ]
    dfs = (
        make_df(spark, zip(names), f"{col_name} string")
        for col_name in ("typed", "name")
    )
    assert candidate_pairs(*dfs, 2).distinct().count() < len(names) ** 2 / 30


def test_join_keys_are_not_broadcast_even_for_small_inputs(spark):
    names = [("oak_mills",), ("oak_hills",)]
    dfs = (
        materialize(make_df(spark, names, f"{col_name} string"))
        for col_name in ("typed", "name")
    )
    joined = edit_distance_join(*dfs, 2)
    assert len(joined.collect()) == 4
    plan = physical_plan(joined)
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin [key" not in plan


def test_classifies_files_as_matched_ambiguous_or_unmatched(spark, make_source):
    names = [
        "O'Dell & Co.",
        "odell and co",
        "Oak Mills",
        "Oak Hills",
        "Zoë",
        "",
        None,
        "ab",
    ]
    paths = """c/ODel_and_Co_2026-01-01.txt c/OAK_MILLS_notes.txt c/Oak_Pills_x c/Zoe c/_x.txt
        c/Nobody_2026-01-01.txt a_b/x_""".split()
    source = make_source(
        accounts=[
            {"account_id": key, "account_name": name} for key, name in enumerate(names)
        ],
        call_files=call_files(dict.fromkeys(paths, "")),
    )
    accounts = Tables.in_folder(spark, source).accounts.collect()
    rows = match_call_accounts(spark, source).collect()
    assert_same_rows(
        rows,
        brute_force_matches({path: extract_label(path) for path in paths}, accounts),
    )
    statuses = "ambiguous matched ambiguous matched unmatched unmatched matched".split()
    assert {row.file_path: row.status for row in rows} == dict(zip(paths, statuses))


def test_stems_labels_and_matches_are_not_broadcast(spark, make_source, monkeypatch):
    intermediate_dfs = []

    def materialize_spy(df):
        intermediate_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr("accountlens.transcripts.matching.materialize", materialize_spy)
    source = make_source(
        accounts=[{"account_id": 1, "account_name": "Oak Mills"}],
        call_files=call_files({"c/Oak_Pills_x": ""}),
    )
    matched_df = match_call_accounts(spark, source)
    assert matched_df.collect() == [
        ("c/Oak_Pills_x", 1, "Oak Mills", 1, True, "matched")
    ]
    plans = "".join(map(physical_plan, [*intermediate_dfs, matched_df]))
    for key in ("key", "stem", "label"):
        assert (
            f"SortMergeJoin [{key}" in plans
            and f"BroadcastHashJoin [{key}" not in plans
        )
