"""Tests for call transcripts: path parsing, caption parsing, and keyword and semantic search.

All speakers, companies and dialogue in this module are synthetic test data.
"""

import json
import math
import random
import re
from collections import Counter
from datetime import date, datetime

import pytest

from accountlens import Tables, TableStore
from accountlens.jobs import load_equivalent_sql
from accountlens.transcripts import search as keywords
from accountlens.transcripts.calls import account_call_history
from accountlens.transcripts.captions import transcript_lines_parse
from accountlens.transcripts.index import TranscriptIndex
from accountlens.transcripts.meaning import ask_transcripts, semantic_search
from accountlens.transcripts.mentions import mention_summaries
from accountlens.transcripts.source import (
    transcript_file_listing,
    transcript_source_build,
)
from accountlens.transcripts.themes import transcript_theme_tags
from tests.comparing import assert_matches_sql, assert_same_rows, column
from tests.datasets import make_df


def call_files(contents):
    uploaded_at = datetime(2026, 6, 30)
    return [
        {"file_path": path, "modified_at": uploaded_at, "content": content}
        for path, content in contents.items()
    ]


def test_parses_account_name_and_call_date_from_path(spark, make_source):
    expected = {
        "c/Oak_Mills_2026-02-03.txt": ("Oak Mills", date(2026, 2, 3)),
        "c/ _Oak _2026-02-30.txt": (" Oak", None),
        "c/2025-12-01/Oak_notes.txt": ("Oak notes.txt", date(2025, 12, 1)),
        "c/Oak_2026-02-03.txt\n": ("Oak 2026-02-03.txt\n", date(2026, 2, 3)),
        "Oak_0000-01-01.txt": ("Oak", None),
    }
    source = make_source(call_files=call_files(dict.fromkeys(expected, "")))
    rows = transcript_source_build(spark, source).collect()
    assert {
        row.file_path: (row.account_name, row.call_date) for row in rows
    } == expected


def test_reads_directory_recursively_including_empty_files(spark, tmp_path):
    contents = {
        "Zoë 100%_2026-01-05.txt": "WEBVTT\r\n\r\nZoë: 第二 🙂\r\n",
        "Empty.txt": "",
    }
    (tmp_path / "deep").mkdir()
    (tmp_path / "_SUCCESS").touch()
    for name, content in contents.items():
        (tmp_path / "deep" / name).write_bytes(content.encode())

    transcripts = transcript_source_build(spark, tmp_path, from_text_files=True)
    texts = column(transcripts, "transcript_text", by="account_name")
    assert texts == dict(zip(["Zoë 100%", "Empty.txt"], contents.values()))
    latest = transcript_file_listing(spark, tmp_path, from_text_files=True).first()
    assert latest.file_path.removeprefix("deep/") in contents
    assert (latest.total_files, latest.total_bytes) == (
        2,
        len("".join(texts.values()).encode()),
    )


def test_manifest_avoids_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("accountlens.sources.text_files._empty_files")
    (tmp_path / "Oak.txt").write_text("Ann: Hello")
    rows = [("Oak.txt", datetime(2026, 1, 1), 10), ("Elm.txt", datetime(2026, 1, 2), 0)]
    manifest = make_df(
        spark, rows, "file_path string, modified_at timestamp_ntz, size_bytes int"
    )
    manifest.write.parquet(str(tmp_path / "_manifest"))
    transcripts = transcript_source_build(spark, tmp_path, from_text_files=True)
    expected = {"Oak.txt": "Ann: Hello", "Elm.txt": ""}
    assert column(transcripts, "transcript_text", by="file_path") == expected


def test_caption_lines_use_preceding_cue_timing(spark, make_source):
    lines = [
        "WEBVTT",
        "Ann: before any timing",
        " 01:02:03.004 --> 01:02:05.000\t",
        " Bo :  at 10:30 ",
        "",
        "https://files.example/x",
        "1:02 --> 1:03",
        "no speaker",
        "00:00:00.000 --> 00:00:01.000",
        "00:00:01.000 --> 00:00:02.000",
        ":",
        "00:00:02.000 --> 00:0",
    ]
    expected = [
        (1, None, None, "Ann", "before any timing"),
        (2, 3_723_004, 3_725_000, "Bo", "at 10:30"),
        (3, 3_723_004, 3_725_000, None, "https://files.example/x"),
        (4, None, None, None, "no speaker"),
        (5, 1000, 2000, "", ""),
    ]
    files = {"lf": "\n".join(lines), "crlf": "\r\n".join(lines), "empty": ""}
    parsed = transcript_lines_parse(
        spark, make_source(call_files=call_files(files))
    ).collect()
    assert_same_rows(
        parsed, [(path, *line) for path in ("lf", "crlf") for line in expected]
    )


def test_parses_long_cue_without_truncation(spark, make_source):
    content = "x" * 200_000 + "".join(f"\nBo: line {i}" for i in range(100_000))
    lines = transcript_lines_parse(
        spark, make_source(call_files=call_files({"long": content}))
    )
    assert lines.tail(1) == [("long", 100_001, None, None, "Bo", "line 99999")]


@pytest.mark.parametrize("job", [transcript_lines_parse, transcript_source_build])
def test_parsing_fuzzed_files_matches_sql(spark, make_source, job):
    rng = random.Random(11)
    tokens = [
        *(
            "\n",
            "\n",
            "\n",
            "\r\n",
            "\r",
            " ",
            "\t",
            "\u00a0",
            "\u2028",
            ":",
            "-->",
            "WEBVTT",
        ),
        *("http", "Zoë 🙂", "00:00:01.500", "\n99:59:59.999 --> 00:00:02.000"),
    ]
    path_tokens = [
        "/",
        "_",
        " ",
        "Oak",
        ".txt",
        "2026-01-31",
        "_2026-02-31.txt",
        "_2024-02-29.txt",
    ]
    files = {
        f"{i}x"
        + "".join(rng.choices(path_tokens, k=4)): "".join(rng.choices(tokens, k=25))
        for i in range(400)
    }
    source = make_source(call_files=call_files(files))
    assert_matches_sql(job(spark, source), source, load_equivalent_sql(job))


def test_themes_match_whole_words_throughout_long_transcript(spark, make_source):
    content = "budgets rebudget " * 20_000 + "BUDGET, budget_code and Fiscal"
    tags = transcript_theme_tags(
        spark, make_source(call_files=call_files({"f": content}))
    )
    assert tags.collect() == [("f", "fiscal", 3, 2)]


def test_accounts_with_same_normalized_name_share_calls(spark, make_source):
    names = {1: "O'Dell & Co.", 2: "ODell and Co", 3: "odell and co", 4: None}
    paths = [
        "a/ODell_and_Co_2026-01-01.txt",
        "a/ODell_and_Co_2026-13-01.txt",
        "a/ODell_and_Co",
    ]
    source = make_source(
        accounts=[
            {"account_id": key, "account_name": name} for key, name in names.items()
        ],
        call_files=call_files(dict.fromkeys(paths, "")),
    )
    history = account_call_history(spark, source).select(
        "account_id", "file_path", "recency_rank"
    )
    expected = [
        (key, path, rank) for key in (1, 2) for rank, path in enumerate(paths[:2], 1)
    ]
    assert_same_rows(history.collect(), expected)


def brute_force_bm25(contents, query):
    docs = {
        path: Counter(re.findall(r"[^\W_]+", body.lower()))
        for path, body in contents.items()
    }
    avg_doc_length = sum(term_freqs.total() for term_freqs in docs.values()) / len(docs)
    scores = Counter()
    for term in set(query.lower().split()):
        matching_docs = {
            path: term_freqs for path, term_freqs in docs.items() if term in term_freqs
        }
        idf = math.log(
            1 + (len(docs) - len(matching_docs) + 0.5) / (len(matching_docs) + 0.5)
        )
        for path, term_freqs in matching_docs.items():
            length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_doc_length)
            scores[path] += (
                idf * 2.2 * term_freqs[term] / (term_freqs[term] + length_norm)
            )
    return sorted(scores.items(), key=lambda hit: (-round(hit[1], 9), hit[0]))


@pytest.mark.parametrize("scan_filter_limit", [1000, 1])
def test_keyword_search_matches_brute_force_bm25(
    spark, rough_dir, monkeypatch, scan_filter_limit
):
    monkeypatch.setattr(
        "accountlens.transcripts.index.MAX_TERMS_IN_SCAN_FILTER", scan_filter_limit
    )
    files = Tables.in_folder(spark, rough_dir).call_files
    contents = column(files, "content", by="file_path")
    queries = ["Budget budget COMPETITOR", "zürnhof 第二拠点 outage", "unheardof", ""]
    requests = keywords.build_search_requests(
        spark, [{"text": query} for query in queries]
    )
    hits = keywords.search(
        TranscriptIndex(TableStore(spark)).catch_up(files), requests, limit=7
    )
    expected = [
        (request_id, rank, path, score)
        for request_id, query in enumerate(queries, 1)
        for rank, (path, score) in enumerate(brute_force_bm25(contents, query)[:7], 1)
    ]
    assert_same_rows(
        hits.select("request_id", "rank", "file_path", "score").collect(), expected
    )

    documents = keywords.hits_to_json(hits, requests)
    assert (
        column(documents, "document", by="request_id")[3]
        == '{"request_id":3,"results":[]}'
    )
    assert_same_rows(keywords.hits_from_json(documents).collect(), hits.collect())


def test_filters_narrow_hits_without_changing_scores(spark, make_source, tmp_path):
    contents = {
        "Oak_2026-01-01.txt": "outage",
        "Oak_2026-03-01.txt": "outage outage again",
        "Elm_2026-03-01.txt": "an outage",
        "Oak_notes.txt": "outage",
    }
    scores = dict(brute_force_bm25(contents, "outage"))
    source = make_source(call_files=call_files(contents))

    def get_scores(**filters):
        hits = keywords.search_transcripts(
            spark, source, tmp_path, text="outage", **filters
        )
        return column(hits, "score", by="file_path")

    march = "Oak_2026-03-01.txt"
    january = "Oak_2026-01-01.txt"
    assert get_scores(account="Oak", since=date(2026, 3, 1)) == pytest.approx(
        {march: scores[march]}
    )
    assert get_scores(until=date(2026, 1, 1)) == pytest.approx(
        {january: scores[january]}
    )
    json_df = keywords.search_transcripts(
        spark, source, tmp_path, text="outage", as_json=True
    )
    results = json.loads(json_df.first().document)["results"]
    assert [hit["file_path"] for hit in results] == list(scores)


def test_semantic_search_finds_calls_without_term_overlap(spark, make_source):
    answers = {
        "Which rivals do they speak with?": "A competitor visited on Monday.",
        "Is money short?": "Our budget was cut.",
        "Who suffered downtime?": "Two outages hit the shop.",
        "Who is migrating?": "The migration begins in May.",
        "Did anybody get hacked?": "An attack reached the portal.",
    }
    filler = [f"Let us go over slide {i} of the deck." for i in range(30)]
    rng = random.Random(5)
    contents = {
        f"topic{topic}/Call_{i}.txt": "Ann: "
        + " ".join([*rng.sample(filler, 4), sentence])
        for topic, sentence in enumerate([*answers.values(), "Thanks, all."], 1)
        for i in range(5)
    }
    files = Tables.in_folder(
        spark, make_source(call_files=call_files(contents))
    ).call_files
    questions = keywords.build_search_requests(
        spark, [{"text": text} for text in [*answers, "Who?", ""]]
    )
    index = TranscriptIndex(TableStore(spark)).catch_up(files)
    hits = semantic_search(index, questions, files).collect()
    assert len(hits) == 5 * len(answers)
    assert all(hit.answer == answers[hit.question] for hit in hits)
    assert all(hit.file_path.startswith(f"topic{hit.request_id}/") for hit in hits)


def test_semantic_search_expands_query_with_cooccurring_terms(spark, make_source):
    contents = {f"both{n}": f"Ann: Kubernetes runs pods {n}." for n in range(4)}
    contents |= {
        "jargon": "Bo: Our pods restart daily.",
        "other": "Cy: Lunch is up.",
        "none": "",
    }
    source = make_source(call_files=call_files(contents))
    hits = ask_transcripts(spark, source, question="Who uses Kubernetes?", limit=10)
    ranking = [hit.file_path for hit in hits.orderBy("rank").collect()]
    assert ranking == ["both0", "both1", "both2", "both3", "jargon"]


def test_semantic_search_matches_weakest_related_terms(spark, make_source):
    related_terms = [
        f"{consonant}{vowel}rk" for consonant in "bgnvxz" for vowel in "aeiou"
    ]
    contents = {
        f"both{n}": f"Ann: Kubernetes {' '.join(related_terms)}." for n in range(4)
    }
    contents |= {f"other{n}": "Ann: Lunch is up." for n in range(10)}
    # These 10 terms occur here without "Kubernetes", so they are the weakest of its 30 neighbours.
    contents |= {f"weak{n}": f"Ann: {' '.join(related_terms[20:])}." for n in range(2)}
    contents["strong"] = f"Ann: {' '.join(related_terms[:6])}."
    source = make_source(call_files=call_files(contents))
    hits = ask_transcripts(spark, source, question="Kubernetes?", limit=10)
    ranking = [hit.file_path for hit in hits.orderBy("rank").collect()]
    assert ranking[:4] == ["both0", "both1", "both2", "both3"]
    assert sorted(ranking[4:]) == ["strong", "weak0", "weak1"]


def test_semantic_search_ignores_incidental_match_and_uses_custom_lexicon(
    spark, make_source, tmp_path
):
    contents = {
        "list": "Ann: The agenda is short.",
        "poor": "Bo: Our coffers are bare.",
    }
    source = make_source(call_files=call_files(contents))

    def get_answers(**options):
        hits = ask_transcripts(
            spark, source, tmp_path, question="Who is short of dosh?", **options
        )
        return column(hits, "answer", by="file_path")

    assert get_answers() == {}
    lexicon = make_df(
        spark, [("funds", "dosh"), ("funds", "coffer")], "topic string, word string"
    )
    assert get_answers(lexicon=lexicon) == {"poor": "Our coffers are bare."}


def test_product_mentions_match_whole_words_and_prefer_longest_name(spark, make_source):
    names = {
        "R": "Relay",
        "RH": "Relay Hub",
        "BR": "Big Relay (2+)",
        "EMPTY": "",
        "NONE": None,
    }
    contents = {
        "Oak_2026-01-01.txt": "Ann: RELAY HUB hit an outage.\nBo: relay hubs\nrelay hub or relay",
        "Oak_2026-02-01.txt": "Relay: prerelay, relay2\nCy: a big relay (2+)\nCy: Relay migration",
        "Elm_2026-02-01.txt": "Ann: Relay",
    }
    source = make_source(
        accounts=[{"account_id": 1, "account_name": "Oak"}],
        products=[{"sku": sku, "product_name": name} for sku, name in names.items()],
        call_files=call_files(contents),
    )
    summaries = mention_summaries(Tables.in_folder(spark, source)).drop(
        "account_id", "file_path"
    )
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    expected = [
        ("R", 3, 2, 1, 1, february, 3, "Cy", "Relay migration"),
        ("RH", 2, 1, 0, 1, january, 1, "Ann", "RELAY HUB hit an outage."),
        ("BR", 1, 1, 1, 0, february, 2, "Cy", "a big relay (2+)"),
    ]
    assert_same_rows(summaries.collect(), expected)
