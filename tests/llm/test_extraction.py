"""Test that extraction returns the full article, without boilerplate, across synthetic layouts."""

import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accountlens.llm.corpus import read_table
from accountlens.llm.extraction import article_text, extract_articles, page_articles
from tests.llm.corpora import random_text, count_rows

LINES = [
    "A headline",
    *(random_text(n, 40).replace(" the", ", the") for n in range(3)),
    "Short.",
]
BODY = f"<h1>{LINES[0]}</h1>" + "".join(f"<p>{line}</p>" for line in LINES[1:])
NOISE = "<p>Noise, noise, noise, noise, and yet more noise than anyone, anywhere, could want.</p>"
LINKS = "".join(
    f'<li><a href="/{n}">Another story, number {n}, worth a read</a>' for n in range(30)
)

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{LINKS}</nav><article>{BODY}</article>{NOISE}",
    "named": f'<div class="topBanner">{NOISE}</div><div id="content">{BODY}</div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div>Imprint</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}</table>",
    "bare": f"<html><head><title>Noise</title><body>{BODY}<footer>{NOISE}",
    "siblings": f"<h1>{LINES[0]}</h1><div><p>{LINES[1]}<p>{LINES[2]}</div>"
    f"<div><p>{LINES[3]}</div><p>{LINES[4]}<div><ul>{LINKS}</ul></div>",
    "sections": f"<article><header><h1>{LINES[0]}</h1></header><section>"
    f"<p>{LINES[1]}<p>{LINES[2]}<p>{LINES[3]}</section><section>{LINES[4]}</section></article>",
    "long_comments": f'<div>{BODY}</div><div id="comments"><article>{NOISE * 50}</article></div>',
    "furniture_inside": f'<article><div class="ad">{NOISE}</div>{BODY}<form>{NOISE}</form>'
    f'<p hidden>Noise</p><div role="alert">Noise</div><ul>{LINKS}</ul><aside>{NOISE}</aside>',
    "wrapped": f'<body class="sidebar"><form><div class="has-ads"><main>{BODY}</main></div></form>',
    "scripts": f'<script>"</p><p>Noise"</script><style>p{{}}</style><!-- <p>Noise -->{BODY}',
    "in_a_form": f'<form><div id="content">{BODY}</div><div class=ad>{NOISE}</div></form>Imprint',
    "beside_a_sidebar": f'<div class="content-sidebar-wrap"><div class="entry-content">{BODY}</div>'
    f'<div class="sidebar-primary">{NOISE * 3}</div></div><div>Imprint</div>',
    "open_for_comments": f'<main><article class="post comments-open">{BODY.replace("h1", "h2")}'
    f'</article><div class="fb-comments">{NOISE * 50}</div></main>',
    "nested_parts": f"<div><h1>{LINES[0]}</h1>"
    + "".join(f"<div><div><div><p>{line}</div></div></div>" for line in LINES[1:4])
    + f"<p>{LINES[4]}<div><ul>{LINKS}</ul></div></div><div>Imprint</div>",
    "telling_ids": f'<article><h2 id="social-impact">{LINES[0]}</h2><p>{LINES[1]}'
    f'<section id="related-work"><p>{LINES[2]}<p>{LINES[3]}</section><h3 id=cookies>{LINES[4]}</h3>'
    f'<div class="related-posts">{NOISE}</div><div class="post-share">Share</div></article>',
    "headline_in_a_header": f"<header><h1>Site</h1></header><article><header><h2>{LINES[0]}</h2>"
    + "</header><p>"
    + "<p>".join(LINES[1:]),
    "code_comment": f"<article>{BODY.removesuffix(f'<p>{LINES[4]}</p>')}"
    f'<pre><code><span class="hljs-comment comment">{LINES[4]}</span></code></pre></article>',
    "citations": f"<article><h1>{LINES[0]}</h1><p>{LINES[1]}<p>{LINES[2]}<ul>"
    + "".join(f'<li><a href="https://doi.example/1">{line}</a>' for line in LINES[3:]),
    "bare_with_a_notice": f'<body><div class="cookie-law-info">{NOISE}</div>{BODY}',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert article_text(LAYOUTS[layout]).split("\n") == LINES


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p> a\n\t b&nbsp;c </p>", "a b c"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &unknown; 1 < 2",
            "<b> &amp; é😀 &unknown; 1 < 2",
        ),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a><p><b>left open<br><p>next",
            "unbroken link\nleft open\nnext",
        ),
        (
            "<p>one <span class=ad>noise</span>two<button><p>noise</button> three",
            "one two three",
        ),
        pytest.param(f"&#{'9' * 5000};", "\ufffd", id="endless reference"),
        pytest.param(f"&#{'0' * 5000}233;", "é", id="padded reference"),
        ("<article>first</article><article>later</article>", "first"),
        (
            "<form><p>Sign up, please.</form><div class=cookie-law-info>We use them.</div>",
            "",
        ),
        ("<![odd]><p>text</p></div></p>", "text"),
        ("<nav><a href=x>only furniture</a></nav>", ""),
    ],
)
def test_extracts_block_text(html, text):
    assert article_text(html) == text


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <h1> </h2> <svg> <article> <![ <! <? &# < >".split()
            + ["word", "<a href>", "<p class>", "</body>"]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = article_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_sample_pages_match_article_element_text(spark, sample_dir):
    def extract_article_element_text(html):
        blocks = re.split(
            "<h1>|<p>", html.partition("<article>")[2].partition("</article>")[0]
        )
        lines = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_table(spark, sample_dir, "pages").collect()
    expected = [
        (page.page_id, extract_article_element_text(page.html)) for page in pages
    ]
    assert count_rows(page_articles(spark, sample_dir), "page_id", "text") == Counter(
        expected
    )


def test_handles_edge_case_rows(make_pages):
    nested_html = "<div>" * 50_000 + "deep" + "</span>" * 50_000
    paragraphs = [random_text(n, 20) for n in range(10_000)]
    pages = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "😀"),
        (2, "u", "😀"),
        (3, "u", nested_html),
    ]
    result = extract_articles(
        make_pages([*pages, (4, "u", "<p>" + "<p>".join(paragraphs))])
    )
    texts = ["", "", "😀", "😀", "deep", "\n".join(paragraphs)]
    expected = [
        (*page[:2], text, len(text)) for page, text in zip([*pages, (4, "u")], texts)
    ]
    assert count_rows(result, *result.columns) == Counter(expected)
    assert extract_articles(make_pages([])).collect() == []
