"""Test that a synthetic article embedded in a randomly generated page is extracted unchanged."""

import random
from html import escape

import pytest

from accountlens.llm.extraction import article_text
from tests.llm.corpora import random_text

WRAPPERS = [
    "<div>{}</div>",
    "<main>{}</main>",
    "<section>{}</section>",
    '<div class="content-sidebar-wrap">{}</div>',
    "<table><tr><td>{}</td></tr></table>",
]
CONTAINERS = [
    "<article>{}</article>",
    '<article class="post comments-open">{}</article>',
    '<div id="content">{}</div>',
    '<div class="entry-content">{}</div>',
]
BOILERPLATE_TEMPLATES = [
    "<nav><ul><li><a href='/a'>{}</a></li></ul></nav>",
    "<aside><p>{}</p></aside>",
    "<footer><p>{}</p></footer>",
    '<div class="comments"><p>{}</p></div>',
    '<div class="cookie-notice"><p>{}</p></div>',
    "<script>var text = '<p>{}</p>';</script>",
    "<style>/* {} */</style>",
    "<!-- <p>{}</p> -->",
]
INLINE_TEMPLATES = ["{}"] * 12 + [
    "<b>{}</b>",
    "<span class='x'>{}</span>",
    "<a href='/more'>{}</a>",
]


def add_inline_markup(line, rng):
    words = (rng.choice(INLINE_TEMPLATES).format(escape(word)) for word in line.split())
    markup = "".join(word + rng.choice([" ", "\n", " \t "]) for word in words)
    return markup.encode("ascii", "xmlcharrefreplace").decode()


def generate_boilerplate(rng):
    noise = random_text(rng.random(), 60).replace(" the", ", the")
    return "".join(
        template.format(noise)
        for template in rng.sample(BOILERPLATE_TEMPLATES, rng.randint(0, 3))
    )


@pytest.mark.parametrize("depth", range(4))
def test_article_round_trips_through_generated_pages(depth):
    for seed in range(100):
        rng = random.Random(f"{depth} {seed}")
        headline = "Café <prices> & more"
        paragraphs = [
            random_text(rng.random(), rng.randint(20, 80)).replace(" the", ", the")
            for _ in range(rng.randint(1, 8))
        ]
        body = "".join(
            f"<p>{add_inline_markup(paragraph, rng)}</p>" for paragraph in paragraphs
        )
        page = rng.choice(CONTAINERS).format(f"<h1>{escape(headline)}</h1>{body}")
        for wrapper in [
            *rng.choices(WRAPPERS, k=depth),
            "<html><body>{}</body></html>",
        ]:
            page = wrapper.format(
                generate_boilerplate(rng) + page + generate_boilerplate(rng)
            )
        assert article_text(page) == "\n".join([headline, *paragraphs]), page
