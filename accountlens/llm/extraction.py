"""Extract the article text from a web page by scoring its DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with a
decreasing weight. An element's score is then discounted by its link density. The top container is
kept, along with similarly scored containers and siblings that appear to continue the article.
Elements clearly marked up as boilerplate (see the ``furniture`` module) are removed. Suspected
boilerplate is penalized, but kept if it contains the article.
"""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.batches import make_scalar_udf
from accountlens.llm.corpus import read_table, text_or_empty
from accountlens.llm.furniture import Boilerplate, find_boilerplate, is_declared_article
from accountlens.llm.page_tree import HEADINGS, PAGE_TAGS, Block, Element, parse_page
from accountlens.sources.tables import Folder

# Fraction of a paragraph's score added to its container, the container's parent, and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
SIMILAR_SCORE_RATIO = 0.4
MIN_PART_SCORE = 3
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.5
# Links inside an article are mostly citations, whereas a menu there is nearly all same-site links.
INNER_MENU_LINK_DENSITY = 0.8

# A container in suspected boilerplate must reach the first score to qualify. It is then capped below
# that score, or below the second if declared an article, so it is only selected as a fallback.
SUSPECTED_BOILERPLATE_SCORES = (8, 12)

PARAGRAPH_TAGS = HEADINGS | frozenset(
    "p pre li dt dd figcaption caption address summary".split()
)
PROSE_TAGS = PARAGRAPH_TAGS | frozenset("ul ol dl blockquote figure table".split())
GROUP_TAGS = frozenset("div section ul ol dl table".split())


class _Line(NamedTuple):
    element: Element
    text: str
    link_chars: int
    local_link_chars: int


def article_text(html: str) -> str:
    """Return a page's article text, one block per line, or an empty string if there is none."""
    elements, blocks = parse_page(html)
    boilerplate = find_boilerplate(elements)
    lines = _extract_readable_lines(blocks, boilerplate.certain)
    link_density = _compute_link_densities(elements, lines, "link_chars")
    scores = _score_containers(lines, link_density, boilerplate)
    if not scores:
        return ""
    parts = _select_article_parts(scores, link_density, boilerplate)
    ancestors = _collect_ancestors(parts)
    excluded = boilerplate.without(ancestors | parts)
    lca_paths = (
        set()
        if any(part.tag in ("article", "main") for part in parts)
        else _ancestors_up_to_lca(parts)
    )
    local_link_density = _compute_link_densities(elements, lines, "local_link_chars")

    def is_menu(element: Element) -> bool:
        if element.parent.tag in PAGE_TAGS:
            return link_density[element] > MENU_LINK_DENSITY
        return (
            element.tag != "ol"
            and local_link_density[element] > INNER_MENU_LINK_DENSITY
        )

    selected = set(parts)
    best_score = max(scores.values())
    for element in filter(link_density.__contains__, elements):
        if element.parent in selected:
            is_content = element.tag not in GROUP_TAGS or not is_menu(element)
        elif element.parent in lca_paths and element not in ancestors:
            is_prose = (
                element.tag in PROSE_TAGS and link_density[element] < PROSE_LINK_DENSITY
            )
            is_content = (
                is_prose or scores.get(element, 0) > SIBLING_SCORE_RATIO * best_score
            )
        else:
            is_content = False
        if is_content and not boilerplate.is_stray(
            element, within_article=element.parent in selected
        ):
            selected.add(element)
    if excluded != boilerplate.certain:
        lines = _extract_readable_lines(blocks, excluded)
    return "\n".join(line.text for line in lines if line.element in selected)


def extract_main_text(html: str = "html") -> Column:
    """Apply :func:`article_text` to an HTML column, treating null as an empty page."""
    return make_scalar_udf(article_text, "string")(
        F.make_valid_utf8(text_or_empty(html))
    )


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract the article from each (page_id, url, html) row as (page_id, url, text, n_chars).

    Character references are decoded and whitespace within a block is collapsed to one space. Null
    and boilerplate-only pages yield empty text. Ties between containers go to the first in document
    order. Pages are never truncated, duplicate rows are preserved, and empty input returns no rows.
    """
    articles = pages.select("page_id", "url", extract_main_text().alias("text"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, folder: Folder) -> DataFrame:
    """Extract the main text of every page in the corpus."""
    return extract_articles(read_table(spark, folder, "pages"))


def _extract_readable_lines(blocks: list[Block], excluded: set[Element]) -> list[_Line]:
    lines = []
    for block in blocks:
        runs = [run for run in block.runs if run.element not in excluded]
        if text := " ".join("".join(run.text for run in runs).split()):
            links = [
                (len(run.text.strip()), run.link)
                for run in runs
                if run.link is not None
            ]
            link_chars = sum(chars for chars, _ in links)
            local_link_chars = sum(chars for chars, link in links if "//" not in link)
            lines.append(_Line(block.element, text, link_chars, local_link_chars))
    return lines


def _compute_link_densities(
    elements: list[Element], lines: list[_Line], field: str
) -> dict[Element, float]:
    """Return the ratio of link text to all text for each element whose subtree contains text."""
    chars: Counter[Element] = Counter()
    link_chars: Counter[Element] = Counter()
    for line in lines:
        chars[line.element] += len(line.text)
        link_chars[line.element] += min(getattr(line, field), len(line.text))
    for element in reversed(elements[1:]):
        if element in chars:
            chars[element.parent] += chars[element]
            link_chars[element.parent] += link_chars[element]
    return {element: link_chars[element] / total for element, total in chars.items()}


def _score_containers(
    lines: list[_Line], link_density: dict[Element, float], boilerplate: Boilerplate
) -> dict[Element, float]:
    """Score containers in document order. Scores do not propagate past suspected boilerplate."""
    raw_scores: Counter[Element] = Counter()
    for line in lines:
        raw_score = 1 + line.text.count(",") + min(len(line.text) / 100, 3)
        container = line.element
        while container.tag in PROSE_TAGS:
            container = container.parent
        for weight in ANCESTOR_WEIGHTS:
            raw_scores[container] += raw_score * weight
            if (
                container in boilerplate.doubtful
                or (container := container.parent) is None
            ):
                break

    scores, (threshold, article_cap) = {}, SUSPECTED_BOILERPLATE_SCORES
    for element, raw_score in raw_scores.items():
        bonus = ARTICLE_BONUS if is_declared_article(element) else 0
        score = (raw_score + bonus) * (1 - link_density[element])
        if element not in boilerplate.in_doubt:
            scores[element] = score
        elif score >= threshold:
            scores[element] = (
                (article_cap if bonus else threshold) * score / (score + 1)
            )
    return scores


def _select_article_parts(
    scores: dict[Element, float],
    link_density: dict[Element, float],
    boilerplate: Boilerplate,
) -> set[Element]:
    """Select the top container, or its enclosing article element if it has one.

    The enclosing article is preferred because its longest section can outscore it. If there is none
    and the top container is not ``main``, similarly scored containers are selected as well.
    """
    best = ancestor = max(scores, key=scores.get)
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor or best.tag == "main":
        return {ancestor or best}

    def signature(element: Element) -> tuple:
        return (
            element.tag,
            is_declared_article(element),
            element in boilerplate.in_doubt,
        )

    best_ancestors = _collect_ancestors({best})
    min_score = max(SIMILAR_SCORE_RATIO * scores[best], MIN_PART_SCORE)
    return {best} | {
        element
        for element, score in scores.items()
        if score >= min_score
        and element not in best_ancestors
        and link_density[element] < PROSE_LINK_DENSITY
        and signature(element) == signature(best)
    }


def _collect_ancestors(elements: set[Element]) -> set[Element]:
    ancestors: set[Element] = set()
    for element in elements:
        while (element := element.parent) and element not in ancestors:
            ancestors.add(element)
    return ancestors


def _ancestors_up_to_lca(parts: set[Element]) -> set[Element]:
    """Return the ancestors of ``parts`` up to and including their lowest common ancestor."""
    ancestors = _collect_ancestors(parts)
    children: dict[Element | None, list[Element]] = {}
    for element in ancestors | parts:
        children.setdefault(element.parent, []).append(element)
    (root,) = children[None]
    while (
        root not in parts
        and len(children[root]) == 1
        and children[root][0] not in parts
    ):
        ancestors.remove(root)
        (root,) = children[root]
    return ancestors
