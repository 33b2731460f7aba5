"""Detect boilerplate elements in a web page from their tags and attributes."""

import re
from typing import NamedTuple

from accountlens.llm.page_tree import HEADINGS, PAGE_TAGS, Element

BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
BOILERPLATE_ROLES = frozenset(
    """navigation banner contentinfo complementary search menu menubar alert alertdialog
    dialog""".split()
)
# Tokens matched against class names and ids.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments consent cookie cookies copyright disqus footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice pager pagination paywall popup promo related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Tokens that only describe position or layout, as in "top-banner" or "comment-list".
LAYOUT_NAMES = ARTICLE_NAMES | frozenset(
    """area articles bar block body bottom box button buttons card column container form global
    icons inline inner item items left link links list media mobile outer overlay page panel posts
    primary reader right row secondary section site slot sticky stories text thread title tools top
    unit user wrap wrapper zone""".split()
)
# Prefixes of names such as "has-sidebar", which describe a state rather than the element's role.
MODIFIER_NAMES = frozenset("has with without no is tag category layout".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Boilerplate(NamedTuple):
    """A page's elements (parents first) and their boilerplate classification.

    ``certain`` holds entire boilerplate subtrees. ``doubtful`` holds suspected boilerplate that may
    instead wrap or belong to the article, and ``in_doubt`` adds its descendants. ``likely`` is the
    subset of ``doubtful``, such as forms, treated as boilerplate unless it contains the article.
    """

    elements: list[Element]
    certain: set[Element]
    likely: set[Element]
    doubtful: set[Element]
    in_doubt: set[Element]

    def without(self, wrappers: set[Element]) -> set[Element]:
        """Return all boilerplate elements and their descendants, given the article's wrappers."""
        excluded = self.certain | (self.likely - wrappers)
        for element in self.elements:
            if element.parent in excluded:
                excluded.add(element)
        return excluded

    def is_stray(self, element: Element, within_article: bool) -> bool:
        """Return whether a non-section element is suspected boilerplate outside the article."""
        is_enclosed = within_article and element.parent.tag not in PAGE_TAGS
        return element in self.doubtful and element.tag != "section" and not is_enclosed


def find_boilerplate(elements: list[Element]) -> Boilerplate:
    """Classify a page's elements by how likely they are to be boilerplate.

    Class names and ids inside code blocks are ignored because they come from syntax highlighting.
    Heading ids are ignored because they are derived from the heading text.
    """
    boilerplate = Boilerplate(elements, set(), set(), set(), set())
    protected = _find_protected_elements(elements)
    in_code = set()
    for element in elements:
        if element.tag in ("pre", "code") or element.parent in in_code:
            in_code.add(element)
        if element.parent in boilerplate.certain:
            boilerplate.certain.add(element)
        elif element not in protected:
            _classify_element(
                element,
                [] if element in in_code else _tokenize_class_and_id(element),
                boilerplate,
            )
        if element in boilerplate.doubtful or element.parent in boilerplate.in_doubt:
            boilerplate.in_doubt.add(element)
    return boilerplate


def is_declared_article(element: Element) -> bool:
    """Return whether an element's tag, class or id marks it as the main content."""
    return element.tag in ("article", "main") or any(
        tokens & ARTICLE_NAMES for tokens in _tokenize_class_and_id(element)
    )


def _classify_element(
    element: Element, name_tokens: list[set[str]], boilerplate: Boilerplate
) -> None:
    """Add an element to the matching ``boilerplate`` sets, if any.

    A name is a strong match if all its other tokens are layout tokens. Compound "sidebar" names are
    not conclusive, because layouts also use them for content wrappers.
    """
    matches = [tokens for tokens in name_tokens if tokens & BOILERPLATE_NAMES]
    strong_matches = [
        tokens for tokens in matches if tokens - BOILERPLATE_NAMES <= LAYOUT_NAMES
    ]
    if _is_declared_boilerplate(element) or any(
        not {"sidebar"} < tokens for tokens in strong_matches
    ):
        boilerplate.certain.add(element)
    elif (
        strong_matches
        or element.tag == "form"
        or (matches and element.tag != "article")
    ):
        boilerplate.doubtful.add(element)
        if strong_matches or element.tag == "form":
            boilerplate.likely.add(element)


def _is_declared_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def _tokenize_class_and_id(element: Element) -> list[set[str]]:
    """Return a token set for each of an element's class names and for its id."""
    if not element.attributes:
        return []
    attributes = ["class"] if element.tag in HEADINGS else ["class", "id"]
    names = " ".join(element.attributes.get(name) or "" for name in attributes).split()
    tokenized = (
        [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name) if len(token) > 1]
        for name in names
    )
    return [
        set(tokens)
        for tokens in tokenized
        if tokens and tokens[0] not in MODIFIER_NAMES
    ]


def _find_protected_elements(elements: list[Element]) -> set[Element]:
    """Return the elements exempt from boilerplate classification.

    These are the wrappers of the main element or an article's h1, and article headers that contain
    a heading.
    """
    in_article: set[Element] = set()
    enclosing_header: dict[Element | None, Element] = {}
    wrappers: set[Element] = set()
    headers_with_heading: set[Element] = set()
    for element in elements:
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
            if element.tag == "header" or any(
                "header" in tokens for tokens in _tokenize_class_and_id(element)
            ):
                enclosing_header[element] = element
            elif element.parent in enclosing_header:
                enclosing_header[element] = enclosing_header[element.parent]
            if element.tag in HEADINGS and element in enclosing_header:
                headers_with_heading.add(enclosing_header[element])
        if element.tag in ("body", "main") or (
            element.tag == "h1" and element in in_article
        ):
            ancestor = element
            while ancestor and ancestor not in wrappers:
                wrappers.add(ancestor)
                ancestor = ancestor.parent
    return headers_with_heading | {
        wrapper for wrapper in wrappers if wrapper.tag not in ("nav", "aside", "footer")
    }
