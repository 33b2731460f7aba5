"""Parse possibly malformed HTML into elements and blocks of visible text."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tags that represent the whole page.
PAGE_TAGS = ("", "html", "body")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)

# Open blocks that each start tag implicitly closes. Every block tag also closes an open <p>.
IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_PADDED_REFERENCE = re.compile(r"&#0+(?=[0-9])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{1000,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. The root represents the page itself and has no parent."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"


class TextRun(NamedTuple):
    """A text node with its parent element and its link target, if any."""

    text: str
    element: Element
    link: str | None


class Block(NamedTuple):
    """The text runs of one line of the page and their innermost enclosing block element."""

    element: Element
    runs: list[TextRun]


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements (parents before children) and its blocks in document order."""
    builder = _TreeBuilder()
    # HTMLParser can fail on "<![" and on overlong character references. Rewrite them to match
    # browsers, which treat them as a comment and as U+FFFD respectively.
    html = _PADDED_REFERENCE.sub("&#", html.replace("<![", "<!-["))
    builder.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    """Stack-based tree builder that runs in linear time despite deep nesting or stray end tags."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("", {}, None)]
        self.blocks: list[Block] = []
        self._open = self.elements.copy()
        self._open_blocks = self.elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._invisible_depth = 0
        self._link: Element | None = None
        self._runs: list[TextRun] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self.end_block()
        if tag in BLOCK_TAGS and not self._invisible_depth:
            tags_to_close = IMPLIED_ENDS.get(tag, ())
            while (
                innermost := self._open_blocks[-1].tag
            ) == "p" or innermost in tags_to_close:
                self.handle_endtag(innermost)
        if tag in VOID_TAGS:
            return

        element = Element(tag, dict(attrs), self._open[-1])
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._invisible_depth += tag in INVISIBLE_TAGS
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)
        if tag == "a" and "href" in element.attributes:
            self._link = element

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            element = self._open.pop()
            if element.tag in BLOCK_TAGS:
                self.end_block()
                self._open_blocks.pop()
            self._open_tags[element.tag] -= 1
            self._invisible_depth -= element.tag in INVISIBLE_TAGS
            if element is self._link:
                self._link = None

    def handle_data(self, data: str) -> None:
        if not self._invisible_depth:
            link = self._link and (self._link.attributes["href"] or "")
            self._runs.append(TextRun(data, self._open[-1], link))

    def end_block(self) -> None:
        if self._runs and not self._invisible_depth:
            self.blocks.append(Block(self._open_blocks[-1], self._runs))
            self._runs = []
