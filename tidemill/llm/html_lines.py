"""Parse HTML into text lines, one per block, annotated with metadata derived from the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Line zones derived from markup: boilerplate (menus, ads, etc.), unmarked, or a paragraph of an <article>.
FURNITURE, UNMARKED, ARTICLE = range(3)

# HTML tags grouped by category: void, not rendered as text, inline, etc.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = _HIDDEN_TAGS | frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "article blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_CLOSED_BY["tr"] = {"tr"}

# Keywords in a class, id or role that indicate boilerplate, main content, or just page state.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog discussion foot footer header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share side sidebar social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_STATE_WORDS = frozenset("category has is no tag with without".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LINK_DENSITY_THRESHOLD = 0.8


class Line(NamedTuple):
    """The text of one block. `container` and `depth` are the index and depth of the block's parent element.

    `shared_depth` is the depth of the lowest common ancestor of this line and the previous one.
    """

    text: str
    zone: int
    is_headline: bool
    container: int
    depth: int
    shared_depth: int


def extract_lines(html: str) -> list[Line]:
    """Extract one line per block of visible text, decoding character references and collapsing whitespace.

    Malformed markup is parsed on a best-effort basis and never raises.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    is_boilerplate = _flag_boilerplate(parser)
    content = _find_content_element(parser, is_boilerplate)
    # Accept a headline outside the content element only if that element has none of its own.
    content_range = range(content.first, content.last)
    has_own_headline = any(
        blocks[i].element.tag == "h1" and not is_boilerplate[i] for i in content_range
    )
    lines = []
    for i, (text, element, linked_chars, shared_depth) in enumerate(blocks):
        in_content = i in content_range
        is_headline = element.tag == "h1" and (in_content or not has_own_headline)
        if in_content and content.tag == "article" and element.tag in _PROSE_TAGS:
            zone = ARTICLE
        else:
            zone = (
                UNMARKED
                if is_headline
                or (in_content and linked_chars < _LINK_DENSITY_THRESHOLD * len(text))
                else FURNITURE
            )
        container = element.parent or element
        zone = FURNITURE if is_boilerplate[i] else zone
        lines.append(
            Line(
                text, zone, is_headline, container.number, container.depth, shared_depth
            )
        )
    return lines


@dataclass
class _Element:
    """An HTML element spanning blocks [`first`, `last`). `names` holds the words from its class, id and role."""

    tag: str
    number: int = 0
    depth: int = 0
    parent: _Element | None = None
    names: frozenset[str] = frozenset()
    is_unshown: bool = False
    is_link: bool = False
    in_article: bool = False
    first: int = 0
    last: int = 0


class _Block(NamedTuple):
    text: str
    element: _Element
    linked_chars: int
    shared_depth: int


class _BlockParser(HTMLParser):
    """HTML parser that tracks the stack of open elements like a browser, inferring omitted optional end tags."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("")]
        self.blocks: list[_Block] = []
        self._open, self._open_blocks, self._open_tags = (
            self.elements.copy(),
            self.elements.copy(),
            Counter(),
        )
        self._pieces: list[str] = []
        self._linked_chars = self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        # A block nested in a hidden inline element (e.g. a button) does not split the enclosing line.
        is_block = (
            tag not in _INLINE_TAGS
            and self._open[-1].is_unshown == self._open_blocks[-1].is_unshown
        )
        if is_block:
            self._end_block()
            while (block := self._open_blocks[-1]).tag == "p" or tag in _CLOSED_BY.get(
                block.tag, ()
            ):
                self._close_through(block.tag)
        enclosing = self._open[-1]
        parent = self._open_blocks[-1]
        attributes = dict(attrs)
        element = _Element(
            tag,
            len(self.elements),
            parent.depth + 1,
            parent,
            _extract_attribute_words(attributes),
            first=len(self.blocks),
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        element.is_unshown = enclosing.is_unshown or tag in _HIDDEN_TAGS or is_hidden
        element.is_link = enclosing.is_link or (tag == "a" and "href" in attributes)
        element.in_article = enclosing.in_article or tag in ("article", "main")
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unshown:
            self._pieces.append(data)
            self._linked_chars += len(data) if self._open[-1].is_link else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._close_through("")

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
                element.last, self._shared_depth = len(self.blocks), min(
                    self._shared_depth, element.depth - 1
                )
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                _Block(
                    text, self._open_blocks[-1], self._linked_chars, self._shared_depth
                )
            )
            self._shared_depth = self._open_blocks[-1].depth
        self._pieces, self._linked_chars = [], 0


def _extract_attribute_words(attributes: dict[str, str | None]) -> frozenset[str]:
    names = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    ).split()
    tokenized_names = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return frozenset(
        word
        for words in tokenized_names
        if _STATE_WORDS.isdisjoint(words)
        for word in words
    )


def _flag_boilerplate(parser: _BlockParser) -> list[bool]:
    """Flag each block that is inside an element marked as boilerplate.

    Markers are ignored on wrappers containing the headline and most of the text, and for an article's own heading.
    """
    cum_chars = [0, *accumulate(len(block.text) for block in parser.blocks)]
    cum_headlines = [
        0,
        *accumulate(block.element.tag == "h1" for block in parser.blocks),
    ]
    marker_deltas = [0] * len(cum_chars)
    header_deltas = [0] * len(cum_chars)
    for element in parser.elements:
        markers = (element.names & _BOILERPLATE_WORDS) | (
            {element.tag} & _BOILERPLATE_TAGS
        )
        if not markers or element.tag in ("html", "body", "main"):
            continue
        has_most_text = (
            2 * (cum_chars[element.last] - cum_chars[element.first]) > cum_chars[-1]
        )
        if (
            has_most_text
            and cum_headlines[element.last] > cum_headlines[element.first]
            and markers != {"header"}
        ):
            continue
        is_content_header = markers == {"header"} and (
            element.in_article or element.names & _CONTENT_WORDS
        )
        deltas = header_deltas if is_content_header else marker_deltas
        deltas[element.first] += 1
        deltas[element.last] -= 1
    return [
        marker_depth > 0
        or (header_depth > 0 and block.element.tag not in _HEADING_TAGS)
        for block, marker_depth, header_depth in zip(
            parser.blocks,
            accumulate(marker_deltas),
            accumulate(header_deltas),
            strict=False,
        )
    ]


def _find_content_element(parser: _BlockParser, is_boilerplate: list[bool]) -> _Element:
    """Find the element marked as content that has the headline or most of the text, falling back to the whole page."""
    content_blocks = [
        None if flagged else block
        for block, flagged in zip(parser.blocks, is_boilerplate, strict=True)
    ]
    cum_chars = [
        0,
        *accumulate(len(block.text) if block else 0 for block in content_blocks),
    ]
    cum_headlines = [
        0,
        *accumulate(
            bool(block) and block.element.tag == "h1" for block in content_blocks
        ),
    ]

    def score_element(element: _Element) -> tuple[int, bool, int]:
        size = cum_chars[element.last] - cum_chars[element.first]
        has_headline = cum_headlines[element.last] > cum_headlines[element.first]
        has_most_text = 2 * size > cum_chars[-1]
        if (
            element.tag in ("article", "main")
            and size
            and (has_headline or has_most_text or not cum_headlines[-1])
        ):
            return 3 if element.tag == "article" else 2, has_headline, size
        return (
            int(has_most_text and not element.names.isdisjoint(_CONTENT_WORDS)),
            has_headline,
            size,
        )

    return max(parser.elements, key=score_element)
