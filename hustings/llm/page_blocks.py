"""Parse a web page into leaf blocks: runs of visible text, each with its position in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements that begin a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements whose content is not rendered as body text.
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements without content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block element. ``marks`` holds its selectors: the tag and dot-prefixed class, id, role and itemprop tokens."""

    tag: str
    marks: tuple[str, ...] = ()
    parent: "Element | None" = None
    depth: int = 0
    prose: int = 0
    """Number of non-link characters in this element and its descendants."""

    has_title: bool = False
    """Whether this element is or contains an ``<h1>`` heading."""


class Block(NamedTuple):
    """A run of text, with character references decoded and whitespace collapsed to single spaces."""

    text: str
    element: Element
    link_share: float
    closed: int
    opened: int
    """Number of nesting levels closed, and then opened, since the previous block."""


def split_blocks(html: str) -> list[Block]:
    """Split a page into blocks in document order. Malformed HTML is tolerated, and ``<br>`` counts as whitespace."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    unseen: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._elements = [Element("")]
        self._stack = [_OpenElement("", self._elements[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._highest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            while self._stack[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._pop()
        self._in_link |= tag == "a"
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        _, element, is_hidden = self._stack[-1]
        is_hidden = (
            is_hidden or tag in HIDDEN_TAGS or any(map(_is_hiding_attribute, attrs))
        )
        if is_block:
            names = " ".join(
                value for name, value in attrs if value and name in _NAMING_ATTRIBUTES
            )
            selectors = (
                tag,
                *(f".{token.lower()}" for token in _NAME_PART.findall(names)),
            )
            element = Element(tag, selectors, element, element.depth + 1)
            self._elements.append(element)
        if is_block or is_hidden:
            self._stack.append(_OpenElement(tag, element, is_hidden))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._in_link &= tag != "a"
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._parts.append(data)
            self._link_chars += self._in_link * len(data)

    def close(self) -> None:
        super().close()
        while len(self._stack) > 1 and self._stack[-1].unseen:
            self._pop()
        self._end_block()
        for element in reversed(self._elements[1:]):
            element.parent.prose += element.prose
            element.parent.has_title |= element.has_title

    def _pop(self) -> str:
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        self._in_link &= tag not in BLOCK_TAGS
        self._highest = min(self._highest, self._stack[-1].element.depth)
        return tag

    def _end_block(self) -> None:
        _, element, is_hidden = self._stack[-1]
        if is_hidden or not self._parts:
            return
        raw_text = "".join(self._parts)
        if text := " ".join(raw_text.split()):
            link_density = min(1.0, self._link_chars / len(text))
            element.prose += round(len(text) * (1 - link_density))
            element.has_title |= element.tag == "h1"
            previous_depth = self.blocks[-1].element.depth if self.blocks else 0
            depth_changes = (
                previous_depth - self._highest,
                element.depth - self._highest,
            )
            self.blocks.append(Block(text, element, link_density, *depth_changes))
            self._highest = element.depth
        self._parts, self._link_chars = [], 0


def _is_hiding_attribute(attribute: tuple[str, str | None]) -> bool:
    name, value = attribute
    return name == "hidden" or (
        name == "style" and bool(_DISPLAY_NONE_PATTERN.search(value or ""))
    )
