"""Parse HTML into a tree of block elements, with text blocks as leaves.

Inline markup is flattened into the text. Missing end tags are inferred much as in a browser, unmatched ones
are ignored, and any input parses to a tree in linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Tags grouped by their effect on the text and on the stack of open elements.
_SKIPPED_TAGS = "script|style|title|textarea|noscript|iframe|template"
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q s samp small source span"
    " strike strong sub sup time tt u var wbr".split()
)
_BREAK_TAGS = frozenset("area base br col embed hr link meta param track".split())
_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
    "option": ("option",),
}
# These are implicitly closed when any block element starts.
_LEAF_TAGS = frozenset(("p", "head"))

# Deeper elements become siblings, as in browsers. No text is lost.
_MAX_DEPTH = 256

_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |[!?][^>]*+>?
        |({_SKIPPED_TAGS})(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")


@dataclass(slots=True)
class Node:
    """An element, or a text block if the tag is ``#text``. ``link_chars`` counts the characters inside links."""

    parent: int
    depth: int
    tag: str
    attributes: str = ""
    text: str = ""
    link_chars: int = 0


@dataclass
class Page:
    """A parsed page: nodes in document order (parents first, root at 0), the title and each link's attributes."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, 0, "#root")])
    title: str = ""
    links: list[str] = field(default_factory=list)

    @property
    def blocks(self) -> list[str]:
        """All text blocks, in document order."""
        return [node.text for node in self.nodes if node.text]


def _normalize_text(text: str) -> str:
    """Decode character references, then collapse and trim whitespace."""
    return " ".join(
        (unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text).split()
    )


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name."""
    return {
        name.lower(): _normalize_text("".join(values))
        for name, *values in _ATTRIBUTE.findall(attributes)
    }


class _TreeBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._nodes = self.page.nodes
        self._open = [0]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._wrapper = ""
        self._link_depth = 0

    def _add(
        self, tag: str, attributes: str, text: str = "", link_chars: int = 0
    ) -> None:
        depth = min(len(self._open), _MAX_DEPTH)
        self._nodes.append(
            Node(self._open[depth - 1], depth, tag, attributes, text, link_chars)
        )

    def _close_last(self) -> str:
        tag = self._nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def text(self, text: str) -> None:
        if self._pieces or not text.isspace():
            self._pieces.append(text)
            self._link_chars += len(text) if self._link_depth else 0

    def end_block(self) -> None:
        if self._pieces and (text := _normalize_text("".join(self._pieces))):
            # A block wrapped entirely in one inline element inherits that element's attributes.
            wrapper = "" if any(map(str.strip, self._pieces[1:])) else self._wrapper
            self._add("#text", wrapper, text, min(self._link_chars, len(text)))
        self._pieces, self._link_chars, self._wrapper = [], 0, ""

    def inline(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if attributes and not self._pieces:
            self._wrapper = attributes
        if tag == "a":
            self._link_depth = 0 if is_end_tag else len(self._open)
            if not is_end_tag:
                self.page.links.append(attributes)

    def start(self, tag: str, attributes: str) -> None:
        self.end_block()
        if tag in _BREAK_TAGS:
            return
        while (
            current_tag := self._nodes[self._open[-1]].tag
        ) in _LEAF_TAGS or tag in _CLOSED_BY.get(current_tag, ()):
            self._close_last()
        self._add(tag, attributes)
        if tag != "input":
            self._open.append(len(self._nodes) - 1)
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self.end_block()
        while self._open_tags[tag] and self._close_last() != tag:
            pass


def parse(html: str | None) -> Page:
    """Parse an HTML document into a tree. Null gives an empty page with only a root node."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html or "")
    for text, skipped_tag, content, slash, name, attributes in zip(
        *[iter(parts + [None] * 5)] * 6
    ):
        if text:
            builder.text(text)
        if name:
            tag = name.lower()
            if tag in _INLINE_TAGS:
                builder.inline(tag, attributes, bool(slash))
            elif slash:
                builder.end(tag)
            else:
                builder.start(tag, attributes)
        elif skipped_tag and skipped_tag.lower() == "title":
            builder.page.title = builder.page.title or _normalize_text(content)
    builder.end_block()
    return builder.page
