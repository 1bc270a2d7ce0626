"""Parse HTML into elements and text blocks, tolerating the malformed markup common in web crawls."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Block tags start a new text block, void tags have no content, and skipped tags are never rendered as prose.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Optional end tags: start tag -> (tags it implicitly closes, enclosing tags that act as scope boundaries).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` is the index of an earlier entry in the element list; the root is its own parent."""

    tag: str
    parent: int
    attributes: dict[str, str | None]
    unread: bool = False
    in_link: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, as ``(element, text)`` runs, inside the block element ``owner``."""

    owner: int
    runs: list[tuple[int, str]]


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements and visible text blocks in document order, with character references decoded."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    """Builds the tree as flat lists with constant work per tag, so it handles arbitrarily deep nesting."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("html", 0, {})]
        self.blocks = []
        self._open, self._open_blocks = [0], [0]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)
        self._in_block = False

    def handle_starttag(self, tag, attrs):
        if tag in _IMPLIED_END_TAGS:
            self._close_innermost(*_IMPLIED_END_TAGS[tag])
        if (
            tag in BLOCK_TAGS
            and self._open_by_tag["p"]
            and not self.elements[self._open[-1]].unread
        ):
            self._close_innermost(("p",))
        if tag in BLOCK_TAGS or tag == "br":
            self._in_block = False
        if tag in VOID_TAGS:
            return
        attributes = dict(attrs)
        parent = self.elements[self._open[-1]]
        index = len(self.elements)
        skipped = (
            parent.unread
            or tag in SKIPPED_TAGS
            or (bool(attrs) and tag != "body" and _is_hidden(attributes))
        )
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self.elements.append(Element(tag, self._open[-1], attributes, skipped, in_link))
        self._open.append(index)
        self._open_by_tag[tag].append(index)
        if tag in BLOCK_TAGS:
            self._open_blocks.append(index)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._in_block = False
        if tag not in ("body", "html"):
            self._close_innermost(HEADINGS if tag in HEADINGS else (tag,))

    def handle_data(self, data):
        if self.elements[self._open[-1]].unread or (
            not self._in_block and data.isspace()
        ):
            return
        if not self._in_block:
            self.blocks.append(Block(self._open_blocks[-1], []))
            self._in_block = True
        self.blocks[-1].runs.append((self._open[-1], data))

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...]>`` as browsers do; some versions of the base class raise on it."""
        return self.parse_bogus_comment(i, report)

    def _close_innermost(self, tags, scope_tags=()):
        target = self._innermost(tags)
        if target > self._innermost(scope_tags):
            while self._open[-1] >= target:
                closed = self._open.pop()
                self._open_by_tag[self.elements[closed].tag].pop()
                if self._open_blocks[-1] == closed:
                    self._open_blocks.pop()
                    self._in_block = False

    def _innermost(self, tags) -> int:
        return max(
            [self._open_by_tag[tag][-1] for tag in tags if self._open_by_tag[tag]],
            default=0,
        )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
