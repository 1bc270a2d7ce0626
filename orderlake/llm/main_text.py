"""Extract the main content of a web page by scoring its DOM tree.

Each paragraph is scored on its length and comma count, and the score is propagated to its ancestors with a weight
that decays at each level. A container's score is discounted by its link density. The highest-scoring container is
kept, along with any siblings that appear to continue the content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from orderlake.llm.corpus import sanitize_text
from orderlake.llm.html_tree import BLOCK_TAGS, HEADINGS, Block, Element, parse
from orderlake.llm.tasks import add_columns

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# A container's score is doubled if it has a content-like name or contains the title. A container that the markup
# identifies as the main content gets a bonus worth several paragraphs.
CONTENT_FACTOR = 2.0
SEMANTIC_MAIN_BONUS = 25.0
# To be kept, a dissimilar sibling must reach both a fraction of the best container's score and an absolute minimum.
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10.0
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.75
FULL_PARAGRAPH_CHARS = 25

# Tags, ARIA roles and class or id tokens that identify boilerplate and main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright discussion foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
_PARAGRAPH_TAGS = frozenset(
    ("p", "pre", "address", "caption", "figcaption", "li", "dd", "dt", *HEADINGS)
)
_PROSE_TAGS = frozenset(
    ("p", "pre", "blockquote", "ul", "ol", "dl", "table", "figure", *HEADINGS)
)
# Match class names that describe a state or topic (e.g. "has-sidebar", "tag-cookies"), and the tokens in a name.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class _Paragraph(NamedTuple):
    owner: int
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        return (
            min(len(self.text) / FULL_PARAGRAPH_CHARS, 1)
            + self.text.count(",")
            + min(len(self.text) / 100, 3)
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, extracted from the full ``html``, and its length ``n_chars``. Null HTML yields empty text."""
    extracted_df = add_columns(
        pages,
        lambda values: [[main_text(html) for html in values.to_pylist()]],
        "text string",
        sanitize_text("html"),
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the main content blocks in document order, one per line, with whitespace collapsed.

    A line break ends a block. Ties between containers go to the first, and a page with only boilerplate returns "".
    """
    elements, blocks = parse(html)
    titles = _subtree_sums(
        elements,
        ((index, 1) for index, element in enumerate(elements) if element.tag == "h1"),
    )
    paragraphs = _extract_paragraphs(
        elements, blocks, _flag_boilerplate(elements, blocks, titles)
    )
    if not paragraphs:
        return ""
    content_mask = _ScoredTree(elements, paragraphs, titles).article()
    return "\n".join(
        paragraph.text for paragraph in paragraphs if content_mask[paragraph.owner]
    )


class _ScoredTree:
    """A DOM tree with a content score per container. ``titles`` is the ``h1`` count of each element's subtree."""

    def __init__(
        self, elements: list[Element], paragraphs: list[_Paragraph], titles: list[float]
    ):
        self.elements = elements
        self.titles = titles
        self.chars = _subtree_sums(
            elements,
            ((paragraph.owner, len(paragraph.text)) for paragraph in paragraphs),
        )
        self.link_chars = _subtree_sums(
            elements,
            ((paragraph.owner, paragraph.link_chars) for paragraph in paragraphs),
        )
        self.points = _subtree_sums(
            elements, ((paragraph.owner, paragraph.points) for paragraph in paragraphs)
        )
        raw_scores = defaultdict(float)
        for paragraph in paragraphs:
            owner = elements[paragraph.owner]
            score = paragraph.points
            container = (
                owner.parent if owner.tag in _PARAGRAPH_TAGS else paragraph.owner
            )
            for weight, ancestor in zip(ANCESTOR_WEIGHTS, self._upwards(container)):
                raw_scores[ancestor] += weight * score
        article_indices = [
            index for index in raw_scores if elements[index].tag == "article"
        ]
        self.scores = {}
        for index, score in sorted(raw_scores.items()):
            score *= (
                CONTENT_FACTOR if titles[index] or _is_content(elements[index]) else 1
            )
            score += (
                SEMANTIC_MAIN_BONUS
                if article_indices == [index]
                or _is_semantic_main(elements[index], titles[index])
                else 0
            )
            self.scores[index] = score * (1 - self._link_density(index))

    def article(self) -> list[bool]:
        """Return a mask of the elements in the best container or its selected siblings, excluding link menus."""
        best_index = self._widened(max(self.scores, key=self.scores.get))
        content_mask = [best_index == 0]
        for index, element in enumerate(self.elements[1:], 1):
            if element.parent == self.elements[best_index].parent and best_index:
                content_mask.append(
                    index == best_index or self._continues(best_index, index)
                )
            else:
                content_mask.append(
                    content_mask[element.parent] and not self._is_menu(index)
                )
        return content_mask

    def _widened(self, best_index: int) -> int:
        """Expand the best container to its enclosing ``article``, or to the ancestor that groups its sections."""
        for index in self._upwards(best_index):
            if self.elements[index].tag == "article":
                return index
        while best_index and self.elements[best_index].tag != "main":
            element = self.elements[best_index]
            is_fragment = element.tag in _PROSE_TAGS or element.tag in (
                "section",
                "li",
                "tr",
                "tbody",
            )
            if not is_fragment and self.chars[element.parent] > self.chars[best_index]:
                break
            best_index = element.parent
        return best_index

    def _continues(self, best_index: int, sibling_index: int) -> bool:
        best = self.elements[best_index]
        sibling = self.elements[sibling_index]
        link_density = self._link_density(sibling_index)
        if (
            self.titles[sibling_index]
            and sibling_index < best_index
            and not self.titles[best_index]
        ):
            return link_density < PROSE_LINK_DENSITY
        same_tag_and_class = (sibling.tag, sibling.attributes.get("class")) == (
            best.tag,
            best.attributes.get("class"),
        )
        meets_threshold = self.points[sibling_index] * (1 - link_density) >= max(
            SIBLING_SCORE_RATIO * self.points[best_index], MIN_SIBLING_SCORE
        )
        if best.tag in ("article", "main"):
            return same_tag_and_class and meets_threshold
        is_prose = (
            sibling.tag in _PROSE_TAGS
            or _is_content(sibling)
            or (same_tag_and_class and "class" in best.attributes)
        )
        return link_density < PROSE_LINK_DENSITY and (meets_threshold or is_prose)

    def _is_menu(self, index: int) -> bool:
        is_container = self.elements[index].tag in (
            "div",
            "ol",
            "section",
            "table",
            "ul",
        )
        return is_container and self._link_density(index) > MENU_LINK_DENSITY

    def _link_density(self, index: int) -> float:
        return self.link_chars[index] / max(self.chars[index], 1)

    def _upwards(self, index: int) -> Iterable[int]:
        yield index
        while index:
            index = self.elements[index].parent
            yield index


def _extract_paragraphs(
    elements: list[Element], blocks: list[Block], boilerplate_mask: list[bool]
) -> list[_Paragraph]:
    paragraphs = []
    for block in blocks:
        runs = [
            (index, text) for index, text in block.runs if not boilerplate_mask[index]
        ]
        if text := " ".join("".join(run for _, run in runs).split()):
            link_text = " ".join(
                " ".join(run for index, run in runs if elements[index].in_link).split()
            )
            paragraphs.append(
                _Paragraph(block.owner, text, min(len(link_text), len(text)))
            )
    return paragraphs


def _flag_boilerplate(
    elements: list[Element], blocks: list[Block], titles: list[float]
) -> list[bool]:
    """Return a mask of the boilerplate elements and their descendants.

    Some sites wrap the whole page in a form, or name a wrapper after the sidebar it contains. An element is therefore
    exempt if it contains the semantic main element, or the title heading and most of the text. The article's own
    header is also exempt.
    """
    char_counts = _subtree_sums(
        elements,
        ((index, len(text.strip())) for block in blocks for index, text in block.runs),
    )
    semantic_main_counts = _subtree_sums(
        elements, enumerate(map(_is_semantic_main, elements, titles))
    )
    paragraph_counts = _subtree_sums(
        elements,
        ((index, 1) for index, element in enumerate(elements) if element.tag == "p"),
    )
    boilerplate_mask, in_article = [False], [False]
    for index, element in enumerate(elements[1:], 1):
        is_boilerplate = boilerplate_mask[element.parent] or _looks_like_boilerplate(
            element
        )
        if is_boilerplate and not boilerplate_mask[element.parent]:
            has_most_text = (
                2 * char_counts[index] > char_counts[0] and paragraph_counts[index] > 1
            )
            wraps_content = semantic_main_counts[index] or (
                has_most_text
                and (titles[index] or element.tag == "form" and not titles[0])
            )
            is_boilerplate = not (
                wraps_content or titles[index] and in_article[element.parent]
            )
        boilerplate_mask.append(is_boilerplate)
        in_article.append(
            in_article[element.parent] or bool(titles[index]) and _is_content(element)
        )
    return boilerplate_mask


def _looks_like_boilerplate(element: Element) -> bool:
    if (
        element.tag in BOILERPLATE_TAGS
        or element.attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    if element.tag in ("html", "body", "main", "h1"):
        return False
    # Syntax highlighters also use class names such as "comment" on inline elements.
    ignored_tokens = () if element.tag in BLOCK_TAGS else ("comment", "header")
    return any(
        token in BOILERPLATE_WORDS and token not in ignored_tokens
        for token in _extract_name_tokens(element)
    )


def _is_semantic_main(element: Element, titles: float) -> bool:
    return "main" in (element.tag, element.attributes.get("role")) or (
        element.tag == "article" and titles > 0
    )


def _is_content(element: Element) -> bool:
    return element.tag in ("article", "main") or not CONTENT_WORDS.isdisjoint(
        _extract_name_tokens(element)
    )


def _extract_name_tokens(element: Element) -> list[str]:
    if not element.attributes:
        return []
    names = " ".join(
        element.attributes.get(attribute) or ""
        for attribute in ("class", "id", "role", "itemprop")
    )
    return [
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_MODIFIER_NAME_PATTERN.sub("", names))
    ]


def _subtree_sums(
    elements: list[Element], indexed_values: Iterable[tuple[int, float]]
) -> list[float]:
    """Sum ``(element index, value)`` pairs over each element's subtree, including the element itself."""
    sums = [0] * len(elements)
    for index, value in indexed_values:
        sums[index] += value
    for index in range(len(elements) - 1, 0, -1):
        sums[elements[index].parent] += sums[index]
    return sums
