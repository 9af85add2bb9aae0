"""Parse a web page into text blocks with shallow text features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their effect on text flow.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags and class, id or role keywords that identify page regions.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus foot footer header legal masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing side sidebar signup "
    "social sponsor sponsored subscribe topbar widget".split()
)
_ARTICLE_TAGS = {"article", "main"}
_ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
_LABEL_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# A class such as "has-sidebar" or "tag-social" describes an element's context or topic, not the element itself.
_IGNORED_LABEL = re.compile(r"(?<![a-z])(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Scripts written without spaces, where two characters count as one word.
_UNSPACED_SCRIPT = re.compile(r"[\u0e00-\u0eff\u3040-\u9fff]")


class Region(IntEnum):
    """The page region of a block, inferred from the markup. ``FURNITURE`` is boilerplate such as menus and ads."""

    FURNITURE = 0
    BESIDE_ARTICLE = 1
    UNLABELLED = 2
    CONTENT = 3
    ARTICLE = 4


class Block(NamedTuple):
    """A text block and its features.

    ``group_share`` is the non-link word count of the block's container divided by that of the page's largest container.
    """

    text: str
    words: int
    link_density: float
    region: int
    group_share: float
    with_title: bool
    prose: bool


BLOCK_SCHEMA = "text string, words int, link_density double, region int, group_share double, with_title boolean, prose boolean"


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible text between block-level tags, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks()


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None
    label: Region | None = None
    unseen: bool = False
    words: int = 0
    holds_title: bool = False
    region: Region = Region.UNLABELLED
    container: _Element | None = None


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = _Element("", None)
        self.elements = [self.current]
        self.open_tags: Counter[str] = Counter()
        self.runs: list[tuple[str, int, float, _Element]] = []
        self.parts: list[str] = []
        self.linked: list[str] = []
        self.in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        if tag == "a":
            self.in_link = "href" in attributes
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            self._start_block(tag)
        if tag not in _VOID_TAGS and (
            is_hidden or self.current.unseen or tag not in _INLINE_TAGS
        ):
            self.current = _Element(
                tag,
                self.current,
                _classify_region(tag, attributes),
                is_hidden or self.current.unseen,
            )
            self.elements.append(self.current)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if open_count := self.open_tags[tag]:
            while self.open_tags[tag] == open_count:
                self._leave()
        elif tag not in _INLINE_TAGS:
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self.current.unseen:
            self.parts.append(data)
            if self.in_link:
                self.linked.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i)

    def blocks(self) -> list[Block]:
        self._end_run()
        while self.current.parent:
            self._leave()
        self._settle_regions()
        container_words: Counter[_Element] = Counter()
        for _, words, link_density, element in self.runs:
            container_words[element.container] += (
                words * (1 - link_density) * (element.region != Region.FURNITURE)
            )
        max_words = max([1, *container_words.values()])
        title_containers = {
            element.container for *_, element in self.runs if element.tag == "h1"
        }
        article_region = self._article_region()
        return [
            Block(
                text,
                words,
                link_density,
                int(
                    article_region
                    if element.region >= article_region
                    else min(element.region, Region.BESIDE_ARTICLE)
                ),
                container_words[element.container] / max_words,
                element.container in title_containers,
                element.tag in _PROSE_TAGS,
            )
            for text, words, link_density, element in self.runs
        ]

    def _article_region(self) -> Region:
        """Return the most specific region containing the title or over a quarter of the non-boilerplate words.

        This avoids mistaking a teaser for the article.
        """
        runs = [
            (words, element)
            for _, words, _, element in self.runs
            if element.region != Region.FURNITURE
        ]
        for region in (Region.ARTICLE, Region.CONTENT):
            region_runs = [
                (words, element) for words, element in runs if element.region >= region
            ]
            has_title = any(element.tag == "h1" for _, element in region_runs)
            if has_title or 4 * sum(words for words, _ in region_runs) > sum(
                words for words, _ in runs
            ):
                return region
        return Region.UNLABELLED

    def _start_block(self, tag: str) -> None:
        while self.current.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
            self.current.tag, ()
        ):
            self._leave()
        if not self.current.unseen:
            self._end_run()

    def _leave(self) -> None:
        if not self.current.unseen:
            self._end_run()
        closed, self.current = self.current, self.current.parent
        self.in_link &= closed.tag in _PROSE_TAGS or closed.unseen
        self.open_tags[closed.tag] -= 1
        self.current.words += closed.words
        self.current.holds_title |= closed.holds_title or closed.tag in ("h1", "main")

    def _end_run(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                words = (
                    text.count(" ")
                    + 1
                    + (
                        0
                        if text.isascii()
                        else len(_UNSPACED_SCRIPT.findall(text)) // 2
                    )
                )
                link_length = len(" ".join(" ".join(self.linked).split()))
                self.runs.append(
                    (text, words, min(link_length / len(text), 1.0), self.current)
                )
                self.current.words += words
            self.parts, self.linked = [], []

    def _settle_regions(self) -> None:
        """Propagate region labels from parents to children.

        An element containing the title loses its boilerplate label if it wraps most of the page or is in an article.
        """
        root = self.elements[0]
        for element in self.elements[1:]:
            inherited = element.parent.region
            label = element.label
            if label == Region.FURNITURE and element.holds_title:
                label = (
                    None
                    if 2 * element.words > root.words or inherited == Region.ARTICLE
                    else label
                )
            element.region = (
                Region.FURNITURE
                if Region.FURNITURE in (inherited, label)
                else max(inherited, label or inherited)
            )
            element.container = (
                element.parent.container if element.tag in _PROSE_TAGS else element
            )


def _classify_region(tag: str, attributes: dict[str, str]) -> Region | None:
    words = set()
    if attributes and tag not in ("html", "body"):
        labels = _IGNORED_LABEL.sub(
            "",
            " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            ),
        )
        words = (
            {word.lower() for word in _LABEL_WORD.findall(labels)}
            if tag not in _HEADING_TAGS
            else words
        )
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return Region.FURNITURE
    if tag == "article":
        return Region.ARTICLE
    return Region.CONTENT if tag in _ARTICLE_TAGS or words & _ARTICLE_WORDS else None
