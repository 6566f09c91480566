"""Parse a possibly malformed HTML page into a flat list of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from enum import Enum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements whose content is neither page text nor parsed as markup.
_RAW_TEXT = "script style title textarea noscript noframes noembed iframe".split()
# Inline elements continue the current text block. Every other tag ends it.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no end tag.
_VOID = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
# Elements for body text, including lists and tables, as opposed to layout containers.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd table thead tbody tr th td caption".split()
)
# Pseudo-tag that represents an anchor with an href on the stack of open elements.
_LINK = "a href"
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, ARIA roles and class/id keywords used to classify page regions.
_ARTICLE_NAMES = frozenset("article main articlebody".split())
_ASIDE_TAGS = frozenset(
    "nav aside footer menu dialog template button select label svg".split()
)
_ASIDE_NAMES = frozenset(
    "comment comments commentlist disqus reply replies respond discussion related recommended "
    "navigation complementary contentinfo dialog alertdialog".split()
)
_FRAME_TAGS = frozenset("header form".split())
_FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar menu breadcrumb breadcrumbs pagination pager skip toolbar topbar search "
    "header masthead footer copyright legal sidebar side widget share sharing social "
    "cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login".split()
)
# Qualifiers that mark a class as a state or topic rather than a region, e.g. "has-sidebar" or "tag-ads".
_QUALIFIERS = frozenset("has with without no is tag category".split())
# Class suffixes with the same effect, e.g. "comments-open".
_STATES = frozenset("open closed enabled disabled".split())

_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>{"|".join(_RAW_TEXT)})(?=[\s/>])(?:[^<>]*+(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Region(Enum):
    """The type of a page region, inferred from its markup.

    An article can be nested in a frame, such as a page-wide form. Anything nested in an aside is an aside.
    """

    UNMARKED, ARTICLE, FRAME, ASIDE = range(4)


class Block(NamedTuple):
    """Text between block-level tags. Blocks with the same ``container`` share their nearest layout element.

    Sibling containers with the same class form a ``family``. ``article`` is the id of the innermost
    article element, or 0 if there is none. ``shared_depth`` is the number of ancestor containers
    shared with the previous block.
    """

    text: str
    words: int
    link_density: float
    region: Region
    container: int
    family: int
    article: int
    shared_depth: int
    tag: str

    @property
    def unlinked_words(self) -> float:
        """The number of words outside links."""
        return self.words * (1 - self.link_density)

    @property
    def is_title(self) -> bool:
        """Whether the block is an ``h1`` heading."""
        return self.tag == "h1"

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.tag in _HEADINGS

    @property
    def is_prose(self) -> bool:
        """Whether the block's element is meant for body text."""
        return self.tag in _PROSE


def text_blocks(html: str) -> list[Block]:
    """Return the page's non-empty blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        if (tag := tag.lower()) == "br":
            parser.add_text(" ")
        elif is_end_tag:
            parser.close(tag)
        else:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    """An open element. Its direct text belongs to ``container`` and its child paragraphs to ``inner_container``.

    The two differ for table cells: direct text is table data, but a cell with paragraphs is a layout container.
    """

    tag: str
    region: Region
    container: int
    inner_container: int
    article: int
    depth: int
    ends_block: bool
    block_tag: str


class _PageParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("", Region.UNMARKED, 0, 0, 0, 0, True, "")]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._first_of_class: dict[tuple[int, str, str], int] = {}
        self._families: dict[int, int] = {}
        self._linked = self._containers = self._shared_depth = 0

    def add_text(self, raw: str) -> None:
        text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw)) if "&" in raw else raw
        self._pieces.append(text)
        if self._open[_LINK]:
            self._linked += len(text.split())

    def open(self, tag: str, attributes: str) -> None:
        current = self._stack[-1].block_tag
        if (
            current == "p" and tag not in _INLINE and tag not in _ASIDE_TAGS
        ) or current in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(current)
        parent = self._stack[-1]
        region = _region(parent.region, tag, attributes)
        if tag in _VOID or (attributes.endswith("/") and tag != "a"):
            if tag == "hr":
                self.end_block()
            return
        if tag == "a":
            self.close("a")
        if tag in _INLINE and region is parent.region:
            element = parent._replace(tag=tag, ends_block=False)
        else:
            self.end_block()
            element = self._block_element(
                parent, tag, region, _attribute_values(attributes)
            )
        if tag == "a" and "href" in attributes.lower():
            element = element._replace(tag=_LINK)
        self._open[element.tag] += 1
        self._stack.append(element)

    def _block_element(
        self, parent: _Element, tag: str, region: Region, attrs: dict[str, str]
    ) -> _Element:
        self._containers = new_id = self._containers + 1
        container_id = parent.inner_container if tag in _PROSE else new_id
        inner_id = new_id if tag == "td" else container_id
        if container_id == new_id and (classes := attrs.get("class")):
            self._families[new_id] = self._first_of_class.setdefault(
                (parent.inner_container, tag, classes), new_id
            )
        article_id = new_id if "article" in (tag, attrs.get("role")) else parent.article
        return _Element(
            tag,
            region,
            container_id,
            inner_id,
            article_id,
            parent.depth + (inner_id == new_id),
            True,
            tag,
        )

    def close(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        elif tag == "a" and self._open[_LINK]:
            tag = _LINK
        while self._open[tag]:
            if self._stack[-1].ends_block:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            self._shared_depth = min(self._shared_depth, self._stack[-1].depth)
            if closed_tag == tag:
                return

    def end_block(self) -> None:
        if not self._pieces:
            return
        if words := "".join(self._pieces).split():
            _, region, container_id, _, article_id, depth, _, tag = self._stack[-1]
            link_density = min(self._linked / len(words), 1.0)
            layout = (
                region,
                container_id,
                self._families.get(container_id, container_id),
                article_id,
                self._shared_depth,
            )
            self.blocks.append(
                Block(" ".join(words), len(words), link_density, *layout, tag)
            )
            self._shared_depth = depth
        self._pieces, self._linked = [], 0


@lru_cache(maxsize=1024)
def _attribute_values(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


@lru_cache(maxsize=1024)
def _region(parent: Region, tag: str, attributes: str) -> Region:
    """Classify an element's region from its tag, its attributes and its ``parent`` region."""
    if parent is Region.ASIDE or tag in ("html", "body"):
        return parent
    attrs = _attribute_values(attributes)
    semantic_names = {
        tag,
        attrs.get("role", "").lower(),
        attrs.get("itemprop", "").lower(),
    }
    keywords = semantic_names - {tag}
    # Ignore heading ids: they are slugs of the heading text and say nothing about its purpose.
    for (
        name
    ) in f"{attrs.get('class', '')} {'' if tag in _HEADINGS else attrs.get('id', '')}".split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        keywords.update(
            ()
            if _QUALIFIERS.intersection(words[:-1]) or _STATES.intersection(words[-1:])
            else words
        )

    is_hidden = "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", ""))
    if is_hidden or tag in _ASIDE_TAGS or keywords & _ASIDE_NAMES:
        return Region.ASIDE
    if semantic_names & _ARTICLE_NAMES:
        return Region.ARTICLE
    frame_hints = keywords & _FRAME_NAMES | {tag} & _FRAME_TAGS
    # A header inside an article contains its title, so it is not treated as a frame.
    return (
        Region.FRAME
        if frame_hints - ({"header"} if parent is Region.ARTICLE else set())
        else parent
    )
