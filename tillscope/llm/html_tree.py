"""Parse possibly malformed HTML into block elements with their subtree hashes and text."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash

# Tag categories: void (no content), raw text (content is not parsed), block (starts a text block),
# optional end tag (closed by the next sibling), and boilerplate (never article content).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header li main nav ol p pre section summary table td th tr "
    "ul".split()
)
OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice popup promo related share sidebar social sponsor sponsored".split()
)

# Flags stored in a digest's low bits: subtree inside an article, and table cell with a short value.
IN_ARTICLE, SHORT_CELL = 1, 2
CELL_TAGS = frozenset("dd dt td th".split())
SHORT_CELL_CHARACTERS = 30

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(eq=False)
class Element:
    """An HTML subtree. Its ``digest`` hashes the site, tags and text, but not the attributes."""

    tag: str
    parent: Element | None = None
    furniture: bool = False
    in_article: bool = False
    in_main: bool = False
    content: list[str] = field(default_factory=list)
    digest: int | None = None


class Page:
    """A parsed page, with block ``elements`` in document order and (element, text) ``blocks``."""

    def __init__(self, markup: str, site: int) -> None:
        self._site = site % 2**64
        self._open = [Element("")]
        self._open_tags = Counter()
        self._run = []
        self._suspended = []
        self.elements = self._open.copy()
        self.blocks: list[tuple[Element, str]] = []
        for text, is_closing, tag, attributes in _iter_tags(markup):
            if text:
                self._run.append(html.unescape(text))
            if tag in ("br", "hr"):
                self._end_block()
            elif is_closing:
                self._close(tag)
            elif tag and tag not in VOID_TAGS and tag not in RAW_TEXT_TAGS:
                self._start(tag, attributes)
        while self._open:
            self._pop()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
        elif attributes.endswith("/"):
            return
        if tag in OPTIONAL_END_TAGS and self._open[-1].tag == tag:
            self._pop()
        parent = self._open[-1]
        is_boilerplate = _is_boilerplate(
            tag, attributes, parent.in_article or parent.in_main
        )
        if tag in BLOCK_TAGS or is_boilerplate or self._open_tags[tag]:
            if tag in BLOCK_TAGS:
                self._end_block()
            else:
                # Save the text buffer so the sentence resumes after the inline boilerplate.
                self._suspended.append(self._run)
                self._run = []
            content_flags = (
                parent.in_article or tag == "article",
                parent.in_main or tag == "main",
            )
            self._open.append(
                Element(tag, parent, is_boilerplate or parent.furniture, *content_flags)
            )
            self._open_tags[tag] += 1
            self.elements.append(self._open[-1])

    def _close(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            self._pop()

    def _pop(self) -> None:
        self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.parent and element.tag not in BLOCK_TAGS:
            self._run = self._suspended.pop()
        if element.content:
            subtree = "\n".join([element.tag, *element.content]).encode()
            digest = xxhash.xxh3_64_intdigest(subtree, self._site) >> 3
            is_short_cell = (
                element.tag in CELL_TAGS
                and sum(map(len, element.content)) <= SHORT_CELL_CHARACTERS
            )
            element.digest = (
                digest << 2
                | IN_ARTICLE * element.in_article
                | SHORT_CELL * is_short_cell
            )
            if element.parent and not element.furniture:
                element.parent.content.append(str(digest))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self._open[-1].content.append(text)
            self.blocks.append((self._open[-1], text))
        self._run = []


def _iter_tags(markup: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is closing, name, attributes) for each tag, skipping raw text content."""
    position = 0
    while match := _MARKUP.search(markup, position):
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        yield markup[position : match.start()], bool(closing), tag, attributes
        position = match.end()
        if tag in RAW_TEXT_TAGS and not closing and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}\b", re.IGNORECASE).search(markup, position)
            position = end_tag.start() if end_tag else len(markup)
    yield markup[position:], False, "", ""


def _is_boilerplate(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    keywords = {tag} & {"header"}
    for name, value in _ATTRIBUTE.findall(attributes.lower()):
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            return True
        if name in ("class", "id", "role"):
            # Skip modifiers like "has-sidebar", which describe the surrounding layout.
            keywords.update(re.findall(r"\b(?:has|no|with)[-_]\S*|([a-z]+)", value))
    is_page_header = "header" in keywords and not in_content
    return (
        tag in BOILERPLATE_TAGS
        or is_page_header
        or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    )
