"""Parse an HTML page into text blocks, each paired with the markup that precedes it.

The parser runs in linear time and never fails on malformed HTML. It keeps all visible text and
only annotates it with flags derived from the markup.
"""

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
_PAGE_LEVEL_TAGS = frozenset("body head html".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)

# Keywords in a class, id or role that identify boilerplate or article content.
_BOILERPLATE_NAMES = re.compile(
    r"(?<![a-z0-9])(?<!has-)(?<!no-)(?<!with-)(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?"
    r"|complementary|consent|contentinfo|cookies?|copyright|footer|header|masthead|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|reply|share"
    r"|sidebar|social|sponsor[a-z]*|subscribe|widget)(?![a-z])"
)
_ARTICLE_NAMES = re.compile(
    r"\b(?:article|entry|post|story)[-_]?(?:body|content|text)\b"
)
_TITLE_NAMES = re.compile(r"\b(?:article|entry|post|story)[-_]?header\b")

_TAG_REST = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(iframe|noscript|script|style|svg|template|textarea|title)(?=[\s/>])(?![^<>]*/>)"
    r".*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_TAG_REST})>?"
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A text block. ``container`` is its enclosing element's id; similar ones share a path hash."""

    markup: str
    text: str
    container: int
    container_path: int
    is_furniture: bool
    in_main: bool
    in_article: bool
    is_links: bool
    is_title: bool


class _Element(NamedTuple):
    tag: str = ""
    container: int = 0
    path: int = 0
    is_furniture: bool = False
    in_article: bool = False
    in_header: bool = False
    is_hidden: bool = False


def parse_blocks(page: str) -> list[Block]:
    """Return a page's blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parts = _MARKUP.split(
        _OVERSIZED_CHAR_REF.sub("\ufffd", page.removeprefix("\ufeff"))
    )
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(*(parts[i::5] for i in range(2, 6))):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element()]
        self._open_tags = Counter()
        self._elements = 0
        self._markup = []
        self._texts = []
        self._link_length = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_hidden:
            self._texts.append(html.unescape(text))
            if self._open_tags["a"]:
                self._link_length += len(self._texts[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        """Open an element. An inline element starts a block only if it is leading boilerplate."""
        names, hidden = (
            _parse_attributes(attributes)
            if attributes and tag not in _PAGE_LEVEL_TAGS
            else ("", False)
        )
        kinds = _boilerplate_kinds(tag, names)
        is_empty = (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith(("'/", '"/', " /"))
        )
        if tag in _INLINE_TAGS and (not kinds or "".join(self._texts[-3:]).strip()):
            if not is_empty:
                parent = self._stack[-1]
                self._push(
                    parent._replace(tag=tag, is_hidden=parent.is_hidden or hidden)
                )
            return
        self.end_block()
        if self._open_tags["p"] and not is_empty:
            self.close("p")
        if tag in _OPTIONAL_END_TAGS and self._stack[-1].tag == tag:
            self.close(tag)
        self._markup.append(f"<{tag}.{'.'.join(names.split())}>")
        if not is_empty:
            self._push(self._child(tag, names, kinds, hidden))

    def close(self, tag: str) -> None:
        """Close an element and its unclosed descendants. Plain inline tags do not end a block."""
        if tag in _INLINE_TAGS:
            if self._stack[-1].tag == tag:
                if self._stack[-1].is_furniture != self._stack[-2].is_furniture:
                    self.end_block()
                self._pop()
            return
        self.end_block()
        self._markup.append(f"</{tag}>")
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            parent = self._stack[-1]
            is_title = self._open_tags["h1"] > 0
            is_byline = parent.in_header and not any(
                self._open_tags[h] for h in _HEADING_TAGS
            )
            self.blocks.append(
                Block(
                    " ".join(self._markup),
                    text,
                    parent.container,
                    parent.path,
                    parent.is_furniture or is_byline,
                    self._open_tags["main"] > 0,
                    parent.in_article,
                    3 * self._link_length > 2 * len(text) and not is_title,
                    is_title,
                )
            )
            self._markup = []
        self._texts, self._link_length = [], 0

    def _child(self, tag: str, names: str, kinds: set[str], hidden: bool) -> _Element:
        """Build an element that inherits from its parent. Keep article headers for their title."""
        parent = self._stack[-1]
        container, path = parent.container, parent.path
        if tag != "p" and tag not in _HEADING_TAGS:
            self._elements += 1
            container = self._elements
            path = zlib.crc32(self._markup[-1].encode(), path)
        is_header = kinds == {"header"}
        is_article_header = is_header and bool(
            parent.in_article or _TITLE_NAMES.search(names)
        )
        return _Element(
            tag,
            container,
            path,
            tag != "main"
            and (parent.is_furniture or bool(kinds) and not is_article_header),
            parent.in_article
            or tag == "article"
            or bool(names and _ARTICLE_NAMES.search(names)),
            parent.in_header or is_article_header,
            parent.is_hidden or hidden,
        )

    def _push(self, element: _Element) -> None:
        self._stack.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _boilerplate_kinds(tag: str, names: str) -> set[str]:
    """Return the boilerplate keywords that an element's tag or names match.

    An ``<article>`` needs an exact name match, because its classes often list its topics.
    """
    kinds = set(_BOILERPLATE_NAMES.findall(names)) if names else set()
    if tag in _BOILERPLATE_TAGS:
        kinds.add(tag)
    return kinds.intersection(names.split()) if tag == "article" else kinds


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return a tag's joined class, id, role and itemprop values, and whether it is hidden."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    return names, "hidden" in values or "display:none" in values.get(
        "style", ""
    ).replace(" ", "")
