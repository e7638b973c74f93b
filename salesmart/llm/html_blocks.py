"""Parse a web page into visible text blocks, each linked to its element in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Region markings inferred from markup. Among the last three, a higher value identifies the article more precisely.
FURNITURE, NO_MARKING, MAIN_AREA, ARTICLE = range(-1, 3)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags grouped by how they split text, plus the tags, ARIA roles and class keywords that commonly mark a region.
_TEXT_BLOCK_TAGS = HEADINGS | set(
    "p pre li dt dd td th caption figcaption summary blockquote address".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | set(
    """article aside body center details dialog div dl fieldset figure footer form header hgroup hr html legend
    main menu nav ol section table tbody tfoot thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot
    footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply respond search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_MAIN_AREA_WORDS = frozenset(["content", "main"])
_ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
# Maps a start tag to the tags it implicitly closes when one of them is the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# These references are too long to be valid code points, and Python rejects integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-cookies" describe an element without identifying its page region.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]"
)


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. `furniture` is the innermost boilerplate element (menu, advert, etc.) enclosing its text."""

    tag: str
    parent: Element | None = None
    depth: int = 0
    breaks_text: bool = True
    unseen: bool = False
    in_link: bool = False
    marking: int = NO_MARKING
    furniture: Element | None = None

    @property
    def block(self) -> Element:
        """The nearest block element. Inline elements are left out of the tree, so their parent is always a block."""
        return self if self.breaks_text else self.parent


class Block(NamedTuple):
    text: str
    link_share: float
    element: Element


def parse_text_blocks(html: str) -> list[Block]:
    """Return text blocks in page order, with entities decoded and whitespace collapsed. Accepts any string."""
    parser, position = _ParserState(), 0
    for match in _MARKUP.finditer(html):
        if position < match.start():
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _ParserState:
    """Tracks the stack of open elements and the text buffered since the last block boundary."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [Element("")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(
                text := unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw_text))
            )
            if self._stack[-1].in_link:
                self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                innermost_tag := self._stack[-1].block.tag
            ) == "p" or innermost_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(innermost_tag)
        elif tag == "a":
            self.close(tag)
        elif tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            element = _create_child_element(self._stack[-1], tag, attributes)
            if element.breaks_text:
                self.end_block()
            self._stack.append(element)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close `tag` and any unclosed descendants. An unmatched end tag at most ends the current block."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags.get(tag):
            if self._stack[-1].breaks_text:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        text,
                        min(self._link_chars / len(text), 1.0),
                        self._stack[-1].block,
                    )
                )
            self._pieces, self._link_chars = [], 0


def _create_child_element(enclosing: Element, tag: str, attributes: str) -> Element:
    parent = enclosing.block
    region, hidden, has_href = _parse_start_tag(
        tag, attributes, enclosing.marking > NO_MARKING
    )
    # An inline element marked as boilerplate forms its own block, except in a text block, where it is only styling.
    breaks_text = tag in _BLOCK_TAGS or (
        region == FURNITURE and parent.tag not in _TEXT_BLOCK_TAGS
    )
    invisible = enclosing.unseen or hidden or tag in _NON_TEXT_TAGS
    in_link = enclosing.in_link or (tag == "a" and has_href)
    marking = max(enclosing.marking, region) if breaks_text else enclosing.marking
    element = Element(
        tag,
        parent,
        parent.depth + 1,
        breaks_text,
        invisible,
        in_link,
        marking,
        enclosing.furniture,
    )
    if tag == "main":
        element.furniture = None
    elif breaks_text and region == FURNITURE:
        element.furniture = element
    return element


@lru_cache(maxsize=1024)
def _parse_start_tag(
    tag: str, attributes: str, in_article: bool
) -> tuple[int, bool, bool]:
    """Return a start tag's region marking, whether it is hidden, and whether it has an `href`."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    hidden = "hidden" in attrs or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
    names = " ".join(
        attrs.get(attribute, "") for attribute in ("class", "id", "role", "itemprop")
    ).split()
    words = {
        word.lower()
        for name in names
        if not _MODIFIER_CLASS_PATTERN.search(name)
        for word in _NAME_WORD.findall(name)
    }
    if tag in ("html", "body"):
        return NO_MARKING, False, False
    # An article's own header contains its title, so it is not boilerplate.
    is_page_header = (
        (tag == "header" or "header" in words)
        and not in_article
        and not words & _ARTICLE_WORDS
    )
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS or is_page_header:
        return FURNITURE, hidden, "href" in attrs
    words.add(tag)
    marking = (
        ARTICLE
        if words & _ARTICLE_WORDS
        else MAIN_AREA if words & _MAIN_AREA_WORDS else NO_MARKING
    )
    return marking, hidden, "href" in attrs
