"""Parse a web page into leaf blocks of visible text, each with its position in the element tree.

Like a browser, the parser accepts any input: it closes elements whose end tags are optional and ignores unmatched
end tags. It runs in linear time and does not use recursion.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

# Standard HTML elements that are inline, that are void, and whose content is not prose.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark math nobr "
    "picture q rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist dialog object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
    "p": HEADING_TAGS,
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
           | [!?/][^>]*+>?
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAMING_ATTRIBUTES = frozenset(["id", "class", "role", "itemprop", "aria-label"])
# Python refuses to parse very long integers, and eight digits already exceed the largest Unicode code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element. ``names`` holds its id, classes and roles. ``box`` indexes its nearest block-level container."""

    __slots__ = (
        "number",
        "tag",
        "names",
        "first_class",
        "parent",
        "box",
        "is_unseen",
        "is_linked",
    )

    def __init__(self, index: int, tag: str, attributes: str, parent: "Element | None"):
        self.number = index
        self.tag = tag
        self.names = ""
        self.first_class = ""
        self.parent = parent
        self.box = parent.box if tag in INLINE_TAGS else index
        self.is_unseen = tag in HIDDEN_TAGS or (parent is not None and parent.is_unseen)
        self.is_linked = parent is not None and parent.is_linked
        for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
            name = name.lower()
            if name in _NAMING_ATTRIBUTES:
                self.names += f" {value}"
                if name == "class":
                    self.first_class = value.strip("\"' ").partition(" ")[0]
            elif name == "href" and tag == "a":
                self.is_linked = True
            elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
                # A page that hides its whole body does so only until its scripts have run.
                self.is_unseen |= tag not in ("html", "body")


class Block(NamedTuple):
    """A run of text with no block-level tags. ``holder`` is the innermost element known to contain all of it."""

    text: str
    holder: Element
    link_share: float


class Page(NamedTuple):
    """A parsed page: its elements, starting with a synthetic root, and its text blocks, both in document order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(source: str) -> Page:
    """Parse HTML into elements and text blocks, decoding character references and collapsing whitespace.

    A single ``<br>`` counts as whitespace, and two in a row end a block. Scripts, styles, comments, form controls and
    hidden elements produce no text.
    """
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(source):
        start, end = markup.span()
        if start > position:
            parser.add_text(source[position:start])
        position = end
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(source[position:])
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self):
        self._current = Element(0, "", "", None)
        self.page = Page([self._current], [])
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder: Element | None = None
        self._n_chars = self._n_linked = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        current = self._current
        if current.is_unseen:
            return
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self._pieces.append(text)
        if n_chars := len(text.strip()):
            self._holder = (
                current
                if self._holder in (None, current)
                else self.page.elements[current.box]
            )
            self._n_chars += n_chars
            self._n_linked += n_chars * current.is_linked
            self._after_break = False

    def end_block(self) -> None:
        if self._holder is not None:
            text = " ".join("".join(self._pieces).split())
            self.page.blocks.append(
                Block(text, self._holder, self._n_linked / self._n_chars)
            )
            self._holder, self._n_chars, self._n_linked = None, 0, 0
        self._pieces.clear()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self.add_text(" ")
            self._after_break = True
        elif tag not in INLINE_TAGS and not self._is_in_unseen_inline():
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                container := self.page.elements[self._current.box]
            ).tag == "p" or container.tag in tags_to_close:
                self.close(container.tag)
        elif tag == "a":
            self.close(tag)
        if tag not in VOID_TAGS and not (
            tag in ("svg", "math") and attributes.endswith("/")
        ):
            self._current = Element(
                len(self.page.elements), tag, attributes, self._current
            )
            self.page.elements.append(self._current)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._current.tag
            parent = self._current.parent
            if closed_tag not in INLINE_TAGS and not parent.is_unseen:
                self.end_block()
            self._open_tags[closed_tag] -= 1
            self._current = parent

    def _is_in_unseen_inline(self) -> bool:
        """Return whether the parser is inside an icon or form control, whose children must not split the text block."""
        return self._current.is_unseen and any(
            self._open_tags[tag] for tag in ("svg", "select", "button")
        )
