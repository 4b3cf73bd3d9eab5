"""Parse HTML, including malformed markup, into visible text blocks and the enclosing element tree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML element categories.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_TRANSPARENT_TAGS = frozenset("b big em font head html i s strike strong tt u".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes. Every block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    **dict.fromkeys(("p", *HEADING_TAGS), {"p", *HEADING_TAGS}),
}

# Matches a comment, declaration or tag. Avoids backtracking, so any page is parsed in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!(?=--).*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the page's blocks from index ``first`` to ``stop`` (exclusive)."""

    tag: str
    names: str
    parent: "Element | None"
    first: int
    stop: int = 0
    is_link: bool = False
    is_hidden: bool = False
    box: "Element" = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.box = self if self.tag in _BLOCK_TAGS else self.parent.box


@dataclass(eq=False)
class Block:
    """A text block with collapsed whitespace, its enclosing block-level element, and its link density."""

    text: str
    box: Element
    link_share: float


class Page:
    """A parsed page: its ``title``, ``blocks`` in document order, and ``elements`` with parents before children."""

    def __init__(self, html: str):
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [Element("body", "", None, 0)]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._read(html)

    def _read(self, html: str) -> None:
        position = 0
        while markup_match := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup_match.start()])
            position = markup_match.end()
            closing_slash, tag, raw_attributes = markup_match.groups()
            if not tag or (tag := tag.lower()) in _TRANSPARENT_TAGS:
                continue
            if tag == "br":
                self._add_text(" ")
            elif closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not raw_attributes.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                start = position
                position = end_match.start() if end_match else len(html)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(html[start:position]).split()
                    )
            else:
                self._start(tag, raw_attributes)
        self._add_text(html[position:])
        while self._current:
            self._close()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._current.is_hidden:
            self._pieces.append(_decode_entities(raw_text))
            if self._current.is_link:
                self._link_chars += len(self._pieces[-1].strip())

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
            while self._current.box.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end(self._current.box.tag)
        elif tag == self._current.tag == "a":
            self._close()
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag != "a" and tag not in _BLOCK_TAGS
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        names = " ".join(
            attributes[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attributes
        )
        parent = self._current
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        is_hidden = (
            parent.is_hidden
            or tag in _SKIPPED_TAGS
            or (tag != "body" and _is_hidden(attributes))
        )
        self._current = Element(
            tag, names, parent, len(self.blocks), is_link=is_link, is_hidden=is_hidden
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self._finish_block()
        depth = self._open[tag]
        while depth and self._open[tag] == depth:
            self._close()

    def _close(self) -> None:
        element = self._current
        if element.box is element:
            self._finish_block()
        element.stop = len(self.blocks)
        self._open[element.tag] -= 1
        self._current = element.parent

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        text, self._current.box, min(self._link_chars / len(text), 1.0)
                    )
                )
            self._pieces, self._link_chars = [], 0


def _decode_entities(raw_text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", raw_text))
        if "&" in raw_text
        else raw_text
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
    )
