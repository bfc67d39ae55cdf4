"""Parse HTML into block-level elements and text blocks. Handles any input in linear time, without recursion."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Matches a tag, comment or declaration. Each may extend to the end of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+"? | =\s*+'[^']*+'? | = )*+) >?
           | !-- (?: -?> | .*?(?:-->|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ADVERT = re.compile(r"\b(?:ads?|adsbygoogle|advert\w*|sponsor\w*)\b", re.IGNORECASE)
# CSS classes for screen-reader-only text.
_OFF_SCREEN = re.compile(
    r"\b(?:screen-reader-text|skip-link|sr-only|visually-?hidden)\b"
)
_PROSE_CHAR = re.compile(r"[\w,.]")
# Python refuses to parse integers with thousands of digits. Eight or more digits is never a valid code point anyway.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
_BLOCKS = (
    HEADINGS
    | CONTAINERS
    | frozenset(
        "address blockquote details fieldset figcaption figure hgroup legend p pre summary".split()
    )
    | frozenset("dd dl dt li menu ol ul caption table tbody tfoot th thead tr".split())
)
# Void tags, tags whose content is not rendered as text, and raw text tags whose content is not parsed as markup.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist dialog object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes. Any block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}


class Element(NamedTuple):
    parent: int
    tag: str
    attributes: dict[str, str]


class Block(NamedTuple):
    """Decoded, whitespace-normalized text with the index of its innermost enclosing element and its link statistics.

    ``is_prose`` is true if a word, comma or period appears outside the links, which rules out a plain row of links.
    """

    element: int
    text: str
    links: int
    link_chars: int
    is_prose: bool


@dataclass
class Outline:
    """Elements and text blocks in document order. Element 0 is the root. Hidden text and inline ads are excluded."""

    elements: list[Element] = field(default_factory=lambda: [Element(0, "body", {})])
    blocks: list[Block] = field(default_factory=list)

    @classmethod
    def of(cls, html: str) -> "Outline":
        builder, position = _OutlineBuilder(cls()), 0
        while markup := _MARKUP.search(html, position):
            builder.add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup[2] or "").lower()
            if markup[1]:
                builder.end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            elif tag not in ("", "html", "head", "body"):
                builder.start(tag, markup[3])
        builder.add_text(html[position:])
        builder.end_block()
        return builder.outline


class _OutlineBuilder:
    """Tracks the stack of open block elements. Inline state is limited to at most one link and one hidden element.

    Both record the stack depth at which they opened, and close no later than their enclosing element.
    """

    def __init__(self, outline: Outline):
        self.outline = outline
        self.stack = [0]
        self.open_tags = Counter()
        self.parts: list[str] = []
        self.links = self.link_chars = self.link_depth = 0
        self.is_prose = False
        self.muted_tag = ""
        self.muted_nesting = 0
        self.muted_depth = 0

    def add_text(self, text: str) -> None:
        if text and not self.muted_nesting:
            self.parts.append(
                unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            if self.link_depth:
                self.link_chars += len(" ".join(self.parts[-1].split()))
            else:
                self.is_prose = self.is_prose or bool(
                    _PROSE_CHAR.search(self.parts[-1])
                )

    def start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
        }
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _INVISIBLE.search(attributes.get("style", ""))
        )
        if tag in _BLOCKS:
            self.end_block()
            while self.outline.elements[self.stack[-1]].tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close()
            self.outline.elements.append(Element(self.stack[-1], tag, attributes))
            self.stack.append(len(self.outline.elements) - 1)
            self.open_tags[tag] += 1
        elif tag in _VOID_TAGS or raw_attributes.endswith("/") and tag != "a":
            if tag in ("br", "hr") and not self.muted_nesting:
                self.end_block()
            return
        else:
            if class_names := attributes.get("class"):
                is_hidden = (
                    is_hidden
                    or _ADVERT.search(class_names)
                    or _OFF_SCREEN.search(class_names)
                )
            if tag == "a" and "href" in attributes:
                self.links, self.link_depth = self.links + 1, len(self.stack)

        if self.muted_nesting:
            self.muted_nesting += tag == self.muted_tag
        elif is_hidden:
            self.muted_tag, self.muted_nesting, self.muted_depth = (
                tag,
                1,
                len(self.stack),
            )

    def end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
            while self.open_tags[tag] and self._close() != tag:
                pass
            return
        if tag == "a":
            self.link_depth = 0
        if tag == self.muted_tag and self.muted_nesting:
            self.muted_nesting -= 1

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            link_chars = min(self.link_chars, len(text))
            self.outline.blocks.append(
                Block(self.stack[-1], text, self.links, link_chars, self.is_prose)
            )
        self.parts, self.links, self.link_chars, self.is_prose = [], 0, 0, False

    def _close(self) -> str:
        tag = self.outline.elements[self.stack.pop()].tag
        self.open_tags[tag] -= 1
        if len(self.stack) < self.link_depth:
            self.link_depth = 0
        if len(self.stack) < self.muted_depth:
            self.muted_nesting = 0
        return tag
