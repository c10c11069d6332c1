"""A lenient HTML parser that extracts elements and their text in document order.

It runs in linear time, even on malformed or deeply nested input, and never raises.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, whose start and end tags each begin a new block of text.
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Elements whose content is neither parsed as markup nor rendered as page text.
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# The open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Matches a comment, tag or declaration. If unterminated, the match extends to the end of the input.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_HUGE_REFERENCE = re.compile(r"&#\d{100,}+;?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element.

    `number` is its index in document order. `block` is the element itself if it is block-level, otherwise its
    nearest block-level ancestor.
    """

    number: int
    paragraph: int
    tag: str
    attributes: dict[str, str]
    parent: Element | None
    block: Element | None = None


def is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes


def is_headline(element: Element) -> bool:
    return element.tag == "h1"


class Page:
    """A parsed HTML page.

    `elements` starts with the body. `texts` holds a (paragraph number, element, text) tuple for each text node.
    A new paragraph begins at each block boundary and after two consecutive line breaks. `own_chars` holds each
    element's character count, excluding descendants, indexed by element number.
    """

    def __init__(self, markup: str):
        self._current = body = Element(0, 0, "body", {}, None)
        body.block = body
        self.elements: list[Element] = [body]
        self.texts: list[tuple[int, Element, str]] = []
        self.own_chars = [0]
        self._open: defaultdict[str, list[Element]] = defaultdict(list)
        self._paragraph, self._after_break = 0, False

        position = 0
        while match := _MARKUP.search(markup, position):
            self._add_text(markup[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if match["end"]:
                self._end(tag)
            elif tag in _NON_RENDERED_END_PATTERNS:
                position = (
                    _NON_RENDERED_END_PATTERNS[tag].search(markup, position).start()
                )
            elif tag and tag not in _DOCUMENT_TAGS:
                self._start(tag, match["attributes"])
        self._add_text(markup[position:])

    @cached_property
    def openings(self) -> dict[Element, tuple[int, Element, str]]:
        """A mapping from each element to the first non-blank text node in its subtree, if there is one."""
        first_texts = {}
        for text_node in self.texts:
            _, element, text = text_node
            while element and element not in first_texts and not text.isspace():
                first_texts[element], element = text_node, element.parent
        return first_texts

    def within(self, predicate: Callable[[Element], bool]) -> list[bool]:
        """Return, by element number, whether the element or an ancestor matches `predicate`. The body never matches."""
        matches = [False]
        for element in self.elements[1:]:
            matches.append(matches[element.parent.number] or predicate(element))
        return matches

    def totals(self, values: Iterable[int]) -> list[int]:
        """Return the sum of `values` over each element and its descendants, indexed by element number."""
        sums = list(values)
        for element in reversed(self.elements[1:]):
            sums[element.parent.number] += sums[element.number]
        return sums

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_HUGE_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if text:
            self.texts.append((self._paragraph, self._current, text))
            self.own_chars[self._current.number] += len(text.strip())
            self._after_break &= text.isspace()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCKS:
            while (
                block := self._current.block
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
            self._paragraph += 1
        elif tag == "a":
            self._end(tag)
        elif tag == "br":
            self._add_text(" ")
            self._paragraph, self._after_break = (
                self._paragraph + self._after_break,
                True,
            )
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        element = Element(
            len(self.elements), self._paragraph, tag, attributes, self._current
        )
        element.block = element if tag in BLOCKS else self._current.block
        self.elements.append(element)
        self.own_chars.append(0)
        if tag not in _VOID_TAGS and (
            tag in BLOCKS or tag == "a" or not raw_attributes.endswith("/")
        ):
            self._open[tag].append(element)
            self._current = element

    def _end(self, tag: str) -> None:
        """Close the innermost open `tag`, unless it is an attribute-less formatting tag opened in an outer block."""
        if self._open[tag]:
            element = self._open[tag][-1]
            if (
                tag in BLOCKS
                or element.attributes
                or element.block is self._current.block
                or len(tag) > 2
            ):
                self._close(element)

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._paragraph += self._current.tag in BLOCKS
            self._open[self._current.tag].pop()
            self._current = self._current.parent
