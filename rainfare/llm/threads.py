"""Detect comment threads and teaser lists from DOM structure alone, for pages whose markup doesn't label them."""

import math
from collections import defaultdict

from rainfare.llm.html_tree import HEADINGS, Element, Page, is_headline, is_link

_ENTRY_TAGS = frozenset("article blockquote div li section".split())
_MAX_BYLINE_CHARS = 60


def find_threads(page: Page) -> list[bool]:
    """Return, for each element, whether it is inside a thread or consists almost entirely of one.

    A thread is two or more structurally similar siblings that appear after the start of the article and each
    begin with a byline or a link.
    """
    char_counts = page.totals(page.own_chars)
    in_link = page.within(_is_non_fragment_link)
    article_start = _article_start(page)
    subtree_sizes = page.totals(1 for _ in page.elements)
    sibling_groups = defaultdict(list)

    def get_template_key(entry: Element, byline: Element) -> tuple:
        """Return a key for grouping entries by template: entry tag, byline offset, byline tag and the next tag."""
        from_byline = page.elements[
            byline.number : min(
                byline.number + 2, entry.number + subtree_sizes[entry.number]
            )
        ]
        return (
            entry.tag,
            byline.number - entry.number,
            *(element.tag for element in from_byline),
        )

    for element, (paragraph, text_parent, text) in page.openings.items():
        if (
            element.tag in _ENTRY_TAGS
            and paragraph > article_start
            and text_parent is not element
        ):
            block = text_parent.block
            leading_chars = len(text.strip())
            is_prose = (
                block.tag in HEADINGS
                or block.tag == "p"
                and page.own_chars[block.number]
            )
            is_byline = (
                in_link[text_parent.number]
                or not is_prose
                and leading_chars <= _MAX_BYLINE_CHARS
            )
            if is_byline and leading_chars < char_counts[element.number]:
                sibling_groups[
                    element.parent, get_template_key(element, text_parent)
                ].append(element)

    headline_counts = page.totals(map(is_headline, page.elements))
    thread_elements = set()
    for (parent, _), entries in sibling_groups.items():
        if len(entries) > 1:
            thread_elements.update(entries)
            fills_parent = (
                sum(char_counts[entry.number] for entry in entries) + _MAX_BYLINE_CHARS
                >= char_counts[parent.number]
            )
            if (
                fills_parent
                and not headline_counts[parent.number]
                and page.openings[parent][0] > article_start
            ):
                thread_elements.add(parent)
    return page.within(thread_elements.__contains__)


def _is_non_fragment_link(element: Element) -> bool:
    return is_link(element) and not element.attributes["href"].startswith("#")


def _article_start(page: Page) -> float:
    """Return the index of the paragraph after the title (last `h1`, else first `h2`), falling back to the first `p`."""
    block_tags = {
        paragraph: element.block.tag
        for paragraph, element, text in page.texts
        if not text.isspace()
    }
    first_by_tag = {tag: paragraph for paragraph, tag in reversed(block_tags.items())}
    title_index = max(
        (paragraph for paragraph, tag in block_tags.items() if tag == "h1"),
        default=first_by_tag.get("h2", math.inf),
    )
    return next(
        (paragraph for paragraph in block_tags if paragraph > title_index),
        first_by_tag.get("p", math.inf),
    )
