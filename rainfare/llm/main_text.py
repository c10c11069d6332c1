"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Each element's density is its characters per tag, boosted for plain text and penalised for links. The element with
the highest sum of child densities is the core of the article. The minimum density on the path from the core to the
body is the page's threshold. It determines which neighbouring elements are included in the article, and which link
lists inside it are removed.

Density alone cannot distinguish an article from a long comment thread. Nested children therefore get less weight
than paragraphs, and elements marked up as boilerplate (see `furniture`) count as links and are always excluded.
Elements that only look like a thread (see `threads`) are kept inside the core, but never become or extend the core.

Edge cases: null or malformed markup, and pages without an article, yield an empty string or whatever text can be
parsed. Ties between candidate cores go to the earlier one. Rows are processed independently, so duplicates and other
columns have no effect, and there is no shuffle.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column

from rainfare.llm.batches import map_column, text_or_empty
from rainfare.llm.furniture import find_boilerplate, is_article, is_main, is_named_body
from rainfare.llm.html_tree import BLOCKS, HEADINGS, Element, Page, is_headline, is_link
from rainfare.llm.threads import find_threads

# Tags that hold a fragment of running text, and so never a whole article.
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figure li ol p pre table tbody tr ul".split()
)
# Density sum weight, relative to a paragraph, of a child with nested blocks, such as a comment with its author.
_NESTED_CHILD_WEIGHT = 1 / 8
# Density sum multipliers for content in an article element or a named body, and directly under a headline.
_ARTICLE_WEIGHT, _HEADLINE_WEIGHT = 8, 2


def main_text(html: Column | str) -> Column:
    """Extract the article from a full HTML page, as blocks in document order separated by blank lines.

    Character references are decoded. Whitespace within a block, or a single line break, collapses to one space.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [DensityMap(Page(markup)).main_text() for markup in pages.to_pylist()],
            pa.string(),
        )

    return map_column(text_or_empty(html), extract, "string")


@dataclass(slots=True)
class Counts:
    """Character and tag counts for an element's subtree, in total and for links only."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0

    def add(self, *others: "Counts") -> None:
        for other in others:
            self.chars += other.chars
            self.tags += other.tags
            self.link_chars += other.link_chars
            self.link_tags += other.link_tags

    def density(self, page_link_ratio: float) -> float:
        """Compute the composite text density. Zero counts in denominators are treated as one."""
        if not self.chars:
            return 0.0
        chars, tags = self.chars, self.tags or 1
        link_penalty = (
            chars / (chars - self.link_chars or 1) * self.link_chars
            + page_link_ratio * chars
        )
        text_to_link_ratio = (
            chars / (self.link_chars or 1) * tags / (self.link_tags or 1)
        )
        return (
            chars
            / tags
            * math.log(text_to_link_ratio)
            / math.log(math.log(link_penalty + math.e))
        )


class DensityMap:
    """The `density` and `density_sum` of every element in a page, indexed by element number."""

    def __init__(self, page: Page):
        self._page, n_elements = page, len(page.elements)
        self._in_thread = find_threads(page)
        self._in_article = page.within(is_article)
        self._furniture = find_boilerplate(page, self._in_thread)
        self._headlines = page.totals(
            is_headline(elem) and not self._furniture[elem.number]
            for elem in page.elements
        )
        self._headed = {
            element.parent for element in page.elements if is_headline(element)
        }
        self._with_paragraphs = {
            element.parent for element in page.elements if element.tag == "p"
        }
        # Subtree counts per element, with boilerplate excluded instead of counted as links.
        self._content = [Counts() for _ in range(n_elements)]
        self.density = [0.0] * n_elements
        self.density_sum = [0.0] * n_elements
        self._measure()

    def _measure(self) -> None:
        """Compute densities bottom-up. A paragraph of text and inline elements counts as one child of its block."""
        page = self._page
        counts = [Counts() for _ in page.elements]
        paragraph_counts = defaultdict(Counts)
        is_noise = page.within(
            lambda element: self._furniture[element.number] or is_link(element)
        )
        for paragraph, element, text in page.texts:
            idx, chars = element.number, len(text.strip())
            text_counts = Counts(chars, 0, chars * is_noise[idx], 0)
            counts[idx].add(text_counts)
            if not self._furniture[idx]:
                self._content[idx].add(text_counts)
                paragraph_counts[element.block, paragraph].add(text_counts)
        link_ratio = (sum(count.link_chars for count in counts) or 1) / (
            sum(page.own_chars) or 1
        )
        containers = {
            element.parent.block for element in page.elements if element.tag in BLOCKS
        }

        for element in reversed(page.elements[1:]):
            idx, parent = element.number, element.parent
            self.density[idx] = counts[idx].density(link_ratio)
            tag_counts = Counts(0, 1, 0, self._furniture[idx] or is_link(element))
            counts[parent.number].add(tag_counts, counts[idx])
            if not self._furniture[idx]:
                self._content[parent.number].add(tag_counts, self._content[idx])
                if element.tag in BLOCKS:
                    weight = (
                        _NESTED_CHILD_WEIGHT
                        if element in containers and self._content[idx].tags > 1
                        else 1
                    )
                    self.density_sum[parent.block.number] += weight * self.density[idx]
                else:
                    paragraph_counts[element.block, element.paragraph].add(tag_counts)
        self.density[0] = counts[0].density(link_ratio)
        for (block, _), inline_counts in paragraph_counts.items():
            self.density_sum[block.number] += inline_counts.density(link_ratio)

    def main_text(self) -> str:
        keep_mask = self._selection()
        runs = (run for run in self._page.texts if keep_mask[run[1].number])
        blocks = (
            " ".join("".join(map(itemgetter(2), group)).split())
            for _, group in groupby(runs, itemgetter(0))
        )
        return "\n\n".join(filter(None, blocks))

    def _core(self) -> Element | None:
        """Return the element with the highest density sum, or its container if it is a prose element.

        Candidates are restricted to the main element and the article containing the headline, when these exist.
        """
        is_untitled = not self._headlines[0]
        in_main = self._page.within(is_main)
        in_main_article = self._page.within(
            lambda elem: is_article(elem) and (is_untitled or self._has_headline(elem))
        )

        def score_candidate(element: Element) -> tuple[bool, bool, bool, float]:
            idx = element.number
            weight = (
                _ARTICLE_WEIGHT
                if self._in_article[idx] or is_named_body(element)
                else 1
            )
            weight *= _HEADLINE_WEIGHT if element in self._headed else 1
            return (
                not self._in_thread[idx],
                in_main[idx],
                in_main_article[idx],
                weight * self.density_sum[idx],
            )

        candidates = (
            elem
            for elem, count in zip(self._page.elements, self._content)
            if count.chars > count.link_chars
        )
        core = max(candidates, key=score_candidate, default=None)
        while core and core.tag in _PROSE_TAGS:
            core = core.parent.block
        return core

    def _selection(self) -> list[bool]:
        """Return a mask of the elements whose direct text belongs to the article."""
        keep_mask = [False] * len(self._page.elements)
        if not (core := self._core()):
            return keep_mask
        # Map each element on the path from the core to the body to its child on that path.
        path, element = {core: core}, core
        while element.parent:
            path[element.parent], element = element, element.parent
        threshold = min(self.density[element.number] for element in path)
        for element in self._page.elements:
            idx = element.number
            if element in path:
                keep_mask[idx] = element is core or self._in_article[idx]
            elif not self._furniture[idx] and not self._is_link_list(
                element, threshold
            ):
                sibling = path.get(element.parent)
                keep_mask[idx] = (
                    keep_mask[element.parent.number]
                    or bool(sibling)
                    and self._continues(element, sibling, threshold)
                )
        return keep_mask

    def _has_headline(self, element: Element) -> bool:
        return self._headlines[element.number] > 0

    def _is_link_list(self, element: Element, threshold: float) -> bool:
        content = self._content[element.number]
        is_container = (
            element.tag in BLOCKS
            and element.tag not in HEADINGS
            and element.tag not in ("p", "li")
        )
        mostly_links = content.link_tags > 1 and 2 * content.link_chars > content.chars
        return (
            is_container and mostly_links and self.density[element.number] < threshold
        )

    def _continues(self, element: Element, sibling: Element, threshold: float) -> bool:
        """Check if `element`, whose `sibling` is on the core's path, is the article's headline or another dense part."""
        idx, parent = element.number, element.parent
        if (
            self._has_headline(element)
            and not self._has_headline(sibling)
            and idx < sibling.number
        ):
            return not self._content[idx].link_chars and (
                is_headline(element) or parent.tag != "body"
            )
        if element.tag in _PROSE_TAGS and parent in self._headed:
            return idx < sibling.number or self.density[idx] >= threshold
        if (
            element.tag in HEADINGS
            and idx < sibling.number
            and not self._has_headline(sibling)
        ):
            return not self._content[idx].link_chars and parent.tag != "body"
        css_class = element.attributes.get("class")
        outside_thread = not self._in_thread[idx]
        matches_sibling = (
            element.tag == sibling.tag and css_class == sibling.attributes.get("class")
        )
        is_implicit_section = (
            outside_thread
            and parent in self._headed
            and element in self._with_paragraphs
        )
        is_section = element.tag == "section" or css_class or is_implicit_section
        is_continuation = (
            matches_sibling and is_section and not self._has_headline(sibling)
        )
        shares_main = (
            outside_thread
            and is_main(parent)
            and not (is_article(sibling) and self._has_headline(sibling))
        )
        return bool(is_continuation or shares_main) and self.density[idx] >= threshold
