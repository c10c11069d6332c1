"""Markup-based heuristics for separating a page's article content from boilerplate."""

import re

from rainfare.llm.html_tree import BLOCKS, HEADINGS, Element, Page, is_headline

# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus
    foot footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    promotion recommended related replies reply respond share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar trending widget""".split()
)
# These indicate the page header, except inside an article, where they indicate its headline.
_HEADER_WORDS = frozenset({"head", "header"})
# Words that indicate an article, and class names that indicate the article body.
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
_BODY_NAME = re.compile(
    r"(?<!\S)(?:article|entry|post|story)[-_]*(?:body|content|text)(?!\S)",
    re.IGNORECASE,
)
# Captions that introduce a comment thread or an advert, in English, German, French and Spanish.
_BOILERPLATE_CAPTION = re.compile(
    r"\W*(?:\d+ )?(?:(?:reader )?comments?|replies|leave a (?:comment|reply)|kommentare?|commentaires?|comentarios?"
    r"|advertisement|sponsored|anzeige|publicité|publicidad)[\W\d]*",
    re.IGNORECASE,
)
_CONTAINERS = frozenset({"div", "section"})
# Names like `has-sidebar` or `category-social` describe an element's layout or topic, not its role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:category|tag)[-_]\S*|(?<![a-z])(?:has|no|with)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def is_article(element: Element) -> bool:
    attributes = element.attributes
    return (
        "article" in (element.tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    )


def is_main(element: Element) -> bool:
    return "main" in (element.tag, element.attributes.get("role"))


def is_named_body(element: Element) -> bool:
    return any(
        _BODY_NAME.search(element.attributes.get(name, "")) for name in ("class", "id")
    )


def find_boilerplate(page: Page, in_thread: list[bool]) -> list[bool]:
    """Flag each element that is boilerplate (a menu, notice, advert, form, comment, etc.) or is nested in it.

    Nested articles are treated as comments. Boilerplate markers on a wrapper around the whole article are ignored.
    """
    char_counts = page.totals(page.own_chars)
    in_article = page.within(is_article)
    in_main = page.within(is_main)
    article_counts, headline_counts, main_counts = (
        page.totals(map(predicate, page.elements))
        for predicate in (is_article, is_headline, is_main)
    )
    th_counts = page.totals(element.tag == "th" for element in page.elements)
    captioned_blocks = _find_captioned_blocks(page, in_thread)

    def is_page_header(element: Element, words: list[str]) -> bool:
        index = element.number
        if (
            in_article[index]
            or th_counts[index]
            or element.tag != "header"
            and _HEADER_WORDS.isdisjoint(words)
        ):
            return False
        return (
            not headline_counts[index]
            or not in_main[index]
            and _ARTICLE_WORDS.isdisjoint(words + _get_attribute_words(element.parent))
        )

    def is_boilerplate(element: Element) -> bool:
        index = element.number
        words = _get_attribute_words(element)
        if main_counts[index] or headline_counts[index] and article_counts[index] == 1:
            return False
        has_boilerplate_name = (
            element.tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words)
        )
        is_nested_article = (
            element.tag == "article" and in_article[element.parent.number]
        )
        has_marker = (
            has_boilerplate_name
            or is_nested_article
            or element in captioned_blocks
            or _is_hidden(element)
        )
        return (
            is_page_header(element, words)
            or has_marker
            and not (headline_counts[index] and 2 * char_counts[index] > char_counts[0])
        )

    return page.within(is_boilerplate)


def _find_captioned_blocks(page: Page, in_thread: list[bool]) -> set[Element]:
    """Find blocks labelled by or starting with a boilerplate caption, and threads preceded by such a heading."""
    blocks, caption_by_parent = set(), {}
    for element in page.elements[1:]:
        if element.tag not in BLOCKS or element not in page.openings:
            continue
        _, text_element, text = page.openings[element]
        is_standalone = (
            text_element is text_element.block
            or not page.own_chars[text_element.block.number]
        )
        has_caption = is_standalone and _BOILERPLATE_CAPTION.fullmatch(text.strip())
        container = (
            text_element.block.parent
            if text_element.block.tag in HEADINGS
            else text_element.block
        )
        is_captioned_container = (
            has_caption and element is container and element.tag in _CONTAINERS
        )
        if is_captioned_container or _BOILERPLATE_CAPTION.fullmatch(
            element.attributes.get("aria-label", "")
        ):
            blocks.add(element)
        if in_thread[element.number] and caption_by_parent.get(element.parent):
            blocks |= {element, caption_by_parent[element.parent]}
        else:
            caption_by_parent[element.parent] = element if has_caption else None
    return blocks


def _get_attribute_words(element: Element) -> list[str]:
    """Split an element's class, role and id into words. Skip headings and code, where these describe the content."""
    if not element.attributes or element.tag in HEADINGS or element.block.tag == "pre":
        return []
    attribute_text = " ".join(
        element.attributes.get(name, "") for name in ("class", "role", "id")
    )
    return [
        word.lower()
        for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", attribute_text))
    ]


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    has_hidden_style = "style" in attributes and bool(
        _HIDDEN_STYLE.search(attributes["style"])
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        and element.tag in BLOCKS
    )
