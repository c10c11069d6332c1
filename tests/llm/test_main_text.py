"""Tests for main text extraction from synthetic HTML pages with a range of layouts."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rainfare.llm import queries
from rainfare.llm.html_tree import Page
from rainfare.llm.main_text import Counts, DensityMap, main_text
from tests.building import values
from tests.llm.building import pages, make_random_text, with_conflicting_columns

TITLE = "A headline"
FIRST = make_random_text(1, 90)
SECOND = make_random_text(2, 60)
THIRD = make_random_text(3, 70)
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE_TEXT = "\n\n".join([TITLE, FIRST, "Short.", SECOND, THIRD])
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">{make_random_text(number, 4)}</a></li>'
        for number in range(9)
    )
    + "</ul>"
)
BLURB = f"<p>{make_random_text(4, 25)}</p>"
COMMENTS = "".join(
    f'<div><a href="/u">Reader {n}</a><p>{make_random_text(n, 40)}</p></div>'
    for n in range(3)
)
LONG_THREAD = "".join(
    f"<article><p>{make_random_text(n, 200)}</p></article>" for n in range(30)
)
LONG_COMMENTS = "".join(
    f"<div><span>Reader {n}</span><p>{make_random_text(n, 900)}</p></div>"
    for n in range(9)
)
TEASERS = "".join(
    f"<article><h3><a href=/{n}>{make_random_text(n, 5)}</a></h3><p>{make_random_text(n, 80)}</p></article>"
    for n in range(3)
)
HEADLINE = f"<h1>{TITLE}</h1>"
BODY = ARTICLE.partition("</h1>")[2]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{BLURB}</header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>
        <section id="comments">{LONG_THREAD}</section></main><aside>{BLURB * 30}</aside><footer>{BLURB}</footer>""",
    "named divisions": f"""<div id="topMenu">{LINKS}</div><div class="cookie-notice">{BLURB * 20}</div>
        <div class="page has-sidebar"><div class="post tag-social">{ARTICLE}</div><div class="sidebar">{BLURB}</div>""",
    "nameless divisions": f"""<div>{LINKS}</div><div>{BLURB}</div><div><div>{ARTICLE}</div><div>{LINKS}{BLURB}</div>
        <div>{COMMENTS}</div></div><div>{BLURB}</div>""",
    "nameless long thread": f"<div>{LINKS}</div><div>{ARTICLE}</div><div><h3>Thoughts</h3>{COMMENTS * 10}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{BLURB}<tr><td>Imprint</table>",
    "bare": ARTICLE,
    "line breaks": f"""<div>{LINKS}</div><div><b>{TITLE}</b><br><br>{FIRST}<br> <br>Short.<br><br><br>{SECOND}<br/><br/>
        {THIRD}</div><div>{make_random_text(4, 25)}</div>""",
    "captioned thread": f"<div>{LINKS}</div><div>{ARTICLE}<div><h3>3 Comments</h3>{COMMENTS}</div></div>",
    "marked wrapper": f"""<div class="content-sidebar-wrap"><article class="comments-open">{ARTICLE}</article></div>
        <div class="comments">{LONG_THREAD}</div>""",
    "wrapped in a form": f"<form><div>{LINKS}</div><div>{ARTICLE}</div><button>Send</button></form>",
    "furniture inside": f"""<nav>{LINKS}</nav><article><header><h1>{TITLE}</h1></header><div><p>{FIRST}<p>Short.
        <div class="ad-slot">{BLURB}</div><div><h4>More</h4>{LINKS}</div><p hidden>Secret<p>{SECOND}</div>
        <form><label>Mail</label><input></form><div><p>{THIRD}</div><footer>Filed under things</footer></article>""",
    "sections": f"""<div>{LINKS}</div><div><h1>{TITLE}</h1><section><p>{FIRST}</p><p>Short.</p></section>
        <section><p>{SECOND}</p><p>{THIRD}</p></section></div><div>{LINKS}</div>""",
    "lead apart": f"""<div>{LINKS}</div><div><h1>{TITLE}</h1><blockquote>{FIRST}</blockquote><h2>Short.</h2>
        <div><p>{SECOND}<p>{THIRD}</div></div>""",
    "split around an advert": f"""<div>{LINKS}</div><main><div class=x1><h1>{TITLE}</h1><p>{FIRST}<p>Short.</div>
        <div><a href=/buy>Buy this now</a></div><div class=x2><p>{SECOND}<p>{THIRD}</div></main>""",
    "title block": f"""<div>{LINKS}</div><div><div><h1>{TITLE}</h1></div><div><div><p>{FIRST}</div><div><p>Short.</div>
        <div><p>{SECOND}</div><div><p>{THIRD}</div></div><div>{COMMENTS * 5}</div></div>""",
    "nameless sections": f"""<div>{LINKS}</div><div><h1>{TITLE}</h1><div><p>{FIRST}<p>Short.</div>
        <div><p>{SECOND}<p>{THIRD}</div><div>{COMMENTS}</div></div>""",
    "divisions as paragraphs": f"""<div>{LINKS}{BLURB}</div><div>{ARTICLE.replace("p>", "div>")}</div>
        <div>{COMMENTS * 5}</div>""",
    "headline apart": f"""<div>{LINKS}</div><div><div><h1>{TITLE}</h1></div>
        <div>{FIRST}<p>Short.</p>{SECOND}<hr>{THIRD}</div><div>{COMMENTS}</div></div>""",
    "teasers as articles": f"<nav>{LINKS}</nav><div>{ARTICLE}</div><div>{TEASERS}</div>",
    "second-level title": f"<div><h1><a href=/>Site</a></h1>{LINKS}</div><div><h2>{TITLE}</h2><div>{BODY}</div></div>",
    "named headline block": f"<div class=post><div class=post-header>{HEADLINE}</div><div class=post-body>{BODY}</div>",
    "header in main": f"<header><h1>Site</h1>{LINKS}</header><main><header>{HEADLINE}</header>{BODY}</main>",
    "main by role": f"<div>{LINKS}</div><div role=main>{ARTICLE}</div><div>{BLURB * 200}</div>",
    "named body": f"<div>{LINKS}</div><div class=entry-content>{ARTICLE}</div><div>{BLURB * 60}</div>",
    "thread in main": f"<main><article>{ARTICLE}</article><section><h2>You said</h2>{COMMENTS}</section></main>",
    "thread beside a division in main": f"<main><div>{ARTICLE}</div><div>{LONG_COMMENTS}</div></main>",
    "comments longer than the article": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{LONG_COMMENTS}</div>",
    "thread as a list": f"<div>{ARTICLE}</div><ul>{f'<li><b>Reader</b> {FIRST}' * 9}</ul>",
    "thread after a caption": f"<div>{LINKS}</div><div>{ARTICLE}<h3>Comments</h3>{COMMENTS}</div>",
    "bylines as paragraphs": f"<div>{ARTICLE}</div><div>{f'<div><p><b>Reader</b><p>{make_random_text(5, 900)}</div>' * 3}</div>",
    "labelled adverts": f"""<article>{ARTICLE}<div><span>Advertisement</span>{BLURB}</div>
        <div aria-label=Sponsored>{BLURB}</div><div aria-hidden=true>{BLURB}</div></article>""",
}


def extract_text(markup: str) -> str:
    return DensityMap(Page(markup)).main_text()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>a = '<p>' < 1</script></head>"
    assert (
        extract_text(f"{head}<body class='nav-open'>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "article",
    [
        f"<article><h1>Brief</h1><p>One line.</p><div>{LONG_THREAD}</div></article>",
        "<header><div class=ad>Never closed <article><h1>Brief</h1>One line.</article>",
    ],
    ids=["nested comments", "unclosed furniture"],
)
def test_prefers_short_article_element_over_longer_text(article):
    assert (
        extract_text(f"<div>{LINKS}</div>{article}<div>{BLURB * 9}</div>")
        == "Brief\n\nOne line."
    )


def test_prefers_single_article_without_headline_over_longer_text():
    assert (
        extract_text(
            f"<header><h1>Site</h1></header><article>One line.</article><div>{BLURB * 9}</div>"
        )
        == "One line."
    )


@pytest.mark.parametrize(
    "opening", ["<h2><a href=#part>Part</a></h2>", "<p><b>Part</b></p>"]
)
def test_sections_with_same_opening_are_not_treated_as_comments(opening):
    markup = f"<main>{HEADLINE}{f'<section>{opening}<p>{FIRST}</section>' * 4}</main>"
    assert extract_text(markup) == "\n\n".join([TITLE, *["Part", FIRST] * 4])


@pytest.mark.parametrize(
    ("part", "blocks"),
    [
        (
            "<table><tr class=header><th>a<th>b<tr><td>1<td>2</table>",
            ["a", "b", "1", "2"],
        ),
        (f"<ul>{f'<li><b>Term</b> {FIRST}' * 9}</ul>", [f"Term {FIRST}"] * 9),
        (f"<div><b>Why?</b><p>{FIRST}</div>" * 2, ["Why?", FIRST] * 2),
        (f"<h2>Comments</h2><p>{FIRST}", ["Comments", FIRST]),
        (f"<div><b>Sponsored</b> {FIRST}</div>", [f"Sponsored {FIRST}"]),
    ],
    ids=["column heads", "glossary", "interview", "section on comments", "first word"],
)
def test_preserves_article_content_that_resembles_boilerplate(part, blocks):
    assert extract_text(f"<div>{LINKS}</div><div>{ARTICLE}{part}</div>") == "\n\n".join(
        [ARTICLE_TEXT, *blocks]
    )


def test_normalizes_html_entities_whitespace_and_inline_markup():
    markup = """<article><p title="a > b"> A&amp;B &lt;i&gt; caf&eacute;&#33;&#x21;&nbsp;x <!-- <p>no --> 1 < 2
        <B>bo</B>ld<br>line <a href=/x>link</a>.<ul><li>one<li>two</ul><pre>a\n\n  b</pre><p> </p></article>"""
    assert (
        extract_text(markup)
        == "A&B <i> café!! x 1 < 2 bold line link.\n\none\n\ntwo\n\na b"
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_text(
            f"<div>{LINKS}</div><div class=ad>{BLURB}</div><footer>{BLURB}</footer>"
        )
        == ""
    )


def test_links_reduce_text_density():
    no_links = Counts(200, 4)
    some_links = Counts(200, 4, 60, 2)
    only_links = Counts(200, 4, 200, 4)
    assert (
        no_links.density(0.2) > some_links.density(0.2) > only_links.density(0.2) == 0
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <a href=x> </a> <b> </b> <li> <nav> <h1> <!-- <![ = ' & x".split()
        )
    )
)
def test_handles_arbitrary_markup(fragments):
    assert extract_text("".join(fragments)) == extract_text("".join(fragments)).strip()


def test_handles_edge_case_and_very_large_pages(spark):
    cases = {
        None: "",
        "": "",
        "no markup": "no markup",
        "<div>" * 50_000 + "deep": "deep",
        "<p>kept" + "<a " * 100_000: "kept",
        "<p>&#" + "9" * 5000 + ";": "\ufffd",
        "<article>" + BLURB * 20_000: "\n\n".join([make_random_text(4, 25)] * 20_000),
    }
    pages_df = with_conflicting_columns(
        pages(spark, [(None, None, markup) for markup in cases] * 2)
    )
    assert dict(values(pages_df.select("html", main_text("html")))) == cases
    assert values(pages(spark, []).select(main_text("html"))) == []


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    def extract_expected_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    rows = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (row["page_id"], row["url"], text, len(text))
        for row in rows
        for text in [extract_expected_text(row["html"])]
    ]
    assert sorted(values(queries.page_main_texts(spark, sample_dir))) == sorted(
        expected
    )
