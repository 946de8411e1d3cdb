"""Test main text extraction with and without semantic markup. The pages are synthetic."""

import html
import math
import re

import pytest

from formline.llm import queries
from formline.llm.main_text import composite_density, extract_page_text
from formline.llm.page_tree import parse_page
from tests.support import get_physical_plan, read_rows

ARTICLE_PARAGRAPHS = [
    f"Paragraph {i} tells a long story about the race and of all who ran in it. " * 3
    for i in range(4)
]
PARAGRAPHS_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
ARTICLE_TEXT = "\n".join(
    ["Headline", *(paragraph.strip() for paragraph in ARTICLE_PARAGRAPHS)]
)
LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a>" for i in range(8)) + "</ul>"
)
COMMENTS_HTML = (
    "<p>A reader has a very great deal to say about all of this, and says it.</p>" * 30
)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS_HTML}</div><div><div><h1>Headline</h1>{PARAGRAPHS_HTML}</div><div>{LINKS_HTML}</div></div><div>(c) Us</div>",
        f"<div>We use cookies.</div><div><h1>Headline</h1><div>{PARAGRAPHS_HTML}</div></div><div><p>Imprint</p></div>",
        f"<table><tr><td>{LINKS_HTML}<td><h1>Headline</h1>{PARAGRAPHS_HTML}<tr><td><a href=/>Home</a> (c) Us</table>",
        f"<header><h1>Site</h1></header><article><header><h1>Headline</h1></header><div>{PARAGRAPHS_HTML}</div>"
        f"<aside>Also read</aside><form>Sign up</form><div id=readerComments>{COMMENTS_HTML}</div></article>",
        f"<main><h1>Headline</h1><div class='top ad-slot'>Buy now</div>{PARAGRAPHS_HTML}</main>"
        f"<section class=comments><article>{COMMENTS_HTML}</article></section>",
        f"<form><div class='sidebar-layout'><div><h1>Headline</h1>{PARAGRAPHS_HTML}</div><nav>Menu</nav></div></form>",
        f"<title>Tab</title><script>x = '<p>no</p>'</script><h1>Headline</h1><p hidden>no</p>{PARAGRAPHS_HTML}<![odd]>",
        "<div>" * 5000 + f"<h1>Headline</h2>{PARAGRAPHS_HTML}</span></p>",
    ],
    ids=["bare", "apart", "table", "semantic", "comments", "wrapped", "flat", "deep"],
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page) == ARTICLE_TEXT


def test_extracts_multiple_dense_sections():
    page = f"<div>{LINKS_HTML}</div><div><div>{PARAGRAPHS_HTML}</div><div>{LINKS_HTML}</div><div>{PARAGRAPHS_HTML}</div></div>"
    assert extract_page_text(page).split("\n") == [
        paragraph.strip() for paragraph in ARTICLE_PARAGRAPHS * 2
    ]


def test_includes_lead_short_sections_and_long_lists_in_generic_containers():
    def extract_lines(article: str) -> list[str]:
        return extract_page_text(
            f"<div>{LINKS_HTML}</div><div>{article}</div><div><p>{ARTICLE_PARAGRAPHS[0]}</p></div>"
        ).split("\n")

    paragraphs = ARTICLE_TEXT.split("\n")[1:]
    list_items = PARAGRAPHS_HTML.replace("p>", "li>")
    sections = f"<section>{PARAGRAPHS_HTML}</section><section><h2>End</h2></section>"
    assert extract_lines(f"<header><h1>Top</h1></header><div>Lead</div>{sections}") == [
        "Top",
        "Lead",
        *paragraphs,
        "End",
    ]
    assert extract_lines(
        f"<h1>Top</h1><ul>{list_items}</ul><blockquote>End</blockquote>"
    ) == ["Top", *paragraphs, "End"]


def test_handles_inline_markup_html_entities_and_whitespace():
    page = "<article><p> A&amp;B <b>b</b>old\n\t&#233; <a href=x>link</a><!-- no --><p><i>one<br>two<p>&lt;p&gt;"
    assert extract_page_text(page) == "A&B bold é link\none\ntwo\n<p>"


@pytest.mark.parametrize(
    ("page", "text"),
    [("", ""), ("bare  text", "bare text"), (f"<nav>{LINKS_HTML}</nav>", "")],
)
def test_handles_pages_without_an_article(page, text):
    assert extract_page_text(page) == text


def test_composite_density_matches_manual_calculation():
    body, div, *_ = parse_page("<div><p>12345678<a>90</a></p></div><p>1234567890</p>")
    log_base = math.log(10 / 8 * 2 + 2 / 20 * 10 + math.e)
    assert composite_density(div, body) == pytest.approx(
        10 / 2 * math.log(10 / 2 * 2 / 1, log_base)
    )


def test_extracts_article_text_from_sample_pages_without_shuffle(spark, medium_dir):
    def extract_article_text(page: str) -> str:
        fragments = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    result = queries.page_main_text(spark, medium_dir)
    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_rows(medium_dir, "pages")
    }
    assert {
        row.page_id: row.text
        for row in result.filter("n_chars = length(text)").collect()
    } == expected
    assert "Exchange" not in get_physical_plan(result)
