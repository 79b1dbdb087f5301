"""Tests for main-text extraction from HTML. All pages are synthetic."""

import re
import time
from html import unescape

import pytest

from holdfast.llm import jobs
from holdfast.llm.html_blocks import Page
from holdfast.llm.html_text import extract_main_text, select_blocks
from tests.llm.support import (
    PAGES_SCHEMA,
    read_fixture_rows,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning, the lower town was cut off. Nobody was hurt."
SECOND_PARAGRAPH = "Crews worked all day; the bridge, built in 1902, held. Schools reopen today, they say."
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(
    f"<li><a href='/{n}'>Another story, number {n}.</a>" for n in range(20)
)
COMMENT_HTML = "<div><h4>Al</h4><p>I saw it, too. It was quite a sight.</div>"
LONG_COMMENT_HTML = "<p>" + "I was there, and it was worse, much worse. " * 30 + "</p>"


def extract_blocks(html: str) -> list[str]:
    return select_blocks(Page(html))


def test_job_extracts_article_from_each_fixture_page(spark, small):
    expected = []
    for page in read_fixture_rows(small, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(jobs.page_texts(spark, small)) == sorted(expected)


@pytest.mark.parametrize(
    "html",
    [
        f"<div class=a><ul>{LINKS_HTML}</ul></div><div class=b>Buy now, save more.</div>"
        f"<div class=c>{ARTICLE_HTML}</div><div class=d><p>All rights reserved.</p></div>",
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>All rights reserved.</div>"
        "<div><p>Call us today.</p></div>",
        f"<table><tr><td class=l>Home | Shop<td class=m>{ARTICLE_HTML}<td class=r>Cheap flights!</table>",
        f"<div id=x><h1>Flood</h1><div class=t>{FIRST_PARAGRAPH}</div><div class=t>{SECOND_PARAGRAPH}</div></div>"
        "<div id=y>Imprint</div>",
        f"<div class=p><h1><a href=/>Flood</a></h1><div class=e><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div>",
        f"<div class=p>{ARTICLE_HTML}</div><div class=q>{COMMENT_HTML * 8}</div>",
        f"<div><div class=post-header><h1>Flood</h1></div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>",
    ],
)
def test_ratio_heuristics_find_article_without_semantic_markup(html):
    assert extract_blocks(html) == ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH]


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Daily</h1></header><main>{ARTICLE_HTML}<div id=userComments>{LONG_COMMENT_HTML}</div></main>",
        f"<article>{ARTICLE_HTML}<aside>{LONG_COMMENT_HTML}</aside><form>{LONG_COMMENT_HTML}</form><ul>{LINKS_HTML}</ul></article>",
        f"<div class='cookie-notice'>{LONG_COMMENT_HTML}</div><div>{ARTICLE_HTML}</div><footer>{LONG_COMMENT_HTML}",
        f"<form><div class=with-sidebar>{ARTICLE_HTML}<div class=sidebar><p>Weather, sport.</div></div>",
        f"<article><header><h1>Flood</h1></header><div><p>{FIRST_PARAGRAPH}<div class=ad>Buy, now.</div>"
        f"<p hidden>Unseen.<p>{SECOND_PARAGRAPH}<button>Share</button></div></article>",
        f"<title>T</title><script>if (a<b) x='<p>no</p>'</script><!-- <p>no -->{ARTICLE_HTML}<style>p{{",
    ],
)
def test_removes_boilerplate_even_when_longer_than_article(html):
    assert extract_blocks(html) == ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_keeps_short_blocks_adjacent_to_paragraphs():
    short_blocks_html = "<h2>More</h2><ul><li>one<li>two</ul><pre>a\n  b</pre><table><tr><td>1<td>2</table>"
    actual = extract_blocks(f"<div>{ARTICLE_HTML}{short_blocks_html}</div>")
    assert actual == [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "More",
        "one",
        "two",
        "a b",
        "1",
        "2",
    ]


def test_handles_character_references_whitespace_and_malformed_markup():
    html = "<P title='a>b'>x &lt;b&gt; &amp;amp; &#233;&#x1F600;\n\t<b>y<br>z"
    html += "<p> 1 < 2, un<i>cut</b> "
    assert extract_blocks(html) == ["x <b> &amp; é😀 y z", "1 < 2, uncut"]


@pytest.mark.parametrize(
    "scrap", ["<div>", "<b>x", "</i>", "<a x='", "<", "<!--", "<p><b>", "&#9"]
)
def test_parses_malformed_markup_in_linear_time(scrap):
    start_time = time.process_time()
    extract_blocks(scrap * 50_000)
    assert time.process_time() - start_time < 5


def test_oversized_numeric_reference_decodes_to_replacement_character():
    assert extract_blocks("a &#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;") == [
        "a � A"
    ]


def test_returns_text_for_every_edge_case_page(spark):
    long_page = f"<p>{FIRST_PARAGRAPH}" * 20_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (2, "", ""),
        (3, "u", f"<nav>{LONG_COMMENT_HTML}"),
    ]
    rows.append((None, "u", long_page))
    pages = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA)
    ).withColumnRenamed("raw", "text")
    actual = collect_sorted_rows(extract_main_text(pages).select("page_id", "text"))
    assert actual == [
        (None, "\n\n".join([FIRST_PARAGRAPH] * 20_000)),
        (1, ""),
        (2, ""),
        (2, ""),
        (3, ""),
    ]
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).collect() == []
