"""Main text of odd, malformed and plain pages."""

from __future__ import annotations

import os
import re
import time

import pytest

from patfold.llm import html


@pytest.mark.parametrize("tag", ["<p title=it's>", "<p title=\"a > b\">", "<p title='a \" > b'>", "<p 'x\" y>", "<p title = 'x' hidden>", "<P\nCLASS=x>"])
def test_quotes_count_only_where_a_value_begins(tag):
    assert html.main_text(f"<body>{tag}One two three four, don't stop</p><p>and \"go\" on</p>", {}) == "One two three four, don't stop\nand \"go\" on"


@pytest.mark.parametrize("part", ["<a ", "<!x", "</a", "</", "<a x=\"", "<p class='", "<div class=a b ", "<svg", "<!--", "<script", "<b></i>", "<li class=share>", "<i><div><b>"])
def test_malformed_pages_take_linear_time(part):
    start = time.process_time()
    html.main_text(part * (1_000_000 // len(part)), {})
    assert time.process_time() - start < 20


def test_end_tags_below_many_open_elements():
    start = time.process_time()
    html.main_text("<i><div>" + "<b>" * 50_000 + "</i>" * 50_000, {})
    assert time.process_time() - start < 20


def test_menus_and_comments_go_whatever_their_length():
    page = "<div class='{}'>{}</div><div><p>A text of some words</p></div>"
    assert html.main_text(page.format("comments", "<p>I think so too</p>" * 50), {}) == "A text of some words"
    assert html.main_text(page.format("menu", "<a href=x>Some place to go</a>" * 50), {}) == "A text of some words"


def test_named_wrapper_of_the_article_stays():
    assert html.main_text("<div class='sidebar'><article><p>The text</article></div><div class=sidebar>Not this one</div>", {}) == "The text"


@pytest.mark.parametrize("marked", [True, False])
def test_pages_of_plain_divs(spark, marked):
    """Where article, nav and footer are plain divs, the same text is found, also if no page marks its main text."""
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "pages.parquet"))
    weights = html.learn_tag_weights(pages)
    texts = [r.html for r in pages.select("html").collect() if r.html]
    same = sum(
        html.main_text(re.sub(r"<(/?)(article|nav|footer)\b", r"<\1div", page), weights if marked else {}) == html.main_text(page, weights)
        for page in texts
    )
    assert same >= 0.9 * len(texts)
