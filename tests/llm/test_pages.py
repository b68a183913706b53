"""Main text of web pages of several builds; all pages are made up for the tests."""

import os
import re
from html import unescape

import pytest

from pricelens.llm.pages import extract_text, main_text

FIRST = "The first paragraph, which has a few commas, is long enough to score."
SECOND = "A <b>sec</b>ond one, with <a href='/x'>a link</a>, follows it &amp; ends."
READ = f"{FIRST} A second one, with a link, follows it & ends."
NOISE = "Sign up, today, for our weekly letter, with news, offers, and a lot more to read."
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Entry number {i}, with a long name</a></li>" for i in range(9)) + "</ul>"

PAGES = {
    "article element": (f"<nav>{MENU}</nav><article><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></article><footer>&copy; us</footer>", f"Title {READ}"),
    "title in a header": (
        f"<header><p>{NOISE}</p></header><main><article><header><h1>Title</h1><p>By a writer</p></header><p>{FIRST}<p>{SECOND}</article></main>",
        f"Title {READ}",
    ),
    "named blocks": (
        f"<div id=header>{MENU}</div><div class='content with-sidebar'><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p></div>"
        f"<div class=sidebar><p>{NOISE}</p></div><div id='comments'><p>{NOISE}</p><p>{NOISE}</p></div><div class='cookie-notice'>{NOISE}</div>",
        f"Title {READ} End.",
    ),
    "menu without a name": (f"<div>{MENU}</div><div><p>{FIRST}</p><p>{SECOND}</p></div>", READ),
    "comments as articles": (
        f"<article><p>{FIRST}</p><p>{SECOND}</p></article><section><article class=comment><p>{NOISE * 9}</p></article></section>", READ
    ),
    "sections": (f"<div><section><p>{FIRST * 5}</p></section><section><p>Short.</p></section></div>", f"{FIRST * 5} Short."),
    "advert, form, script and hidden text inside": (
        f"<article><p>{FIRST}</p><div class=ad>{NOISE}</div><form>{NOISE}</form><script>if (a < b) '</p>'</script>"
        f"<p style='display: none'>{NOISE}</p><style>p {{}}</style><!-- <p>{NOISE}</p> --><p>{SECOND}</p></article>",
        READ,
    ),
    "lists, tables and code": (
        f"<article><p>{FIRST}</p><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table><pre>x =  1\n\ny</pre></article>",
        f"{FIRST} one two a b c x = 1 y",
    ),
    "references and spaces": ("<p>1 &lt; 2 &#233;&nbsp;&#x4e2d;<br>\n\t next</p>", "1 < 2 é 中 next"),
    "no markup": ("just text, a < b", "just text, a < b"),
    "open quote": ('<p>before <a href="x>link</a> after</p>', "before link after"),
    "cut off": (f"<article><p>{FIRST}</p><p>{SECOND}</p><p>Half a senten<im", f"{READ} Half a senten"),
    "only a menu": (f"<nav>{MENU}</nav>", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_builds_of_pages(name):
    html, text = PAGES[name]
    assert main_text(f"<!DOCTYPE html><html><head><title>T</title></head><body>{html}") == text
    assert main_text(html) == text


def test_long_and_deep_pages():
    assert main_text(f"<article>{'<p>word, word</p>' * 100_000}</article>") == " ".join(["word, word"] * 100_000)
    assert main_text("<div>" * 20_000 + FIRST) == FIRST


def test_all_pages_of_a_table(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    inside = {}
    for row in pages.collect():
        article = re.search(r"<article>(.*?)(?:</article>|\Z)", row.html, re.DOTALL)[1]
        inside[row.page_id] = " ".join(unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", article))).split())
    got = extract_text(pages).collect()
    assert {r.page_id: r.text for r in got} == inside
    assert all(r.n_chars == len(r.text) for r in got)


def test_missing_repeated_and_no_rows(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    rows = [(1, None, None, "x", "y"), (1, "u", "<p>a</p>", "x", "y"), (1, "u", "<p>a</p>", "x", "y"), (None, "u", "", "x", "y")]
    got = extract_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, None, "", 0), (1, "u", "a", 1), (1, "u", "a", 1), (None, "u", "", 0)], key=str)
    assert extract_text(spark.createDataFrame([], schema)).count() == 0
