"""Main text of invented pages."""

from __future__ import annotations

import re
from html import unescape

from civitas.llm.common import documents
from civitas.llm.pages import extract_main_text, extract_pages, main_text

LONG = "This paragraph tells a story that is long enough to count as text, with many words in it."

PAGE = f"""<html><head><title>T</title><style>p{{}}</style><script>var a = "</p><p>no";</script></head><body>
<header><h1>Site name</h1></header><div id="main-menu"><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></div>
<div class="post"><h1>The title of this story, long enough to be text on its own, is here at last &eacute;&amp;</h1>
<p>{LONG}</p><p>Short   one.</p><!-- <p>hidden</p> --><aside>See also</aside><p>{LONG}</p></div>
<div class="cookie-notice">We use cookies to do all kinds of things that this sentence explains at length, as they do.</div>
<section id="comments"><p>{LONG} Great!</p></section><form>Name <input></form><footer>(c) 2020</footer></body></html>"""


def test_furniture_goes_and_the_article_stays():
    title = "The title of this story, long enough to be text on its own, is here at last é&"
    assert main_text(PAGE) == "\n\n".join([title, LONG, "Short one.", LONG])


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<div class=ad>Buy</div>") == ""
    assert main_text("<p>tiny</p>") == "tiny"
    assert main_text("1 < 2 and <b>bo</b>ld & more") == "1 < 2 and bold & more"
    assert main_text("<script>never closed") == ""


def test_unfinished_tags_are_read_once():
    """Made-up pages of a megabyte; reading on from every tag would take hours."""
    for junk in ("<a ", '<a "', "<!", "<"):
        main_text("<p>" + "word " * 40 + "</p>" + junk * (1_000_000 // len(junk)))


def test_furniture_without_end_tag_hides_nothing_else():
    for start, end in (("<article>", "</article>"), ("<div>", "</div>")):
        assert main_text(f'{start}<p class="ad">Buy<p>{LONG}</p><p>{LONG}{end}') == f"{LONG}\n\n{LONG}"
        assert main_text(f'{start}<ul><li class="promo">Buy<li>{LONG}</ul><p>{LONG}{end}') == f"{LONG}\n\n{LONG}"
        assert main_text(f'{start}<ul><li class="promo">Buy</ul>{LONG}{end}') == LONG
        assert main_text(f'{start}<div><p class="ad">Buy</div>{LONG}{end}') == LONG
        assert main_text(f'{start}<ul><li class="menu">A<ul><li>B<li>C</ul>D<li>{LONG}</ul>{end}') == LONG
    assert main_text(f"<head><title>T</title><body><p>{LONG}") == LONG


def test_furniture_within_a_line_leaves_the_line():
    assert main_text(f'<p>{LONG} <span class="share">Share <span>it</span></span> {LONG}</p>') == f"{LONG} {LONG}"
    assert main_text(f"<p>{LONG} <svg><title>Icon</title></svg> {LONG}</p>") == f"{LONG} {LONG}"


def test_articles_in_plain_elements_are_whole():
    links = "<ul>" + '<li><a href="/">More of it</a></li>' * 3 + "</ul>"
    related = '<div class="related">' + "<p>Another story</p>" * 3 + "</div>"
    menu = "<div>" + '<div><a href="/">Start</a></div>' * 4 + "</div>"
    end = f"{menu}<div>(c) 2020</div>"
    listed = ["More of it"] * 3
    for left, right in (("<p>", "</p>"), ("<div>", "</div>")):
        long, short = f"{left}{LONG}{right}", f"{left}The end.{right}"
        for gap, between in ((links, listed), (related, []), (related + links, listed)):
            page = f"<body>{menu}<div><div>{long}{gap}{long}{gap}{short}</div>{end}</div></body>"
            assert main_text(page) == "\n\n".join([LONG, *between, LONG, *between, "The end."])
    assert main_text(f"<div><p>{LONG}</p></div>{menu}<div><p>{LONG}</p></div>{end}") == f"{LONG}\n\n{LONG}"


def test_wrappers_named_like_furniture_hide_nothing():
    post = f"<div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div>"
    rest = '<div class="sidebar"><p>About us</p></div><div class="header"><h1>Site</h1></div>'
    for start in ('<div class="layout has-sidebar">', '<div id="page" class="header-fixed">', '<div class="header-fixed"><div class="has-sidebar">'):
        assert main_text(f"<body>{start}{rest}{post}</div></body>") == f"Title\n\n{LONG}\n\n{LONG}"
    assert main_text(f'<article><header><h1>Title</h1></header><p class="market-share">{LONG}</p><p class="share">Share</p></article>') == f"Title\n\n{LONG}"
    assert main_text('<div class="ad">' * 20_000 + f"<h1>Title</h1><p>{LONG}</p>") == f"Title\n\n{LONG}"


def test_text_decides_between_articles_and_the_rest():
    menu = '<p><a href="/">Start</a></p>' * 4
    teasers = "<article><p>A</p><p>B</p><p>C</p></article>"
    assert main_text(f"<div><p>{LONG}</p></div>{menu}{teasers}").startswith(LONG)
    article = f"<article><p>{LONG}</p><p>{LONG}</p></article>"
    assert main_text(f"{article}{menu}<div>{LONG}</div>{menu}{article}") == "\n\n".join([LONG] * 4)


def test_articles_of_the_table_are_whole(spark, sf001):
    got = {r["page_id"]: r for r in extract_pages(spark, sf001).collect()}
    for page in documents(spark, sf001, "pages").collect():
        article = re.search(r"<article>(.*)</article>", page["html"], re.S)[1].replace("<br>", " ")
        blocks = (" ".join(unescape(re.sub(r"<[^>]*>", "", part)).split()) for part in re.split(r"</?(?:h1|p)>", article))
        assert got[page["page_id"]]["text"] == "\n\n".join(filter(None, blocks))
        assert got[page["page_id"]]["n_chars"] == len(got[page["page_id"]]["text"])


def test_other_columns_stay(spark):
    pages = spark.createDataFrame([(1, None, "old"), (1, None, "old")], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_main_text(pages).collect()] == [(1, None, ""), (1, None, "")]
    assert extract_main_text(pages.limit(0)).count() == 0
