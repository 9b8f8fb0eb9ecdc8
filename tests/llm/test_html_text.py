"""Main texts of small made-up pages, and of whole tables whose pages mark their article."""

import html
import os
import re

import pytest
from pyspark.sql import functions as F

from netscope.llm import html_text, tables

LONG = "The quick brown fox jumps over the lazy dog again and again until evening comes"
PAGES = {
    "plain": (f"<html><body><div><h1>A title</h1><p>{LONG}.<p>{LONG}, too.</div></body></html>",
              f"A title\n{LONG}.\n{LONG}, too."),
    "links apart": ("<div>" + "<a href=x>Some link text here</a> " * 9 + f"</div><div><p>{LONG}</p><p>{LONG}</p></div>",
                    f"{LONG}\n{LONG}"),
    "title above": (f"<div><h2>T</h2><div><p>{LONG}</p><p>{LONG}</p></div></div><div>Short</div>", f"T\n{LONG}\n{LONG}"),
    "named parts": (f"<article><p>{LONG}</p><div class='adSlot'>{LONG}</div><section id=reader-comments><p>{LONG}</p>"
                    f"</section><form><p>{LONG}</p></form><p>End.</p></article>", f"{LONG}\nEnd."),
    "names that tell of other parts": (f"<div class='page has-sidebar'><p>{LONG}</p><p>{LONG}</p></div><div class=sidebar><p>{LONG}</p></div>",
                                       f"{LONG}\n{LONG}"),
    "named headings and words": (f"<article><h2 id='related-work'>Related work</h2><p class=notice>{LONG}</p><h2 id=search>Search</h2>"
                                 f"<p>A <span class=share>share</span></p></article>", f"Related work\n{LONG}\nSearch\nA share"),
    "quotes in values": (f"<article><p data-name=O'Brien>{LONG}</p><p>It's</p><p title=\"5\" tall\">x</p><p title = 'a>b'>y</p></article>",
                         f"{LONG}\nIt's\nx\ny"),
    "clipped": (f"<div style='overflow: hidden'><p>{LONG}</p><p>{LONG}</p></div><div hidden><p>{LONG}</p></div>", f"{LONG}\n{LONG}"),
    "article in a named part": (f"<div class='sidebar-left'><article><p>{LONG}</p></article><div id=comments><article class=comment>"
                                f"<p>{LONG} {LONG}</p></article></div></div><p>Short</p>", LONG),
    "form around the page": (f"<form id=page><div><p>{LONG}</p><p>{LONG}</p></div><div class=ad>Buy</div></form>", f"{LONG}\n{LONG}"),
    "many comments": (f"<div><p>{LONG}</p></div><div class=comments><p>{LONG}</p><p>{LONG}</p></div>", LONG),
    "references": ("<article><p>a&nbsp;&amp;\n b &lt;p&gt; &#233;&eacute;</p><!-- <p>no</p> --><ul><li>x<li>y</ul></article>",
                   "a & b <p> éé\nx\ny"),
    "raw": ('<script>var a = "<p>no</p>";</script><style>p{}</style><main><p title="a > b">yes<br>and<b>no</b></p></main>',
            "yes andno"),
    "cut off": (f"<article><p><b>{LONG}<br><p>{LONG} <a href='x", f"{LONG}\n{LONG} <a href='x"),
    "no tags": ("just   text", "just text"),
    "empty": ("", ""),
    "only a menu": ("<nav><a>x</a></nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_small_pages(name):
    source, text = PAGES[name]
    assert html_text.Page(source).main_text() == text


def test_articles_of_a_table(spark):
    pages = tables.read(spark, f"{os.environ['TEST_DATA_DIR']}/odd", "pages")
    sources = {r.page_id: r.html or "" for r in pages.collect()}
    rows = html_text.main_texts(pages.withColumn("text", F.lit("clash")), keep=("url",)).collect()
    assert len(rows) == len(sources)
    for r in rows:
        article = re.search(r"<article>(.*?)(?:</article>|$)", sources[r.id], re.S)
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        clean = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks]
        assert r.text == "\n".join(b for b in clean if b)


def test_very_long_and_missing_pages(spark):
    deep = "<div>" * 20000 + "deep" + "</div>" * 20000
    rows = spark.createDataFrame([(1, deep), (2, None), (2, None), (3, "<p>" + "word " * 200000)], "page_id long, html string")
    got = [(r.id, len(r.text)) for r in html_text.main_texts(rows).collect()]
    assert sorted(got) == [(1, 4), (2, 0), (2, 0), (3, 999999)]
    assert html_text.main_texts(rows.limit(0)).count() == 0
