"""Main texts of pages made up for the tests, against texts written by hand."""

import html
import re

import pytest

from msgflow.llm.main_text import extract_text, page_texts

ONE = "The harbour was rebuilt after the storm, and ships came back within a year of the work being done."
TWO = "Nobody had expected the old quay to last, yet its stones still carry the cranes that load the grain."
LONG = "I was there when it happened and I can tell you that none of this is as the paper has it, not one word of it. " * 8
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News from the whole region</a></li></ul>'

PAGES = {
    "plain body": (f"<h1>Quay</h1><p>{ONE}</p><p>{TWO}</p>", ["Quay", ONE, TWO]),
    "side parts by tag": (
        f"<header><h1>The Daily Page</h1>{MENU}</header><nav>{MENU}</nav><main><article><header><h2>Quay</h2></header><p>{ONE}</p><aside>{TWO}</aside><p>{TWO}</p>"
        f"<footer>Filed under ports</footer></article></main><footer><p>{LONG}</p></footer>",
        ["Quay", ONE, TWO],
    ),
    "side parts by name": (
        f'<div class="site-header">{TWO}</div><div id="cookieNotice"><p>{LONG}</p></div><div class="has-sidebar"><div class="story"><h1>Quay</h1><p>{ONE}</p><p>{TWO}</p></div>'
        f'<div class="left-sidebar"><p>{LONG}</p></div></div><div role="contentinfo">{ONE}</div>',
        ["Quay", ONE, TWO],
    ),
    "longer comments": (f'<article><h1>Quay</h1><p>{ONE}</p></article><section id="comments"><article class="comment"><p>{LONG}</p><p>{LONG}</p></article></section>', ["Quay", ONE]),
    "comments inside": (f'<article><p>{ONE}</p><div class="comment-list"><p>{LONG}</p><p>{LONG}</p></div></article>', [ONE]),
    "two sections": (f"<div>{MENU}</div><div><h1>Quay</h1><section><p>{ONE}</p><p>{TWO}</p></section><section><p>{TWO}</p><p>{ONE}</p><p>{TWO}</p></section></div><div>Imprint</div>", ["Quay", ONE, TWO, TWO, ONE, TWO]),
    "form around the page": (f'<form id="aspnetForm"><div class="search">Find</div><div><h1>Quay</h1><p>{ONE}</p></div></form>', ["Quay", ONE]),
    "form in the article": (f'<article><p>{ONE}</p><form class="signup"><label>Your address</label><input></form><p>{TWO}</p></article>', [ONE, TWO]),
    "lists, tables and links stay": (
        f'<article><p>{ONE}<ul><li>One<li><a href="x">Two</a></ul><table><tr><td>a<td>b<tr><td>c</table><pre>x\n  y</pre></article>',
        [ONE, "One", "Two", "a", "b", "c", "x y"],
    ),
    "open tags": (f"<head><title>Quay<b></title><body><article><p><b>{ONE}<br><p>{TWO}<div>end", [ONE, TWO, "end"]),
    "scripts and comments": (f"<article><script>if (a < b) document.write('<p>no</p>')</script><!-- <p>no</p> --><style>p > a {{}}</style><p>{ONE}</p><template><p>no</p></template><p hidden>no</p></article>", [ONE]),
    "characters": ("<article><p>3 &lt; 4 &amp;&amp; a < b&nbsp;&#233;&eacute;\n\t x<br>y &amp;lt;</p></article>", ["3 < 4 && a < b éé x y &lt;"]),
    "quotes in attributes": (f'<article><p title="a > b" class=x\'y>{ONE}</p></article>', [ONE]),
    "cut off": (f'<article><p>{ONE}</p><p class="x', [ONE]),
    "text only": ("just  words", ["just words"]),
    "no text": ('<nav><a href="/">Home</a></nav><script>x', []),
}


@pytest.mark.parametrize("name", PAGES)
def test_made_up_page(name):
    page, blocks = PAGES[name]
    assert extract_text(page).split("\n") == (blocks or [""])


def test_odd_pages_end_soon():
    assert extract_text("<div>" * 100_000 + "deep") == "deep"
    assert extract_text("<p><b>x" * 20_000).count("x") == 20_000
    assert extract_text('<a "' * 50_000) == "" and extract_text("<!--" * 50_000) == ""
    assert extract_text("<" * 200_000) == "<" * 200_000


def test_pages_table(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = spark.read.parquet(f"{data_root}/{folder}/pages.parquet").collect()
        found = page_texts(spark, f"{data_root}/{folder}")
        assert found.dtypes == [("page_id", "bigint"), ("url", "string"), ("text", "string"), ("n_chars", "bigint")]

        def expected(page):
            # In these pages the text is one article of a heading and paragraphs, with bold type and line breaks.
            article = re.search("<article>(.*)</article>", page or "", re.S)
            blocks = re.split("</?(?:h1|p)>", re.sub("</?b>", "", article[1]).replace("<br>", " ")) if article else []
            return "\n".join(filter(None, (" ".join(html.unescape(b).split()) for b in blocks)))

        wanted = [(r.page_id, r.url, expected(r.html), len(expected(r.html))) for r in rows]
        assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)
