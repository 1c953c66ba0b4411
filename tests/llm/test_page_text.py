"""Main text of pages made up for the tests."""

from __future__ import annotations

import pytest

from ruletag.llm.page_text import extract_main_text, main_text

LONG = "This sentence is long enough to read like a part of a real article about rivers and boats. " * 3
PARAGRAPH = " ".join(LONG.split())


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just  words\n here", "just words here"),
        ("<p>A &lt; B&nbsp;&amp; c &#8212; <b>d</b><br>e", "A < B & c — d e"),
        ("<script>var t='</p>'; if (a<b) {}</script><style>p{}</style><p>Text</p>", "Text"),
        (f"<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{LONG}<p>Short.</article><footer>{LONG}</footer>", f"Title\n{PARAGRAPH}\nShort."),
        (f'<div class=ad>{LONG}</div><article><p>No.</p></article>', "No."),
        ("<article><header><h2>Title</h2></header><p>One <span class='ad'>BUY</span> two</p><section id=comments>No!</section></article>", "Title\nOne two"),
        ("<article><div><p>One</div></div></div><table><tr><td>1<td>2<tr><td>3</table><p>Two</article><p>Three", "One\n1\n2\n3\nTwo"),
        ("<form id=page><main><ul><li>a<li>b</ul><p hidden>c</p></main></form>", "a\nb"),
        ('<p class="notice">We use cookies<p>Text<div style="display: none">x</div>', "Text"),
    ],
)
def test_page(html, text):
    assert main_text(html) == text


def test_page_without_article_element():
    html = f"""<title>T</title><body class="has-sidebar"><div id="header">Site</div><div><a href=1>News</a> <a href=2>Sport and more</a></div>
        <div class="with-sidebar"><h1>Title</h1><div>{LONG}</div><div>Short.</div><div>{LONG}</div><div class="leftSidebar">{LONG}</div></div>
        <div class="cookie-notice">{LONG}</div></body>"""
    assert main_text(html) == f"Title\n{PARAGRAPH}\nShort.\n{PARAGRAPH}"


def test_menu_without_a_name_is_left_out_by_its_links():
    links = "".join(f"<a href={i}>A long name of page number {i}</a> " for i in range(20))
    assert main_text(f"<body><div>{links}</div><p>{LONG}</p><p>{LONG}</p>") == f"{PARAGRAPH}\n{PARAGRAPH}"


def test_many_unclosed_tags_and_a_long_page():
    page = "<b><i>" * 20_000 + "<p>word " * 50_000
    assert main_text(page) == "\n".join(["word"] * 50_000)


def test_table_of_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, "<p>a", None), (2, None, "<p>a", None), (None, "v", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=repr) == [(1, "u", ""), (2, None, "a"), (2, None, "a"), (None, "v", "")]
    assert extract_main_text(pages.limit(0)).collect() == []
