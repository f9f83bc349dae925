"""Main text of pages made up for the test."""

import pytest

from tillscope.llm.main_text import extract_main_text, main_text

MENU = '<div id="top-menu"><a href="1">Home</a> <a href="2">News</a></div>'
STORY = "<h1>Title</h1><p>First part, with <b>some</b> text&nbsp;&amp; more. It goes on.<p>Short.<br>End.</p><ul><li>one<li>two</ul>"
TEXT = "Title\nFirst part, with some text & more. It goes on.\nShort. End.\none\ntwo"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=x>only a menu</a></nav>", ""),
        ("plain text, no tags", "plain text, no tags"),
        (f"<header>Site</header>{MENU}<article>{STORY}<aside>See also</aside></article><footer>&copy; x</footer>", TEXT),
        (f"<body>{MENU}<div class='post'>{STORY}</div><div class='comments'><p>I like it, a lot. Yes.</p></div><div>Imprint</div>", TEXT),
        (f"<form><main>{STORY}</main><input><label>Name</label></form><script>var a = '</p><p>no';</script>", TEXT),
        (f"<article>{STORY}</article><!-- never closed <p>x</p>", TEXT),
        ("<article><p>Cut off, here. <a hre", "Cut off, here."),
        ("<article><header><h1>T</h1></header><p>Body, text.</p><section id=comments><article><p>No, no.</p></article></section></article>", "T\nBody, text."),
    ],
)
def test_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<div>", "<a <", "<!--", "<b></i>", "<li><a href=x>l</a>", "&"])
def test_long_odd_pages_take_linear_time(part):
    main_text(part * 20_000 + "<p>x, y.")


def test_rows_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "u", f"<article>{STORY}"), (1, "u", None), (None, None, "")], "page_id long, url string, html string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "u", TEXT), (1, "u", ""), (None, None, "")], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
