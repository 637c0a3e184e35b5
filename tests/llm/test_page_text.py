"""Main text of small made-up pages."""

import pytest

from ordersync.llm.htmltext import extract_main_text, main_text

LONG = "A paragraph of the article that is long enough to be read as text, with several words in it."


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<script>var a = '<p>no</p>'</script>", ""),
        (f"<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p><b>{LONG}<br><p>No.</article><footer>x</footer>", f"A & B\n\n{LONG}\n\nNo."),
        (f"<div class='sidebar'><p>{LONG}</p></div><div id=content><h2>Title</h2><p>{LONG}</p><p>End.</p></div>", f"Title\n\n{LONG}\n\nEnd."),
        (f"<main><p>{LONG}</p><form><p>{LONG}</p></form><section class='comments'><p>{LONG}</p></section></main>", LONG),
        (f"<article><header><h1>Head</h1></header><p>{LONG}\n  more&nbsp;text</p></article>", f"Head\n\n{LONG} more text"),
        ("<p>only this", "only this"),
        (f"<form><nav><a>Home</a></nav><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></form>", f"Title\n\n{LONG}\n\n{LONG}"),
        (f"<div class='site has-sidebar'><article><p>{LONG}</p></article><aside><p>{LONG}</p></aside></div>", LONG),
        (f"<div class=no-comments><div><p>{LONG}</p><p>{LONG}</p></div><div class=sidebar><p>{LONG}</p></div></div>", f"{LONG}\n\n{LONG}"),
        (
            f"<article><p>{LONG}</p><section class='share-price'><p>Up.</p></section><section class=ad-hoc><p>Two.</p></section>"
            f"<section id=related-work><p>{LONG}</p></section><p><label>A label.</label></p><output>Three.</output></article>",
            f"{LONG}\n\nUp.\n\nTwo.\n\n{LONG}\n\nA label.\n\nThree.",
        ),
        (
            f"<article><p>{LONG}</p><form><label>Mail</label></form><div class='box comment-list'><p>{LONG}</p></div>"
            f"<div id=siteFooter><p>{LONG}</p></div><div class=ad_2>Buy</div><div class='cookie-notice'>{LONG}</div></article>",
            LONG,
        ),
        (
            f"<div id=page><div class=top-nav><a>A</a></div><h1>Title</h1><p>{LONG}</p><div class=related-work><p>{LONG}</p></div>"
            f"</div><div class=reader-comments><p>{LONG}</p></div>",
            f"Title\n\n{LONG}\n\n{LONG}",
        ),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_all_rows_stay(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, f"<p>{LONG}</p>", "y"), (2, f"<p>{LONG}</p>", "y")], "page_id long, html string, text string")
    assert sorted(r["text"] for r in extract_main_text(pages).collect()) == ["", LONG, LONG]
    assert extract_main_text(pages.limit(0)).count() == 0
