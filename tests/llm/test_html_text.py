"""What of a page is text: attributes, visibility, numbering, and odd pages."""

from __future__ import annotations

import pytest

from optmargin.llm.html_text import extract, visible_text


@pytest.mark.parametrize(("page", "text"), [
    ('<p title="a hidden gem">seen</p>', "seen"),
    ('<p class="nav hidden md:block" data-hidden="1">seen</p>', "seen"),
    ("<p hidden>gone</p>left", "left"),
    ('<p HIDDEN="">gone</p>left', "left"),
    ("<p style=display:none>gone</p>left", "left"),
    ("""<p style="font-family:'A'; display : NONE">gone</p>left""", "left"),
    ('<p style="display:none; display:block">seen</p>', "seen"),
    ('<p title="style=display:none">seen</p>', "seen"),
    ('<div style="visibility:hidden">gone <b style="visibility:visible">seen</b> gone</div>', "seen"),
    ('<div style="display:none">gone <b style="visibility:visible">gone</b></div>left', "left"),
    ("<ol start=5><li>e<li>f</ol>", "5. e\n6. f"),
    ("<ol start=x><li>a</ol>", "1. a"),
    ("a < b <", "a < b <"),
])
def test_visible_text(page, text):
    assert visible_text(page) == text


def test_odd_pages(spark):
    long = "<p>word</p>" * 20_000
    rows = [(1, None, "old"), (2, "", "old"), (3, long, "old"), (3, long, "old")]
    found = extract(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted(len(r.text) for r in found) == [0, 0, 6 * 20_000 - 2, 6 * 20_000 - 2]
    assert extract(spark.createDataFrame([], "page_id long, html string")).count() == 0
