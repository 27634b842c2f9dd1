"""Blocks of odd pages, and a field learned from a few made-up pages."""

import time

import pytest

from tessera.llm.html import extract_main_text, fit_field, page_blocks


def texts(page):
    return [t for t, _ in page_blocks(page)]


def test_blocks_of_odd_pages():
    assert texts("") == texts("<div></div>") == []
    assert texts("a &lt;b&gt;\n &amp; <b>c</b>d<br>e<p>f<p>g") == ["a <b> & cd e", "f", "g"]
    assert texts('<title>t</title><script>var t="</p>";</script><!-- x > y --><p title="a>b">1 < 2') == ["1 < 2"]
    assert texts("<ul><li>one<li>two</ul></div></p>end &#233; &unknown;") == ["one", "two", "end é &unknown;"]
    assert len(texts("<div>" * 3000 + "deep" + "<p>x" * 3000)) == 3001


def test_tags_that_never_close():
    assert texts("<div <p>a</p><p class='x' b</p>c <b") == ["a", "c"]
    assert texts('<p title="a>b">c</p><p title="d>e') == ["c", "e"]
    assert texts("a<!doctype") == ["a"]


@pytest.mark.parametrize("piece", ["<div ", "<a href='", '<p class="x" ', "<!x ", "</p", "<b><i", "<div class=x>", "<script", '<"', "<x a='\""])
def test_broken_pages_take_linear_time(piece):
    started = time.process_time()
    page_blocks(piece * (1_000_000 // len(piece)))
    page_blocks("<div>" * 100_000 + "</p>" * 100_000 + piece)
    assert time.process_time() - started < 5


def page(i, box):
    lines = [f"Paragraph {j} of page {i}, which goes on." for j in range(i % 4 + 1)]
    body = "".join(f"<p>{x}</p>" for x in lines)
    html = f'<nav><li><a href="/">Home {i}</a></li></nav>{box}{body}</div><div class="ad">Buy {i}.</div><footer>© {i}</footer>'
    return html, "\n".join(lines)


def test_main_text_of_unseen_pages(spark):
    examples = [page(i, "<div class='story'>") for i in range(40)]
    field = fit_field(examples)
    for i in range(50, 60):
        html, want = page(i, "<div class='other'>")
        assert field.main_text(html) == want
    pages = spark.createDataFrame([(1, "u", None), (2, None, page(7, "<div>")[0]), (2, None, "")], "page_id bigint, url string, html string")
    labelled = spark.createDataFrame(examples, "html string, main_text string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(pages, labelled).collect())
    want = page(7, "<div>")[1]
    assert got == [(1, "", 0), (2, "", 0), (2, want, len(want))]
    assert extract_main_text(pages.limit(0), labelled).count() == 0
    assert {r.text for r in extract_main_text(pages, labelled.limit(0)).collect()} == {""}
