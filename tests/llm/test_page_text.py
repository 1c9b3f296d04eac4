"""Main text of pages: templates, odd pages, and the stored pages.

The pages are made up for the tests.
"""

from __future__ import annotations

import os
import re
from html import unescape

from cellwise.llm import page_text

PLAIN_TEMPLATE = """<html><head><title>t</title><style>p{{}}</style></head><body>
<div class="cookie-notice">We use cookies</div><header><h1>Site</h1><a href=/>home</a></header>
<div id="main-menu"><a href=1>one</a> <a href=2>two</a></div>
<div class="wrap"><div class="post"><h2>Title &amp; {n}</h2><div>{body}</div><div class="share">Share</div></div>
<div class="comments"><p>nice post</p></div><aside><p>Read also other things here</p></aside></div>
<form><p>Search</p></form><script>var t="</p>";</script><footer>&copy; us</footer></body></html>"""


def _pages(n: int) -> list[str]:
    return [
        PLAIN_TEMPLATE.format(n=i, body="".join(f"<p>Text {i}  number {k} <a href=x>link</a><br>next&nbsp;line</p>" for k in range(i + 2)))
        for i in range(n)
    ]


def test_wrapper_has_slots_groups_and_options():
    wrapper = page_text.page_wrapper("<body><h1>a</h1><p>b<p>c</body>")
    assert page_text.expression(wrapper) == "(body(h1(#) p(#)+))"
    other = page_text.page_wrapper("<body><h1>a</h1><ul><li>x</ul><p>b</body>")
    assert page_text.expression(page_text._merged(wrapper, other)) == "(body(h1(#) ul(li(#))? p(#)+))"
    pairs = page_text.page_wrapper("<body><h2>a</h2><p>b</p><h2>c</h2><p>d</p><h2>e</h2><p>f</p></body>")
    assert page_text.expression(pairs) == "(body((h2(#) p(#))+))"


def test_template_without_article(spark):
    pages = _pages(5)
    rows = [(i, "http://Made.up/x", p, "old") for i, p in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.main_text for r in page_text.with_main_text(df).collect()}
    for i in range(5):
        assert got[i] == "\n".join([f"Title & {i}", *(f"Text {i} number {k} link next line" for k in range(i + 2))])


def test_odd_pages(spark):
    article = "<article><h1>Head</h1><div class=ad>Buy</div><p>One <!-- <p>no</p> --> &lt;b&gt;<section class='reader comments'><p>hi</p></section></article>"
    rows = [
        (1, "http://a/", None), (2, "http://a/", ""), (3, None, article), (3, None, article), (4, "http://a/", article + "<p>outside"),
        (5, "http://b/", "<nav>only menus</nav>"), (6, "http://b/", "plain words < 5"), (7, "http://b/", "<script>unclosed <p>x</p>"),
        (8, "http://c/", "<p>" + "long text " * 50_000), (9, "http://d/", "</p></div><p title='a>b'>x\x00y"), (10, "http://d/", "<div>" * 300 + "deep"),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r.page_id, r.main_text) for r in page_text.with_main_text(df).collect())
    full = "Head\nOne <b>"
    assert got == [
        (1, ""), (2, ""), (3, full), (3, full), (4, full), (5, ""), (6, "plain words < 5"), (7, ""),
        (8, ("long text " * 50_000).strip()), (9, "x\x00y"), (10, "deep"),
    ]
    assert page_text.with_main_text(df.limit(0)).collect() == []


def test_stored_pages(spark, small_dir):
    """The article element of the stored pages, taken apart by hand."""
    pages = {r.page_id: r for r in spark.read.parquet(os.path.join(small_dir, "pages.parquet")).collect()}
    for r in page_text.page_texts(spark, small_dir).collect():
        inner = re.search(r"(?s)<article>(.*?)(</article>|$)", pages[r.page_id].html)[1]
        parts = [re.sub(r"<br>", " ", x) for x in re.split(r"</?(?:p|h1)>", inner)]
        lines = [" ".join(unescape(re.sub(r"</?b>", "", x)).split()) for x in parts]
        assert r.text == "\n".join(x for x in lines if x) and r.n_chars == len(r.text)


def test_text_beside_the_largest_part_stays():
    page = "<body><nav>menu</nav><div class=post><p>lead</p><div class=text><p>" + "long " * 50 + "</p></div><div class=more><p>second part</p></div></div></body>"
    slots = page_text.article_slots(page_text.page_wrapper(page))
    assert page_text.main_text(page, slots).split("\n") == ["lead", ("long " * 50).strip(), "second part"]


def test_layout_names_around_the_text_do_not_exclude_it():
    for tag in ("article", "div"):
        page = (
            f"<body class='right-sidebar'><div class='content with-sidebar'><{tag}><h1>Head</h1><p>Some longer text</p></{tag}>"
            "<div class=sidebar><p>Other</p></div></div></body>"
        )
        slots = page_text.article_slots(page_text.page_wrapper(page))
        assert page_text.main_text(page, slots) == "Head\nSome longer text"


def test_text_repeated_on_all_pages_is_left_out(spark):
    page = "<body><div class=box><p>Same words everywhere</p></div><div class=post><p>{0}</p></div></body>"
    own = [f"Text number {i} " + "and more " * 5 for i in range(6)]
    rows = [(i, "http://a/", page.format(x)) for i, x in enumerate(own)] + [(6, "http://a/", "")]
    rows += [(10 + i, "http://copies/", page.format(own[0])) for i in range(6)]
    got = {r.page_id: r.main_text for r in page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(7)] == [*map(str.strip, own), ""]
    assert {got[10 + i] for i in range(6)} == {"Same words everywhere\n" + own[0].strip()}


def test_unclosed_tags_end():
    """Made-up broken pages: thousands of open elements, and tags that never close."""
    import time

    deep = "<div>" * 5000 + "<p>deep text</p>" + "<div>more" * 50
    assert [t for _, t, _ in page_text.blocks(deep)] == ["deep text"] + ["more"] * 50
    assert page_text.align([page_text.page_wrapper(deep)], [page_text.page_wrapper(deep + "<p>end")])
    start = time.process_time()
    assert [t for _, t, _ in page_text.blocks("<p>text</p>" + "<a " * 50_000)][0] == "text"
    assert time.process_time() - start < 5


def test_what_follows_the_last_tag():
    texts = lambda html: [t for _, t, _ in page_text.blocks(html)]
    assert texts("<p>a</p> 1 < 2 <!-- x") == ["a", "1 < 2"] and texts("no tags < at all") == ["no tags < at all"]
    assert texts("<p>a<!-- b > c") == ["a"] and texts("<p>a<script> 1 > 2 ") == ["a"] and texts("<p>a<script>1</script> b") == ["a b"] and texts("") == []


def test_deeply_nested_pages_of_one_host(spark, scratch_dir):
    """Made-up pages with thousands of unclosed elements do not stop the others."""
    deep = "<html><body>" + "<div>" * 3000 + "<p>A long enough line of an article, number {}.</p>"
    rows = [(i, "http://deep.example/a", deep.format(i)) for i in range(3)] + [(9, "http://other.example/", "<article><p>Plain text.</p></article>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    got = {r.page_id: r.text for r in page_text.page_texts(spark, scratch_dir).collect()}
    assert got == {i: f"A long enough line of an article, number {i}." for i in range(3)} | {9: "Plain text."}


def _texts_of(spark, pages: list[str]) -> list[str]:
    df = spark.createDataFrame([(i, "http://a/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.main_text for r in page_text.with_main_text(df).orderBy("page_id").collect()]


def test_article_keeps_lines_that_all_pages_share(spark):
    for tag in ("article", "div class=post"):
        page = f"<body><div class=top>Daily</div><{tag}><p>The same opening line.</p><p>Report {{0}} {'goes on ' * 9}</p></{tag.split()[0]}></body>"
        got = _texts_of(spark, [page.format(i) for i in range(7)])
        assert got == [f"The same opening line.\nReport {i} {'goes on ' * 9}".strip() for i in range(7)]


def test_names_count_as_a_whole():
    page = (
        "<article><p>Head</p><p class='share-price'>Up 3</p><div class='alert-history'>None</div><div class='share-buttons'>Send</div>"
        "<ul class='comments-list'><li>first!</li></ul></article>"
    )
    assert page_text.main_text(page, page_text.article_slots(page_text.page_wrapper(page))) == "Head\nUp 3\nNone"


def test_place_in_the_wrapper_decides_between_elements_without_names(spark):
    """Made-up pages whose first and last paragraphs are the template's; only the alignment of pages shows it."""
    page = "<body><p>Welcome to us</p><div><h2>Title {0}</h2><p>Story {0} {1}</p></div><p>All rights kept</p></body>"
    pages = [page.format(i, "told at length " * (i + 3)) for i in range(4)]
    assert _texts_of(spark, pages) == [f"Title {i}\nStory {i} {'told at length ' * (i + 3)}".strip() for i in range(4)]
    assert _texts_of(spark, pages[:1])[0].startswith("Welcome to us\nTitle 0")


def test_columns_with_clashing_names(spark):
    rows = [(1, "http://a/", "<p>text", "x", "y", "z")]
    df = spark.createDataFrame(rows, "id long, url string, html string, page_host string, page_slots string, main_text string")
    assert [tuple(r) for r in page_text.with_main_text(df).collect()] == [(1, "http://a/", "<p>text", "x", "y", "text")]


def test_long_pages_without_a_pattern(spark):
    """Made-up pages of thousands of elements in no order keep every text, in a short wrapper."""
    import random

    def page(seed: int) -> tuple[str, list[str]]:
        rng = random.Random(seed)
        texts = [f"part {seed} {i}" for i in range(5_000)]
        return "<article>" + "".join(f"<{n}>{t}</{n}>" for t in texts for n in [rng.choice(["h2", "p", "ul", "pre", "table"])]) + "</article>", texts

    pages = [page(seed) for seed in range(3)]
    assert _texts_of(spark, [html for html, _ in pages]) == ["\n".join(texts) for _, texts in pages]
    whole = page_text._merged(page_text.page_wrapper(pages[0][0]), page_text.page_wrapper(pages[1][0]))
    assert len(page_text.expression(whole)) < 1_000
