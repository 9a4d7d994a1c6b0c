"""Main texts of small invented pages."""

import itertools
import random

import pytest

from govlens.llm import pages

WEIGHT = {"": 0.7, "p": -0.01, "b": -0.01, "h1": -0.01, "div": -2.0, "a": -5.0, "li": -5.0, "article": -3.0}
TEXT = "<p>One &amp; two\n three&nbsp;four.</p><p><b>Left open five<br>six<br><p>Seven <em>ei</em>ght nine ten.</p>"
WANT = "One & two three four.\n\nLeft open five six\n\nSeven eight nine ten."


def test_declared_article():
    page = f"""<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href=x>Menu</a></ul></nav>
        <!-- c --><div class="ad">Buy this now, it is good and cheap for all of you.</div><article><h1>Top</h1>{TEXT}
        <div class="x comments"><p>I like it</p></div><p>End.</p></article><footer>&copy; all words of a footer</footer></body>"""
    assert pages.main_text(page, WEIGHT) == f"Top\n\n{WANT}\n\nEnd."


def test_undeclared_article():
    links = "<li><a href='/a'>Some words</a></li>" * 5
    page = f"<body><div><ul>{links}</ul></div><div>{TEXT}</div><div><ul>{links}</ul></div><aside>Other</aside>"
    assert pages.main_text(page, WEIGHT) == WANT


def test_marked_wrappers_are_entered():
    side = "<div class='sidebar'><p>Other things to read</p></div>"
    for start, end in (("<div class='layout has-sidebar'>", "</div>"), ("<form action=x>", "</form>"), ("<aside>", "</aside>")):
        assert pages.main_text(f"<body>{start}{side}<article>{TEXT}</article>{side}{end}</body>", WEIGHT) == WANT
    assert pages.main_text(f"<body><form><div>{TEXT}</div>{side}</form></body>", WEIGHT) == WANT
    teaser = "<aside><article><p>Read this too</p></article></aside>"
    assert pages.main_text(f"<body><div>{TEXT}</div>{teaser}</body>", WEIGHT) == WANT


def test_odd_pages(spark):
    assert [pages.main_text(x, WEIGHT) for x in (None, "", "<p", "<", "<script>x")] == ["", "", "", "<", ""]
    assert pages.main_text("just text " * 3, WEIGHT) == "just text just text just text"
    rows = [(1, "u", "<article><p>Some text.</article><nav>no</nav>", "t"), (1, None, None, None), (None, "u", "", "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted((r.row.text or "", r.text) for r in pages.extract_text(frame).collect()) == [("", ""), ("t", "Some text."), ("x", "")]
    assert pages.extract_text(frame.limit(0)).count() == 0


@pytest.mark.parametrize(("start", "end"), [
    ("<h2 id='related-work'>", "</h2>"), ("<section id='search-trees'>", "</section>"), ("<p class='long-form'>", "</p>"),
    ("<p><a href=/p?id=share>", "</a></p>"), ("<p data-id='notice'>", "</p>"), ("<p title=\"class='ad'\">", "</p>"), ("<div class='formula addition'>", "</div>")])
def test_names_that_only_look_like_marks(start, end):
    assert pages.main_text(f"<article>{TEXT}{start}Kept words{end}</article>", WEIGHT) == f"{WANT}\n\nKept words"


@pytest.mark.parametrize("start", ["<div class='x ad'>", "<div class=site-footer>", "<ul id='comments'>", "<div role=navigation>", "<div CLASS='Cookie-Banner'>",
                                   "<section class='related-posts'>", "<div id=comment-list>", "<p class='notice'>"])
def test_marks(start):
    tag = start[1:].split()[0]
    assert pages.main_text(f"<article>{TEXT}{start}Other words</{tag}></article>", WEIGHT) == WANT


def test_best_region_equals_a_search_over_all():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.choice([-3, -1, -1, 0, 1, 2]) for _ in range(rng.randint(0, 12))]
        sums = {(a, b): sum(scores[a:b]) for a, b in itertools.combinations(range(len(scores) + 1), 2)}
        found = pages.best_region(scores)
        assert (sums[found] if found else 0) == max([0, *sums.values()])


def test_declared_articles_are_found_by_the_sum(spark, small_dir):
    rows = spark.read.parquet(small_dir + "/pages.parquet").limit(60).collect()
    counts = {}
    for batch in pages.learn([pages.pa.record_batch([pages.pa.array([r.html for r in rows])], ["html"])]):
        counts = {(r["tag"], r["inside"]): r["n"] for r in batch.to_pylist()}
    weight, kept, words = pages.weights(counts), 0, 0
    for r in rows:
        full = pages.main_text(r.html, weight).split()
        # The same page without the declaration: the region must be found by its words and tags alone.
        plain = pages.main_text(r.html.replace("<article>", "<div>").replace("</article>", "</div>"), weight).split()
        kept, words = kept + len(plain), words + len(full)
        assert " ".join(plain) in " ".join(full)
    assert kept > 0.98 * words
