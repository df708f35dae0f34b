"""Main text of pages made up for the tests."""

import time

import pytest

from caudal.llm.html_text import main_text, page_blocks


@pytest.mark.parametrize("html", [
    '<div class="content has-sidebar"><article><p>The story</article></div>',
    '<article class="post no-comments"><p>The story</article>',
    '<div class="pageWithSidebar"><main>The story</main></div>',
    '<div class="sidebar-left"><div>menu</div><article>The story<div class="ad">buy</div></article><p>more</div>',
    '<main class="post">The story</main><section id="comments"><article>me too</article></section>',
])
def test_names_around_an_article_do_not_remove_it(html):
    assert page_blocks(html) == [("The story", True)]


def test_names_of_boilerplate_remove_it():
    assert page_blocks('<p class="notice">x</p><div class="ad no-border">y</div><nav><article>z</article></nav>text') == [("text", False)]


def test_a_teaser_does_not_replace_the_body(spark):
    menu, teaser = "<div>Home News Sport Weather Travel Money Contact</div>", "<article>Read this too</article>"
    bodies = [" ".join(f"p{i}w{j}" for j in range(30)) for i in range(5)]
    pages = [(i, f"http://h.example/{i}", f"{menu}<div>{b}</div>{teaser}") for i, b in enumerate(bodies)]
    rows = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {i: f"{b}\n\nRead this too" for i, b in enumerate(bodies)}


def test_groups_of_a_large_host_share_their_boilerplate(spark):
    bodies = [" ".join(f"p{i}w{j}" for j in range(30)) for i in range(60)]
    note = "<div>Printed with kind permission of the daily example</div>"
    pages = [(i, f"http://h.example/{i}", f"<div>{b}</div>{note if i % 20 == 0 else ''}") for i, b in enumerate(bodies)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    for size in (2000, 3):
        assert {r.page_id: r.text for r in main_text(frame, pages_per_group=size).collect()} == dict(enumerate(bodies))


@pytest.mark.parametrize("html", [
    "<html><head><title>t</title><body><article>The story</article>",
    "<head><meta charset=utf-8><link rel=x><article>The story",
    "<head><title>t</title></head><main>The story<a href='x</main>",
])
def test_unclosed_elements_keep_the_story(html):
    assert page_blocks(html) == [("The story", True)]


@pytest.mark.parametrize("html", [
    "<a " * 100_000, "<a \"'" * 60_000, "<!x" * 100_000, "<div>" * 60_000 + "</p>" * 60_000, "<div title=\"" + "<p>" * 80_000,
])
def test_broken_pages_take_no_longer_than_others(html):
    started = time.process_time()
    page_blocks(html)
    assert time.process_time() - started < 5
