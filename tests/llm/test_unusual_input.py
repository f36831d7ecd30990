"""Unusual texts, addresses, pages and vectors, made up for the tests."""

from __future__ import annotations

import time

import pytest

from settlewise.llm import language, neighbours, pages, urls


@pytest.mark.parametrize("text", ["²", "½ ①", "12 !?", "٣ _ ⅷ", ""])
def test_numbers_are_no_letters(text):
    assert language.trigram_vector(text) is None


def test_letters_of_any_script_are():
    assert all(language.trigram_vector(text) is not None for text in ("ª", "é½", "中", "ж²"))


def test_a_line_break_belongs_to_its_segment():
    assert urls._segments("/\nes/a\n") == ["/", "\nes/", "a\n"] and urls._segments("/en//") == ["/", "en/", "/"]


@pytest.mark.parametrize("piece", ["<a ", "<a '>'", '<a "', "<!x ", "</", "<script ", "<p class=", "<!--"])
def test_broken_pages_take_time_in_line_with_their_length(piece):
    started = time.perf_counter()
    pages.main_text(f"<p>{'Words before. ' * 20}</p>" + piece * (400_000 // len(piece)))
    assert time.perf_counter() - started < 10


LONG = "A sentence of the article that goes on for a while. " * 4


@pytest.mark.parametrize(("html", "text"), [
    (f"<p class=ad>Buy<p>{LONG}<p>The end.", f"{LONG.strip()}\n\nThe end."),
    (f"<p>{LONG}with a <span class='search-hit'>word</span> found</p>", f"{LONG}with a word found"),
    (f"<div><p>{LONG}</p><p class='social-note'>A note.</p></div>", f"{LONG.strip()}\n\nA note."),
    (f"<div class='widget'><p>{LONG}</p></div>", LONG.strip()),
])
def test_article_text_is_kept(html, text):
    assert pages.main_text(html) == text


def test_very_small_and_large_vectors_are_found(spark):
    rows = [(i, [x * scale for x in (1.0, 0.1 * i, 0.0)]) for i, scale in enumerate([1.0, 1e-200, 1e200, 5e-324, 1e308 / 2, 1e-310])]
    vectors = spark.createDataFrame(rows, "id long, v array<double>")
    from pyspark.sql import functions as F

    found = neighbours.search(vectors, F.col("id") < 3, neighbours.build_index(vectors, "id", "v"), "id", "v", k=2).collect()
    nearest = {r.query_id: r.id for r in found if r["rank"] == 1}
    assert set(nearest) == {0, 1, 2} and nearest[1] in (0, 2) and all(0 < r.score <= 1 + 1e-12 for r in found)


MENU = "<div><div><a href=/>Home</a></div><div><a href=/news>News</a></div><div><a href=/about>About us</a></div></div>"
NOTICE = "<div>We use cookies to improve your visit. <b>Fine</b></div>"


@pytest.mark.parametrize("article", [
    f"<div><h1>Head</h1><div>By A. Writer</div><p>{LONG}</p><p>{LONG}</p><p>The end.</p></div>",
    f"<div><div><h1>Head</h1></div><div>By A. Writer</div><div><p>{LONG}</p></div><div>{LONG}</div><div>The end.</div></div>",
])
def test_text_begins_at_the_surge_and_ends_at_the_dive_without_any_names(article):
    # Made-up page: menu and notice are plain elements beside the article.
    want = "\n\n".join(["Head", "By A. Writer", LONG.strip(), LONG.strip(), "The end."])
    assert pages.main_text(f"<body><div>{MENU}{NOTICE}{article}{NOTICE}{MENU}</div></body>") == want


def test_text_without_a_container_keeps_its_short_lines():
    html = f"<body>{MENU}<h1>Head</h1><p>By A. Writer</p><p>{LONG}</p><p>The end.</p><p><a href=/s>Source</a></p>{MENU}</body>"
    assert pages.main_text(html) == "\n\n".join(["Head", "By A. Writer", LONG.strip(), "The end.", "Source"])
