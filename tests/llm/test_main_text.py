"""Main text of pages with misleading names, loose markup and broken nesting."""

from __future__ import annotations

import time

import pytest

from lotlens.llm.main_text import main_text

LONG = "A paragraph of the article that goes on for a while, so that it is clearly text."


@pytest.mark.parametrize(("page", "text"), [
    (f"<article><h2 class='share-price'>Prices</h2><p>{LONG}</p><p class='promo-code-story'>{LONG}</p><div class='ad-slot'>Buy now</div></article>", ["Prices", LONG, LONG]),
    (f"<article><p>It is <a title=Bob's href=x>Bob</a> who wrote it. {LONG}</p><p>That's all.</p></article>", [f"It is Bob who wrote it. {LONG}", "That's all."]),
    (f"<article><p>{LONG}</p></article><div><p>Please sign in to read more of our stories.</p></div>", [LONG]),
    (f"<div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div><div id=discussion><p>Nice text indeed, I say.</p></div>", ["Title", LONG, LONG]),
    (f"<div><p>{LONG}</p><p>{LONG}</p></div><div class='user-reviews'><p>Five stars from me, it is a good read.</p></div>", [LONG, LONG]),
    (f"<div><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><article><p>A teaser.</p></article>", [LONG] * 3),
    (f"<article><p title='a > b' class=\"x>y\">{LONG}</p></article>", [LONG]),
])
def test_text_of_page(page, text):
    assert main_text(f"<html><body>{page}</body></html>") == "\n\n".join(text)


def test_broken_nesting_takes_no_time():
    start = time.monotonic()
    assert main_text("<span>" * 20_000 + "a" + "</b>" * 20_000 + "<p>b</p>" * 5_000).startswith("a\n\nb")
    assert main_text("<a b='c' " * 20_000) != ""
    assert time.monotonic() - start < 5
