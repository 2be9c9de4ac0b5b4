"""Main text of pages with common and odd layouts, all made up for the tests."""

from __future__ import annotations

import time

import pytest

from vaxcover.llm.html_text import main_text

STORY = "The story of the day is that it was a day as good as any other for all of the people in the town."
MORE = "It is not that they had to be there, but with the rain and the wind they were on the way to the inn."
NAV = "<nav><a href=/>Home</a> <a href=/b>News</a></nav>"
LINKS = "<ul><li><a href=x>Another story</a></li><li><a href=y>One more</a></li></ul>"


@pytest.mark.parametrize("body", [
    f"<div class='content with-sidebar'><h1>Title</h1><p>{STORY}<p>Short.<p>{MORE}</div>",
    f"<article class='post has-comments tags'><h1>Title</h1><p>{STORY}</p><p>Short.</p><p>{MORE}</p></article>",
    f"<article class='widget-post'><h1><a href=self>Title</a></h1><p>{STORY}</p><p>Short.</p><p>{MORE}</p></article>",
    f"<div class='page-widget'><h1>Title</h1><p>{STORY}</p><p>Short.</p><p>{MORE}</p></div>",
    f"<article><h1>Title</h1><p>{STORY}</p><p>Short.</p><p>{MORE}</p><div class='comments'><p>{MORE}</p><p>{MORE}</p><p>{MORE}</p></div></article>",
    f"<div><h1>Title</h1><p>{STORY}</p><p>Short.</p><p>{MORE}</p></div><div class=sidebar><p>{MORE}</p></div><div id=cookie-notice><p>{STORY}</p></div>",
    f"<article><h1>Title</h1><p>{STORY}</p><p>Short.</p><p>{MORE}</p><h3>Related</h3>{LINKS}</article><div><p>{STORY}</p></div>",
])
def test_articles_stay_whole(body):
    assert main_text(f"<body>{NAV}{body}<footer>{STORY}</footer></body>") == f"Title\n{STORY}\nShort.\n{MORE}"


def test_a_short_paragraph_after_links_stays():
    assert main_text(f"<article><p>{STORY}</p>{LINKS}<p>The end.</p></article>") == f"{STORY}\nThe end."


def test_other_languages_are_judged_by_length_and_links():
    text = "Wczoraj wieczorem mieszkańcy miasteczka spotkali się przy starym moście, aby wspólnie obejrzeć pokaz sztucznych ogni nad rzeką."
    assert main_text(f"{NAV}<div><p>{text}</p></div><div>{LINKS}</div>") == text


@pytest.mark.parametrize("piece", ["<a ", "<a x=\"", "</", "&#", "<div>", "<a b='"])
@pytest.mark.parametrize("end", ["", ">"])
def test_long_malformed_pages_take_linear_time(piece, end):
    begin = time.perf_counter()
    assert main_text(f"<p>{STORY}</p>" + piece * (300_000 // len(piece)) + end).startswith(STORY)
    assert time.perf_counter() - begin < 10
