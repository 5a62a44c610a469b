"""Main text of pages whose markup misleads; all pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from tillroll.llm import html_blocks

STORY = "Plain words of the story go on and on until it ends here. " * 4
LINKED = 'The <a href="/mill">old mill</a> stands by the river and has been closed to all visitors since the flood.'
MENU = "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>"


@pytest.fixture(scope="module")
def tree(spark):
    return html_blocks.train_tree(spark)


def _text(markup: str) -> str:
    return " ".join(markup.replace('<a href="/mill">', "").replace("</a>", "").split())


@pytest.mark.parametrize(
    "opening, closing",
    [
        ('<div class="content has-sidebar"><article>', "</article></div>"),
        ('<main class="with-sidebar">', "</main>"),
        ('<article class="post comments-open">', "</article>"),
        ('<form id="aspnetForm"><div>', "</div></form>"),
        ('<form action="/"><article>', "</article></form>"),
        ("<article>", "</article>"),
    ],
)
def test_wrappers_keep_the_article(tree, opening, closing):
    page = f'{MENU}{opening}<p>{STORY}</p><p>{LINKED}</p><p title=\'it\'s\'>{STORY}</p>{closing}<div class="ad">Buy this now.</div><footer>(c) 2024</footer>'
    assert html_blocks.main_text(page, tree) == _text(f"{STORY} {LINKED} {STORY}")


def test_comments_stay_out_even_when_they_are_most_of_the_page(tree):
    comments = "".join(f'<article class="comment"><p>{STORY}</p></article>' for _ in range(9))
    page = f"{MENU}<article><h1>Title of it</h1><p>{STORY}</p></article><section class=comments>{comments}</section>"
    assert html_blocks.main_text(page, tree) == _text(f"Title of it {STORY}")


@pytest.mark.parametrize("piece", ["<a ", '<a b="', "<a b=\">\" ", "<", "<!-- ", "<script>"])
def test_broken_markup_is_read_in_linear_time(tree, piece):
    began = time.process_time()
    html_blocks.main_text(f"<p>{STORY}</p>" + piece * 100_000, tree)
    assert time.process_time() - began < 2
