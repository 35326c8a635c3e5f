from __future__ import annotations

import random

import pytest

from crease.llm.main_text import ENOUGH, SURGE, WINDOW, article_span, extract_main_text, main_text

# Pages made up for these tests.
MENU = "<nav><ul><li><a href='/a'>Home</a></li><li>Menu words</li></ul></nav>"
FOOTER = "<footer>&copy; Somebody, all rights reserved, and more words than the article</footer>"


def test_article_is_kept_whole_and_nothing_else():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    {MENU}<!-- ad --><div class="ad">Buy this now, it is cheap, it is good, it is here.</div>
    <article><h1>Head  line</h1><p><b>First &amp; only.<br>Same block</b><p>Hi.</p><aside>See also</aside>
    <div class="ad box">Buy</div><ul><li>One</li><li><a href=x>Two</a></li></ul></article>
    <div id="comments"><p>A reader says a lot of words here, more than the article has in all of its lines.</p></div>
    {FOOTER}</body></html>"""
    assert main_text(page) == "Head line\n\nFirst & only. Same block\n\nHi.\n\nOne\n\nTwo"


def test_article_without_its_element_is_found_by_the_surge():
    links = "".join(f"<li><a href='/{i}'>Topic number {i}</a></li>" for i in range(9))
    page = f"<body><div><ul>{links}</ul></div><div><h2>Title</h2><p>Long text of the article.</p><p>End.</p></div>{FOOTER}"
    assert main_text(page) == "Title\n\nLong text of the article.\n\nEnd."


@pytest.mark.parametrize("block", ["p", "div"])
def test_adverts_inside_a_plain_article_do_not_end_it(block):
    first, second = f"<{block}>First half of it.</{block}>", f"<{block}>The second half.</{block}>"
    parts = "<div class='ad'>Buy</div><aside>See also</aside><form>Write to us</form><div class='ad'>Buy</div>"
    for around in ("div", "article"):
        page = f"<body><div>Slogan</div>{MENU}<{around}><h2>Title</h2>{first}{parts}{second}</{around}>{FOOTER}"
        assert main_text(page) == "Title\n\nFirst half of it.\n\nThe second half."


@pytest.mark.parametrize(
    "around",
    [
        "<div class='layout has-sidebar'><article>{}</article>{}</div>",
        "<article class='post share'>{}</article>{}",
        "<main><article class='post share'>{}</article></main>{}",
        "<div class='page has-sidebar'><div>{}</div>{}</div>",
    ],
)
def test_marked_wrappers_of_the_article_are_kept(around):
    text = "<h1>Title</h1><p>A text that is longer than all that stands beside it on this page.</p>"
    comments = "<div id='comments'><article class='comment'><p>A reader's words.</p></article></div>"
    page = f"<body>{MENU}{around.format(text, '<div class=sidebar>Other words</div>' + comments)}{FOOTER}"
    assert main_text(page) == "Title\n\nA text that is longer than all that stands beside it on this page."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("no markup", "no markup"),
        ("<p>a < b &lt;p&gt; &am", "a < b <p> &am"),
        ("<article><p>Cut off in a tag<foo", "Cut off in a tag"),
        ("<article><p>Open script<script>var a = 1;", "Open script"),
        ("<nav>only a menu", ""),
        ('<p title="a > b">quoted</p>', "quoted"),
    ],
)
def test_broken_pages(page, text):
    assert main_text(page) == text


def test_long_broken_pages_take_linear_time():
    assert main_text("<a href='" * 100_000) == ""
    assert main_text("<div class='ad'>" * 50_000 + "word") == "word"
    assert len(main_text("<article>" + "<p>word</p>" * 50_000)) == 6 * 50_000 - 2


def test_odd_rows(spark):
    rows = [(1, "u", "<p>x</p>"), (1, "u", "<p>x</p>"), (None, None, None), (2, "v", "")]
    pages = spark.createDataFrame([(*r, "mine") for r in rows], "page_id long, url string, html string, text string")
    found = sorted((r.page_id or 0, r.url or "", r.text) for r in extract_main_text(pages).collect())
    assert found == [(0, "", ""), (1, "u", "x"), (1, "u", "x"), (2, "v", "")]
    assert extract_main_text(pages.limit(0)).count() == 0


ARTICLE = "<h1>Title</h1><p>The first paragraph says what happened in the town last night.</p><p>Then more follows.</p><p>End.</p>"
TEXT = "Title\n\nThe first paragraph says what happened in the town last night.\n\nThen more follows.\n\nEnd."


@pytest.mark.parametrize(
    "page",
    [
        f"<div>Home</div><div>News</div><div>Sport</div><div>{ARTICLE}</div>All rights reserved",
        f"<div>Home</div><div>News</div><div>Sport</div><div>{ARTICLE}</div><p>All rights reserved</p>",
        f"<div class=topbar>Log in to your account</div><div>{ARTICLE}</div><div class=colophon>Copyright Acme</div>",
        f"<div id=page><div>Home</div><div>News</div><div>{ARTICLE}</div><div><div>Copyright Acme</div></div></div>",
        f"<main><div>Home</div><article>{ARTICLE}</article><div>Copyright Acme</div></main>",
        f"<div>Home</div><article><header>{ARTICLE[:14]}</header>{ARTICLE[14:]}</article>",
        f"<div>Home</div><div>{ARTICLE.replace('<p>', '<div>').replace('</p>', '</div>')}</div><div>Copyright Acme</div>",
    ],
)
def test_unmarked_menus_and_footers_are_below_the_surge(page):
    assert main_text(f"<body>{page}</body>") == TEXT


def test_a_mark_has_to_be_what_the_name_is_about():
    price = '<p class="share-price">Shares rose to 12.</p>'
    page = f'<article>{ARTICLE}{price}<div class="ad-box">Buy</div><div class="share-buttons">Tell a friend</div></article>'
    assert main_text(page) == f"{TEXT}\n\nShares rose to 12."


def test_span_equals_a_search_over_all_spans():
    draw = random.Random(5)
    for _ in range(2_000):
        sizes = [draw.choice([0, 0, 1, 5, 40, 90]) for _ in range(draw.randrange(12))]
        levels = [size and draw.choice([size, size, 100]) for size in sizes]
        surge = min(SURGE * max(levels, default=0), ENOUGH)
        best, most = (0, 0), 0
        for i in range(len(sizes)):
            for j in range(i + 1, len(sizes) + 1):
                dives = any(not any(sizes[k : k + WINDOW]) for k in range(i, j - WINDOW + 1))
                ends = min(levels[i], levels[j - 1])
                if ends and ends >= surge and not dives and sum(sizes[i:j]) > most:
                    best, most = (i, j), sum(sizes[i:j])
        assert article_span(sizes, levels) == best
