"""Main text of made-up pages."""

from __future__ import annotations

import time

import pytest

from feedmart.llm.html_text import DEFAULT_WEIGHTS, WORD, extract_text, learn_weights, main_text, marked_article, sample_pages

STORY = "This is the story that the page tells at some length, with many words in a row."


@pytest.mark.parametrize(("page", "text"), [
    ("", ""),
    ("<html></html>", ""),
    (f"<nav><a href=x>Home</a><a>News</a></nav><article><h1>Title</h1><p>{STORY}<p>A &amp; B&nbsp;\n c<br>d</article><footer>&copy; us</footer>", f"Title\n{STORY}\nA & B c\nd"),
    (f"<div class='sidebar'><p>{STORY} {STORY}</p></div><main><p>{STORY}</p></main><div id=comments><p>{STORY}</p></div>", STORY),
    (f"<body><p>{STORY}</p><div class='ad-banner'>Buy now</div><p>{STORY}</p></body>", f"{STORY}\n{STORY}"),
    (f"<script>var a='<p>no</p>';</script><style>p{{}}</style><p>{STORY}<!-- <p>hidden --></p><form>Name <input> <button>Send</button></form>", STORY),
    (f"<p>un<b>closed</b> <i>tag {STORY}", f"unclosed tag {STORY}"),
    ("<p>1 < 2 and <p>3 > 2", "1 < 2 and\n3 > 2"),
    (f"<ul><li>{STORY}</li><li>{STORY}</li></ul><div class=\"cookie-notice\">{STORY}</div>", f"{STORY}\n{STORY}"),
    (f"<article><h1>Short headline here</h1><div class=share><a>A</a><a>B</a><a>C</a></div><p>{STORY}</p></article>", f"Short headline here\n{STORY}"),
    (f"<article><p>{STORY}</p><ul class=related>{'<li><a href=x>Other story</a></li>' * 9}</ul><p>The end.</p></article>", f"{STORY}\nThe end."),
    (f"<div><a href=x>Home</a></div><div><p>{STORY}</p><ul><li>Salt</li><li>Red wine</li></ul></div><div>Imprint</div>", f"{STORY}\nSalt\nRed wine"),
    (f"<article><h1>Title</h1><aside>{STORY * 20}</aside><section><p>{STORY}</p></section></article>", f"Title\n{STORY}"),
    (f"<div><ul><li><a>Home</a></li><li><a>News</a></li></ul><p>{STORY}</p></div>", STORY),
])
def test_main_text(page, text):
    assert main_text(page) == text


OTHER = "Readers write here what they think of the story, also at some length and in whole sentences."


@pytest.mark.parametrize("around", [
    '<div class="post-comments">{}</div>', '<section id="entry-comments">{}</section>', '<ol class="commentlist"><li>{}</li></ol>',
    '<div class="content-sidebar">{}</div>', '<div class="relatedPosts">{}</div>', '<article class="comment">{}</article>',
    '<div class="post comments">{}</div>', '<div class="story-banner-ad">{}</div>', "<div role=complementary>{}</div>", '<div id="rightSidebar">{}</div>',
    '<span class="ad"><span>{}</span> more</span>', "<aside>{}</aside>", "<form><p>{}</p></form>", '<div class="site-header"><h2>{}</h2></div>',
])
@pytest.mark.parametrize("page", [
    "<body><article><h1>Title</h1><p>{story}</p>{around}<p>End.</p></article></body>",
    '<body><div class="post"><h1>Title</h1><p>{story}</p><p>End.</p></div>{around}</body>',
    '<body>{around}<main class="content has-sidebar"><h1>Title</h1><p>{story}</p><p>End.</p></main></body>',
])
def test_parts_around_the_article_stay_out(page, around):
    assert main_text(page.format(story=STORY, around=around.format(f"{OTHER} {OTHER}"))) == f"Title\n{STORY}\nEnd."


@pytest.mark.parametrize("page", [
    "<article><header><h1>Title</h1><p>By a writer</p></header><p>{}</p></article>",
    '<div class="post"><div class="post-header"><h1>Title</h1><a>Share</a></div><p>{}</p></div>',
    '<body class="social"><form id="page"><nav>Menu</nav><main><h1>Title</h1><p>{}</p></main></form></body>',
    '<article class="post comments-open category-social tag-share"><h1 id="comments">Title</h1><p>{}</p></article>',
    '<div class="content sidebar-right"><h1>Title</h1><p>{}</p></div>',
    '<div class="widget-text-editor main"><h1>Title</h1><p>{}</p></div>',
])
def test_names_that_do_not_set_the_article_apart(page):
    assert main_text(page.format(STORY)) == f"Title\n{STORY}"


@pytest.mark.parametrize("part", ["<svg>", "<select>", "<script", "<!--", "<div>", "</x>", '<a "', "<form><article></form>", "<p class=comments>", "a <b>"])
def test_long_pages_take_linear_time(part):
    start = time.process_time()
    main_text(f"<p>{STORY}</p><x>" + part * (1_000_000 // len(part)) + '"')
    assert time.process_time() - start < 20


def test_column_with_nulls_and_long_pages(spark):
    long = "<p>" + "word <b>" * 50_000 + "</p>" + "<div" * 50_000
    rows = spark.createDataFrame([(1, None), (2, ""), (3, long)], "page_id long, html string")
    got = {r.page_id: r.text for r in rows.select("page_id", extract_text(rows.html).alias("text")).collect()}
    assert got[1] == "" == got[2] and got[3].startswith("word word")


def test_weights_are_learned_from_labelled_pages(spark):
    pages = [(f"<table><tr><td>menu {i}</td></tr></table><p>{STORY} {i}</p><dl><dd>end</dd></dl>", f"{STORY} {i}") for i in range(20)]
    weights = learn_weights(spark.createDataFrame(pages, "html string, text string"))
    assert weights[WORD] > 0 and weights["td"] < 0 and weights["dd"] < 0
    assert main_text(pages[0][0], weights) == pages[0][1]


def test_pages_that_mark_their_article_label_themselves(spark):
    assert marked_article(f"<nav>Home</nav><article><p>{STORY}<aside>Ad</aside><p>End</article>") == f"{STORY}\nEnd"
    assert marked_article("<article>a</article><article>b</article>") is None is marked_article("<p>a</p>")
    page = "<table><tr><td>Home</td><td>News</td></tr></table><article><p>{0}</p><p>{0}</p></article>"
    pages = spark.createDataFrame([(i, page.format(STORY)) for i in range(20)] + [(20, None), (21, "")], "page_id long, html string")
    weights = learn_weights(pages, text=None)
    assert weights["td"] < weights["p"] <= 0 < weights[WORD] and learn_weights(pages.limit(0), text=None) == DEFAULT_WEIGHTS
    assert sample_pages(pages, ["page_id"]).count() == 22 and sample_pages(pages, ["page_id"], 5).count() < 22
