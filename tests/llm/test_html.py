"""Main text of small pages made up for the test, and of the sample pages that mark theirs."""

import html
import os
import re

from belated.llm.html import count_tags, extract_text, main_text, tag_scores

STORY = "<p>One <i>two</i>three &amp; four&nbsp;five six seven eight nine ten eleven twelve.</p>"


def test_boilerplate_goes():
    scores = tag_scores(count_tags([f"<body><nav><a>x</a></nav><article>{STORY}</article></body>"] * 50))
    text = "One twothree & four five six seven eight nine ten eleven twelve."
    page = (f"<html><head><title>A title</title><script>var a = '<p>no</p>';</script></head><body><header>Site</header>"
            f"<div id='cookie-notice'>We use cookies</div><div><h1>Head</h1>{STORY}<aside>Side <b>words</b></aside>"
            f"<form><label>Mail</label></form>{STORY}</div><section class=comments><p>{'bad words ' * 90}</section></body>")
    assert main_text(page, scores) == f"Head {text} {text}"
    for odd in ("", "<!-- open", "<p", "<script>x", "</p></p>", "<div class='open", "<nav>only menu</nav>"):
        assert main_text(odd, scores) == ""
    assert main_text("no markup &lt;b&gt;", scores) == "no markup <b>"


def test_layout_around_the_text_stays():
    pages = [
        "<body><div id=page><main>{}</main></div><div>Other</div></body>",
        "<body class='has-sidebar'><div><section><article>{}</article></section></div><div>Other</div></body>",
        "<body><div class='menu-page'><article class='post comment-open'>{}</article></div><div>Other</div></body>",
        "<body><form id=form><div class=with-sidebar><main><div>{}</div></main></div></form><div>Other</div></body>",
        "<body><div class=wide><div>{}</div></div></body>"]
    text = "One twothree & four five six seven eight nine ten eleven twelve."
    scores = tag_scores(count_tags([page.format(STORY * 9) for page in pages[:2]] * 500))
    for page in pages:
        assert main_text(page.format(STORY * 9), scores) == " ".join([text] * 9)
    # Comments and teasers can be articles, too.
    more = (f"<section id=comments><article class=comment-body>{STORY * 20}</article></section>"
            f"<aside><article>{STORY}</article></aside>")
    for page in pages[:2]:
        page = page.replace("</div><div>Other", more + "</div><div>Other")
        assert main_text(page.format(STORY * 9), scores) == " ".join([text] * 9)


def test_marked_article_wins_over_longer_text_beside_it():
    scores = tag_scores(count_tags([f"<body><nav><a>x</a></nav><article>{STORY}</article></body>"] * 500))
    story, other = "word " * 60, f"<div>{'other ' * 70}</div>"
    for page in (f"<body>{other}<article>{story}</article></body>", f"<body><article>{story}</article>{other}</body>",
                 f"<body>{other}<main><p>{story}</p></main>{other}</body>"):
        assert main_text(page, scores) == story.strip()
    # A small teaser beside a long text without a mark is not the main text.
    assert main_text(f"<div>{story * 9}</div><div><article>Read more here</article></div>", scores) == (story * 9).strip()
    assert main_text(f"<body><article>{story * 3}</article><p>x</p><article>{story * 3}</article></body>", scores) \
        == f"{story * 3}x {story * 3}".strip()


def test_names_of_whole_pages_and_headlines():
    scores = tag_scores(count_tags([f"<body><nav><a>x</a></nav><article>{STORY}</article></body>"] * 500))
    story = ("word " * 60).strip()
    assert main_text(f"<body><div class='form-page'><p>{story}</p></div></body>", scores) == story
    assert main_text(f"<body><header>Site</header><article><header><h1>Head</h1></header><p>{story}</p></article></body>",
                     scores) == f"Head {story}"


def test_sample_pages(spark, data):
    pages = spark.read.parquet(os.path.join(data, "pages.parquet"))
    rows = extract_text(pages).collect()
    for row in rows:
        marked = re.search(r"<article>(.*?)(?:</article>|$)", row.html, re.S)
        blocks = re.sub(r"<[^>]*(?:>|$)", " ", re.sub(r"</?b>", "", marked[1]))
        assert row.text == " ".join(html.unescape(blocks).split()) and row.n_chars == len(row.text)
    odd = spark.createDataFrame([(1, None, "x"), (None, "", "y")], "page_id long, html string, text string")
    assert [(r.text, r.n_chars) for r in extract_text(odd).collect()] == [("", 0)] * 2
    assert extract_text(pages.limit(0)).count() == 0
