"""Tests for main-text extraction across HTML layouts. All pages, including ads and comments, are synthetic."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest

from hazeline.llm import queries
from hazeline.llm.html_text import LineBlockConfig, extract_main_text
from tests.llm import corpora
from tests.llm.corpora import documents, random_words
from tests.support import assert_same_rows, collect_rows

FIRST, SECOND, CHAT = (
    " ".join(random_words(seed, n_words))
    for seed, n_words in ((1, 60), (2, 45), (3, 200))
)
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(12))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Short.</p><p>{SECOND}</p>"

LAYOUTS = {
    "semantic": f"""<header>Site</header><nav><ul>{LINKS}</ul></nav><main><p>You are here</p><article>
        <header><h1>Title</h1></header><p>{FIRST}</p><div class="ad-slot">Buy now</div><p>Short.</p><aside>Also</aside>
        <section><p>{SECOND}</p></section><form><p>Subscribe</p></form><footer>Tags</footer></article>
        <section id=comments><article><p>{CHAT}</p></article></section></main><footer>Imprint</footer>""",
    "classes": f"""<div id="header"><h1>Site</h1></div><div class='cookie-notice'>We use cookies.</div>
        <div class="page has-sidebar"><div>{ARTICLE_HTML}</div><div class=sidebar><p>{CHAT}</p></div></div>""",
    "unnamed": f"""<div><div>Site</div><ul>{LINKS}</ul></div><div>We use cookies.</div><div>{ARTICLE_HTML}</div>
        <div><p>Nice post!</p><p>I agree with all of it.</p></div><div>Imprint</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul></td><td>{ARTICLE_HTML}</td></tr><tr><td>Imprint</td></tr></table>",
    "flat": f"<p>Site</p><ul>{LINKS}</ul>{ARTICLE_HTML}<ul>{LINKS}</ul><p>Imprint</p>",
    "divs": f"<div><h1><a href=/>Title</a></h1><div>{FIRST}</div>Short.<br/><div>{SECOND}</div></div>Imprint",
    "long comments": f"<div><h1>Site</h1>Motto</div><div>{ARTICLE_HTML}</div><div><p>{CHAT}</p><p>{CHAT}</p></div>",
    "title apart": f"<div><h1>Title</h1><div><p>{FIRST}<p>Short.</p></div><ul>{LINKS}</ul><p>{SECOND}</p></div>Imprint",
    "page in a form": f"<form><div>Site</div><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "misnamed wrapper": f"<div class='sidebar-left'><main>{ARTICLE_HTML}</main><aside>{CHAT}</aside></div>",
    "teasers": f"<article>{ARTICLE_HTML}</article><article><h2>Next</h2><p>A teaser of a few words.</p></article>",
    "wrapper named as furniture": f"""<div>Site</div><div class='layout sidebar-left'><div class='widget Blog'>{ARTICLE_HTML}
        <div class=comments><p>{CHAT}</p></div></div><div class=widget><p>{CHAT}</p></div></div>""",
    "article named as furniture": f"<article class='post comments-open'>{ARTICLE_HTML}</article><p>Imprint</p>",
    "unclosed menu": f"<nav><ul>{LINKS}</ul><div>{ARTICLE_HTML}</div><footer>Imprint</footer>",
    "comments as articles": f"<article>{ARTICLE_HTML}</article>"
    + f"<article><p>{CHAT}</p></article>" * 9,
    "comments in the article": f"<article>{ARTICLE_HTML}<h2>2 Comments</h2><h4>Guest</h4><p>{CHAT}</p><p>Nice!</p></article>",
    "comments beside the text": f"<div>{ARTICLE_HTML}<div><h3>Kommentare (1)</h3><p>{CHAT}</p></div></div>",
    "many comments": f"<div>{ARTICLE_HTML}</div><h3>Comments</h3>"
    + f"<div><p>Guest</p><p>{CHAT}</p></div>" * 9,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>s='</p><p>x'</script></head>"
    page = f"{head}<BODY><!-- <p>note</p> -->{LAYOUTS[layout]}</BODY></html>"
    assert LineBlockConfig().main_text(page) == f"Title\n{FIRST}\nShort.\n{SECOND}"


def test_single_h2_is_used_as_headline():
    page = f"<div>Site</div><div><h2>Title</h2><p>{FIRST}</p></div><div><p>Nice!</p><p>{CHAT}</p></div>"
    assert LineBlockConfig().main_text(page) == f"Title\n{FIRST}"


def test_preserves_content_sections_even_if_titled_comments():
    sections = f"<section><h2>Comments</h2><p>{FIRST}</p></section><section><h2>Strings</h2><p>{SECOND}</p></section>"
    assert (
        LineBlockConfig().main_text(sections) == f"Comments\n{FIRST}\nStrings\n{SECOND}"
    )
    assert (
        LineBlockConfig().main_text(f"<p>{FIRST}</p><div><h2>More</h2>{SECOND}</div>")
        == f"{FIRST}\nMore\n{SECOND}"
    )


def test_excludes_boilerplate_with_its_own_headline():
    sidebar = f"<aside><h1>About</h1><p>{CHAT}</p></aside>"
    assert (
        LineBlockConfig().main_text(f"{sidebar}<div><h1>Title</h1><p>Short.</p></div>")
        == "Title\nShort."
    )
    assert (
        LineBlockConfig().main_text(
            f"<header><h1>Site</h1>Motto</header><div id=comments>{CHAT}</div>"
        )
        == ""
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b\n\t&lt;i&gt; &#233;&#x1F600;&nbsp;&amp;amp; </p>",
            "a&b <i> é😀 &amp;",
        ),
        (
            "<p>un<b>bro</b>ken, <a title='>' href=x>linked</a> and 1 < 2",
            "unbroken, linked and 1 < 2",
        ),
        (
            "<article><ul><li>one<li hidden>two<li>three</ul></span></article>",
            "one\nthree",
        ),
        ("no markup at all", "no markup at all"),
        ("<p>cut off</p><script>never ends", "cut off"),
        (f"<ul>{LINKS}</ul>", ""),
    ],
)
def test_handles_entities_inline_tags_and_malformed_markup(page, text):
    assert LineBlockConfig().main_text(page) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b>x</i>",
        '<a b="',
        "<!--",
        "<",
        "<p a=' ",
        "<nav><h1>x",
        "<h2>Comments</h2>",
    ],
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    LineBlockConfig().main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "<p>é😀</p>"),
        (3, f"<p>{FIRST}</p>" * 5000),
    ]
    pages = corpora.with_clashing_columns(documents(spark, rows, ("text", "html")))
    expected_texts = ["", "", "", "é😀", "\n".join([FIRST] * 5000)]
    actual = extract_main_text(pages).select("text", "n_chars", "key")
    assert_same_rows(
        collect_rows(actual), [(text, len(text), "mine") for text in expected_texts]
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_returns_article_element_text(spark, medium_data):
    expected = []
    for page_id, url, page in collect_rows(
        pq.read_table(f"{medium_data}/pages.parquet")
    ):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        collect_rows(queries.html_extraction(spark, medium_data)), expected
    )
