"""Tests for main text extraction on synthetic pages with various HTML layouts."""

import html
import re

import pytest

from tests.llm.support import create_documents_df
from tests.support.frames import read_rows, collect_tuples
from tierwatch.llm import queries
from tierwatch.llm.main_text import extract_main_text, main_blocks

LONG_PARAGRAPHS = [
    f"Paragraph {n} runs on, clause after clause, as articles do. It has a second sentence, too."
    for n in range(3)
]
ARTICLE = f"<h1>Title</h1><p>{LONG_PARAGRAPHS[0]}<p>Yes.<h2 id=social>More</h2><ul><li>One<li>Two</ul><p>{LONG_PARAGRAPHS[1]}<p>{LONG_PARAGRAPHS[2]}</p>"
EXPECTED = [
    "Title",
    LONG_PARAGRAPHS[0],
    "Yes.",
    "More",
    "One",
    "Two",
    LONG_PARAGRAPHS[1],
    LONG_PARAGRAPHS[2],
]
MENU = (
    "<ul>"
    + "<li><a href='/x'>A section of the site, with a long name.</a></li>" * 12
    + "</ul>"
)
COOKIE_NOTICE = "We use cookies, as everyone does. By reading on, you agree."
COMMENTS = (
    "<div class=c><div class=n>Reader</div><p>I read all of it, and I must say, I disagree. Sorry.</p></div>"
    * 9
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>"
    f"<section id=comments>{COMMENTS}</section></main><aside><p>{COOKIE_NOTICE * 9}</aside><footer>{COOKIE_NOTICE}</footer>",
    "named classes": f"<body class=sidebar><div class='page has-sidebar'><div class=cookie-bar>{COOKIE_NOTICE * 9}</div>"
    f"<div class='post comments-open'>{ARTICLE}<div class=ad>{COOKIE_NOTICE}</div></div><form><p>{COOKIE_NOTICE}</p></form></div>",
    "meaningless classes": f"<div class=a>{MENU}</div><div class=b><p>{COOKIE_NOTICE}</div><div class=w><div class=x>{ARTICLE}"
    f"</div><div class=y>{COMMENTS}</div></div><div class=z>© A site, 2025.</div>",
    "table": f"<table><tr><td class=l>{MENU}<p>See also.<td class=m>{ARTICLE}<tr><td class=f>© A site, 2025.</table>",
    "wrapped in a form": f"<form><div>{COOKIE_NOTICE}</div><div id=content>{ARTICLE}</div></form>",
    "bare": ARTICLE,
}


def extract_block_texts(page_html: str) -> list[str]:
    return [block.text for block in main_blocks(page_html)]


def test_extracts_article_blocks_from_sample_pages(spark, sample):
    expected = []
    for page_id, url, page_html in read_rows(sample, "pages"):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(collect_tuples(queries.page_texts(spark, sample))) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_block_texts(LAYOUTS[layout]) == EXPECTED


@pytest.mark.parametrize(
    ("inner", "expected"),
    [
        ("a&amp;b &lt;p&gt;&nbsp;&#x1F600;\n\t&amp;amp;", ["a&b <p> 😀 &amp;"]),
        (
            "un<B>bro</b>ken <a title='a>b' href=x>link</a> and 1 < 2",
            ["unbroken link and 1 < 2"],
        ),
        (
            "a<!-- <p> -->b<SCRIPT>var t = '</p>';</script>c<style>p{}</style><svg><text>no</text></svg>d",
            ["abcd"],
        ),
        ("one<br>two<span hidden>no</span><button>no</button>", ["one", "two"]),
        ("stray</div></i> ends<!-- never closed <p>no", ["stray ends"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=["references", "inline", "unseen", "breaks", "broken", "huge reference"],
)
def test_parses_markup_inside_block(inner, expected):
    assert extract_block_texts(f"<title>no</title><article><p>{inner}") == expected


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{COOKIE_NOTICE}</footer>": "",
        "no markup": "no markup",
        "<div class=a><p>Tie.</div><div class=b><p>Tie.</div>": "Tie.\nTie.",
        "<div>" * 20_000 + "deep": "deep",
        "<a " * 50_000: "",
        "<p>Long.</p>" * 30_000: "\n".join(["Long."] * 30_000),
    }
    pages_df = create_documents_df(
        spark,
        [(page_html, "mine") for page_html in [*expected] * 2],
        "html string, text string",
    )
    assert (
        collect_tuples(extract_main_text(pages_df), "html", "text")
        == [*expected.items()] * 2
    )
    assert collect_tuples(extract_main_text(pages_df.limit(0))) == []
