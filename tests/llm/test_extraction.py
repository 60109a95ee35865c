"""Tests for main text extraction from web pages. All pages are synthetic."""

import time

import pytest

from tests.support import create_df, collect_sorted_rows
from tillstream.llm.extraction import extract_text, extract_main_text

ENGLISH_PARAGRAPH = " ".join(
    ["The harbour was quiet in the morning, and the boats lay still at their moorings."]
    * 3
)
GERMAN_PARAGRAPH = " ".join(
    ["Die Boote lagen am Morgen still im Hafen, und der Wind kam von der See."] * 3
)
KEYWORDS = " ".join(["cheap flights hotels deals"] * 9)
MENU = (
    '<ul><li><a href="/">Home</a><li><a href="/news">All the news of the day</a></ul>'
)

PAGES = {
    "furniture around an article": (
        f"<title>Site</title><header>Site</header><nav>{MENU}</nav><div class='cookie-notice'>{GERMAN_PARAGRAPH}</div>"
        f"<article><header><h1>Title</h1></header><p>{ENGLISH_PARAGRAPH}<div class=ad>{GERMAN_PARAGRAPH}</div><p>End.</p>"
        f"<form>Sign up</form><section id=comments><article><p>{GERMAN_PARAGRAPH}</article></section></article>"
        f"<div>{GERMAN_PARAGRAPH}</div><aside>{GERMAN_PARAGRAPH}</aside><footer>&copy; us</footer>",
        ["Title", ENGLISH_PARAGRAPH, "End."],
    ),
    "densities alone": (
        f"<div>{MENU}</div><div>{KEYWORDS}</div><div>{ENGLISH_PARAGRAPH}</div><div><a href=x>{GERMAN_PARAGRAPH}</a>",
        [ENGLISH_PARAGRAPH],
    ),
    "short between good ones": (
        f"<div>{ENGLISH_PARAGRAPH}</div><div>Quite.</div><div>{GERMAN_PARAGRAPH}</div>",
        [ENGLISH_PARAGRAPH, "Quite.", GERMAN_PARAGRAPH],
    ),
    "short between bad ones": (
        f"{MENU}<div>Quite.</div>{MENU}<div>{ENGLISH_PARAGRAPH}</div><div>Imprint</div>",
        [ENGLISH_PARAGRAPH],
    ),
    "heading and last line": (
        f"{MENU}<h2>Title</h2><div><p>{ENGLISH_PARAGRAPH}<p>End.</div><p>Imprint",
        ["Title", ENGLISH_PARAGRAPH, "End."],
    ),
    "an article of short blocks": (
        "<p>Hello<article><h1>A</h1><p>B.</article><p>Bye",
        ["A", "B."],
    ),
    "links in an article": (
        f"<main><p>See <a href=x>this</a> now.</p>{MENU}</main>",
        ["See this now."],
    ),
    "references and spaces": (
        "<article><p> a&amp;b\n\t&lt;p&gt;&#233;&#xE8;<b>c</b>d<br>e",
        ["a&b <p>éècd e"],
    ),
    "two breaks": ("<article>a<br> <br>b", ["a", "b"]),
    "unseen text": (
        '<article><p>a<script>x="</p><p>"</script><style>p{}</style><!-- <p>c --><span hidden>h</span>b</article>',
        ["ab"],
    ),
    "a title above the marked part": (
        f"<div id=content><h1>Title</h1><div class=post-body><p>{ENGLISH_PARAGRAPH}</div><div>{GERMAN_PARAGRAPH}</div></div>",
        ["Title", ENGLISH_PARAGRAPH],
    ),
    "a teaser": (
        f"<div><h1>Title</h1><p>{ENGLISH_PARAGRAPH}</div>{MENU}<article>Also today</article>",
        ["Title", ENGLISH_PARAGRAPH],
    ),
    "an article within the article": (
        f"<article><p>{ENGLISH_PARAGRAPH}</p><article>{GERMAN_PARAGRAPH}</article></article>",
        [ENGLISH_PARAGRAPH],
    ),
    "a layout class": (
        f"<div class='page has-sidebar'><p>{ENGLISH_PARAGRAPH}</div>",
        [ENGLISH_PARAGRAPH],
    ),
    "a form around the page": (
        f"<form><nav>{MENU}</nav><div><h1>Title</h1><p>{ENGLISH_PARAGRAPH}</div><div id=comments>{GERMAN_PARAGRAPH}</div></form>",
        ["Title", ENGLISH_PARAGRAPH],
    ),
    "a wrapper named after its sidebar": (
        f"<div class=content-sidebar-wrap><article><h1>Title</h1><p>{ENGLISH_PARAGRAPH}</article><aside>{GERMAN_PARAGRAPH}</aside></div>",
        ["Title", ENGLISH_PARAGRAPH],
    ),
    "a wordy header": (
        f"<header><h1>Site</h1><p>{GERMAN_PARAGRAPH}</header><article>Short.</article>",
        ["Short."],
    ),
    "broken markup": (
        "</div><![odd[x]]><article><p><b>a</i><p>1 < 2 &am",
        ["a", "1 < 2 &am"],
    ),
    "nothing but boilerplate": (
        f"<nav>{MENU}</nav><footer>{ENGLISH_PARAGRAPH}</footer>",
        [],
    ),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_main_text(case):
    html, expected_blocks = PAGES[case]
    assert extract_main_text(html) == "\n".join(expected_blocks)


def test_fully_parses_page_with_many_unclosed_tags_in_linear_time():
    start_time = time.process_time()
    assert extract_main_text("<article>" + "<div><b>x</u>" * 30_000) == "\n".join(
        "x" * 30_000
    )
    assert time.process_time() - start_time < 10


def test_handles_null_empty_and_duplicate_pages(spark):
    rows = [
        (None, None, "old"),
        (1, "", None),
        *[(2, f"<p>{ENGLISH_PARAGRAPH}", "old")] * 2,
    ]
    pages_df = create_df(spark, rows, "page_id bigint, html string, text string")
    assert collect_sorted_rows(extract_text(pages_df), "page_id", "text") == [
        (None, ""),
        (1, ""),
        (2, ENGLISH_PARAGRAPH),
        (2, ENGLISH_PARAGRAPH),
    ]
    assert extract_text(pages_df.limit(0)).isEmpty()
