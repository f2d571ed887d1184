"""Extraction of articles from pages that are made up for the test, and from the sample."""

import html
import re

from loadstone.llm import queries
from loadstone.llm.main_text import extract_main_text
from loadstone.llm.tables import SCHEMAS
from tests.llm.corpus import get_executed_plan, with_conflicting_columns
from tests.support import assert_rows, frame, sample_dir, read_stored_rows

LONG_PARAGRAPHS = [
    f"Paragraph {n}, which goes on, and on, {'and on ' * 20}to its end."
    for n in range(6)
]
HTML_PARAGRAPHS = [f"<p>{text}</p>" for text in LONG_PARAGRAPHS]
LINKS = "".join(
    f'<li><a href="/{n}">{text}</a>' for n, text in enumerate(LONG_PARAGRAPHS * 3)
)
BOILERPLATE = (
    f"<header>Site</header><nav>Menu</nav><aside>{HTML_PARAGRAPHS[5]}</aside><div class='top-ad'>Buy</div>"
    f"<div id=cookieNotice>Cookies</div><form>Name <input></form><div role=navigation>Up</div>"
    f"<section class='comments'>{HTML_PARAGRAPHS[5] * 9}</section><footer>Legal</footer><p hidden>Secret</p>"
    "<script>var a = '<p>no</p>';</script><style>p {}</style><!-- <p>no</p> -->"
)

# Case name -> (input HTML, expected text blocks).
CASES = {
    "null": (None, []),
    "empty": ("", []),
    "no markup": ("  just\ttext ", ["just text"]),
    "only surroundings": (f"<title>Title</title>{BOILERPLATE}", []),
    "short article": (
        f"{BOILERPLATE}<article><h1>Hi</h1><p>A.</article>",
        ["Hi", "A."],
    ),
    "surroundings inside": (
        f"<div>{HTML_PARAGRAPHS[0]}{BOILERPLATE}{HTML_PARAGRAPHS[1]}</div>",
        LONG_PARAGRAPHS[:2],
    ),
    "references": (
        "<p>a &amp;lt; b&#33; &euro;&nbsp; <i>c</i>d &am</p>",
        ["a &lt; b! € cd &am"],
    ),
    "open tags": (
        "<div><p><b>one<br>two<p>three<ul><li>4<li>5",
        ["one", "two", "three", "4", "5"],
    ),
    "stray tags": (
        "</div></b><![odd]><p title='a>b'>one</span></p>two",
        ["one", "two"],
    ),
    "links lose": (
        f"<div><ul>{LINKS}</ul></div><div>{HTML_PARAGRAPHS[0]}</div>",
        LONG_PARAGRAPHS[:1],
    ),
    "weak sibling": (
        f"<div>{HTML_PARAGRAPHS[0] * 5}</div><div>Weather today</div>",
        LONG_PARAGRAPHS[:1] * 5,
    ),
    "good siblings": (
        f"<h1>Top</h1>Login<div><div>{HTML_PARAGRAPHS[0]}{HTML_PARAGRAPHS[1]}{HTML_PARAGRAPHS[2]}</div></div>{HTML_PARAGRAPHS[3]}<div>{HTML_PARAGRAPHS[4]}</div>",
        ["Top", *LONG_PARAGRAPHS[:5]],
    ),
    "nested best": (
        f"<article><header><h1>Top</h1></header><div><div>{HTML_PARAGRAPHS[0] * 40}</div>End</div></article>",
        ["Top", *LONG_PARAGRAPHS[:1] * 40, "End"],
    ),
    "menu inside": (
        f"<article>{HTML_PARAGRAPHS[0]}<p><a href=x>Source</a></p>{HTML_PARAGRAPHS[1]}<ul>{LINKS}</ul></article>",
        [LONG_PARAGRAPHS[0], "Source", LONG_PARAGRAPHS[1]],
    ),
    "form around all": (
        f"<form>Search{BOILERPLATE}<main>{HTML_PARAGRAPHS[0]}</main>Send</form>",
        LONG_PARAGRAPHS[:1],
    ),
    "layout names": (
        f"<div class=content-sidebar-wrap><div role=main>{HTML_PARAGRAPHS[0]}{BOILERPLATE}</div>{HTML_PARAGRAPHS[1]}</div>",
        LONG_PARAGRAPHS[:1],
    ),
    "unclosed menu": (
        f"<nav>Menu<main>{HTML_PARAGRAPHS[0]}</main>",
        LONG_PARAGRAPHS[:1],
    ),
    "hidden main": (
        f"<div hidden><main>{HTML_PARAGRAPHS[1]}</main></div><div>{HTML_PARAGRAPHS[0]}</div>",
        LONG_PARAGRAPHS[:1],
    ),
    "tie": ("<article>one</article><article>two</article>", ["one"]),
    "very long": (
        f"<main>{HTML_PARAGRAPHS[0] * 20_000}</main>",
        LONG_PARAGRAPHS[:1] * 20_000,
    ),
    "very deep": ("<article>" + "<div>x" * 3000, ["x"] * 3000),
}


def test_extracts_main_text_from_synthetic_pages(spark):
    rows = [(None, name, page) for name, (page, _) in CASES.items()]
    pages_df = with_conflicting_columns(
        frame(spark, SCHEMAS["pages"], [*rows, rows[2]])
    )
    result_rows = extract_main_text(pages_df).collect()
    assert len(result_rows) == len(CASES) + 1
    for row in result_rows:
        assert row.text == "\n".join(CASES[row.url][1]), row.url


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(frame(spark, SCHEMAS["pages"], [])).collect() == []


def test_query_extracts_sample_articles_without_shuffle(spark):
    def extract_article_text(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    data_dir = sample_dir("sf0.01")
    expected = [
        (
            row["page_id"],
            row["url"],
            text := extract_article_text(row["html"]),
            len(text),
        )
        for row in read_stored_rows(data_dir, "pages")
    ]
    result_df = queries.page_texts(spark, data_dir)
    assert_rows(result_df, expected)
    plan = get_executed_plan(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
