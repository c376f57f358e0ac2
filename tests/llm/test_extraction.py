"""Tests for main-text extraction on synthetic pages, and for the minimum cut against brute-force search."""

import html
import random
import re
from itertools import combinations, compress, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweir.llm import extraction
from clickweir.llm.extraction import TextExtractor
from clickweir.llm.mincut import min_cut_source_side
from clickweir.llm.queries import page_texts
from tests.support import collect_tuples

FIRST_PARAGRAPH = "The river rose for three days and covered the lower meadows, as it has done in most springs on record."
SECOND_PARAGRAPH = "By Friday the ferry ran again, and the farmers began to count what the water had left behind."
ARTICLE_TEXT = f"Spring flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World news", "Sport")
)
COMMENT_HTML = (
    f"<p>{'I have lived here for years and never saw anything like it. ' * 9}</p>"
)
HTML_FRAGMENTS = "< > </ /> <p> </p> <li> <td> <b> </b> <h1> </div> <div <script> <!-- &# = ' x ;".split()
LAYOUTS = {
    "landmarks": f"""<header><h1>The Courier</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article><header>
        <h1>Spring flood</h1><span class="byline">By a reporter</span></header><p>{FIRST_PARAGRAPH}<aside>Read more.</aside>
        <div class="ad-slot">Buy boots today.</div><p>{SECOND_PARAGRAPH}<footer>Filed under weather</footer></article>
        <section id="comments"><article>{COMMENT_HTML}</article></section></main><footer>{COMMENT_HTML}</footer>""",
    "class names": f"""<body class="has-sidebar"><div id="cookieNotice">We store data.</div><div class="topNav">{NAV_LINKS_HTML}
        </div><div class="content-sidebar-wrap"><div class="post tag-social"><h1>Spring flood</h1>{BODY_HTML}</div>
        <div class="sidebar">About us.</div></div>""",
    "no hints": f"""<title>Spring flood - Courier</title><div><ul>{NAV_LINKS_HTML}</ul></div><div><h2>Spring flood</h2>{BODY_HTML}
        </div><div><div>Best boots</div></div><div>&copy; The Courier. All rights reserved.</div>""",
    "table in a form": f"""<form><table><tr><td>{NAV_LINKS_HTML}<td><h1>Spring flood</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}
        <td>Our other papers are worth reading.</table><button>Send</button></form>""",
    "meaningless names": f"""<title>Spring flood</title><div class="c1">{NAV_LINKS_HTML}</div><div class="c2"><div class="c3">
        <h2>Spring flood</h2><div><p>{FIRST_PARAGRAPH}</p></div><div><p>{SECOND_PARAGRAPH}</p></div></div><div class="c4">
        <div><b>A reader</b>{COMMENT_HTML}</div><div><b>Another</b>{COMMENT_HTML}</div></div></div>""",
    "headline outside": f"<h1>Spring flood</h1><article>{BODY_HTML}</article><div><p>Try our other papers.</p></div>",
}


@pytest.fixture(scope="module")
def learned(spark, shop_dir) -> TextExtractor:
    return TextExtractor.fit(spark.read.parquet(f"{shop_dir}/pages.parquet"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(learned, layout):
    assert learned != TextExtractor()
    assert (
        learned.extract(LAYOUTS[layout])
        == TextExtractor().extract(LAYOUTS[layout])
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a\n\t b&nbsp;&amp;amp; &#x1F600;&lt;p&gt; </p>",
            "a b &amp; \N{GRINNING FACE}<p>",
        ),
        ("<p>un<b>closed<p>next</b> one", "unclosed\nnext one"),
        (
            '<p>a<script>let s = "</p>no";</script><!-- <p>no --><style>p{}</style>b',
            "ab",
        ),
        (
            '<p title="x > y">1 < 2</p><p hidden>no</p><p style="display: none">no</p>',
            "1 < 2",
        ),
        ("<p>same</p><p>same</p>", "same\nsame"),
        ("<P>cut short</P><a href='", "cut short"),
    ],
)
def test_parses_markup_inside_article(markup, text):
    assert TextExtractor().extract(f"<article>{markup}") == text


def test_smoothing_keeps_low_scoring_line_between_content_blocks(monkeypatch):
    page = f'<div><p>{FIRST_PARAGRAPH}</p><p>See <a href="/map">the map</a> here</p><p>{SECOND_PARAGRAPH}</p></div>'
    assert (
        TextExtractor().extract(page)
        == f"{FIRST_PARAGRAPH}\nSee the map here\n{SECOND_PARAGRAPH}"
    )
    monkeypatch.setattr(extraction, "SMOOTHNESS", 0)
    assert TextExtractor().extract(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_min_cut_matches_brute_force_and_breaks_ties_by_smallest_source_side():
    rng = random.Random(1)
    for _ in range(300):
        node_scores = [rng.randint(-6, 6) for _ in range(rng.randint(0, 7))]
        edges = [
            (a, b, rng.randint(0, 5))
            for a, b in combinations(range(len(node_scores)), 2)
            if rng.random() < 0.4
        ]
        costs = {
            labels: sum(cost for a, b, cost in edges if labels[a] != labels[b])
            - sum(compress(node_scores, labels))
            for labels in product([False, True], repeat=len(node_scores))
        }
        assert tuple(min_cut_source_side(node_scores, edges)) == min(
            costs, key=lambda labels: (costs[labels], sum(labels))
        )


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_markup_yields_trimmed_non_empty_lines(fragments):
    text = TextExtractor().extract("<article>" + "".join(fragments))
    assert all(line and line == line.strip() for line in text.splitlines())


def test_handles_edge_case_and_very_long_pages(table):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
        *[(LAYOUTS["landmarks"], ARTICLE_TEXT)] * 2,
    ]
    cases.append((f"<article>{'<div>line' * 20_000}", "\n".join(["line"] * 20_000)))
    cases.append((f"<article>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"))
    pages_df = table("html string, expected string", cases)
    extracted_df = pages_df.select(
        TextExtractor.fit(pages_df).main_text("html"), "expected"
    )
    assert all(text == expected for text, expected in collect_tuples(extracted_df))


def test_fit_on_empty_input_returns_default_extractor(table):
    pages_df = table("html string", [])
    assert TextExtractor.fit(pages_df) == TextExtractor()
    assert pages_df.select(TextExtractor().main_text("html")).isEmpty()


def test_page_texts_match_article_elements(spark, shop_dir):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = collect_tuples(spark.read.parquet(f"{shop_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert sorted(collect_tuples(page_texts(spark, shop_dir))) == sorted(expected)
