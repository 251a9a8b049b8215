"""Test that block classification keeps article text and removes boilerplate. All pages are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm.html_extraction import (
    BlockThresholds,
    BlockLabel,
    extract_main_text,
    resolve,
)
from tests.llm.corpus import frame

LONG_PARAGRAPH = " ".join(
    [
        "The river rose in the night, and it was not until morning that the town saw the damage."
    ]
    * 3
)
MEDIUM_PARAGRAPH = "Work on the bridge is to begin in the spring, as the council said at its last meeting."
KEYWORD_SPAM = "cheap flights hotels deals discounts vouchers coupons holidays insurance rentals cruises tickets"
HTML_FRAGMENTS = [
    *'<>/!-[&#;"= \n',
    "p",
    "article",
    "br",
    "script",
    "a",
    "x9",
    "<header><h1>",
]
NAV_LINKS_HTML = '<div><a href="/">Home</a> | <a href="/news">News</a></div>'


@pytest.mark.parametrize(
    "clutter",
    [
        f"<nav>{LONG_PARAGRAPH}</nav>",
        f"<aside><p>{LONG_PARAGRAPH}</p></aside>",
        f"<footer><p>{LONG_PARAGRAPH}</footer>",
        f'<div class="cookie-notice">{LONG_PARAGRAPH}</div>',
        f'<div id="topAd"><div>{LONG_PARAGRAPH}</div></div>',
        f'<section id="comments"><article><p>{LONG_PARAGRAPH}</p></article></section>',
        f"<form><label>{LONG_PARAGRAPH}</label><input><button>Send</button></form>",
        f'<script>var end = "</p>{LONG_PARAGRAPH}";</script><style>p {{ margin: 0 }}</style><!-- <p>{LONG_PARAGRAPH}</p> -->',
        f'<p style="display: none">{LONG_PARAGRAPH}</p>',
        NAV_LINKS_HTML,
    ],
)
def test_removes_boilerplate_before_within_and_after_article(clutter):
    page = f"<body>{clutter}<article><h1>Flood</h1><p>Brief.</p>{clutter}<p>{KEYWORD_SPAM}</p></article>{clutter}</body>"
    assert BlockThresholds().main_text(page) == f"Flood\nBrief.\n{KEYWORD_SPAM}"


def test_classifies_by_density_and_neighbours_without_markup_hints():
    blocks = [
        "Sign in",
        KEYWORD_SPAM,
        "<h2>Flood</h2>",
        LONG_PARAGRAPH,
        "It fell.",
        LONG_PARAGRAPH,
        MEDIUM_PARAGRAPH,
        "Print",
        NAV_LINKS_HTML,
        MEDIUM_PARAGRAPH,
        KEYWORD_SPAM,
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert BlockThresholds().main_text(page).split("\n") == [
        "Flood",
        LONG_PARAGRAPH,
        "It fell.",
        LONG_PARAGRAPH,
        MEDIUM_PARAGRAPH,
    ]


def test_drops_long_block_without_stop_words_between_good_blocks():
    assert (
        BlockThresholds().main_text(
            f"<p>{LONG_PARAGRAPH}<p>{KEYWORD_SPAM * 3}<p>{LONG_PARAGRAPH}"
        )
        == f"{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}"
    )


def test_uses_innermost_content_container_only_if_it_holds_most_text():
    nested_html = f'<div id="content"><p>{MEDIUM_PARAGRAPH}</p><div class="post"><p>{LONG_PARAGRAPH}</p></div></div>'
    assert BlockThresholds().main_text(nested_html) == LONG_PARAGRAPH
    assert LONG_PARAGRAPH in BlockThresholds().main_text(
        f'<div class="post-date">Monday</div><p>{LONG_PARAGRAPH}</p>'
    )


@pytest.mark.parametrize(
    ("labels", "good"),
    [
        ("GSG", "111"),
        ("GSB", "100"),
        ("BSSB", "0000"),
        ("GBNB", "1000"),
        ("GSNSB", "11100"),
        ("BNB", "010"),
    ],
)
def test_resolves_ambiguous_blocks_from_nearest_classified_neighbours(labels, good):
    labels_by_initial = {label.name[0]: label for label in BlockLabel}
    assert resolve(
        [labels_by_initial[initial] for initial in labels], BlockLabel.BAD
    ) == [digit == "1" for digit in good]


def test_handles_entities_whitespace_and_malformed_html():
    page = """<title>Tab</title><form><main class="has-sidebar"><header><h1>A &amp;amp; B</h1><p>Share</p></header>
        <p><b>caf&eacute;&nbsp; &#x1F600;\n  one<br>two<br> <br>th<i>re</i>e<p>1 &lt; 2</span></div>
        <![if odd]><ul><li>x<li>y <span class="ad">Buy</span></ul></main></form>"""
    assert (
        BlockThresholds().main_text(page)
        == "A &amp; B\ncafé 😀 one two\nthree\n1 < 2\nx\ny"
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_arbitrary_input_yields_trimmed_nonempty_lines(html):
    text = BlockThresholds().main_text(f"<article>{html}")
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_returns_one_row_per_page(spark):
    pages_schema = pa.schema(
        {"page_id": pa.int64(), "html": pa.string(), "text": pa.string()}
    )
    deeply_nested_html = "<div>" * 20_000 + "<article>" + "<p>😀" * 5_000
    rows = [(1, None, "old"), (1, ""), (None, NAV_LINKS_HTML), (2, deeply_nested_html)]
    actual = (
        extract_main_text(frame(spark, rows, pages_schema))
        .select("page_id", "text", "n_chars")
        .collect()
    )
    assert actual == [
        (1, "", 0),
        (1, "", 0),
        (None, "", 0),
        (2, "\n".join("😀" * 5_000), 9_999),
    ]
    assert extract_main_text(frame(spark, [], pages_schema)).collect() == []
