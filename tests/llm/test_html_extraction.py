"""Test block parsing, the decision tree and main-text extraction on unseen pages. All pages are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewmart.llm import queries
from reviewmart.llm.decision_tree import fit_tree, predict
from reviewmart.llm.html_blocks import text_blocks
from reviewmart.llm.html_extraction import (
    Fragment,
    block_features,
    extract_main_text,
    labelled_blocks,
    labelled_fragments,
    train_block_tree,
)
from tests.compare import collect_tuples
from tests.llm.texts import make_text

FIRST = make_text(45, 1)
SECOND = make_text(30, 2)
CHAFF = make_text(25, 3)
NAV_HTML = "<ul><li><a href='/a'>One</a><li><a href='/b'>Two more</a></ul>"
ARTICLE_HTML = f"<h1>Title here</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_BODY_HTML = ARTICLE_HTML.partition("</h1>")[2]
COMMENTS_HTML = (
    f"<h3>Two voices</h3>{f'<div class=k7><b>Ann</b><p>{CHAFF}</p></div>' * 2}"
)
TEASER_HTML = (
    f"<article><h3><a href='/t'>Other story</a></h3><p>{make_text(14, 4)}</p></article>"
)
LAYOUTS = [
    f"<header><h1>Site</h1>{NAV_HTML}</header><article>{ARTICLE_HTML}</article><footer>{CHAFF}</footer>",
    f"<main>{ARTICLE_HTML}<div class='reader-comments'><article><p>{CHAFF}</p></article></div></main>",
    f"<div class='cookie-notice'>{CHAFF}</div><div id='post'>{ARTICLE_HTML}</div><div class='sideBar'>{CHAFF}</div>",
    f"<div>{NAV_HTML}</div><div>Buy now and save</div><div>{ARTICLE_HTML}</div><div>{NAV_HTML}</div><div>Small print</div>",
    f"<form><div>{CHAFF}</div><div role=main>{ARTICLE_HTML}<aside>{CHAFF}</aside><form>Your name</form></div></form>",
    f"<table><tr><td>{NAV_HTML}<td>{ARTICLE_HTML}<td>Advertise with us</table>",
    f"<article>{ARTICLE_HTML}<p style='display: none'>{CHAFF}<p><a href='/more'>Read on</a></article><p>{CHAFF}",
    f"{NAV_HTML}<main><article>{ARTICLE_HTML}</article><section>{COMMENTS_HTML * 3}</section></main>",
    f"{NAV_HTML}<main><h1>Title here</h1><article>{ARTICLE_BODY_HTML}</article><div class=k2><p>{CHAFF}</p></div></main>",
    f"{NAV_HTML}<article>{ARTICLE_HTML}<article><p>{CHAFF}</p></article><article><p>{CHAFF * 5}</p></article></article>",
    f"{NAV_HTML}<article><h1>Title here</h1><div itemprop=articleBody>{ARTICLE_BODY_HTML}</div></article><div>{TEASER_HTML * 3}</div>",
    f"<div>{NAV_HTML}</div><div class=k1>{ARTICLE_HTML}</div><div class=k2>{TEASER_HTML * 4}</div>",
    f"<div class='page sidebar-left'>{NAV_HTML}<div class=k1>{ARTICLE_HTML}</div><div class=sidebar>{CHAFF}</div></div>",
    f"{NAV_HTML}<article class='post comments-open'>{ARTICLE_HTML}</article><div id=comments>{COMMENTS_HTML}</div>",
    f"<div>{NAV_HTML}</div><div class=k1><h1>Title here</h1><div class=k2>{ARTICLE_BODY_HTML}</div></div><div>Small print</div>",
    f"<div>{NAV_HTML}</div><div class=k1>{ARTICLE_HTML.replace('<p>', '<div class=k3>').replace('</p>', '</div>')}</div>"
    f"<div class=k4>{CHAFF}</div>",
    f"<div>{NAV_HTML}</div><div><h1>Title here</h1><section><p>{FIRST}</p></section>"
    f"<section><h2>Short.</h2><p>{SECOND}</p></section></div><div>Small print</div>",
    f"<div>{NAV_HTML}</div><div class=k1>{ARTICLE_HTML}</div><div class=k2>{COMMENTS_HTML}<div class=k7><p>{CHAFF * 2}</div></div>",
]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t word<br>next<p>other", ["a bold word next", "other"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F642;&nbsp;&copy &nope;",
            ["<p> &amp; é🙂 © &nope;"],
        ),
        (
            "<script>if (a<b) w('</p>x')</script>one<STYLE>p{}</STYLE ><!-- <p>no -->two",
            ["onetwo"],
        ),
        ("<a title='a > b' href=x>link</a> 1 < 2 <3", ["link 1 < 2 <3"]),
        (
            "<!DOCTYPE html><title>no</title></div>loose<hr>end<p class='cut",
            ["loose", "end"],
        ),
        ("kept<script>never closed <p>text", ["kept"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=[
        "inline",
        "references",
        "raw text",
        "brackets",
        "stray tags",
        "open script",
        "huge reference",
    ],
)
def test_splits_html_into_text_blocks(page, blocks):
    assert [block.text for block in text_blocks(page)] == blocks


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href=x> </a> <nav> </nav> <li> <td> </b> <b> <!-- ' < word &".split()
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(parts):
    for block in text_blocks(" ".join(parts)):
        assert (
            block.text == " ".join(block.text.split()) != ""
            and 0 <= block.link_density <= 1
        )


@pytest.fixture(scope="module")
def content_of():
    tree = train_block_tree(labelled_fragments())

    def extract_content(page):
        blocks = text_blocks(page)
        predictions = (
            predict(tree, np.array(block_features(blocks), float)) if blocks else []
        )
        return [
            block.text for block, is_content in zip(blocks, predictions) if is_content
        ]

    return extract_content


@given(
    st.lists(
        st.sampled_from(
            [
                *"<h1> </h1> <article> </article> <main> <div> </div> <form> <p> x".split(),
                FIRST,
            ]
        )
    )
)
def test_classifies_arbitrarily_nested_titles_and_articles(content_of, parts):
    page = " ".join(parts)
    assert set(content_of(page)) <= {block.text for block in text_blocks(page)}


@given(
    st.lists(st.integers(1, 60), min_size=1, max_size=5),
    st.sampled_from(["", NAV_HTML, f"<p>{CHAFF}</p>"]),
)
def test_extracts_entire_article_element_regardless_of_length(
    content_of, lengths, boilerplate
):
    title, *paragraphs = (
        make_text(length, index) for index, length in enumerate(lengths)
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    assert content_of(
        f"{boilerplate}<article><h1>{title}</h1>{body}</article>{boilerplate}"
    ) == [title, *paragraphs]


def test_classifies_by_adjacent_blocks_when_page_has_no_containers(content_of):
    citation = "See <a href='/r'>the full report of the board</a>."
    page = f"{NAV_HTML}<p>Other pages</p>{NAV_HTML}<p>{FIRST}<p>{citation}<p>{SECOND}<p>Short.<p>{FIRST}{NAV_HTML}<p>Page 1{NAV_HTML}"
    assert content_of(page) == [
        FIRST,
        "See the full report of the board.",
        SECOND,
        "Short.",
        FIRST,
    ]
    assert content_of(
        f"<p>{FIRST}<p>More: <a href='/r'>The full report</a><p>{SECOND}"
    ) == [FIRST, SECOND]


def test_leave_one_page_out_cross_validation_accuracy():
    fragments, is_correct = labelled_fragments(), []
    for page in {fragment.page for fragment in fragments}:
        tree = train_block_tree(
            fragment for fragment in fragments if fragment.page != page
        )
        features, labels = labelled_blocks(
            fragment for fragment in fragments if fragment.page == page
        )
        is_correct.extend(predict(tree, features) == labels)
    assert np.mean(is_correct) > 0.9


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).random((600, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    assert (
        predict(fit_tree(features[:400], labels[:400]), features[400:]) == labels[400:]
    ).mean() > 0.97


def test_extracts_main_text_from_unseen_layouts(frame):
    result_df = extract_main_text(
        frame("page_id long, html string", enumerate(LAYOUTS))
    )
    expected = f"Title here {FIRST} Short. {SECOND}"
    assert sorted(collect_tuples(result_df)) == [
        (page_id, expected, len(expected)) for page_id in range(len(LAYOUTS))
    ]


def test_training_labels_determine_extracted_text(frame):
    inverted_fragments = [
        Fragment("page", True, NAV_HTML),
        Fragment("page", False, ARTICLE_HTML),
    ]
    result_df = extract_main_text(
        frame("html string", [(NAV_HTML + ARTICLE_HTML,)]),
        train_block_tree(inverted_fragments),
    )
    assert result_df.first().text == "One Two more"


def test_handles_edge_case_rows(frame):
    long_text = make_text(200_000, "long")
    pages = [
        None,
        "",
        NAV_HTML,
        "<main>🙂</main>",
        "<main>🙂</main>",
        "<div>" * 50_000 + long_text,
    ]
    schema = "page_id long, html string, text int, n_chars string"
    result_df = extract_main_text(
        frame(schema, [(None, page, 7, "clash") for page in pages])
    )
    assert collect_tuples(result_df) == [
        (None, text, len(text)) for text in ["", "", "", "🙂", "🙂", long_text]
    ]
    assert extract_main_text(frame(schema, [])).collect() == []


def test_extracts_article_text_from_sample_pages(spark, samples):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = pq.read_table(samples / "sf0.1" / "pages.parquet").to_pylist()
    result_df = queries.page_texts(spark, samples / "sf0.1").select("page_id", "text")
    assert dict(collect_tuples(result_df)) == {
        page["page_id"]: extract_article_text(page["html"]) for page in pages
    }
