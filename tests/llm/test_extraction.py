"""Test main text extraction on hand-written, held-out labelled and sample pages. All pages are synthetic."""

import html
import re

import pytest

from tests.llm.corpus import (
    conflicting_columns_preserved,
    physical_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts, table
from ticketlake.llm import extraction, queries
from ticketlake.llm.html_blocks import extract_text_blocks
from ticketlake.llm.labelled_pages import generate_labelled_pages
from ticketlake.session import create_local_df

MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
FIRST = random_text(60, 1)
SECOND = random_text(45, 2)
ASIDE = random_text(22, 3)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
MAIN_TEXT = f"A title {FIRST} Yes. {SECOND}"
LAYOUTS = {
    "elements": f"<header>{MENU}</header><main><article>{ARTICLE_HTML}</article><aside>{ASIDE}</aside></main><footer>{ASIDE}",
    "classes": f'<div id="cookieBar">{ASIDE}</div><div class="post-body">{ARTICLE_HTML}</div><div id="side-bar">{ASIDE}',
    "unmarked": f"<div>{MENU}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU}</div><div>Imprint 2026</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td><a href=/>Contact</a> us</table>",
    "comments": f'<article>{ARTICLE_HTML}<section id="comments"><article><p>{random_text(400, 4)}</article></section></article>',
    "wrapped": f'<body class="nav-open"><form><div class="has-sidebar"><article>{ARTICLE_HTML}</article><nav>{MENU}</form>',
    "advert": f'<article><header><h1>A title</h1></header><p>{FIRST}<div class="ad">{ASIDE}</div><p>Yes.<p>{SECOND}',
    "teasers": f"<main>{ARTICLE_HTML}</main><div><article><h2><a href=/next>Read next</a></h2></article></div>",
    "hidden": f'<article>{ARTICLE_HTML}<p hidden>{ASIDE}</p><div style="display: none">{ASIDE}</div><button>Like</button>',
}


@pytest.fixture(scope="module")
def tree(spark):
    return extraction.train_tree(generate_labelled_pages(spark))


def extract_texts(spark, tree, pages):
    pages_df = create_local_df(spark, [(page,) for page in pages], "html string")
    return [
        row["text"]
        for row in collect_dicts(extraction.extract_main_text(pages_df, tree))
    ]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>un<b>cu</b>t<br>on&nbsp; &lt;b&gt; &amp;amp; &#x1F600;</p>tail",
            ["uncut on <b> &amp; 😀", "tail"],
        ),
        (
            '<script>var s = "</p><p>no";</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<title>no</title></div></p>1 < 2 <![if x]><![bogus <svg/><p>on",
            ["1 < 2", "on"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "scripts", "broken", "deep"],
)
def test_flattens_html_into_text_blocks(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_link_density_is_fraction_of_linked_characters():
    (block,) = extract_text_blocks('<p><a name="top">abcd</a> <a href="/">efghi</a>')
    assert (block.words, block.link_density) == (2, 0.5)


def test_extracts_article_from_unseen_layouts(spark, tree):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, tree, LAYOUTS.values()), strict=True)
    ) == dict.fromkeys(LAYOUTS, MAIN_TEXT)


def test_word_precision_and_recall_on_held_out_pages(spark, tree):
    rows = collect_dicts(
        extraction.extract_main_text(generate_labelled_pages(spark, 200, seed=1), tree)
    )
    pairs = [(set(row["text"].split()), set(row["main_text"].split())) for row in rows]
    true_positives = sum(len(actual & expected) for actual, expected in pairs)
    assert true_positives > 0.98 * sum(len(actual) for actual, _ in pairs)
    assert true_positives > 0.98 * sum(len(expected) for _, expected in pairs)


def test_handles_edge_case_pages_conflicting_columns_and_empty_input(spark, tree):
    long_page = f"<article>{ARTICLE_HTML * 3_000}</article>"
    pages = [None, "", "<html></html>", f"<nav>{MENU}</nav>", FIRST, long_page]
    assert extract_texts(spark, tree, pages) == [
        "",
        "",
        "",
        "",
        FIRST,
        " ".join([MAIN_TEXT] * 3_000),
    ]
    duplicate_pages_df = with_conflicting_columns(
        create_local_df(spark, [(None, None, ARTICLE_HTML)] * 2, queries.PAGES)
    )
    result_df = extraction.extract_main_text(duplicate_pages_df, tree)
    assert [row["text"] for row in collect_dicts(result_df)] == [
        MAIN_TEXT
    ] * 2 and conflicting_columns_preserved(collect_dicts(result_df))
    assert (
        "Exchange" not in physical_plan(result_df)
        and extract_texts(spark, tree, []) == []
    )


def test_training_requires_labelled_text(spark):
    with pytest.raises(ValueError):
        extraction.train_tree(generate_labelled_pages(spark, 0))


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    actual = {
        row["page_id"]: row["text"]
        for row in collect_dicts(queries.main_texts(spark, sample_dir))
    }
    assert actual == {
        row["page_id"]: extract_article_text(row["html"])
        for row in table(sample_dir, "pages")
    }
