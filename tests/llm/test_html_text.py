"""Tests for main-text extraction. The inline HTML pages are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelfstat.llm import queries
from shelfstat.llm.html_blocks import features, extract_text_blocks
from shelfstat.llm.html_labels import generate_labelled_blocks
from shelfstat.llm.html_text import (
    Tree,
    default_tree,
    extract_main_text,
    extract_page_blocks,
    train_tree,
)
from tests.compare import assert_same_rows, rows
from tests.llm import corpora
from tests.odd_data import read_rows

PAGES_SCHEMA = "page_id bigint, html string"
STORY = " ".join(["story"] * 45)
NOISE = " ".join(["noise"] * 45)
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/x>About us</a></li></ul>"


def main_text(html):
    blocks = extract_text_blocks(html)
    predictions = default_tree().classify(features(blocks))
    return " ".join(
        block.text
        for block, is_content in zip(blocks, predictions, strict=True)
        if is_content
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<P>a<b>b</B> \n c<br>d<p>e&amp;lt;&#x41;&eacute;&nbsp;f",
            ["ab c d", "e&lt;Aé f"],
        ),
        ("<title>t</title><script>'</p><p>x'</SCRIPT >a<!-- <p>b -->c<style>d", ["ac"]),
        (
            "<a title='a > b' href=x?y=z>1 < 2</a></span></div>a<p hidden>b<p>c",
            ["1 < 2", "a", "c"],
        ),
        (
            "<div style='display: none'><p>x</div><svg/><select><option>y</select>z<a href=\"",
            ["z"],
        ),
        ("&#" + "9" * 5000 + ";&#0000000065;", ["\ufffdA"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000 + "<a b='" * 50_000, ["deep"]),
    ],
    ids=["inline", "raw", "stray", "hidden", "references", "hostile"],
)
def test_extracts_text_blocks(html, expected):
    assert [block.text for block in extract_text_blocks(html)] == expected


@given(st.lists(st.sampled_from([*'<>/pa="1 ', "!--", "&#", "script"])))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "layout",
    [
        f"<div role=alert>{NOISE}</div><header>{MENU}</header><main>@</main><aside>{NOISE}</aside>",
        f"<div class='x has-sidebar'>{MENU}<article class='tag-social'>@</article><p>{NOISE}</div>",
        f"<article>@<div id=comments><article><p>{NOISE}</article></div><form>{NOISE}</article>",
        f"{MENU}<div id=content>@</div><div class=c7><p>{NOISE}</div><p>All rights reserved",
        f"<div>{MENU}</div><div>@</div><div>{MENU}</div><div>Made up in 2020</div>",
        f"<form id=page>{MENU}<article>@</article><footer>{NOISE}</footer></form>",
        f"<div class=sidebar-layout><div class=sidebar>{NOISE}</div><main>@</main></div>",
        f"<div id=mainStory>@<div class=userComments>{NOISE}</div></div><article>A teaser",
    ],
    ids=[
        "landmarks",
        "states",
        "comments",
        "named",
        "bare",
        "page form",
        "wrapper",
        "teaser",
    ],
)
def test_tree_generalizes_to_unseen_layouts(layout):
    article = (
        f"<h1>A title</h1><p>{STORY}</p><p>Short one.</p><p>{STORY} <a>see here</a></p>"
    )
    expected = f"A title {STORY} Short one. {STORY} see here"
    assert main_text(layout.replace("@", article)) == expected


def test_tree_is_accurate_on_held_out_blocks():
    feature_matrix, labels = generate_labelled_blocks()
    tree = Tree.fit(feature_matrix[::2], labels[::2])
    assert (tree.classify(feature_matrix[1::2]) == labels[1::2]).mean() > 0.97


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    expected = map(build_expected_row, read_rows(sample_dir, "pages"))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


def test_handles_null_empty_large_and_duplicate_pages(spark):
    long_html = f"<article>{f'<p>{STORY}' * 5000}"
    pages_df = corpora.table(
        spark, [(None, None), (1, ""), (2, long_html), (2, long_html)], PAGES_SCHEMA
    )
    result_df = extract_main_text(pages_df.withColumn("text", lit(0)))
    long_row = (2, " ".join([STORY] * 5000))
    assert_same_rows(
        result_df.select("page_id", "text"), [(None, ""), (1, ""), long_row, long_row]
    )
    assert rows(extract_main_text(corpora.table(spark, [], PAGES_SCHEMA))) == []


def test_trains_tree_on_custom_labels(spark):
    pages_df = corpora.table(
        spark, [(n, f"{MENU}<p>{STORY}") for n in range(5)] + [(5, None)], PAGES_SCHEMA
    )
    tree = train_tree(
        extract_page_blocks(pages_df).withColumn("content", col("text") != STORY)
    )
    assert {row.text for row in extract_main_text(pages_df, tree).collect()} == {
        "Home About us",
        "",
    }
