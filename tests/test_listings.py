"""Tests for listing extraction. All pages, including the malformed ones, are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstat.operators import listings, markup
from tests.compare import rows

ITEM = '<li class="subject-item">'
LINK = '<h2><a href="u">T</a></h2>'
PUB = '<div class="pub">甲 / 社 / 2012 / 9元</div>'
RATING = '<span class="rating_nums">8.1</span>'
HTML_FRAGMENTS = [*"<>/='\" &", "li", "a", "ul", "!--", "<li>", "</a>", "<a ", "#0"]


def pages(spark, *bodies):
    page_rows = [(seq, "小说", body) for seq, body in enumerate(bodies)]
    return spark.createDataFrame(page_rows, "page_seq bigint, tag string, html string")


def test_extracts_fields_with_fallbacks(spark):
    page = """<ul>
        <li class="subject-item"><h2><a href=" u1 " title="山 &amp; 海">ignored</a></h2>
          <div class="pub">甲 / 社 / 2012-8 / 20元</div>
          <span class="rating_nums">9.1</span><span class="pl">(1520人评价)</span></li>
        <li class="subject-item"><a href="cover">outside h2</a><h2>no link</h2></li>
        <li class="new subject-item"><h2><a href="u2"> 河 <span> : 续 </span></a></h2>
          <span class="pl">(少于10人评价)</span></li>
        <li class="subject-item"><h2><a title=" ">unused</a></h2><span class="pl">1 <b>2</b></span>
        </ul>"""
    assert rows(listings.extract_listings(pages(spark, page, None, ""))) == [
        (0, 0, "小说", "山 & 海", "甲", "社", "2012-8", "20元", "9.1", "1520", "u1"),
        (0, 2, "小说", "河: 续", "", "", "", "", "", "10", "u2"),
        (0, 3, "小说", "", "", "", "", "", "", "1", ""),
    ]


def test_parses_link_syntax_variants(spark):
    cases = {
        "<a title='&amp;lt;' href=/a/b/>x</a>": ("&lt;", "/a/b/"),
        "<a href=/a/b/>1 < 2 &#x4E66;</a>": ("1 < 2 书", "/a/b/"),
        '<A TITLE = "a>b" title="second" href="?x=1&copy=2&amp;y">': (
            "a>b",
            "?x=1&copy=2&y",
        ),
        "<a data-title=no title href>a<!-- b --> c<style>d</style></a>": ("ac", ""),
        "<a title=it's href=u>": ("it's", "u"),
        '<a href="u"/>after': ("", "u"),
    }
    items_df = listings.extract_page_items(
        pages(spark, *(f"{ITEM}<h2>{link}" for link in cases))
    )
    assert rows(items_df.select("title", "url")) == list(cases.values())


def test_nested_items_are_numbered_in_document_order(spark):
    page = "<ul><li><ol><li><a href=inner>i</a><li>none</ol><a href=b>o</a><li><a>last</a></ul><a>"
    links_df = listings.extract_links(pages(spark, page), "li", "a", page_id="page_seq")
    assert rows(links_df) == [
        (0, 0, "i", "inner"),
        (0, 1, "i", "inner"),
        (0, 3, "last", ""),
    ]


def test_malformed_items_are_recovered_with_repair_labels(spark):
    cases = {
        f"{ITEM}{LINK}{PUB}{RATING}</li></ul>": ("8.1", ""),
        f"{ITEM}{LINK}{PUB}</ul>{RATING}": ("", "unclosed_element"),
        f'{ITEM}<h2><a href="u"><b>T</h2>{PUB}{RATING}</li>': (
            "8.1",
            "unclosed_element",
        ),
        f"{ITEM}<a href=cover><img>{LINK}{PUB}{RATING}</li>": (
            "8.1",
            "unclosed_element",
        ),
        f"{ITEM}<b><h2></b><a href=u>T</a></h2>{PUB}</li>": (
            "",
            "stray_end_tag,unclosed_element",
        ),
        f"{ITEM}{LINK}</div></p>{PUB}{RATING}</li>": ("8.1", "stray_end_tag"),
        f'{ITEM}<h2><a href="u">T</h2></a>{PUB}</li>': (
            "",
            "stray_end_tag,unclosed_element",
        ),
        f"{ITEM}{LINK}{PUB}{RATING[:-3]}": ("8.1", "cut_off"),
        f"{ITEM}{LINK}{PUB}{RATING[:18]}": ("", "cut_off"),
        f"{ITEM}{LINK}{PUB}<!-- {RATING}</li>": ("", "cut_off"),
    }
    recovered_df = listings.recover_listings(
        pages(spark, *(f"<div><ul>{case}" for case in cases))
    )
    assert rows(recovered_df.select("title", "url", "price", "rating", "repairs")) == [
        ("T", "u", "9元", *expected) for expected in cases.values()
    ]


def test_parses_page_truncated_mid_character(spark):
    body = f"{ITEM}<h2><a>山河".encode()[:-1]
    truncated_df = spark.sql(
        "SELECT 1L AS page_seq, string(:body) AS html", {"body": bytearray(body)}
    )
    assert rows(listings.extract_page_items(truncated_df).select("title")) == [
        ("山\ufffd",)
    ]


@pytest.mark.parametrize("selector", ["", "ul > li", "#id", "a[href]", "li."])
def test_rejects_unsupported_selectors(selector):
    with pytest.raises(ValueError, match="Expected steps"):
        markup.compile_selector(selector)


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_markup_without_error(fragments):
    page = markup.Page("".join(fragments))
    for element in page.find_all(markup.compile_selector("li a")):
        assert isinstance(page.attributes(element), dict)
        assert all(isinstance(node, str) for node in page.text_nodes(element))


def test_invalid_entities_decode_to_replacement_character():
    entity = "&#" + "9" * 5000 + ";"
    page = markup.Page(f'<a title="{entity}">{entity}&#xD800;</a>')
    assert page.attributes(0) == {"title": "\ufffd"}
    assert page.text_nodes(0) == ["\ufffd\ufffd"]


@pytest.mark.parametrize(
    "piece", ["<b>", "<b></i>", '<a x="', "<!--", "<script ", "<ul><li><h2>"]
)
def test_parses_pathological_pages_in_linear_time(piece):
    start = time.process_time()
    page = markup.Page(piece * 50_000)
    items = page.find_all(markup.compile_selector("li"))
    page.first_in_each(markup.compile_selector("h2 a"), items)
    assert time.process_time() - start < 5
