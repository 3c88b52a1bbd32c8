"""Tests for spelling variants, misaligned fields and currencies, using synthetic records."""

from shelfstat import schemas
from shelfstat.functions.text import PUBLICATION_FIELDS, split_publication
from shelfstat.operators import distortions
from tests.compare import assert_same_rows, rows


def records(spark, field, values):
    return spark.createDataFrame(
        [{field: value} for value in values], schemas.RAW_BOOKS
    )


def test_urls_differ_by_path_but_not_by_scheme_host_case_or_query(spark):
    base_url = "https://books.example/a/"
    urls = [
        base_url,
        base_url,
        " http://BOOKS.example/a",
        f"{base_url}?from=list",
        base_url.upper(),
        "",
        " ",
    ]
    actual = distortions.url_spelling_variants(records(spark, "url", urls))
    assert rows(actual) == [("books.example/a", 3, 4, base_url)]


def test_author_normalization_ignores_country_prefixes_and_punctuation(spark):
    authors = ["[美] 安·李", "【美】安·李", "安 李.", "安 李. ", "安妮", "?", "!"]
    actual = distortions.author_spelling_variants(records(spark, "author", authors))
    assert rows(actual) == [("安李", 3, 4, "安 李.")]


def test_realignment_fixes_fields_split_from_short_lines(spark):
    cases = {
        "甲 / 社 / 2012-8 / 20元": ("甲", "社", "2012-8", "20元", None),
        "甲 / 社 / 2012年8月": ("甲", "社", "2012年8月", None, "no_price"),
        "甲 / 社 / 2022": ("甲", "社", "2022", None, "no_price"),
        "甲 / 译 / 社 / 2019": ("甲", "社", "2019", None, "no_price"),
        "甲 / 社 / 1899 / 2000": ("甲", "社", "1899", "2000", None),
        "甲 / May 1, 2012": ("甲", None, "May 1, 2012", None, "no_price"),
        "甲 / 社 / 2012/8 / 20元": ("甲", None, "2012/8", "20元", "slash_in_date"),
        "社 / 2001 / 9元": (None, "社", "2001", "9元", "no_author"),
        "": ("", "", "", "", None),
    }
    parsed = records(spark, "title", cases).select(
        split_publication("title").alias("line")
    )
    realigned = distortions.realign_publication_fields(parsed.select("line.*"))
    assert rows(realigned) == list(cases.values())
    realigned_twice = distortions.realign_publication_fields(
        realigned.select(*PUBLICATION_FIELDS)
    )
    assert rows(realigned_twice) == [(*fields[:4], None) for fields in cases.values()]


def test_most_specific_currency_symbol_takes_precedence(spark):
    prices = ["39.50元", "￥10.50", "1,200日元", "NT$ 300", "$8", "12", "免费", None]
    expected = [
        ("CNY", 2, 25.0),
        ("JPY", 1, 1200.0),
        ("TWD", 1, 300.0),
        ("USD", 1, 8.0),
    ]
    actual = distortions.price_currency_mix(records(spark, "price", prices))
    assert_same_rows(
        actual.drop("tag", "avg_cleaned_amount"), [*expected, (None, 1, 12.0)]
    )


def test_parses_amount_next_to_currency_symbol_and_ignores_dates(spark):
    prices = ["23,00 €", "全3册 86.00元", "2 vols. £1.234,5", "2012-8", " 2012年8月"]
    shifted_year = spark.createDataFrame(
        [{"pub_date": "社", "price": "2022"}], schemas.RAW_BOOKS
    )
    actual = distortions.price_currency_mix(
        records(spark, "price", prices).union(shifted_year)
    )
    expected = [
        ("EUR", 1, 23.0, 2300.0),
        ("CNY", 1, 86.0, 3.0),
        ("GBP", 1, 1234.5, 2.0),
    ]
    assert_same_rows(actual.drop("tag"), expected)
