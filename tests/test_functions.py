"""Column function tests: hand-picked cases and property-based comparisons with Python."""

import math
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode

from shelfstat.functions import books, numbers, text, times
from tests.compare import rows

FEW_EXAMPLES = settings(max_examples=8, deadline=None, database=None, derandomize=True)

TEXT_CASES = {
    text.strip_text: {
        "\u3000 a b\xa0\x1f\n": "a b",
        "\u200bx\ufeff": "\u200bx\ufeff",
        None: None,
    },
    text.first_digits: {"1,234": "1", "少于10人": "10", "１２人": "１２", "none": ""},
    text.title_grams: {
        "Ab-ab!": ["ab", "ba"],
        "𠀀𠀁 2": ["𠀀𠀁", "𠀁2"],
        "a?": [],
        None: None,
    },
    books.known_author: {" 甲\t": "甲", " 未知 ": None, " ": None, "未知者": "未知者"},
    numbers.extract_year: {
        "2012-8-1": 2012,
        "1998年初版 2005年再版": 1998,
        "1899": None,
        "2099": 2099,
        "9787020024": 2002,
        "２０１２": None,
        None: None,
    },
    numbers.extract_price: {
        "39.50元": 39.5,
        "JPY 1,280": 1280.0,
        "12,50 €": 1250.0,
        "全3册 99元": 3.0,
        "-5": 5.0,
        ".5": 5.0,
        "20.": 20.0,
        "３９元": 39.0,
        "免费": None,
    },
    numbers.coerce_number: {
        " 8.5\t": 8.5,
        "85e-1": 8.5,
        "+.5": 0.5,
        "8d": None,
        "NaN": None,
        "inf": None,
        "1e999": None,
        "0x1p3": None,
        "8.5\x85": None,
        "８": None,
        "": None,
    },
    numbers.coerce_count: {
        "1520": 1520,
        "12.9": 12,
        "-12.9": -12,
        "1e3": 1000,
        "1,234": 0,
        "9" * 20: 0,
        str(2**63): 0,
        "-1e30": 0,
        None: 0,
    },
}


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in rows(df.select(function("value")))]


@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_cases(spark, function):
    cases = TEXT_CASES[function]
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases), strict=True))
        == cases
    )


def test_publication_line_is_split_from_both_ends(spark):
    cases = {
        "甲 / 社 / 2012-8 / 20元": ["甲", "社", "2012-8", "20元"],
        "甲 / 译者 / 社 / 2003 / 22": ["甲", "社", "2003", "22"],
        "社 / 2001 / 9元": ["社", "社", "2001", "9元"],
        "甲 / 2001": ["甲", "", "甲", "2001"],
        "甲": ["甲", "", "", ""],
        "": ["", "", "", ""],
        "甲 / 社 / 2012/8 / 20元": ["甲", "2012", "8", "20元"],
        "甲 / 社 / 2012 /": ["甲", "社", "2012", ""],
    }
    parsed = apply_column_function(spark, text.split_publication, cases)
    assert [list(fields.values()) for fields in parsed] == list(cases.values())


def test_rating_band_and_cut_differ_only_for_null_and_extreme_values(spark):
    ratings = [None, -1.0, 0.0, 5.99, 6.0, 8.95, 9.0, 10.0]
    bands = ["6.0以下", "6.0以下", "6.0-6.9", "8.0-8.9", "9.0-10.0"]
    assert apply_column_function(spark, books.rating_band, ratings, "double") == [
        *bands[:2],
        *bands,
        bands[-1],
    ]
    assert apply_column_function(spark, books.cut, ratings, "double") == [
        None,
        None,
        *bands,
        None,
    ]


def test_hour_and_day_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, UTC) for year in (1969, 2026)
    ]
    hours = [
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    ]
    assert (
        apply_column_function(spark, times.utc_hour, timestamps, "timestamp") == hours
    )
    assert apply_column_function(spark, times.utc_day, timestamps, "timestamp") == [
        hour.date() for hour in hours
    ]


def test_means_round_half_up_as_decimals(spark):
    groups = [
        [8.07, 8.08],
        [-8.07, -8.08],
        [8.0749999999, 8.075],
        [1e300, 3e300],
        [None],
    ]
    df = spark.createDataFrame(list(enumerate(groups)), "id int, ratings array<double>")
    means = (
        df.select("id", explode("ratings"))
        .groupBy("id")
        .agg(numbers.exact_mean("col", 2))
    )
    assert [mean for _, mean in sorted(rows(means))] == [8.08, -8.08, 8.07, 2e300, None]


@FEW_EXAMPLES
@given(
    st.lists(st.text(text.WHITE_SPACE + "a书😀\u200b\u180e\ufeff\x00\xc2"), min_size=50)
)
def test_strip_text_matches_python_strip(spark, values):
    assert apply_column_function(spark, text.strip_text, values) == [
        value.strip() for value in values
    ]


@FEW_EXAMPLES
@given(st.lists(st.text("0159.eE+- \tdf,", max_size=6), min_size=100))
def test_coerce_number_matches_python_float(spark, values):
    def parse_finite_float(value):
        try:
            return float(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    assert apply_column_function(spark, numbers.coerce_number, values) == list(
        map(parse_finite_float, values)
    )


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**9)), min_size=50
    )
)
def test_rounded_ratio_matches_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.1"), ROUND_HALF_UP) for a, b in pairs
    ]
    assert rows(df.select(numbers.rounded_ratio("a", "b", 1))) == [
        (float(x),) for x in expected
    ]
