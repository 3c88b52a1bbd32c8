"""Tests comparing query results on small synthetic datasets with hand-calculated values."""

from datetime import UTC, datetime

import pytest

from shelfstat.queries.index import all_queries
from shelfstat.schemas import CLEAN_COLUMNS, RAW_FIELDS
from tests.compare import assert_same_rows, rows
from tests.odd_data import write_tables

HUGE_INT = 9 * 10**18


def day(day_of_month):
    return day_of_month and datetime(2026, 3, day_of_month, tzinfo=UTC)


def make_observation(seq, fetch_day, url, rating, votes):
    fields = {
        "url": url,
        "title": f" {url}{seq} ",
        "rating": rating,
        "rating_people": votes,
    }
    return {"seq": seq, "fetched_at": day(fetch_day), "tag": "x", **fields}


BOOKS = [
    (1, "x", "B|\t1", " Ann", "P ", 2000, 1.0, 9.0, 3000),
    (2, "x", "A", "Ann", "P", 2002, 1.0, 8.1, 3000),
    (3, "x", "A", "未知", "Q", 1980, 1.0, 8.1, 10),
    (4, "y", None, "Bo", " ", None, 1.0, 8.4, 20),
    (5, None, "C", "Ann", "Q", 2000, 1.0, 10.0, 2000),
]
RAW_RECORDS = [
    (1, "x", "T", "Ann", "P", "2000", "5元", "8.0", "100", "u"),
    (2, "y", " T", "Ann", " ", "soon", "free", "9", "many", "u"),
    (3, "y", "T", "Ann", "P ", "2000", None, "6.0", "300", "v"),
    (4, "x", "T", "Ann", "P", "2010", "", "10", "100", "w"),
    (5, "x", "Other", None, None, None, None, "7", "400", None),
    (6, "x", None, None, None, None, None, "11", None, ""),
]
OBSERVATIONS = [
    *[make_observation(1, 1, "u", "8", "10")] * 2,
    make_observation(5, 2, "u", "8.0", "20"),
    make_observation(3, 3, "u", "7", "30"),
    make_observation(4, 3, "u", "8", "100"),
    make_observation(9, None, "u", "1", "999"),
    *(
        make_observation(6, 1, "v", "6", "210"),
        make_observation(7, 2, "v", "6", "300"),
        make_observation(8, 4, "v", "暂无", "900"),
    ),
    make_observation(10, 1, "z", "5", "9"),
]
EXPORT_CSV = "header\nx,t,,7,2000.0,1,6,5\nx,,,8,2000.0,cheap,9,\n,u,,+9,1980.0,2,,7\n"

EXPECTED = {
    "duplicate_conflicts": [("u", 2, 1, 2, "pub_date,price,rating,rating_people")],
    "category_overlap": [("x", "y", 1, 3, 2, 0.25)],
    "category_attribution": [("x", 3, 3, 2, 2.5), ("y", 2, 1, 1, 1.5)],
    "field_quality_by_category WHERE missing + unusable > 0": [
        *(
            ("x", name, 4, 2, 0, 2)
            for name in ("author", "publisher", "pub_date", "url")
        ),
        *(
            ("x", "title", 4, 1, 0, 3),
            ("x", "price", 4, 3, 0, 1),
            ("x", "rating", 4, 0, 1, 3),
        ),
        *(("x", "rating_people", 4, 1, 0, 3), ("y", "rating_people", 2, 0, 1, 1)),
        *(("y", "publisher", 2, 1, 0, 1), ("y", "pub_date", 2, 0, 1, 1)),
        ("y", "price", 2, 1, 1, 0),
    ],
    "build_work_catalog": [
        (1, 3, "y", "T", "Ann", 3, 2, 400, 7.0, 1),
        (5, 5, "x", "Other", None, 1, 1, 400, 7.0, 1),
    ],
    "infer_csv_types": [
        *((1, "tag", 2, "string", False), (1, "title", 2, "string", False)),
        *((1, "author", 0, "empty", False), (1, "publisher", 3, "integer", False)),
        *((1, "pub_year", 3, "double", True), (1, "price", 3, "string", True)),
        *(
            (1, "rating", 2, "integer", False),
            (1, "rating_people", 2, "integer", False),
        ),
    ],
    "build_chart_tables WHERE coalesce(amount, 1) > 0": [
        ("category_counts", 1, "x", 2, None, None, None, None),
        ("category_mean_rating", 1, "x", None, 7.5, None, None, None),
        ("rating_histogram", 1, None, 1, 7.5, None, 6.0, 6.1),
        ("rating_histogram", 30, None, 1, 7.5, None, 8.9, 9.0),
        ("rating_band_share", 2, "6.0-6.9", 1, None, 50.0, None, None),
        ("rating_band_share", 5, "9.0-10.0", 1, None, 50.0, None, None),
        ("year_trend", 1, "2000", 1, 7.5, None, None, None),
        ("top_popular_titles", 1, "u", 7, None, None, None, None),
        ("top_popular_titles", 2, "t", 5, None, None, None, None),
    ],
    "profile_text": [
        *(("tag", 4, 2, "x", 3), ("title", 4, 3, "A", 2)),
        *(("author", 5, 4, "Ann", 2), ("publisher", 5, 4, "Q", 2)),
    ],
    "catalog_headline": [(5, 2, 8.72, "x", 8.4, "B|\t1", 9.0, 3000)],
    "category_mean_rating": [("x", 8.4), ("y", 8.4)],
    "category_year_trend WHERE pub_year IN (1990, 2002, 2003) AND (tag = 'x' OR pub_year = 2003)": [
        *(("x", 1990, 0, 0, None, None), ("x", 2002, 1, 2, 8.1, 8.55)),
        *(("x", 2003, 0, 2, None, 8.1), ("y", 2003, 0, 0, None, None)),
    ],
    "category_year_band_cube WHERE rolled_up IN (3, 6, 7)": [
        *((3, "x", None, None, 3, 6010, 8.4), (3, "y", None, None, 1, 20, 8.4)),
        *((3, None, None, None, 1, 2000, 10.0), (7, None, None, None, 5, 8030, 8.72)),
        *(
            (6, None, None, "9.0-10.0", 2, 5000, 9.5),
            (6, None, None, "8.0-8.9", 3, 3030, 8.2),
        ),
    ],
    "top_books_per_category WHERE seq != 4": [
        *(
            ("x", name, 1, 1, "B|\t1", " Ann", 9.0, 3000)
            for name in ("popular", "rated")
        ),
        *((None, name, 1, 5, "C", "Ann", 10.0, 2000) for name in ("popular", "rated")),
        ("x", "popular", 2, 2, "A", "Ann", 8.1, 3000),
        ("x", "popular", 3, 3, "A", "未知", 8.1, 10),
    ],
    "rating_standing_in_category": [
        *(
            (1, "x", 3, 1, 1, 2 / 3, 8.4),
            (2, "x", 3, 2, 1, 0.0, 8.4),
            (3, "x", 3, 2, 3, 0.0, 8.4),
        ),
        *((4, "y", 1, 1, 1, 0.0, 8.4), (5, None, 1, 1, 1, 0.0, 10.0)),
    ],
    "author_scorecard": [
        ("Ann", 3, 1, 8000, 27.1 / 3, 8.9125, 2000, 2002, "B|\t1"),
        ("Bo", 1, 1, 20, 8.4, 8.4, None, None, None),
    ],
    "publisher_share_by_category": [
        *(("x", "P", 2, 66.7, 1, 8.55), ("x", "Q", 1, 33.3, 2, 8.1)),
        (None, "Q", 1, 100.0, 1, 10.0),
    ],
    "print_analysis_report WHERE section_no IN (2, 5)": [
        (2, "category_rating_stats", 0, "tag|avg_rating|max_rating|min_rating"),
        (2, "category_rating_stats", 1, "NULL|10.0|10.0|10.0"),
        (2, "category_rating_stats", 2, "x|8.4|9.0|8.1"),
        (2, "category_rating_stats", 3, "y|8.4|8.4|8.4"),
        (5, "top_rated", 0, "title|author|rating|rating_people"),
        (5, "top_rated", 1, "C|Ann|10.0|2000"),
        (5, "top_rated", 2, r"B|\t1| Ann|9.0|3000"),
    ],
    "recrawl_changes": [
        *(("u", "same", 8.0, 8.0, 100, 100), ("v", "changed", 6.0, None, 300, 900)),
        *(
            ("w", "not_seen", 10.0, None, 100, None),
            ("Other", "not_seen", 7.0, None, 400, None),
        ),
        ("z", "new", None, 5.0, None, 9),
    ],
    "rating_history": [
        *(("u", 1, 8.0, day(1), day(3), 2), ("u", 2, 7.0, day(3), day(3), 1)),
        *(("u", 3, 8.0, day(3), None, 1), ("v", 1, 6.0, day(1), None, 2)),
        ("z", 1, 5.0, day(1), None, 1),
    ],
    "vote_growth_leaders": [
        ("x", 1, "u", "u1", 10, 100, 90),
        ("x", 2, "v", "v6", 210, 300, 90),
    ],
}


def write_test_tables(data_dir, books, raw, **more):
    tables = {
        "books": [
            dict(zip(("seq", *CLEAN_COLUMNS), book, strict=True)) for book in books
        ],
        "raw_books": [
            dict(zip(("seq", *RAW_FIELDS), record, strict=True)) for record in raw
        ],
    }
    return write_tables(data_dir, tables | more)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    extra_tables = {
        "recrawl_books": OBSERVATIONS,
        "books_csv_files": [{"file_id": 1, "content": EXPORT_CSV}],
    }
    return write_test_tables(
        tmp_path_factory.mktemp("examples"), BOOKS, RAW_RECORDS, **extra_tables
    )


@pytest.mark.parametrize("case", EXPECTED)
def test_query_returns_expected_rows(spark, folder, case):
    query_name, _, condition = case.partition(" WHERE ")
    result_df = all_queries()[query_name](spark, folder).filter(condition or "true")
    assert_same_rows(
        result_df, EXPECTED[case], ordered=query_name == "category_mean_rating"
    )


def test_printed_report_includes_all_sections_for_empty_input(spark, empty_dir, capsys):
    lines = rows(all_queries()["print_analysis_report"](spark, empty_dir))
    assert [(line[0], line[2]) for line in lines] == [
        (section, 0) for section in range(1, 8)
    ]
    stdout = capsys.readouterr().out
    assert (
        stdout.index("rating_people: long")
        < stdout.index("0 books")
        < stdout.index("== 1.")
    )


def test_vote_sums_are_null_on_overflow_and_ratings_avoid_scientific_notation(
    spark, tmp_path
):
    books = [
        (n, "x", "T", "Ann", "P", 2000, 1.0, rating, HUGE_INT)
        for n, rating in enumerate([9.0, 0.00025])
    ]
    raw_records = [
        (n, "x", "T", "Ann", "P", f"200{n}", "", "8", "9e18", f"u{n}") for n in range(2)
    ]
    data_dir = write_test_tables(tmp_path, books, [*raw_records, RAW_RECORDS[4]])

    def query_distinct(query_name, *columns):
        return all_queries()[query_name](spark, data_dir).select(*columns).distinct()

    assert_same_rows(
        query_distinct("author_scorecard", "votes", "weighted_rating"),
        [(None, 4.500125)],
    )
    assert_same_rows(
        query_distinct("category_year_band_cube", "cnt", "votes"),
        [(1, HUGE_INT), (2, None)],
    )
    assert_same_rows(
        query_distinct("build_work_catalog", "votes", "place"), [(None, 1), (400, 2)]
    )
    assert (f"T|Ann|0.00025|{HUGE_INT}",) in rows(
        query_distinct("print_analysis_report", "line")
    )
