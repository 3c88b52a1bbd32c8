"""Tests for boundaries, ties and rounding in reports and chart tables, on synthetic catalogs."""

import numpy as np
import pytest

from shelfstat import schemas
from shelfstat.operators import breakdowns, charts, profiling, rankings, reports
from tests.compare import assert_same_rows, rows


def catalog(spark, **columns):
    books = [
        {
            "seq": seq,
            "rating": 8.0,
            "rating_people": 10,
            **dict(zip(columns, values, strict=True)),
        }
        for seq, values in enumerate(zip(*columns.values(), strict=True))
    ]
    return spark.createDataFrame(books[::-1], schemas.BOOKS)


def test_rating_of_ten_is_in_report_bands_but_not_chart_bands(spark):
    books_df = catalog(spark, rating=[5.9, 6.0, 8.9, 9.0, 10.0])
    expected_counts = [("9.0-10.0", 2), ("8.0-8.9", 1), ("6.0以下", 1), ("6.0-6.9", 1)]
    assert rows(reports.rating_band_counts(books_df)) == expected_counts
    shares = rows(charts.rating_band_share(books_df).select("cnt", "pct"))
    assert shares == [(1, 25.0), (1, 25.0), (0, 0.0), (1, 25.0), (1, 25.0)]


def test_band_shares_are_null_when_all_bands_are_empty(spark):
    shares_df = charts.rating_band_share(catalog(spark, rating=[10.0]))
    assert rows(shares_df.select("cnt", "pct")) == [(0, None)] * 5


def test_years_are_bounded_and_only_trend_count_excludes_null_titles(spark):
    books_df = catalog(
        spark, pub_year=[None, 1989, 1990, 2026, 2027], title=[*"ab", None, *"de"]
    )
    assert rows(reports.year_stats(books_df)) == [(1990, 1, 8.0), (2026, 1, 8.0)]
    assert rows(charts.year_trend(books_df)) == [(1990, 0, 8.0), (2026, 1, 8.0)]


def test_top_authors_trims_names_and_excludes_unknown(spark):
    books_df = catalog(
        spark, author=["甲", " 甲\u3000", None, "", " ", "未知", "乙", "丙"]
    )
    assert rows(reports.top_authors(books_df, n=2)) == [(1, "甲", 2), (2, "丙", 1)]


def test_top_rated_applies_rating_and_vote_thresholds(spark):
    books_df = catalog(
        spark, rating=[9.0, 9.0, 8.9, 9.5], rating_people=[1000, 999, 5000, 1000]
    )
    assert rows(reports.top_rated(books_df).select("place", "rating")) == [
        (1, 9.5),
        (2, 9.0),
    ]


def test_top_n_breaks_ties_by_seq_and_respects_limit(spark):
    titles = list("zyxwvutsrqponmlk")
    top_df = charts.top_popular_titles(catalog(spark, title=titles))
    assert [title for _, title, _ in rows(top_df)] == titles[:15]


@pytest.mark.parametrize(
    ("ratings", "bins"),
    [
        ([n / 10 for n in range(38, 99)], 30),
        ([8.0, 8.0], 30),
        ([0.0], 4),
        ([1.0, 2.0], 1),
    ],
)
def test_histogram_matches_numpy(spark, ratings, bins):
    counts, edges = np.histogram(ratings, bins)
    histogram_df = charts.rating_histogram(catalog(spark, rating=ratings), bins=bins)
    expected = list(zip(range(bins), edges[:-1], edges[1:], counts, strict=True))
    assert rows(histogram_df.drop("avg_rating")) == expected


def test_quartiles_are_interpolated(spark):
    books_df = catalog(spark, price=[4.0, None, 1.0, 3.0, 2.0])
    price_stats = ("price", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0)
    year_stats = ("pub_year", 0, *[None] * 7)
    assert_same_rows(
        profiling.profile_numeric(books_df, ["price", "pub_year"]),
        [price_stats, year_stats],
    )


def test_price_on_iqr_fence_is_not_an_outlier(spark):
    books_df = catalog(
        spark, price=[-5.5, -5.0, 10.0, 10.0, 15.0, 20.0, 20.0, 35.0, 35.5]
    )
    outliers_df = profiling.price_outliers(books_df).select("price", "side")
    assert_same_rows(outliers_df, [(-5.5, "low"), (35.5, "high")])


def test_low_vote_scores_shrink_toward_mean_and_ties_leave_rank_gaps(spark):
    books_df = catalog(
        spark, rating=[10.0, 9.0, 9.0, 4.0], rating_people=[10, 9000, 9000, 10]
    )
    ranks_df = rankings.weighted_rating_ranking(books_df).select("seq", "place")
    assert_same_rows(ranks_df, [(0, 3), (1, 1), (2, 1), (3, 4)])


def test_correlation_is_null_for_constant_column(spark):
    books_df = catalog(
        spark, rating=[7.1, 8.1, 9.1], price=[0.1] * 3, pub_year=[2003, 2002, None]
    )
    corr_df = breakdowns.rating_correlations(books_df).drop("tag")
    assert rows(corr_df) == [
        ("log_votes", 3, None),
        ("price", 3, None),
        ("pub_year", 2, -1.0),
    ]


def test_ad_hoc_sql_runs_on_books_view(spark):
    books_df = catalog(spark, title=["{a}", "b"])
    assert rows(
        reports.books_sql(books_df, "SELECT seq FROM books WHERE title = '{a}'")
    ) == [(0,)]
