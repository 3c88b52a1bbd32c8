"""Check every query that has reference SQL against DuckDB."""

import pytest

from shelfstat.queries.index import all_queries, get_reference_sql
from tests.compare import assert_matches_sql

WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

ORDERED_QUERIES = {
    "category_counts",
    "category_mean_rating",
    "category_rating_stats",
    "complete_bands",
    "preview_books",
    "rating_band_counts",
    "rating_band_share",
    "rating_histogram",
    "top_authors",
    "top_popular",
    "top_popular_titles",
    "top_rated",
    "year_stats",
    "year_trend",
}

SIZE_DEPENDENT_QUERIES = [
    "append_new_records",
    "closest_similar_title",
    "price_outliers",
    "profile_numeric",
    "publisher_share_by_category",
    "rating_history",
    "rating_standing_in_category",
    "read_raw_csv",
    "rejected_records",
    "unseen_records",
    "upsert_latest_ratings",
    "weighted_rating_ranking",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = WITH_SQL[name]
    assert_matches_sql(
        query(spark, data_dir),
        data_dir,
        get_reference_sql(query),
        ordered=name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_reference_sql(spark, odd_dir, as_if_large, name):
    query = WITH_SQL[name]
    assert_matches_sql(query(spark, odd_dir), odd_dir, get_reference_sql(query))
