"""Tests that corpus queries with exact results match their DuckDB reference SQL."""

import pytest

from shelfstat.llm import queries
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.exact_top_products, queries.EXACT_TOP_PRODUCTS_SQL),
        (queries.suffix_dedup, queries.SUFFIX_DEDUP_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
    ],
    ids=["near duplicates", "top products", "suffixes", "substrings"],
)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), sample_dir, statement)
