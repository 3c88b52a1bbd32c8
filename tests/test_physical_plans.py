"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from shelfstat.operators import cleaning, listings
from shelfstat.queries.index import all_queries
from shelfstat.sources.tables import load_table
from tests.compare import get_physical_plan

# Query name -> (expected scan columns, expected number of hash-partitioned shuffles).
PLAN_BUDGETS = {
    "parse_book_fields": ("seq title pub_date price rating rating_people", 0),
    "cleaning_funnel": ("seq title rating rating_people url", 1),
    "recrawl_changes": ("seq fetched_at title rating rating_people url", 1),
    "category_attribution": ("seq tag title url", 2),
    "category_counts": ("tag", 1),
    "category_rating_stats": ("tag rating", 1),
    "rating_band_counts": ("rating", 1),
    "year_stats": ("pub_year rating", 1),
    "top_authors": ("author", 1),
    "top_popular": ("seq title author rating rating_people", 0),
    "top_popular_titles": ("seq title rating_people", 0),
    "rating_correlations": ("tag pub_year price rating rating_people", 1),
}


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_physical_plan(all_queries()[name](spark, sample_dir))


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_query_runs_in_jvm_within_column_and_shuffle_budget(plan, name):
    expected_columns, expected_shuffles = PLAN_BUDGETS[name]
    plan_text = plan(name)
    scan_columns = re.findall(
        r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan_text))
    )
    assert set(scan_columns) == set(expected_columns.split())
    assert plan_text.count("hashpartitioning") == expected_shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan_text)


def test_cleaning_shuffles_once_after_map_side_deduplication(spark, sample_dir):
    plan_text = get_physical_plan(
        cleaning.clean_books(load_table(spark, sample_dir, "raw_books"))
    )
    assert parse_plan_operators(plan_text).count("Exchange") == 1
    assert "partial_min_by" in plan_text


def test_pages_are_parsed_once_and_html_is_never_shuffled(spark, sample_dir):
    plan_text = get_physical_plan(
        listings.pages_to_raw(load_table(spark, sample_dir, "listing_pages"))
    )
    expensive_ops = ["MapInArrow", "Exchange"]
    assert [
        op for op in parse_plan_operators(plan_text) if op in expensive_ops
    ] == expensive_ops


def test_threshold_filters_are_pushed_down_to_parquet_scan(plan):
    assert "GreaterThanOrEqual(rating_people,1000)" in plan("top_rated")
    assert "GreaterThanOrEqual(pub_year,1990)" in plan("year_stats")


@pytest.mark.parametrize(
    "name", ["top_popular", "top_rated", "top_authors", "preview_books"]
)
def test_top_n_queries_avoid_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name)
    assert "rangepartitioning" not in plan(name)


def test_per_category_limit_is_applied_before_shuffle(plan):
    assert (
        len(re.findall(r"row_number\(\), 20, Partial", plan("top_books_per_category")))
        == 2
    )
