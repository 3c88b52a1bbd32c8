"""Tests for work catalog edge cases and shuffle volume. All records are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from shelfstat import schemas
from shelfstat.operators import works
from shelfstat.operators.cleaning import CleaningRules
from shelfstat.operators.editions import group_book_editions
from shelfstat.sources.scratch import checkpoint
from tests.compare import assert_same_rows, get_physical_plan


def make_record(seq, url, title, author="Ann", votes=10, **overrides):
    fields = {"seq": seq, "tag": "x", "url": url, "title": title, "author": author}
    return (
        fields
        | {"rating": "8", "rating_people": str(votes), "price": "9.50"}
        | overrides
    )


def test_single_book_groups_are_not_shuffled_for_aggregation(spark, monkeypatch):
    aggregated_row_counts = []

    def checkpoint_spy(df):
        checkpointed = checkpoint(df)
        if "hashpartitioning(group_seq" in get_physical_plan(df):
            aggregated_row_counts.append(checkpointed.rows)
        return checkpointed

    records = [make_record(n, f"u{n}", f"t{n % 100}") for n in range(103)]
    monkeypatch.setattr(works, "checkpoint", checkpoint_spy)
    assert (
        works.work_catalog(spark.createDataFrame(records, schemas.RAW_BOOKS)).count()
        == 100
    )
    assert aggregated_row_counts == [3]


def test_edition_grouping_broadcasts_no_rows_for_duplicate_books(spark, monkeypatch):
    broadcast_row_counts = []
    original_broadcast = broadcast

    def broadcast_spy(df):
        broadcast_row_counts.append(df.count())
        return original_broadcast(df)

    records = [make_record(n, f"u{n % 100}", f"t{n % 100}") for n in range(200)]
    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    groups_df = group_book_editions(spark.createDataFrame(records, schemas.RAW_BOOKS))
    assert_same_rows(groups_df, [(n, n % 100, 2) for n in range(200)])
    assert sum(broadcast_row_counts) == 0


@pytest.mark.parametrize("large", [False, True])
def test_work_catalog_handles_missing_keys_duplicate_ids_and_title_skew(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    records = [
        make_record(1, None, "no links", None, votes=11),
        make_record(2, " ", "no votes", "未知", votes=0),
        make_record(3, None, None),
        *[make_record(4, None, "twice", None, votes=12)] * 2,
        make_record(5, "a", "one seq", votes=13),
        make_record(5, "b", "two books", votes=14),
        make_record(6, "c", "dropped", rating="none"),
        make_record(7, "d", "dropped", votes=15),
        make_record(7, "e", "unlinked", votes=16),
        make_record(8, "f", "pooled", votes=10, rating="6", pub_date="2001"),
        make_record(9, "g", "pooled", votes=30, rating="10"),
        *(
            make_record(100 + n, f"h{n}", "hot", votes=n + 1, publisher=f"p{n % 2}")
            for n in range(40)
        ),
    ]
    raw_df = spark.createDataFrame(records, schemas.RAW_BOOKS)
    expected = [
        (1, 1, "x", "no links", None, 1, 1, 11, 8.0, 7),
        (2, 2, "x", "no votes", "未知", 1, 1, 0, None, 8),
        (4, 4, "x", "twice", None, 2, 1, 12, 8.0, 6),
        (5, 5, "x", "two books", "Ann", 4, 1, 14, 8.0, 5),
        (6, 7, "x", "unlinked", "Ann", 2, 1, 16, 8.0, 3),
        (7, 7, "x", "unlinked", "Ann", 2, 1, 16, 8.0, 3),
        (8, 9, "x", "pooled", "Ann", 2, 2, 40, 9.0, 2),
        (100, 139, "x", "hot", "Ann", 40, 2, 79, 8.0, 1),
    ]
    assert_same_rows(works.work_catalog(raw_df, CleaningRules(min_votes=0)), expected)
