"""Tests for the cleaning rules, using one record per case."""

import pytest

from shelfstat import schemas
from shelfstat.operators import cleaning, dedup
from shelfstat.sources.tables import load_table
from tests.compare import assert_same_rows, rows

# (title, rating, votes, url, rejection reason)
CASES = [
    ("A", "9.4", "5000", "u1", None),
    ("A2", "8.0", "50", "u1", "duplicate"),
    ("B", None, "50", "u2", "invalid_rating"),
    ("B", "8.5", "50", "u2", "duplicate"),
    ("C", "10", "10", None, None),
    ("C", "7.0", "99", "", "duplicate"),
    (" C ", "0", "99", None, None),
    ("D", "10.1", "99", "u3", "invalid_rating"),
    ("E", "8.0", "9", "u4", "few_votes"),
    ("\u3000 ", "8.0", "99", "u5", "no_title"),
    (None, "8.0", "99", "u6", "no_title"),
    ("F", "8.0", None, "u7", "few_votes"),
]


@pytest.fixture(scope="module")
def raw(spark):
    fields = ("seq", "title", "rating", "rating_people", "url")
    records = [
        dict(zip(fields, (n, *case[:4]), strict=True))
        for n, case in enumerate(CASES, 1)
    ]
    return spark.createDataFrame(records[::-1], schemas.RAW_BOOKS)


@pytest.mark.parametrize(
    ("rules", "survivors", "funnel"),
    [
        (cleaning.CleaningRules(), [1, 5, 7], [12, 9, 7, 5, 3]),
        (
            cleaning.CleaningRules(keep_missing_title=True),
            [1, 5, 7, 11],
            [12, 9, 7, 6, 4],
        ),
        (
            cleaning.CleaningRules(min_rating=1, min_votes=0),
            [1, 5, 9, 12],
            [12, 9, 6, 4, 4],
        ),
    ],
)
def test_catalog_funnel_and_rejected_records_are_consistent(
    raw, rules, survivors, funnel
):
    assert sorted(row[0] for row in rows(cleaning.clean_books(raw, rules))) == survivors
    assert [
        row.rows_left for row in cleaning.cleaning_funnel(raw, rules).collect()
    ] == funnel
    rejected = [row[0] for row in rows(cleaning.rejected_records(raw, rules))]
    assert sorted(rejected + survivors) == list(range(1, 13))


def test_funnel_can_skip_grouping_for_deduplicated_input(raw):
    deduplicated = dedup.dedup_keep_first(raw)
    fast_path_funnel = cleaning.cleaning_funnel(deduplicated, deduplicated=True)
    assert rows(fast_path_funnel) == rows(cleaning.cleaning_funnel(deduplicated))


def test_valid_duplicate_of_invalid_first_record_is_recoverable(raw):
    expected = [
        (seq, case[-1], seq == 4) for seq, case in enumerate(CASES, 1) if case[-1]
    ]
    rejected = cleaning.rejected_records(raw)
    assert_same_rows(rejected.select("seq", "reason", "recoverable"), expected)


def test_deduplication_is_idempotent_and_independent_of_partitioning(spark, odd_dir):
    raw = load_table(spark, odd_dir, "raw_books")
    deduplicated = dedup.dedup_keep_first(raw)
    assert_same_rows(dedup.dedup_keep_first(deduplicated), rows(deduplicated))
    assert_same_rows(dedup.dedup_keep_first(raw.repartition(13)), rows(deduplicated))


def test_incremental_append_matches_full_deduplication(spark, odd_dir):
    raw = load_table(spark, odd_dir, "raw_books")
    batch = raw.filter("seq >= 0")
    merged = dedup.append_new_records(
        dedup.dedup_keep_first(raw.filter("seq < 0")), batch
    )
    assert_same_rows(merged, rows(dedup.dedup_keep_first(raw)))
    assert_same_rows(dedup.append_new_records(merged, batch), rows(merged))
