"""Check queries on stored pages against a full HTML parser and a sequential crawl replay."""

from collections import Counter
from operator import itemgetter

import pytest

from shelfstat.functions.text import PUBLICATION_FIELDS
from shelfstat.operators import crawls
from shelfstat.queries import collection, streams
from shelfstat.queries import sql_parts as sql
from shelfstat.sources.csv_files import NULL_MARKERS
from shelfstat.sources.tables import load_table
from tests import brute_force, compare
from tests.brute_force import RECORD_COLUMNS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_data import read_rows, write_tables

PLANNED_STARTS = range(0, 1000, 20)
KEPT_COLUMNS = ("tag", "page_seq", "item_pos", "book_key")


@pytest.fixture(scope="session")
def pages(data_dir):
    return brute_force.with_records(read_rows(data_dir, "listing_pages"))


@pytest.fixture(scope="session")
def plans(data_dir):
    """Map each crawl ID to its distinct non-null tags, preserving order."""
    return {
        crawl["crawl_id"]: [
            tag for tag in dict.fromkeys(crawl["tags"]) if tag is not None
        ]
        for crawl in read_rows(data_dir, "crawls")
    }


def all_records(pages, columns):
    return [
        itemgetter(*columns)(record) for page in pages for record in page["records"]
    ]


def planned_listings(pages):
    return brute_force.fetched_listings(
        p for p in pages if p["page_start"] in PLANNED_STARTS
    )


def last_page_start(listing):
    return (brute_force.find_listing_end(listing) or PLANNED_STARTS)[-1]


def expected_crawl_rows(pages, tags_by_crawl, quota):
    listings, rows = planned_listings(pages), []
    for crawl_id, tags in tags_by_crawl.items():
        visited = []
        for listing in (listings[crawl_id, tag] for tag in tags):
            if len(brute_force.deduplicate_records(visited)) < quota:
                visited += [
                    page
                    for page in listing
                    if page["page_start"] <= last_page_start(listing)
                ]
        deduped = map(
            itemgetter(*KEPT_COLUMNS), brute_force.deduplicate_records(visited)
        )
        rows += [
            (crawl_id, record_no, *record)
            for record_no, record in enumerate(deduped, start=1)
        ]
    return rows


def test_page_items(spark, data_dir, pages):
    items = [item for page in pages for item in page["items"]]
    assert_same_rows(
        collection.extract_page_items(spark, data_dir), map(dict.values, items)
    )
    linked_items = [item.values() for item in items if item["has_link"]]
    assert_same_rows(collection.filter_linked_items(spark, data_dir), linked_items)


def test_listings(spark, data_dir, pages):
    expected = all_records(pages, RECORD_COLUMNS)
    assert_same_rows(collection.extract_listings(spark, data_dir), expected)
    recovered_df = collection.extract_from_broken_markup(spark, data_dir)
    assert_same_rows(recovered_df.drop("repairs"), expected)


def test_publication_lines(spark, data_dir, pages):
    expected = all_records(
        pages, ("page_seq", "item_pos", "pub_line", *PUBLICATION_FIELDS)
    )
    assert_same_rows(collection.split_publication(spark, data_dir), expected)


def test_custom_selectors(spark, data_dir):
    expected = [
        (page["page_id"], item["item_pos"], item["title"], item["url"])
        for page in read_rows(data_dir, "pages")
        for item in brute_force.parse_page_items(page["html"], item="li", link="a")
        if item["has_link"]
    ]
    assert_same_rows(
        collection.extract_with_custom_selectors(spark, data_dir), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        collection.pages_to_raw,
        collection.collect_raw_books,
        streams.stream_collect_pages,
    ],
)
def test_collection_keeps_first_record_per_book(spark, data_dir, pages, query):
    assert_same_rows(
        query(spark, data_dir), brute_force.expected_collection_rows(pages)
    )


def test_stop_rules(spark, data_dir, pages, plans):
    expected = expected_crawl_rows(pages, plans, quota=5200)
    assert_same_rows(collection.collect_with_stop_rules(spark, data_dir), expected)


def test_quota_stops_crawl_only_at_tag_boundary(spark, data_dir, pages, plans):
    tables = [load_table(spark, data_dir, name) for name in ("crawls", "listing_pages")]
    records_df = crawls.collect_with_stop_rules(
        *tables, crawls.CrawlRules(record_quota=3)
    )
    assert_same_rows(
        records_df.select("crawl_id", "record_no", *KEPT_COLUMNS),
        expected_crawl_rows(pages, plans, quota=3),
    )


def test_crawls_are_cleaned_after_csv_round_trip(
    spark, data_dir, pages, plans, tmp_path
):
    records = {
        itemgetter("page_seq", "item_pos")(r): r
        for page in pages
        for r in page["records"]
    }
    crawl_rows = sorted(expected_crawl_rows(pages, plans, quota=5200))
    raw_books = [
        {k: v for k, v in records[row[3:5]].items() if v not in ("", *NULL_MARKERS)}
        | {"seq": seq}
        for seq, row in enumerate(crawl_rows)
    ]
    reference_sql = f"SELECT seq, {sql.CLEAN_COLUMNS_SQL} FROM {sql.clean('raw_books')}"
    books = compare.rows(
        compare.run_sql(write_tables(tmp_path, {"raw_books": raw_books}), reference_sql)
    )
    expected = [(*crawl_rows[seq][:2], *book) for seq, *book in books]
    assert_same_rows(collection.crawls_to_clean_csv(spark, data_dir), expected)


def test_damaged_page_extraction_closely_matches_full_parser(spark, sample_dir):
    pages = brute_force.with_records(read_rows(sample_dir, "damaged_pages"))
    expected = set(all_records(pages, ("page_seq", "url", "title")))
    actual = collection.extract_damaged_pages(spark, sample_dir).collect()
    assert len(expected ^ {(r.page_seq, r.url, r.title) for r in actual}) < 0.02 * len(
        expected
    )
    repairs = {repair for record in actual for repair in record.repairs.split(",")}
    assert repairs == {"", "cut_off", "stray_end_tag", "unclosed_element"}


def test_page_yield(spark, data_dir, pages):
    seen_keys, expected = set(), []
    for page in filter(itemgetter("records"), pages):
        new_keys = {record["book_key"] for record in page["records"]} - seen_keys
        seen_keys |= new_keys
        expected.append(
            (
                page["page_seq"],
                page["tag"],
                len(page["records"]),
                len(new_keys),
                len(seen_keys),
            )
        )
    assert_same_rows(collection.page_yield(spark, data_dir), expected)


def test_crawl_coverage(spark, data_dir, pages, plans):
    get_listing_key = itemgetter("crawl_id", "tag")
    planned_keys = {(crawl_id, tag) for crawl_id, tags in plans.items() for tag in tags}
    expected = []
    for key in planned_keys | set(map(get_listing_key, pages)):
        stored_pages = [page for page in pages if get_listing_key(page) == key]
        status_counts = Counter(
            bool(page["html"]) + bool(page["records"]) for page in stored_pages
        )
        book_keys = all_records(stored_pages, ["book_key"])
        page_counts = (
            len(stored_pages),
            status_counts[0],
            status_counts[1],
            status_counts[2],
        )
        expected.append(
            (
                *key,
                key in planned_keys,
                *page_counts,
                len(book_keys),
                len(set(book_keys)),
            )
        )
    assert_same_rows(collection.crawl_coverage(spark, data_dir), expected)


def test_pages_to_refetch(spark, data_dir, pages, plans):
    listings = planned_listings(pages)
    fetch_counts = Counter(map(itemgetter("crawl_id", "tag", "page_start"), pages))
    expected = [
        (crawl_id, tag, start, fetch_counts[crawl_id, tag, start])
        for crawl_id, tags in plans.items()
        for tag in tags
        for start in set(PLANNED_STARTS)
        - {page["page_start"] for page in listings[crawl_id, tag]}
        if start <= last_page_start(listings[crawl_id, tag])
    ]
    assert_same_rows(collection.pages_to_refetch(spark, data_dir), expected)


def test_stream_listing_ends(spark, data_dir, pages):
    expected = [
        (*key, *end)
        for key, listing in brute_force.fetched_listings(pages).items()
        if (end := brute_force.find_listing_end(listing))
    ]
    assert_same_rows(streams.stream_listing_ends(spark, data_dir), expected)


def test_catalog_report(spark, data_dir, pages, tmp_path):
    raw_books = [
        {**record, "seq": seq}
        for seq, record in enumerate(brute_force.deduplicate_records(pages))
    ]
    reference_sql = f"""
        SELECT nullif(tag, '') AS tag, count(*) AS book_count, {sql.RATING_STATS}
        FROM {sql.clean("raw_books")} GROUP BY 1 ORDER BY avg_rating DESC, 1 NULLS FIRST"""
    report_df = collection.catalog_report(spark, data_dir)
    assert_matches_sql(
        report_df,
        write_tables(tmp_path, {"raw_books": raw_books}),
        reference_sql,
        ordered=True,
    )


def test_incremental_refresh_matches_full_rebuild(spark, data_dir, pages, tmp_path):
    existing = sorted(read_rows(data_dir, "raw_books"), key=itemgetter("seq"))
    records = existing + brute_force.deduplicate_records(pages)
    raw_books = [
        {**record, "seq": seq}
        for seq, record in enumerate(records, start=-len(existing))
    ]
    reference_sql = f"""
        SELECT tag, count(*) FILTER (seq < 0) AS books_before,
               count(*) FILTER (seq >= 0) AS books_added, count(*) AS book_count, {sql.RATING_STATS}
        FROM {sql.clean("raw_books")} GROUP BY tag"""
    report_df = collection.refresh_catalog_report(spark, data_dir)
    assert_matches_sql(
        report_df, write_tables(tmp_path, {"raw_books": raw_books}), reference_sql
    )
