"""Tests that page parsing keeps per-task memory bounded, using synthetic padded pages."""

import pytest

from shelfstat.operators import listings
from shelfstat.queries import collection, streams
from tests.compare import assert_same_rows, rows
from tests.odd_data import write_tables

PAGE_BYTES = 256 << 10
PAGES_PER_SLICE = 4
PAGES_PER_BATCH = 32


def page_of(book):
    return (
        f'<li class="subject-item"><h2><a href="u{book}">T{book}</a></h2>'
        '<span class="rating_nums">8.1</span><span class="pl">77</span></li>'
    ).ljust(PAGE_BYTES)


def single_partition_df(spark, bodies):
    pages_df = spark.createDataFrame(
        list(enumerate(bodies)), "page_seq bigint, html string"
    )
    return pages_df.coalesce(1)


@pytest.fixture
def batch_rows(spark, monkeypatch, tmp_path):
    """Return a function listing the row counts of the parser's 'in' or 'out' Arrow batches."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def log_sizes(batches, direction):
        for batch in batches:
            with open(tmp_path / direction, "a") as log:
                log.write(f"{len(batch)}\n")
            yield batch

    def spy_map_in_arrow(df, parse, schema):
        if "html" not in df.columns:
            return map_in_arrow(df, parse, schema)
        return map_in_arrow(
            df,
            lambda batches: log_sizes(parse(log_sizes(batches, "in")), "out"),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return lambda direction: list(map(int, (tmp_path / direction).read_text().split()))


@pytest.fixture(scope="module")
def books(spark):
    """Return enough book IDs to exceed one slice per core in each of three micro-batches."""
    return range(2 * PAGES_PER_SLICE * 3 * spark.sparkContext.defaultParallelism)


@pytest.fixture(scope="module")
def padded_dir(tmp_path_factory, books):
    """Write one crawl per book, each with a single large page, and return the data directory."""
    crawls = [{"crawl_id": book, "tags": ["小说"]} for book in books]
    pages = [
        {
            "page_seq": book,
            "crawl_id": book,
            "tag": "小说",
            "page_start": 0,
            "html": page_of(book),
        }
        for book in books
    ]
    tables = {"crawls": crawls, "listing_pages": pages}
    return write_tables(tmp_path_factory.mktemp("padded"), tables)


def test_parser_receives_small_arrow_batches(spark, batch_rows):
    pages_df = single_partition_df(spark.newSession(), map(page_of, range(70)))
    assert listings.extract_page_items(pages_df).count() == 70
    assert max(batch_rows("in")) <= PAGES_PER_BATCH


def test_configured_batch_size_is_respected_and_batches_are_sliced(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    assert (
        listings.extract_page_items(
            single_partition_df(session, map(page_of, range(70)))
        ).count()
        == 70
    )
    assert batch_rows("in") == [70]
    assert max(batch_rows("out")) <= PAGES_PER_SLICE


def test_slicing_preserves_whole_pages_and_row_alignment(spark, batch_rows):
    books_by_page = [[0], range(1, 10), [], [10], [11, 12, 13], [14]]
    bodies = [
        None,
        *("".join(map(page_of, page_books)) for page_books in books_by_page),
        None,
    ]
    parsed_df = listings.parse_pages(single_partition_df(spark, bodies), ["page_seq"])
    urls = [
        [f"u{book}" for book in page_books] for page_books in [[], *books_by_page, []]
    ]
    assert rows(parsed_df.select("page_seq", "items.url")) == list(enumerate(urls))
    assert batch_rows("out") == [3, 3, 2]


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_collect_pages,
        collection.extract_listings,
        collection.crawls_to_clean_csv,
        collection.extract_page_items,
        collection.collect_raw_books,
        collection.filter_linked_items,
    ],
)
def test_book_queries_parse_pages_in_slices(
    spark, padded_dir, books, batch_rows, query
):
    assert_same_rows(
        query(spark, padded_dir).select("title"), [(f"T{book}",) for book in books]
    )
    assert max(batch_rows("out")) <= PAGES_PER_SLICE


def test_crawl_replay_parses_pages_in_slices(spark, padded_dir, books, batch_rows):
    records_df = collection.collect_with_stop_rules(spark, padded_dir).select(
        "crawl_id", "book_key"
    )
    assert_same_rows(records_df, [(book, f"u{book}") for book in books])
    assert max(batch_rows("out")) <= PAGES_PER_SLICE


@pytest.mark.parametrize(
    "query", [collection.refresh_catalog_report, collection.catalog_report]
)
def test_reports_parse_pages_in_slices(spark, padded_dir, books, batch_rows, query):
    assert rows(query(spark, padded_dir).select("tag", "book_count")) == [
        ("小说", len(books))
    ]
    assert max(batch_rows("out")) <= PAGES_PER_SLICE
