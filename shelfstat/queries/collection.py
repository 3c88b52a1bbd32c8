"""Queries on stored pages. SQL cannot parse nested markup, so the tests use an HTML parser."""

from pyspark.sql import DataFrame, SparkSession

from shelfstat.functions.text import PUBLICATION_FIELDS
from shelfstat.operators import crawls, listings
from shelfstat.plans import collection, full_report, incremental
from shelfstat.sources.scratch import new_scratch_dir
from shelfstat.sources.tables import load_pages, load_table, table_path


def filter_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successfully fetched pages without the ``html`` column."""
    return listings.filter_fetched_pages(
        load_table(spark, data_dir, "listing_pages")
    ).drop("html")


FILTER_FETCHED_PAGES_SQL = (
    "SELECT * EXCLUDE (html) FROM listing_pages WHERE length(html) > 0"
)


def extract_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every listed item with its link, publication line, rating and vote text."""
    return listings.extract_page_items(load_pages(spark, data_dir))


def filter_linked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed items that are books, with the publication line and vote text unparsed."""
    return listings.filter_linked_items(extract_page_items(spark, data_dir))


def split_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed book's publication line and the four fields parsed from it."""
    parsed_df = listings.parse_pages(load_pages(spark, data_dir), ["page_seq", "tag"])
    records = listings.explode_records(parsed_df, extra=["pub_line"])
    return records.select(*listings.RECORD_ORDER, "pub_line", *PUBLICATION_FIELDS)


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one nine-field raw record per listed book, including duplicates."""
    return listings.extract_listings(load_pages(spark, data_dir))


def extract_with_custom_selectors(
    spark: SparkSession, data_dir: str, item: str = "li", link: str = "a"
) -> DataFrame:
    """Extract link titles and URLs from another site's pages using custom selectors."""
    return listings.extract_links(load_pages(spark, data_dir, "pages"), item, link)


def extract_from_broken_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every recoverable record, with the types of markup error repaired to parse it."""
    return listings.recover_listings(load_pages(spark, data_dir))


def extract_damaged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from the archive of severely malformed pages, listing the repairs applied."""
    return listings.recover_listings(load_pages(spark, data_dir, "damaged_pages"))


def pages_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first record per book from the pages, without writing any output."""
    return listings.pages_to_raw(load_pages(spark, data_dir))


def collect_raw_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job: write the first record per book as raw CSV and return the records."""
    pages_path = table_path(data_dir, "listing_pages")
    return collection.collect_raw_books(
        spark, pages_path, new_scratch_dir(spark, "raw-csv")
    ).table


def collect_with_stop_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's records after applying the end-of-listing rule and the record quota."""
    input_paths = table_path(data_dir, "crawls"), table_path(data_dir, "listing_pages")
    records = collection.collect_with_stop_rules(
        spark, *input_paths, new_scratch_dir(spark, "crawls")
    ).table
    return records.select(
        "crawl_id", "record_no", "tag", "page_seq", "item_pos", "book_key"
    )


def crawls_to_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean catalog from the raw CSV files written for the crawls."""
    input_paths = table_path(data_dir, "crawls"), table_path(data_dir, "listing_pages")
    return collection.crawls_to_clean_csv(
        spark, *input_paths, new_scratch_dir(spark, "crawl-files")
    ).table


def page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, new book count and running total for each page."""
    return crawls.page_yield(load_pages(spark, data_dir))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and stored pages for each crawl and tag."""
    return crawls.crawl_coverage(
        load_table(spark, data_dir, "crawls"), load_pages(spark, data_dir)
    )


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the list of planned pages that failed or were never fetched."""
    input_paths = table_path(data_dir, "crawls"), table_path(data_dir, "listing_pages")
    return collection.plan_refetch(
        spark, *input_paths, new_scratch_dir(spark, "refetch")
    ).table


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from pages to analyses and chart tables; return the category report."""
    pages_path = table_path(data_dir, "listing_pages")
    return full_report.catalog_report(
        spark, pages_path, new_scratch_dir(spark, "report")
    ).table


def refresh_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category report from raw records, then refresh it incrementally from the pages."""
    store = new_scratch_dir(spark, "report-store")
    incremental.start_catalog_report(spark, table_path(data_dir, "raw_books"), store)
    pages_path = table_path(data_dir, "listing_pages")
    return incremental.refresh_catalog_report(spark, pages_path, store).table
