"""Jobs that build raw records and refetch lists from stored listing pages, and export raw data."""

from pyspark.sql import DataFrame, SparkSession

from shelfstat import schemas
from shelfstat.operators import crawls, listings
from shelfstat.operators.cleaning import DEFAULT_RULES, CleaningRules
from shelfstat.plans.cleaning import clean_raw_csv
from shelfstat.plans.result import JobResult, finish_job, write_and_finish_job
from shelfstat.sources.csv_files import (
    read_unnumbered,
    write_csv_per_file,
    write_table_csv,
)
from shelfstat.sources.scratch import stage_as_parquet
from shelfstat.sources.tables import read_pages, read_table


def collect_raw_books(
    spark: SparkSession,
    pages: str,
    output: str,
    selectors: listings.Selectors = listings.BOOK_SELECTORS,
    single_file: bool = False,
) -> JobResult:
    """Extract one raw record per book from stored pages into ``raw_csv``, in page order."""
    records = stage_as_parquet(
        listings.pages_to_raw(read_pages(spark, pages), selectors)
    )
    raw_csv_path = f"{output}/raw_csv"
    write_table_csv(
        records.frame,
        raw_csv_path,
        schemas.RAW_FIELDS,
        listings.RECORD_ORDER,
        single_file=single_file,
    )
    return finish_job("collect", records.frame, records_collected=records.rows)


def collect_with_stop_rules(
    spark: SparkSession,
    crawl_list: str,
    pages: str,
    output: str,
    stop_rules: crawls.CrawlRules = crawls.DEFAULT_CRAWL_RULES,
    selectors: listings.Selectors = listings.BOOK_SELECTORS,
) -> JobResult:
    """Apply the end-of-listing rule and quota to each crawl, and write ``crawl_records``."""
    tables = _read_crawls_and_pages(spark, crawl_list, pages)
    records = crawls.collect_with_stop_rules(*tables, stop_rules, selectors)
    return write_and_finish_job("collect-crawls", records, f"{output}/crawl_records")


def collect_crawl_files(
    spark: SparkSession,
    crawl_list: str,
    pages: str,
    output: str,
    stop_rules: crawls.CrawlRules = crawls.DEFAULT_CRAWL_RULES,
    selectors: listings.Selectors = listings.BOOK_SELECTORS,
) -> JobResult:
    """Apply stop rules and write ``crawl_records``, plus a ``raw_csv`` file per crawl to clean."""
    records = collect_with_stop_rules(
        spark, crawl_list, pages, output, stop_rules, selectors
    ).table
    raw_csv_path = f"{output}/raw_csv"
    written_count = write_csv_per_file(
        records, raw_csv_path, schemas.RAW_FIELDS, "crawl_id", ["record_no"]
    )
    return finish_job("collect-crawls", records, records_collected=written_count)


def crawls_to_clean_csv(
    spark: SparkSession,
    crawl_list: str,
    pages: str,
    output: str,
    stop_rules: crawls.CrawlRules = crawls.DEFAULT_CRAWL_RULES,
    selectors: listings.Selectors = listings.BOOK_SELECTORS,
    rules: CleaningRules = DEFAULT_RULES,
) -> JobResult:
    """Write each crawl's records as a raw CSV file, and clean those files into ``clean_csv``.

    Deduplication across crawls keeps the record with the lowest ``crawl_id`` and ``record_no``.
    """
    collected = collect_crawl_files(
        spark, crawl_list, pages, output, stop_rules, selectors
    )
    cleaned = clean_raw_csv(spark, f"{output}/raw_csv", output, rules)
    books = cleaned.table.withColumnRenamed("file_id", "crawl_id").drop("seq")
    return JobResult(books, {**collected.report, **cleaned.report})


def plan_refetch(
    spark: SparkSession,
    crawl_list: str,
    pages: str,
    output: str,
    stop_rules: crawls.CrawlRules = crawls.DEFAULT_CRAWL_RULES,
    selectors: listings.Selectors = listings.BOOK_SELECTORS,
) -> JobResult:
    """Write the planned pages that failed or were never fetched to ``work_list``."""
    tables = _read_crawls_and_pages(spark, crawl_list, pages)
    missing_pages = crawls.pages_to_refetch(*tables, stop_rules, selectors)
    return write_and_finish_job("refetch", missing_pages, f"{output}/work_list")


def export_raw_csv(
    spark: SparkSession, raw: str, output: str, single_file: bool = False
) -> JobResult:
    """Export a table of raw records to spreadsheet-compatible ``raw_csv``, and read it back.

    The output is written in parallel without a shuffle, or as a ``single_file`` in ``seq`` order.
    Returns the records read back; the job fails if their count differs from the number written.
    """
    records = read_table(spark, raw, schemas.RAW_BOOKS)
    sort_columns = ["seq"] if single_file else []
    raw_csv_path = f"{output}/raw_csv"
    written_count = write_table_csv(
        records, raw_csv_path, schemas.RAW_FIELDS, sort_columns, single_file=single_file
    )
    read_back, read_count = read_unnumbered(spark, raw_csv_path, schemas.RAW_FIELDS)
    if read_count != written_count:
        raise RuntimeError(
            f"Wrote {written_count} records, but read {read_count} back."
        )
    return finish_job("export", read_back, records=written_count)


def _read_crawls_and_pages(
    spark: SparkSession, crawl_list: str, pages: str
) -> tuple[DataFrame, ...]:
    planned_crawls = read_table(spark, crawl_list, schemas.CRAWLS)
    return planned_crawls, read_pages(spark, pages, schemas.LISTING_PAGES)
