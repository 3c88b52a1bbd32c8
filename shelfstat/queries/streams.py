"""Queries that backfill each streaming job from a full stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from shelfstat.queries import sql_parts as sql
from shelfstat.sources.archive import unpack_exports_to_scratch
from shelfstat.sources.scratch import new_scratch_dir
from shelfstat.sources.tables import table_path
from shelfstat.streaming.backfill import backfill, process_available_files
from shelfstat.streaming.collection import CleanBooks, CollectPages, IngestCsvFiles
from shelfstat.streaming.monitoring import HourlyFetchHealth, ListingEnds
from shelfstat.streaming.reports import CategoryStats, DailyNewBooks, TopPopular


def stream_collect_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect raw records from a stream of listing pages, deduplicated by book."""
    job = CollectPages(spark, new_scratch_dir(spark, "collection"))
    return backfill(job, table_path(data_dir, "listing_pages"))


def stream_ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw exports from a watched directory; count loaded and quarantined rows per file."""
    job = IngestCsvFiles(spark, new_scratch_dir(spark, "ingested"))
    return process_available_files(
        job, unpack_exports_to_scratch(spark, data_dir, "raw_csv_files")
    ).drop("source_file")


STREAM_INGEST_CSV_FILES_SQL = f"""
    SELECT file_id, count(seq) AS loaded, count(seq) - count(url) AS without_url,
           count(line_no) AS set_aside
    FROM (FROM {sql.RAW_CSV}
          UNION ALL BY NAME FROM {sql.csv_lines("raw_csv_files")} WHERE len(cells) > 9)
    GROUP BY file_id"""


def stream_clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean catalog incrementally from a stream of raw records."""
    job = CleanBooks(spark, new_scratch_dir(spark, "catalog"))
    return backfill(job, table_path(data_dir, "recrawl_books"))


STREAM_CLEAN_BOOKS_SQL = (
    f"SELECT seq, {sql.CLEAN_COLUMNS_SQL} FROM {sql.clean('recrawl_books')}"
)


def stream_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate book counts and rating statistics per category from a stream of clean books."""
    job = CategoryStats(spark, new_scratch_dir(spark, "category-stats"))
    return backfill(job, table_path(data_dir, "books"))


STREAM_CATEGORY_STATS_SQL = f"""
    SELECT tag, count(*) AS book_count, {sql.RATING_STATS} FROM books GROUP BY ALL"""


def stream_top_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 by votes from each book's latest valid record in the recrawl stream."""
    job = TopPopular(spark, new_scratch_dir(spark, "top-popular"))
    return backfill(job, table_path(data_dir, "recrawl_books"))


STREAM_TOP_POPULAR_SQL = f"""
    SELECT row_number() OVER (ORDER BY rating_people DESC, book_key)::INTEGER AS place,
           book_key, title, author, rating, rating_people
    FROM (FROM {sql.VALID_SIGHTINGS} QUALIFY {sql.IS_LATEST}) QUALIFY place <= 20"""


def stream_hourly_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page counts, failures and bytes per hour and category from a stream of pages."""
    job = HourlyFetchHealth(spark, new_scratch_dir(spark, "fetch-health"))
    return backfill(job, table_path(data_dir, "listing_pages"))


STREAM_HOURLY_FETCH_HEALTH_SQL = """
    SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, tag,
           count(*) AS page_count, count(*) - count(nullif(html, '')) AS failed_pages,
           failed_pages / page_count AS failure_rate,
           coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
    FROM listing_pages WHERE fetched_at NOTNULL GROUP BY hour_start, tag"""


def stream_listing_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect end-of-listing events (two consecutive empty pages) in a stream of pages."""
    job = ListingEnds(spark, new_scratch_dir(spark, "listing-ends"))
    return backfill(job, table_path(data_dir, "listing_pages"))


def stream_daily_new_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, distinct books and newly discovered books per day in the recrawl stream."""
    job = DailyNewBooks(
        spark, new_scratch_dir(spark, "daily-books"), table_path(data_dir, "raw_books")
    )
    return backfill(job, table_path(data_dir, "recrawl_books"))


STREAM_DAILY_NEW_BOOKS_SQL = f"""
    WITH seen AS (
        SELECT book_key, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
               fetch_day = min(fetch_day) OVER (PARTITION BY book_key) AS is_first_day
        FROM {sql.SIGHTINGS} WHERE fetched_at NOTNULL)
    SELECT fetch_day, count(*) AS sightings, count(DISTINCT book_key) AS distinct_books,
           count(DISTINCT book_key)
           FILTER (is_first_day AND book_key NOT IN (SELECT {sql.BOOK_KEY} FROM raw_books)) AS new_books
    FROM seen GROUP BY fetch_day"""
