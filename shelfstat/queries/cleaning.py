"""Queries for the individual cleaning steps and the full cleaning pipeline."""

from pyspark.sql import DataFrame, SparkSession

from shelfstat.operators import cleaning, dedup
from shelfstat.plans import cleaning as jobs
from shelfstat.queries import sql_parts as sql
from shelfstat.schemas import NUMERIC_COLUMNS, RAW_FIELDS
from shelfstat.sources.scratch import new_scratch_dir
from shelfstat.sources.tables import load_table, table_path


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest raw record per URL, falling back to title when the URL is missing."""
    return dedup.dedup_keep_first(load_table(spark, data_dir, "raw_books"))


DEDUP_KEEP_FIRST_SQL = (
    f"SELECT seq, {sql.RAW_FIELDS_SQL} FROM {sql.deduplicate('raw_books')}"
)


def project_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every raw record to the catalog schema, without deduplication or validation."""
    parsed_df = cleaning.parse_book_fields(load_table(spark, data_dir, "raw_books"))
    return cleaning.project_books(parsed_df)


PROJECT_BOOKS_SQL = (
    f"SELECT seq, {sql.CLEAN_COLUMNS_SQL} FROM {sql.cast_fields('raw_books')}"
)


def parse_book_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's trimmed title and parsed year, price, rating and vote count."""
    return project_books(spark, data_dir).select("seq", "title", *NUMERIC_COLUMNS)


PARSE_BOOK_FIELDS_SQL = (
    f"SELECT * EXCLUDE (tag, author, publisher) FROM ({PROJECT_BOOKS_SQL})"
)


def filter_valid_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed records with a rating from 0 to 10."""
    return cleaning.filter_valid_rating(project_books(spark, data_dir))


FILTER_VALID_RATING_SQL = f"{PROJECT_BOOKS_SQL} WHERE rating BETWEEN 0 AND 10"


def filter_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed records with a non-empty title."""
    return cleaning.filter_titled(project_books(spark, data_dir))


FILTER_TITLED_SQL = f"{PROJECT_BOOKS_SQL} WHERE title <> ''"


def filter_min_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed records with at least ten votes."""
    return cleaning.filter_min_votes(project_books(spark, data_dir))


FILTER_MIN_VOTES_SQL = f"{PROJECT_BOOKS_SQL} WHERE rating_people >= 10"


def clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, parse and validate the raw records, then write and return the clean catalog."""
    raw_path = table_path(data_dir, "raw_books")
    return jobs.clean_table(spark, raw_path, new_scratch_dir(spark, "catalog")).table


CLEAN_BOOKS_SQL = f"SELECT seq, {sql.CLEAN_COLUMNS_SQL} FROM {sql.clean('raw_books')}"


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining and dropped at each cleaning stage."""
    return cleaning.cleaning_funnel(load_table(spark, data_dir, "raw_books"))


CLEANING_FUNNEL_SQL = f"""
    WITH firsts AS {sql.cast_fields(sql.deduplicate("raw_books"))},
    stages(stage_no, stage, rows_left) AS (
        SELECT 1, 'raw', count(*) FROM raw_books
        UNION ALL SELECT 2, 'deduplicated', count(*) FROM firsts
        UNION ALL SELECT 3, 'valid_rating', count(*) FROM firsts WHERE rating BETWEEN 0 AND 10
        UNION ALL SELECT 4, 'titled', count(*) FROM firsts
                  WHERE rating BETWEEN 0 AND 10 AND title <> ''
        UNION ALL SELECT 5, 'enough_votes', count(*) FROM firsts WHERE {sql.IS_VALID})
    SELECT *, coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_dropped
    FROM stages"""


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined records with the rejection reason and whether a valid copy was lost."""
    raw_path = table_path(data_dir, "raw_books")
    return jobs.quarantine_rejects(
        spark, raw_path, new_scratch_dir(spark, "rejects")
    ).table.drop(*RAW_FIELDS)


REJECTED_RECORDS_SQL = f"""
    WITH checked AS (
        SELECT *, {sql.IS_VALID} AS passes, min(seq) OVER book AS first_seq,
               first({sql.IS_VALID}) OVER book AS first_passes
        FROM {sql.cast_fields(f"(SELECT *, {sql.BOOK_KEY} AS book_key FROM raw_books)")}
        WINDOW book AS (PARTITION BY book_key ORDER BY seq))
    SELECT seq, book_key, first_seq,
           CASE WHEN seq > first_seq THEN 'duplicate'
                WHEN rating ISNULL OR rating NOT BETWEEN 0 AND 10 THEN 'invalid_rating'
                WHEN title ISNULL OR title = '' THEN 'no_title' ELSE 'few_votes' END AS reason,
           passes AND NOT first_passes AS recoverable
    FROM checked WHERE seq > first_seq OR NOT passes"""
