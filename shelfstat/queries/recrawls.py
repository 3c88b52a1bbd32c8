"""Queries that compare the recrawl feed with previously collected records."""

from pyspark.sql import DataFrame, SparkSession

from shelfstat.operators import dedup, sightings
from shelfstat.plans import incremental
from shelfstat.queries import sql_parts as sql
from shelfstat.schemas import RAW_FIELDS
from shelfstat.sources.scratch import new_scratch_dir
from shelfstat.sources.tables import load_table, table_path

_IS_NEW = f"book_key NOT IN (SELECT {sql.BOOK_KEY} FROM raw_books)"


def unseen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recrawl records whose book key is not in the raw table."""
    batch_df = load_table(spark, data_dir, "recrawl_books")
    new_df = dedup.unseen_records(batch_df, load_table(spark, data_dir, "raw_books"))
    return new_df.select("seq", "book_key", "fetched_at", *RAW_FIELDS)


UNSEEN_RECORDS_SQL = f"""
    SELECT seq, book_key, fetched_at, {sql.RAW_FIELDS_SQL} FROM {sql.SIGHTINGS} WHERE {_IS_NEW}"""


def append_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw records, append new books from the recrawl feed and return the result."""
    store_dir = new_scratch_dir(spark, "collection")
    incremental.append_new_records(spark, table_path(data_dir, "raw_books"), store_dir)
    return incremental.append_new_records(
        spark, table_path(data_dir, "recrawl_books"), store_dir
    ).table


APPEND_NEW_RECORDS_SQL = f"""
    SELECT book_key, 'existing' AS origin, seq, {sql.RAW_FIELDS_SQL} FROM {sql.deduplicate("raw_books")}
    UNION ALL
    SELECT book_key, 'added', seq, {sql.RAW_FIELDS_SQL} FROM {sql.deduplicate("recrawl_books")}
    WHERE {_IS_NEW}"""


def upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog from raw records, then upsert each book's latest valid recrawl record."""
    store_dir = new_scratch_dir(spark, "live-catalog")
    incremental.load_live_catalog(spark, table_path(data_dir, "raw_books"), store_dir)
    batch_path = table_path(data_dir, "recrawl_books")
    return incremental.upsert_latest_ratings(spark, batch_path, store_dir).table


UPSERT_LATEST_RATINGS_SQL = f"""
    WITH stored AS {sql.clean("raw_books")},
    newest AS (FROM {sql.VALID_SIGHTINGS} QUALIFY {sql.IS_LATEST})
    SELECT book_key,
           if(n.rating <> s.rating OR n.rating_people <> s.rating_people, 'updated', 'kept')
           AS outcome,
           s.tag, s.title, s.author, s.publisher, s.pub_year, s.price,
           coalesce(n.rating, s.rating) AS rating,
           coalesce(n.rating_people, s.rating_people) AS rating_people
    FROM stored s LEFT JOIN newest n USING (book_key)
    UNION ALL
    SELECT book_key, 'inserted', {sql.CLEAN_COLUMNS_SQL} FROM newest ANTI JOIN stored USING (book_key)"""


def recrawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each book as new, missing, changed or unchanged in the recrawl feed."""
    raw_df = load_table(spark, data_dir, "raw_books")
    return sightings.recrawl_changes(
        raw_df, load_table(spark, data_dir, "recrawl_books")
    )


RECRAWL_CHANGES_SQL = f"""
    SELECT book_key,
           CASE WHEN o.seq ISNULL THEN 'new' WHEN n.seq ISNULL THEN 'not_seen'
                WHEN o.rating IS NOT DISTINCT FROM n.rating AND o.rating_people = n.rating_people
                THEN 'same' ELSE 'changed' END AS status,
           o.rating AS old_rating, n.rating AS new_rating,
           o.rating_people AS old_votes, n.rating_people AS new_votes
    FROM {sql.cast_fields(sql.deduplicate("raw_books"))} o
    FULL JOIN (FROM {sql.cast_fields(sql.SIGHTINGS)} QUALIFY {sql.IS_LATEST}) n USING (book_key)
    WHERE book_key <> ''"""


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each book's rating history as validity intervals (SCD Type 2)."""
    feed_path = table_path(data_dir, "recrawl_books")
    return incremental.store_rating_history(
        spark, feed_path, new_scratch_dir(spark, "history")
    ).table


RATING_HISTORY_SQL = f"""
    WITH marked AS (
        SELECT *, rating IS DISTINCT FROM lag(rating) OVER in_time AS changed
        FROM {sql.cast_fields(sql.SIGHTINGS)}
        WHERE book_key <> '' AND fetched_at NOTNULL AND rating BETWEEN 0 AND 10
        WINDOW in_time AS (PARTITION BY book_key ORDER BY fetched_at, seq)),
    numbered AS (
        SELECT *, count(*) FILTER (changed) OVER (PARTITION BY book_key ORDER BY fetched_at, seq)
                  AS version_no
        FROM marked)
    SELECT book_key, version_no, rating, min(fetched_at) AS valid_from,
           lead(min(fetched_at)) OVER (PARTITION BY book_key ORDER BY version_no) AS valid_to,
           count(*) AS sightings
    FROM numbered GROUP BY book_key, version_no, rating"""


def vote_growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top 20 books by vote growth from first to last recrawl."""
    return sightings.vote_growth_leaders(load_table(spark, data_dir, "recrawl_books"))


VOTE_GROWTH_LEADERS_SQL = f"""
    WITH spans AS (
        SELECT book_key, first(tag ORDER BY fetched_at, seq) AS tag,
               first(title ORDER BY fetched_at, seq) AS title,
               first(rating_people ORDER BY fetched_at, seq) AS first_votes,
               last(rating_people ORDER BY fetched_at, seq) AS last_votes,
               last_votes - first_votes AS gain
        FROM {sql.VALID_SIGHTINGS} WHERE fetched_at NOTNULL GROUP BY book_key)
    SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY gain DESC, book_key)::INTEGER AS place,
           book_key, title, first_votes, last_votes, gain
    FROM spans WHERE gain > 0 QUALIFY place <= 20"""
