"""The standard analyses of the clean catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelfstat.operators import reports
from shelfstat.plans import analysis, cleaning
from shelfstat.queries import sql_parts as sql
from shelfstat.sources.scratch import new_scratch_dir
from shelfstat.sources.tables import load_table, table_path

ACCLAIM_BY_CATEGORY = """
    SELECT tag,
           count(*) AS book_count,
           count(acclaim) AS acclaimed_books,
           CAST(sum(acclaim) AS BIGINT) AS acclaimed_votes,
           sum(acclaim) / sum(rating_people) AS vote_share
    FROM (SELECT tag, rating_people,
                 if(rating >= 9 AND rating_people >= 1000, rating_people, NULL) AS acclaim
          FROM books)
    GROUP BY tag
    HAVING count(acclaim) > 0"""


def books_sql(
    spark: SparkSession, data_dir: str, statement: str = ACCLAIM_BY_CATEGORY
) -> DataFrame:
    """Run SQL against the ``books`` view; defaults to acclaimed books' vote share per tag."""
    return reports.books_sql(load_table(spark, data_dir, "books"), statement)


BOOKS_SQL_SQL = ACCLAIM_BY_CATEGORY


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books in the catalog."""
    return reports.row_count(load_table(spark, data_dir, "books"))


ROW_COUNT_SQL = "SELECT count(*) AS total FROM books"


def filter_acclaimed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books with a rating of at least 9 and at least 1,000 votes."""
    return reports.filter_acclaimed(load_table(spark, data_dir, "books"))


FILTER_ACCLAIMED_SQL = f"FROM books WHERE {sql.IS_ACCLAIMED}"


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books published from 1990 to 2026, inclusive."""
    return reports.filter_year_range(load_table(spark, data_dir, "books"))


FILTER_YEAR_RANGE_SQL = "FROM books WHERE pub_year BETWEEN 1990 AND 2026"


def filter_known_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books with a known author, trimming the author name."""
    return reports.filter_known_authors(load_table(spark, data_dir, "books"))


FILTER_KNOWN_AUTHORS_SQL = f"FROM {sql.KNOWN_AUTHOR_BOOKS}"


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per category, sorted by count descending."""
    return reports.category_counts(load_table(spark, data_dir, "books"))


CATEGORY_COUNTS_SQL = """
    SELECT tag, count(*) AS book_count FROM books
    GROUP BY ALL ORDER BY book_count DESC, tag NULLS FIRST"""


def category_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, max and min rating per category, sorted by mean descending."""
    return reports.category_rating_stats(load_table(spark, data_dir, "books"))


CATEGORY_RATING_STATS_SQL = f"""
    SELECT tag, {sql.RATING_STATS} FROM books
    GROUP BY ALL ORDER BY avg_rating DESC, tag NULLS FIRST"""


def rating_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per rating band."""
    return reports.rating_band_counts(load_table(spark, data_dir, "books"))


RATING_BAND_COUNTS_SQL = f"""
    SELECT {sql.RATING_BAND} AS rating_range, count(*) AS cnt FROM books GROUP BY ALL ORDER BY 1 DESC"""


def top_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 books by vote count."""
    return reports.top_popular(load_table(spark, data_dir, "books"))


TOP_POPULAR_SQL = """
    SELECT row_number() OVER (ORDER BY rating_people DESC, seq)::INTEGER AS place,
           title, author, rating, rating_people
    FROM books QUALIFY place <= 20 ORDER BY place"""


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 books by rating among those rated 9 or higher with at least 1,000 votes."""
    return reports.top_rated(load_table(spark, data_dir, "books"))


TOP_RATED_SQL = f"""
    SELECT row_number() OVER (ORDER BY rating DESC, rating_people DESC, seq)::INTEGER AS place,
           title, author, rating, rating_people
    {FILTER_ACCLAIMED_SQL} QUALIFY place <= 20 ORDER BY place"""


def year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the book count and mean rating per publication year from 1990 to 2026."""
    return reports.year_stats(load_table(spark, data_dir, "books"))


YEAR_STATS_SQL = f"""
    SELECT pub_year, count(*) AS cnt, {sql.MEAN_RATING} AS avg_rating
    {FILTER_YEAR_RANGE_SQL} GROUP BY ALL ORDER BY 1"""


def author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per known author."""
    return reports.author_counts(load_table(spark, data_dir, "books"))


AUTHOR_COUNTS_SQL = (
    f"SELECT author, count(*) AS cnt {FILTER_KNOWN_AUTHORS_SQL} GROUP BY ALL"
)


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors by book count."""
    return reports.top_authors(load_table(spark, data_dir, "books"))


TOP_AUTHORS_SQL = f"""
    SELECT row_number() OVER (ORDER BY cnt DESC, author)::INTEGER AS place, author, cnt
    FROM ({AUTHOR_COUNTS_SQL}) QUALIFY place <= 20 ORDER BY place"""


def catalog_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book and category counts, mean rating, best-rated category and most-voted book."""
    return reports.catalog_headline(load_table(spark, data_dir, "books"))


CATALOG_HEADLINE_SQL = f"""
    WITH best AS (
        FROM ({CATEGORY_RATING_STATS_SQL}) WHERE tag NOTNULL ORDER BY avg_rating DESC, tag LIMIT 1),
    top AS (FROM ({TOP_POPULAR_SQL}) WHERE place = 1)
    SELECT count(*) AS total, count(DISTINCT tag) AS categories, avg(rating) AS avg_rating,
           (SELECT tag FROM best) AS best_tag, (SELECT avg_rating FROM best) AS best_tag_rating,
           (SELECT title FROM top) AS top_title, (SELECT rating FROM top) AS top_rating,
           (SELECT rating_people FROM top) AS top_votes
    FROM books"""


def print_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print all seven analyses in full, each with a heading, and return the report lines."""
    return analysis.print_analysis_report(spark, table_path(data_dir, "books")).table


def build_work_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a catalog of works ranked by votes, merging all editions of each book."""
    raw_path = table_path(data_dir, "raw_books")
    return cleaning.build_work_catalog(
        spark, raw_path, new_scratch_dir(spark, "works")
    ).table
