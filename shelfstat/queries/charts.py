"""Chart and dashboard queries over the clean catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelfstat.functions.books import BAND_LABELS
from shelfstat.operators import breakdowns, charts, reports
from shelfstat.queries import sql_parts as sql
from shelfstat.queries.reports import (
    CATEGORY_COUNTS_SQL,
    FILTER_YEAR_RANGE_SQL,
    TOP_POPULAR_SQL,
)
from shelfstat.sources.tables import load_table

_BANDS = f"(VALUES {str(list(enumerate(BAND_LABELS, 1)))[1:-1]}) AS bands(band_no, rating_range)"


def category_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded mean rating per category, in descending order."""
    return charts.category_mean_rating(load_table(spark, data_dir, "books"))


CATEGORY_MEAN_RATING_SQL = """
    SELECT tag, sum(round(rating * 1e6)) / count(rating) / 1e6 AS avg_rating
    FROM books WHERE tag NOTNULL GROUP BY ALL ORDER BY avg_rating DESC, tag"""


def overall_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of all books."""
    return charts.overall_mean_rating(load_table(spark, data_dir, "books"))


OVERALL_MEAN_RATING_SQL = "SELECT avg(rating) AS avg_rating FROM books"


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram over the observed rating range, with the mean as a chart marker."""
    return charts.rating_histogram(load_table(spark, data_dir, "books"))


RATING_HISTOGRAM_SQL = """
    WITH span AS (
        SELECT if(min(rating) = max(rating), 0.5, 0)::DOUBLE AS margin, min(rating) - margin AS a,
               max(rating) + margin AS b, avg(rating) AS avg_rating
        FROM books HAVING count(rating) > 0),
    bins AS (
        SELECT bin_no, bin_no * ((b - a) / 30) + a AS lo,
               if(bin_no = 29, b, (bin_no + 1) * ((b - a) / 30) + a) AS hi, avg_rating
        FROM (SELECT *, unnest(range(30))::INTEGER AS bin_no FROM span))
    SELECT bin_no, lo, hi, count(rating) AS cnt, avg_rating
    FROM bins LEFT JOIN books ON rating >= lo AND (rating < hi OR bin_no = 29)
    GROUP BY ALL ORDER BY bin_no"""


def complete_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyses' counts for all five bands, lowest first, including ratings of 10."""
    counts = reports.rating_band_counts(load_table(spark, data_dir, "books"))
    return charts.complete_bands(counts).orderBy("band_no")


COMPLETE_BANDS_SQL = f"""
    SELECT band_no, rating_range, count(rating) AS cnt
    FROM {_BANDS} LEFT JOIN books ON rating_range = {sql.RATING_BAND} GROUP BY ALL ORDER BY band_no"""


def percent_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's book count as a percentage of the catalog."""
    counts = reports.category_counts(load_table(spark, data_dir, "books"))
    return charts.percent_of_total(counts, "book_count")


PERCENT_OF_TOTAL_SQL = f"""
    SELECT *, {sql.ratio("100 * book_count", "sum(book_count) OVER ()", 1)} AS pct
    FROM ({CATEGORY_COUNTS_SQL})"""


def rating_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book count and percentage per half-open rating band, including empty bands."""
    return charts.rating_band_share(load_table(spark, data_dir, "books"))


RATING_BAND_SHARE_SQL = f"""
    SELECT *, {sql.ratio("100 * cnt", "sum(cnt) OVER ()", 1)} AS pct
    FROM (SELECT band_no, rating_range, count(rating) AS cnt
          FROM {_BANDS} LEFT JOIN (FROM books WHERE rating >= 0 AND rating < 10)
          ON rating_range = {sql.RATING_BAND} GROUP BY ALL)
    ORDER BY band_no"""


def year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titled book count and unrounded mean rating per publication year, 1990 to 2026."""
    return charts.year_trend(load_table(spark, data_dir, "books"))


YEAR_TREND_SQL = f"""
    SELECT pub_year, count(title) AS cnt, avg(rating) AS avg_rating
    {FILTER_YEAR_RANGE_SQL} GROUP BY ALL ORDER BY 1"""


def top_popular_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles and vote counts of the 15 most-voted books."""
    return charts.top_popular_titles(load_table(spark, data_dir, "books"))


TOP_POPULAR_TITLES_SQL = f"""
    SELECT place, title, rating_people FROM ({TOP_POPULAR_SQL})
    WHERE place <= 15 AND rating_people NOTNULL ORDER BY place"""


def category_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's gap-filled yearly series with running total and 3-year mean rating."""
    return breakdowns.category_year_trend(load_table(spark, data_dir, "books"))


CATEGORY_YEAR_TREND_SQL = """
    SELECT tag, y AS pub_year, count(*) FILTER (books.pub_year = y) AS cnt,
           count(*) FILTER (books.pub_year BETWEEN 1990 AND y) AS running_cnt,
           avg(rating) FILTER (books.pub_year = y) AS avg_rating,
           avg(rating) FILTER (books.pub_year BETWEEN greatest(y - 2, 1990) AND y) AS avg_rating_3y
    FROM (SELECT *, unnest(range(1990, 2027))::INTEGER AS y FROM books WHERE tag NOTNULL) AS books
    GROUP BY tag, y"""


def category_year_band_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of counts, votes and mean ratings by category, year and rating band."""
    return breakdowns.category_year_band_cube(load_table(spark, data_dir, "books"))


CATEGORY_YEAR_BAND_CUBE_SQL = f"""
    SELECT grouping(tag, pub_year, rating_range)::INTEGER AS rolled_up, tag, pub_year, rating_range,
           count(*) AS cnt, sum(rating_people)::BIGINT AS votes, avg(rating) AS avg_rating
    FROM (SELECT *, {sql.RATING_BAND} AS rating_range FROM books)
    GROUP BY CUBE (tag, pub_year, rating_range) HAVING cnt > 0"""
