"""Queries that compare books, authors and publishers."""

from pyspark.sql import DataFrame, SparkSession

from shelfstat.operators import breakdowns, rankings
from shelfstat.queries import sql_parts as sql
from shelfstat.sources.tables import load_table


def top_books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top 20 books by votes and top 20 acclaimed books by rating."""
    return rankings.top_books_per_category(load_table(spark, data_dir, "books"))


TOP_BOOKS_PER_CATEGORY_SQL = f"""
    SELECT tag, list_name,
           row_number() OVER (PARTITION BY tag, list_name ORDER BY
               if(list_name = 'rated', rating, 0) DESC, rating_people DESC, seq)::INTEGER AS place,
           seq, title, author, rating, rating_people
    FROM (SELECT *, 'popular' AS list_name FROM books
          UNION ALL SELECT *, 'rated' FROM books WHERE {sql.IS_ACCLAIMED})
    QUALIFY place <= 20"""


def weighted_rating_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all books by Bayesian average, which shrinks ratings with few votes toward the mean."""
    return rankings.weighted_rating_ranking(load_table(spark, data_dir, "books"))


WEIGHTED_RATING_RANKING_SQL = """
    SELECT *, rank() OVER (ORDER BY score DESC) AS place
    FROM (SELECT seq, rating, rating_people,
                 (rating_people * rating + 1000 * favg(rating) OVER ()) / (rating_people + 1000)
                 AS score
          FROM books)"""


def rating_standing_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each book within its category by rating and by vote count."""
    return rankings.rating_standing_in_category(load_table(spark, data_dir, "books"))


RATING_STANDING_IN_CATEGORY_SQL = """
    SELECT seq, tag, count(*) OVER peers AS tag_books,
           rank() OVER (peers ORDER BY rating DESC) AS rating_place,
           rank() OVER (peers ORDER BY rating_people DESC) AS votes_place,
           (rank() OVER (peers ORDER BY rating) - 1) / tag_books AS share_below,
           avg(rating) OVER peers AS tag_avg_rating
    FROM books WINDOW peers AS (PARTITION BY tag)"""


def author_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's book, category and vote counts, ratings and most-voted book."""
    return breakdowns.author_scorecard(load_table(spark, data_dir, "books"))


AUTHOR_SCORECARD_SQL = f"""
    SELECT author, count(*) AS book_count, count(DISTINCT tag) AS categories,
           sum(rating_people)::BIGINT AS votes, avg(rating) AS avg_rating,
           sum(rating * rating_people) / votes AS weighted_rating,
           min(pub_year) AS first_year, max(pub_year) AS last_year,
           first(title ORDER BY rating_people DESC, seq) AS top_title
    FROM {sql.KNOWN_AUTHOR_BOOKS} GROUP BY author"""


def publisher_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's share of books, rank and mean rating within each category."""
    return rankings.publisher_share_by_category(load_table(spark, data_dir, "books"))


PUBLISHER_SHARE_BY_CATEGORY_SQL = f"""
    SELECT tag, publisher, count(*) AS book_count,
           {sql.ratio("100 * count(*)", "sum(count(*)) OVER (PARTITION BY tag)", 1)} AS pct,
           rank() OVER (PARTITION BY tag ORDER BY count(*) DESC) AS place, {sql.MEAN_RATING} AS avg_rating
    FROM (SELECT tag, {sql.strip("publisher")} AS publisher, rating FROM books)
    WHERE publisher <> '' GROUP BY tag, publisher"""


def rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate rating with log vote count, price and publication year, per category."""
    return breakdowns.rating_correlations(load_table(spark, data_dir, "books"))


RATING_CORRELATIONS_SQL = """
    SELECT tag, factor, count(x) AS cnt,
           if(count(DISTINCT x) > 1 AND count(DISTINCT rating) FILTER (x NOTNULL) > 1,
              round(corr(rating, x), 6), NULL) AS correlation
    FROM (SELECT tag, rating, unnest(['log_votes', 'price', 'pub_year']) AS factor,
                 unnest([ln(rating_people), price, pub_year]) AS x
          FROM books)
    GROUP BY ALL"""
