"""Rankings of books and publishers, across the whole catalog or within a category.

A rank window would sort each category, or the whole catalog, in a single task. Instead, the
distinct values are counted and ranked, and the ranks are joined back to the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit

from shelfstat.functions.numbers import exact_mean, rounded_ratio
from shelfstat.functions.text import stripped_or_null
from shelfstat.operators.reports import (
    BOOK_LIST_COLUMNS,
    order_by_rating,
    order_by_votes,
    filter_acclaimed,
)
from shelfstat.scaling.hot_keys import HotKeys
from shelfstat.scaling.joins import join_lookup
from shelfstat.scaling.ordering import running_totals, top_rows_per_group
from shelfstat.sources.scratch import checkpoint


def top_books_per_category(books: DataFrame, n: int = 20) -> DataFrame:
    """Return each tag's ``n`` most-voted ('popular') and top-rated acclaimed ('rated') books."""

    def select_top_n(
        name: str, candidates: DataFrame, order_by: Sequence[Column]
    ) -> DataFrame:
        return top_rows_per_group(candidates, ["tag"], order_by, n).select(
            "tag", lit(name).alias("list_name"), "place", "seq", *BOOK_LIST_COLUMNS
        )

    popular = select_top_n("popular", books, order_by_votes())
    return popular.unionByName(
        select_top_n("rated", filter_acclaimed(books), order_by_rating())
    )


def weighted_rating_ranking(books: DataFrame, prior_votes: int = 1000) -> DataFrame:
    """Rank books by a Bayesian average that adds ``prior_votes`` votes at the catalog mean.

    Books with few votes have their ``score`` shrunk toward the mean instead of being filtered out.
    Equal scores get the same rank in ``place``.
    """
    global_mean = books.agg(exact_mean("rating")).first()[0] or 0.0
    votes = col("rating_people").cast("double")
    score = (votes * col("rating") + prior_votes * global_mean) / (votes + prior_votes)
    scored = books.select("seq", "rating", "rating_people", score.alias("score"))
    cumulative = running_totals(
        scored.groupBy("score").count(), [], [desc("score")], ["count"]
    )
    score_ranks = cumulative.select("score", (col("count_before") + 1).alias("place"))
    return join_lookup(scored, score_ranks, ["score"])


def rating_standing_in_category(books: DataFrame) -> DataFrame:
    """Rank each book within its tag by rating and by votes. Ties get the same rank."""
    rank = col("count_before") + 1
    tag_books = col("count_total")
    rating_keys = ["tag", "rating"]
    vote_keys = ["tag", "rating_people"]

    rating_stats = books.groupBy(*rating_keys).agg(
        count("*").alias("count"), F.sum("rating").alias("points")
    )
    rating_totals = running_totals(
        rating_stats, ["tag"], [desc("rating")], ["count", "points"]
    )
    rating_ranks = rating_totals.select(
        *rating_keys,
        tag_books.alias("tag_books"),
        rank.alias("rating_place"),
        ((tag_books - col("count_before") - col("count")) / tag_books).alias(
            "share_below"
        ),
        (col("points_total") / tag_books).alias("tag_avg_rating"),
    )
    vote_frequencies = books.groupBy(*vote_keys).count()
    vote_totals = running_totals(
        vote_frequencies, ["tag"], [desc("rating_people")], ["count"]
    )
    vote_ranks = vote_totals.select(*vote_keys, rank.alias("votes_place"))

    book_metrics = books.select("seq", "tag", "rating", "rating_people")
    ranked = join_lookup(book_metrics, rating_ranks, rating_keys)
    ranked = join_lookup(
        ranked, vote_ranks, vote_keys, hot=HotKeys(book_metrics, vote_keys)
    )
    return ranked.select(
        "seq",
        "tag",
        "tag_books",
        "rating_place",
        "votes_place",
        "share_below",
        "tag_avg_rating",
    )


def publisher_share_by_category(books: DataFrame) -> DataFrame:
    """Compute book count, percentage share, rank and mean rating per tag and trimmed publisher."""
    publisher_stats = checkpoint(
        books.groupBy("tag", stripped_or_null("publisher").alias("publisher"))
        .agg(
            count("*").alias("book_count"),
            exact_mean("rating", places=2).alias("avg_rating"),
        )
        .filter(isnotnull("publisher"))
    ).frame
    histogram = publisher_stats.groupBy("tag", "book_count").agg(
        count("*").alias("publishers"), F.sum("book_count").alias("books")
    )
    cumulative = running_totals(
        histogram, ["tag"], [desc("book_count")], ["publishers", "books"]
    )
    return join_lookup(publisher_stats, cumulative, ["tag", "book_count"]).select(
        "tag",
        "publisher",
        "book_count",
        rounded_ratio(100 * col("book_count"), "books_total", places=1).alias("pct"),
        (col("publishers_before") + 1).alias("place"),
        "avg_rating",
    )
