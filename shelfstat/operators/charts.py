"""Small aggregate tables for the catalog charts, independent of the plotting tool.

These intentionally differ from the analyses: means are unrounded, null tags are excluded, and
rating bands are half-open, so a rating of exactly 10 falls outside every band.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    isnotnull,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from shelfstat.functions.books import BAND_LABELS, cut
from shelfstat.functions.numbers import exact_mean, rounded_ratio
from shelfstat.operators.reports import (
    FIRST_YEAR,
    LAST_YEAR,
    category_counts,
    count_books,
    filter_year_range,
    rating_tally,
    order_tags_by,
    top_popular,
)
from shelfstat.scaling.ordering import with_rank


def category_mean_rating(books: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return the unrounded mean rating of each non-null tag, in descending order."""
    by_tag = books.filter(isnotnull("tag")).groupBy("tag")
    means = by_tag.agg(exact_mean("rating", weight=weight).alias("avg_rating"))
    return means.orderBy(order_tags_by("avg_rating"))


def overall_mean_rating(books: DataFrame) -> DataFrame:
    """Return the mean rating over all books (not the mean of the category means)."""
    return books.agg(avg("rating").alias("avg_rating"))


def rating_histogram(
    books: DataFrame, col: str = "rating", bins: int = 30, weight: Column | None = None
) -> DataFrame:
    """Build an equal-width histogram over the observed range, with empty bins and the overall mean.

    Bins are half-open except the last, and the range of a constant column is padded by 0.5 on each
    side. Values are compared directly with the reported edges; ``width_bucket`` uses division
    instead, which assigns many one-decimal ratings to the wrong bin.
    """
    values = books.withColumn("value", F.col(col).cast("double")).filter(
        isnotnull("value")
    )
    summary = values.agg(
        F.min("value"), F.max("value"), exact_mean("value", weight=weight)
    )
    min_value, max_value, mean = summary.first()
    edges = _bin_edges(min_value or 0.0, max_value or 0.0, bins)

    def bisect_bins(first: int, last: int) -> Column:
        if first == last:
            return lit(first)
        mid = (first + last + 1) // 2
        is_below = F.col("value") < edges[mid]
        return when(is_below, bisect_bins(first, mid - 1)).otherwise(
            bisect_bins(mid, last)
        )

    by_bin = values.groupBy(bisect_bins(0, bins - 1).alias("bin_no"))
    counts = by_bin.agg(count_books(weight).alias("count"))
    bin_ids = books.sparkSession.range(0, 0 if mean is None else bins, numPartitions=1)
    edges_col = lit(edges)
    return (
        bin_ids.select(F.col("id").cast("int").alias("bin_no"))
        .join(counts, "bin_no", "left")
        .select(
            "bin_no",
            edges_col[F.col("bin_no")].alias("lo"),
            edges_col[F.col("bin_no") + 1].alias("hi"),
            zeroifnull("count").alias("cnt"),
            lit(mean).cast("double").alias(f"avg_{col}"),
        )
        .orderBy("bin_no")
    )


def complete_bands(counts: DataFrame, labels: Sequence[str] = BAND_LABELS) -> DataFrame:
    """Align ``rating_range, cnt`` with the list of labels, numbered from 1; an empty band has 0."""
    exploded_labels = posexplode(lit(list(labels))).alias("index", "rating_range")
    bands = counts.sparkSession.range(0, 1, numPartitions=1).select(exploded_labels)
    return bands.join(counts, "rating_range", "left").select(
        (F.col("index") + 1).alias("band_no"),
        "rating_range",
        zeroifnull("cnt").alias("cnt"),
    )


def percent_of_total(counts: DataFrame, col: str = "cnt") -> DataFrame:
    """Add ``pct`` to a small table: each row's percentage of the total, to one decimal place."""
    total = F.sum(col).over(Window.partitionBy())
    return counts.withColumn("pct", total).withColumn(
        "pct", rounded_ratio(100 * F.col(col), "pct", places=1)
    )


def rating_band_share(books: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return the count and percentage of banded books in each of the five bands, lowest first."""
    by_band = books.groupBy(cut("rating").alias("rating_range"))
    counts = by_band.agg(count_books(weight).alias("cnt"))
    return percent_of_total(complete_bands(counts)).orderBy("band_no")


def year_trend(
    books: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR
) -> DataFrame:
    """Return the non-null title count and the unrounded mean rating of all books for each year."""
    by_year = filter_year_range(books, lo, hi).groupBy("pub_year")
    trend = by_year.agg(count("title").alias("cnt"), avg("rating").alias("avg_rating"))
    return trend.orderBy("pub_year")


def top_popular_titles(books: DataFrame, n: int = 15) -> DataFrame:
    """Return the titles and vote counts of the ``n`` most-voted books."""
    books_with_votes = books.filter(isnotnull("rating_people"))
    return top_popular(books_with_votes, n).select("place", "title", "rating_people")


def chart_tables(
    books: DataFrame, tally: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the six chart tables, keyed by name, each with its row number in ``place``.

    Pass a materialized :func:`rating_tally` of the books so that five of them share one scan.
    """
    tally = tally or rating_tally(books)
    weight = F.col("books")
    counts = category_counts(tally.filter(isnotnull("tag")), weight)
    means = category_mean_rating(tally, weight)
    mean = exact_mean("rating", weight=weight).alias("avg_rating")
    trend = (
        filter_year_range(tally)
        .groupBy("pub_year")
        .agg(F.sum("titled").alias("cnt"), mean)
    )
    return {
        "category_counts": with_rank(counts, order_tags_by("book_count")),
        "category_mean_rating": with_rank(means, order_tags_by("avg_rating")),
        "rating_histogram": with_rank(
            rating_histogram(tally, weight=weight), ["bin_no"]
        ),
        "rating_band_share": with_rank(rating_band_share(tally, weight), ["band_no"]),
        "year_trend": with_rank(trend, ["pub_year"]),
        "top_popular_titles": top_popular_titles(books),
    }


def _bin_edges(min_value: float, max_value: float, bins: int) -> list[float]:
    if min_value == max_value:
        min_value, max_value = min_value - 0.5, max_value + 0.5
    width = (max_value - min_value) / bins
    return [index * width + min_value for index in range(bins)] + [max_value]
