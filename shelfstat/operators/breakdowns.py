"""Catalog aggregations by author, year and category for dashboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    covar_pop,
    explode,
    grouping_id,
    inline,
    isnotnull,
    lit,
    log,
    map_from_entries,
    min_by,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    try_sum,
    when,
    zeroifnull,
)

from shelfstat.functions.books import rating_band
from shelfstat.functions.numbers import round_half_up
from shelfstat.functions.numbers import decimal_sum
from shelfstat.operators.reports import FIRST_YEAR, LAST_YEAR, filter_known_authors


def author_scorecard(books: DataFrame) -> DataFrame:
    """Aggregate counts, mean and vote-weighted rating, and most-voted title per known author.

    The vote total is null if it overflows a bigint.
    """
    votes = col("rating_people")
    return (
        filter_known_authors(books)
        .groupBy("author")
        .agg(
            count("*").alias("book_count"),
            count_distinct("tag").alias("categories"),
            try_sum(votes).alias("votes"),
            avg("rating").alias("avg_rating"),
            try_divide(F.sum(col("rating") * votes), decimal_sum(votes)).alias(
                "weighted_rating"
            ),
            F.min("pub_year").alias("first_year"),
            F.max("pub_year").alias("last_year"),
            min_by("title", struct(-votes, "seq")).alias("top_title"),
        )
    )


def category_year_trend(
    books: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR
) -> DataFrame:
    """Compute the running count and three-year moving average rating per non-null tag and year.

    Every year from ``lo`` to ``hi`` is included. The first aggregation reduces each tag to one row
    per year, so skewed tags do not affect later steps.
    """
    year_in_range = when(col("pub_year").between(lo, hi), col("pub_year"))
    yearly = (
        books.filter(isnotnull("tag"))
        .groupBy("tag", year_in_range.alias("year"))
        .agg(
            struct(count("*").alias("cnt"), F.sum("rating").alias("total")).alias(
                "sums"
            )
        )
    )
    map_entry = when(isnotnull("year"), struct("year", "sums"))
    sums = try_element_at("by_year", "pub_year")
    series = (
        yearly.groupBy("tag")
        .agg(map_from_entries(collect_list(map_entry)).alias("by_year"))
        .select("*", explode(sequence(lit(lo), lit(hi))).alias("pub_year"))
        .select(
            "tag",
            "pub_year",
            zeroifnull(sums.cnt).alias("cnt"),
            sums.total.alias("total"),
        )
    )
    tag_window = Window.partitionBy("tag").orderBy("pub_year")
    window_3y = tag_window.rowsBetween(-2, Window.currentRow)
    return series.select(
        "tag",
        "pub_year",
        "cnt",
        F.sum("cnt").over(tag_window).alias("running_cnt"),
        try_divide("total", "cnt").alias("avg_rating"),
        try_divide(F.sum("total").over(window_3y), F.sum("cnt").over(window_3y)).alias(
            "avg_rating_3y"
        ),
    )


def category_year_band_cube(books: DataFrame) -> DataFrame:
    """Build a cube of counts, votes and mean rating over tag, year and rating band.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for tag, 2 for year and 1 for band.
    Books are pre-aggregated so that the cube does not expand every input row eightfold. The vote
    total is null if it overflows a bigint.
    """
    dimensions = ["tag", "pub_year", "rating_range"]
    pre_aggregated = (
        books.withColumn("rating_range", rating_band())
        .groupBy(*dimensions)
        .agg(
            count("*").alias("books"),
            decimal_sum("rating_people").alias("vote_sum"),
            F.sum("rating").alias("rating_sum"),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("books").alias("cnt"),
        F.sum("vote_sum").try_cast("bigint").alias("votes"),
        (F.sum("rating_sum") / F.sum("books")).alias("avg_rating"),
    )
    return cube.select("rolled_up", *dimensions, "cnt", "votes", "avg_rating")


def rating_correlations(books: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of rating with log votes, price and year for each tag.

    Results are rounded to six decimal places, and are null if either variable is constant.
    """
    factors = {
        "log_votes": log("rating_people"),
        "price": col("price"),
        "pub_year": col("pub_year").cast("double"),
    }

    def compute_correlation(name: str) -> Column:
        factor = col(name)
        rating = when(factor.isNotNull(), col("rating"))
        both_vary = (F.min(factor) < F.max(factor)) & (F.min(rating) < F.max(rating))
        stddev_product = stddev_pop(factor) * stddev_pop(rating)
        pearson = try_divide(covar_pop(factor, rating), stddev_product)
        return struct(
            lit(name).alias("factor"),
            count(factor).alias("cnt"),
            when(both_vary, round_half_up(pearson, 6)).alias("correlation"),
        )

    by_tag = books.withColumns(factors).groupBy("tag")
    correlations = by_tag.agg(
        array(*map(compute_correlation, factors)).alias("factors")
    )
    return correlations.select("tag", inline("factors"))
