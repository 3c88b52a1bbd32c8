"""Standard analyses of a cleaned catalog.

Every sort uses ``seq`` or the grouping key as a tiebreaker, so results are deterministic regardless
of partitioning. Analyses that accept a ``weight`` can also run on a pre-aggregated
:func:`rating_tally`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    isnotnull,
    lit,
    min_by,
    replace,
    struct,
    when,
    zeroifnull,
)

from shelfstat.functions.books import UNKNOWN_AUTHOR, known_author, rating_band
from shelfstat.functions.numbers import (
    exact_mean,
    exact_sum,
    merge_exact_sums,
    format_plain_decimal,
    round_half_up,
    rounded_ratio,
)
from shelfstat.scaling.ordering import top_rows, with_rank

FIRST_YEAR = 1990
LAST_YEAR = 2026
BOOK_LIST_COLUMNS = ("title", "author", "rating", "rating_people")


def order_by_votes() -> list[Column]:
    """Return sort columns for books: votes descending, then ``seq``."""
    return [desc("rating_people"), asc("seq")]


def order_by_rating() -> list[Column]:
    """Return sort columns for books: rating descending, votes descending, then ``seq``."""
    return [desc("rating"), *order_by_votes()]


def order_tags_by(metric: str) -> list[Column]:
    """Return sort columns for categories: ``metric`` descending, then ``tag``."""
    return [desc(metric), asc("tag")]


def filter_acclaimed(
    books: DataFrame, min_rating: float = 9, min_votes: int = 1000
) -> DataFrame:
    """Keep books that meet both the minimum rating and the minimum vote count."""
    return books.filter(
        (col("rating") >= min_rating) & (col("rating_people") >= min_votes)
    )


def filter_year_range(
    books: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Keep books with a publication year between ``start`` and ``end``, inclusive."""
    return books.filter(col("pub_year").between(start, end))


def filter_known_authors(df: DataFrame, placeholder: str = UNKNOWN_AUTHOR) -> DataFrame:
    """Trim author names and drop books whose author is null, blank or the placeholder."""
    return df.withColumn("author", known_author("author", placeholder)).filter(
        isnotnull("author")
    )


def books_sql(books: DataFrame, statement: str) -> DataFrame:
    """Run a SQL statement with the catalog registered as the temp view ``books``."""
    books.createOrReplaceTempView("books")
    return books.sparkSession.sql(statement)


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count in a ``total`` column."""
    return df.agg(count("*").alias("total"))


def rating_tally(books: DataFrame) -> DataFrame:
    """Count books and non-null titles per tag, year and rating, so most reports share one scan."""
    grouped = books.groupBy("tag", "pub_year", "rating")
    return grouped.agg(count("*").alias("books"), count("title").alias("titled"))


def count_books(weight: Column | None = None) -> Column:
    """Return a book count aggregate: the row count, or the sum of ``weight`` if given."""
    return count("*") if weight is None else F.sum(weight)


def category_counts(books: DataFrame, weight: Column | None = None) -> DataFrame:
    """Count books per tag, sorted by count descending. Null tags form their own category."""
    counts = books.groupBy("tag").agg(count_books(weight).alias("book_count"))
    return counts.orderBy(order_tags_by("book_count"))


def category_summary(books: DataFrame, weight: Column | None = None) -> DataFrame:
    """Compute the book count and the mean, max and min rating per tag.

    Ratings are rounded to two decimals, and rows are sorted by the rounded mean descending.
    """
    stats = books.groupBy("tag").agg(
        count_books(weight).alias("book_count"),
        exact_mean("rating", 2, weight).alias("avg_rating"),
        round_half_up(F.max("rating")).alias("max_rating"),
        round_half_up(F.min("rating")).alias("min_rating"),
    )
    return stats.orderBy(order_tags_by("avg_rating"))


def category_rating_stats(books: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return :func:`category_summary` without the ``book_count`` column."""
    return category_summary(books, weight).drop("book_count")


def rating_band_counts(books: DataFrame, weight: Column | None = None) -> DataFrame:
    """Count books per non-empty rating band, sorted by label descending."""
    bands = books.groupBy(rating_band().alias("rating_range"))
    return bands.agg(count_books(weight).alias("cnt")).orderBy(desc("rating_range"))


def top_popular(books: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` books with the most votes."""
    return top_rows(books, order_by_votes(), n).select("place", *BOOK_LIST_COLUMNS)


def top_rated(books: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` highest-rated books that pass :func:`filter_acclaimed`."""
    return top_rows(filter_acclaimed(books), order_by_rating(), n).select(
        "place", *BOOK_LIST_COLUMNS
    )


def year_stats(
    books: DataFrame,
    start: int = FIRST_YEAR,
    end: int = LAST_YEAR,
    weight: Column | None = None,
) -> DataFrame:
    """Compute book count and mean rating (two decimals) for each publication year with books."""
    by_year = filter_year_range(books, start, end).groupBy("pub_year")
    avg_rating = exact_mean("rating", 2, weight).alias("avg_rating")
    return by_year.agg(count_books(weight).alias("cnt"), avg_rating).orderBy("pub_year")


def author_counts(books: DataFrame) -> DataFrame:
    """Count books per known author. Names are trimmed, but not split or case-folded."""
    counts = books.groupBy(known_author().alias("author")).agg(count("*").alias("cnt"))
    return counts.filter(isnotnull("author"))


def top_authors(books: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` authors with the most books."""
    return top_rows(author_counts(books), [desc("cnt"), asc("author")], n)


def standard_analyses(
    books: DataFrame, counts: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return the seven standard analyses by name, each with a row number in ``place``.

    Pass the books' materialized :func:`rating_tally` as ``counts`` so four of them share one scan.
    """
    counts = counts or rating_tally(books)
    weight = col("books")
    stats = category_rating_stats(counts, weight)
    bands = rating_band_counts(counts, weight)
    return {
        "category_counts": with_rank(
            category_counts(counts, weight), order_tags_by("book_count")
        ),
        "category_rating_stats": with_rank(stats, order_tags_by("avg_rating")),
        "rating_band_counts": with_rank(bands, [desc("rating_range")]),
        "top_popular": top_popular(books),
        "top_rated": top_rated(books),
        "year_stats": with_rank(year_stats(counts, weight=weight), ["pub_year"]),
        "top_authors": top_authors(books),
    }


def report_lines(analyses: Mapping[str, DataFrame]) -> DataFrame:
    """Render each analysis in full as text rows of ``section_no, report, line_no, line``.

    Line 0 is the header and values are pipe-delimited. Nulls are rendered as NULL, and tabs and
    line breaks are escaped.
    """

    def format_column(name: str, dtype: str) -> Column:
        text = (
            format_plain_decimal(name)
            if dtype == "double"
            else col(name).cast("string")
        )
        for character, escaped in {"\t": r"\t", "\r": r"\r", "\n": r"\n"}.items():
            text = replace(text, lit(character), lit(escaped))
        return coalesce(text, lit("NULL"))

    def render_section(section_no: int, report: str) -> DataFrame:
        df = analyses[report]
        dtypes = dict(df.drop("place").dtypes)
        one_row = df.sparkSession.range(0, 1, numPartitions=1)
        header = one_row.select(
            lit(0).alias("line_no"), lit("|".join(dtypes)).alias("line")
        )
        body = df.select(
            "place", concat_ws("|", *map(format_column, dtypes, dtypes.values()))
        )
        section_cols = lit(section_no).alias("section_no"), lit(report).alias("report")
        return header.union(body).select(*section_cols, "*")

    lines = reduce(
        DataFrame.union, (render_section(*x) for x in enumerate(analyses, start=1))
    )
    return lines.coalesce(1).orderBy("section_no", "line_no")


def catalog_headline(books: DataFrame) -> DataFrame:
    """Summarize the catalog in a single row.

    Includes the book and category counts, mean rating, highest-rated category and most-voted book.
    """
    tag_stats = books.groupBy("tag").agg(
        count("*").alias("books"),
        F.sum("rating").alias("rating_sum"),
        exact_mean("rating", places=2).alias("mean"),
    )
    tag_mean = when(isnotnull("tag"), col("mean"))
    summary = tag_stats.agg(
        zeroifnull(F.sum("books")).alias("total"),
        count("tag").alias("categories"),
        (F.sum("rating_sum") / F.sum("books")).alias("avg_rating"),
        min_by("tag", when(isnotnull("tag"), struct(-tag_mean, "tag"))).alias(
            "best_tag"
        ),
        F.max(tag_mean).alias("best_tag_rating"),
    )
    top_book = struct(
        col("title").alias("top_title"),
        col("rating").alias("top_rating"),
        col("rating_people").alias("top_votes"),
    )
    most_voted = books.orderBy(order_by_votes()).limit(1).select(top_book)
    return summary.withColumn("top", most_voted.scalar()).select(
        *summary.columns, "top.*"
    )


def category_totals(books: DataFrame) -> DataFrame:
    """Compute the count, exact sum, max and min of validated ratings per tag. Supports streaming.

    Totals from separate batches can be combined with :func:`merge_category_totals`, so a stored
    report can be updated incrementally without rescanning earlier data.
    """
    return books.groupBy("tag").agg(
        count("*").alias("book_count"),
        exact_sum("rating").alias("rating_sum"),
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
    )


def merge_category_totals(totals: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Merge partial aggregates per tag, also summing the count columns named in ``extra``."""
    return totals.groupBy("tag").agg(
        F.sum("book_count").alias("book_count"),
        merge_exact_sums("rating_sum").alias("rating_sum"),
        F.max("max_rating").alias("max_rating"),
        F.min("min_rating").alias("min_rating"),
        *(F.sum(name).alias(name) for name in extra),
    )


def category_report(totals: DataFrame, extra: Sequence[Column | str] = ()) -> DataFrame:
    """Build a report from category totals: ``extra`` columns, count and ratings to two decimals."""
    return totals.select(
        "tag",
        *extra,
        "book_count",
        rounded_ratio("rating_sum", "book_count", places=2).alias("avg_rating"),
        round_half_up("max_rating").alias("max_rating"),
        round_half_up("min_rating").alias("min_rating"),
    )
