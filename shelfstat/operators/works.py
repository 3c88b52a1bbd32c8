"""Build a catalog of works by merging each book's editions and aggregating their votes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, try_divide

from shelfstat import settings
from shelfstat.functions.numbers import decimal_sum
from shelfstat.functions.text import stripped_or_null
from shelfstat.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_books
from shelfstat.operators.editions import group_book_editions
from shelfstat.scaling.joins import join_lookup
from shelfstat.scaling.ordering import running_totals
from shelfstat.sources.scratch import checkpoint

_NAMING = ("tag", "title", "author")


def work_catalog(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per edition group that has a clean book, ranked by votes in ``place``.

    Books with the same year and publisher are one edition, deduplicated to the most-voted book, so
    copies under other URLs add no votes. A work is named after its most-voted book. ``rating`` is
    weighted by votes; ``votes`` is null if it overflows a bigint, but the rank stays exact.
    """
    books = checkpoint(_assign_edition_groups(raw, rules)).frame
    is_singleton = col("is_alone")
    is_large = col("group_size") > settings.group_rows(raw.sparkSession)
    # For groups that fit in one task, the edition and work aggregations share a single shuffle.
    small_groups = books.filter(~is_singleton & ~is_large).repartition("group_seq")
    aggregated = _aggregate_works(small_groups).unionByName(
        _aggregate_works(books.filter(~is_singleton & is_large))
    )
    works = checkpoint(aggregated).frame.unionByName(
        _build_singleton_works(books.filter(is_singleton))
    )
    rank_offsets = running_totals(
        works.groupBy("votes").count(), [], [desc("votes")], ["count"]
    )
    return join_lookup(works, rank_offsets, ["votes"]).select(
        "group_seq",
        "lead_seq",
        *_NAMING,
        "book_count",
        "editions",
        col("votes").try_cast("bigint").alias("votes"),
        "rating",
        (col("count_before") + 1).alias("place"),
    )


def _assign_edition_groups(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the clean books with their ``group_seq``; ``is_alone`` flags singletons."""
    # Null out the price: works do not use it, and Spark cannot prune it from the cleaning shuffle.
    without_price = raw.withColumn("price", lit(None).cast("string"))
    books = (
        clean_books(without_price, rules)
        .drop("price")
        .join(group_book_editions(raw), "seq")
    )
    # Books with a duplicate seq join to each other's groups, even single-record groups.
    has_unique_seq = count("*").over(Window.partitionBy("seq")) == 1
    return books.withColumn("is_alone", (col("group_size") == 1) & has_unique_seq)


def _build_singleton_works(books: DataFrame) -> DataFrame:
    """Return the same result as :func:`_aggregate_works` for singletons, without a shuffle."""
    votes = col("rating_people")
    return books.select(
        "group_seq",
        col("seq").alias("lead_seq"),
        *_NAMING,
        lit(1).alias("book_count"),
        lit(1).alias("editions"),
        votes.alias("votes"),
        try_divide(col("rating") * votes, votes).alias("rating"),
    )


def _aggregate_works(books: DataFrame) -> DataFrame:
    """Aggregate the most-voted book of each edition into one row per ``group_seq``."""
    book = struct(
        (-col("rating_people")).alias("order"),
        col("seq").alias("lead_seq"),
        *(*_NAMING, "rating", "rating_people"),
    )
    editions = books.groupBy(
        "group_seq", "pub_year", stripped_or_null("publisher")
    ).agg(count("*").alias("books"), F.min(book).alias("book"))
    votes = col("book.rating_people")
    works = editions.groupBy("group_seq").agg(
        F.min("book").alias("lead"),
        F.sum("books").alias("book_count"),
        count("*").alias("editions"),
        decimal_sum(votes).alias("votes"),
        try_divide(F.sum(col("book.rating") * votes), decimal_sum(votes)).alias(
            "rating"
        ),
    )
    lead_columns = {name: col(f"lead.{name}") for name in ("lead_seq", *_NAMING)}
    return works.withColumns(lead_columns).drop("lead")
