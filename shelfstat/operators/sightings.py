"""Change detection, rating history and vote growth from repeated sightings of books.

A sighting is one observation of a book: a raw record with a ``fetched_at`` timestamp. Rows with the
same ``seq`` are duplicate deliveries of the same sighting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from shelfstat.functions.books import sighting_order
from shelfstat.functions.numbers import coerce_count, coerce_number
from shelfstat.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_books,
    filter_valid_rating,
    valid_books,
)
from shelfstat.operators.dedup import filter_keyed_records, with_book_key
from shelfstat.scaling.grouping import group_by_key, last_per_key
from shelfstat.scaling.hot_keys import HotKeys
from shelfstat.scaling.joins import join_lookup, prefilter_by_keys
from shelfstat.scaling.ordering import partition_by_range, top_rows_per_group
from shelfstat.schemas import CLEAN_COLUMNS
from shelfstat.sources.scratch import checkpoint

LIVE_COLUMNS = ("rating", "rating_people")
_PERIOD_COLUMNS = (
    "book_key",
    "version_no",
    "rating",
    "valid_from",
    "valid_to",
    "sightings",
)


def valid_sightings(
    sightings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the sightings that pass validation, with typed columns and a ``book_key``."""
    return valid_books(
        with_book_key(sightings), rules, keep=["book_key", "seq", "fetched_at"]
    )


def latest_valid_sightings(
    sightings: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    columns: Sequence[str] = CLEAN_COLUMNS,
) -> DataFrame:
    """Return ``columns`` from the latest valid sighting of each book. Supports streaming."""
    valid = valid_sightings(sightings, rules).select(
        "book_key", "seq", "fetched_at", *columns
    )
    return last_per_key(valid, ["book_key"], sighting_order())


def build_live_catalog(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean raw records into a catalog that sightings can be upserted into.

    Each row has a ``book_key``, its initial rating and votes in ``loaded``, and the sort key of the
    last applied sighting in ``seen``, which starts as null.
    """
    null_sort_key = lit(None).cast("struct<fetched_at: timestamp, seq: bigint>")
    books = clean_books(raw, rules, keep=["book_key"])
    return books.withColumns({"loaded": struct(*LIVE_COLUMNS), "seen": null_sort_key})


def compute_rating_upserts(
    catalog: DataFrame, latest_sightings: DataFrame
) -> DataFrame:
    """Return the rows to upsert into a live catalog, given the latest sighting of each book.

    An existing row is updated only by a sighting newer than the last one applied, so replaying a
    batch is idempotent. Of the book's own fields, only the rating and votes are updated.
    """
    static_fields = struct(
        *(name for name in CLEAN_COLUMNS if name not in LIVE_COLUMNS)
    )
    existing = catalog.select(
        "book_key", static_fields.alias("stored"), "loaded", "seen"
    )
    batch = checkpoint(latest_sightings)
    return (
        batch.frame.join(
            prefilter_by_keys(existing, batch, ["book_key"]), "book_key", "left"
        )
        .filter(isnull("seen") | (sighting_order() > col("seen")))
        .withColumn("book", coalesce("stored", static_fields))
        .select(
            "book_key",
            "book.*",
            *LIVE_COLUMNS,
            "loaded",
            sighting_order().alias("seen"),
        )
    )


def catalog_outcomes(catalog: DataFrame) -> DataFrame:
    """Label each live catalog row 'inserted', 'updated' or 'kept' relative to the initial load."""
    outcome = (
        when(isnull("loaded"), "inserted")
        .when(col("loaded") != struct(*LIVE_COLUMNS), "updated")
        .otherwise("kept")
    )
    return catalog.select("book_key", outcome.alias("outcome"), *CLEAN_COLUMNS)


def recrawl_changes(raw: DataFrame, sightings: DataFrame) -> DataFrame:
    """Compare each book's first raw record with its latest sighting.

    The status is 'new', 'not_seen', 'same' or 'changed'. Both inputs are unioned and aggregated
    together, which needs one shuffle and no join.
    """
    metrics = struct(
        coerce_number("rating").alias("rating"),
        coerce_count("rating_people").alias("votes"),
    ).alias("values")
    baseline = filter_keyed_records(raw).select(
        "book_key", metrics, col("seq").alias("collected")
    )
    recrawl = filter_keyed_records(sightings).select(
        "book_key", metrics, sighting_order().alias("seen")
    )
    books = group_by_key(
        baseline.unionByName(recrawl, allowMissingColumns=True), ["book_key"]
    ).agg(
        min_by("values", "collected").alias("old"),
        max_by("values", "seen").alias("new"),
    )
    old, new = col("old"), col("new")
    status = (
        when(old.isNull(), "new")
        .when(new.isNull(), "not_seen")
        .when(old == new, "same")
        .otherwise("changed")
    )
    return books.select(
        "book_key",
        status.alias("status"),
        old.rating.alias("old_rating"),
        new.rating.alias("new_rating"),
        old.votes.alias("old_votes"),
        new.votes.alias("new_votes"),
    )


def vote_growth_leaders(sightings: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` books per tag by votes gained from first to last valid sighting."""
    timestamped = valid_sightings(sightings.filter(isnotnull("fetched_at")))
    initial_fields = struct("tag", "title", col("rating_people").alias("first_votes"))
    vote_growth = (
        group_by_key(timestamped, ["book_key"])
        .agg(
            min_by(initial_fields, sighting_order()).alias("first"),
            max_by("rating_people", sighting_order()).alias("last_votes"),
        )
        .select("book_key", "first.*", "last_votes")
        .withColumn("gain", col("last_votes") - col("first_votes"))
        .filter(col("gain") > 0)
    )
    ranked = top_rows_per_group(
        vote_growth, ["tag"], [desc("gain"), asc("book_key")], n
    )
    return ranked.select(
        "tag", "place", "book_key", "title", "first_votes", "last_votes", "gain"
    )


def rating_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 rating history per book, with periods numbered by ``version_no``.

    Most books use a single window partition. Hot keys, which have too many sightings for one task,
    are range-partitioned into consecutive slices. Their periods are computed per slice and then
    merged across slice boundaries.
    """
    ratings = filter_valid_rating(
        filter_keyed_records(sightings.filter(isnotnull("fetched_at"))).select(
            "book_key", "fetched_at", "seq", coerce_number("rating").alias("rating")
        )
    )
    hot_keys = HotKeys(filter_keyed_records(sightings), ["book_key"])
    non_skewed = ratings.filter(~hot_keys.contains()).repartition("book_key").distinct()
    history = _build_rating_periods(non_skewed, ["book_key"]).select(*_PERIOD_COLUMNS)
    if not hot_keys:
        return history
    skewed = checkpoint(ratings.filter(hot_keys.contains()).distinct())
    sliced = partition_by_range(skewed, ["book_key", "fetched_at", "seq"])
    slice_periods = checkpoint(
        _build_rating_periods(sliced, ["book_key", "slice_no"])
    ).frame
    return history.unionByName(_merge_boundary_periods(slice_periods))


def _build_rating_periods(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("fetched_at", "seq")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    helper_columns = {
        "remaining": count("*").over(unbounded_window) - row_number().over(window) + 1,
        "changes": ~col("rating").eqNullSafe(lag("rating").over(window)),
    }
    return (
        ratings.withColumns(helper_columns)
        .filter("changes")
        .select(
            *keys,
            row_number().over(window).cast("bigint").alias("version_no"),
            "rating",
            col("fetched_at").alias("valid_from"),
            lead("fetched_at").over(window).alias("valid_to"),
            (col("remaining") - lead("remaining", 1, 0).over(window)).alias(
                "sightings"
            ),
        )
    )


def _merge_boundary_periods(slice_periods: DataFrame) -> DataFrame:
    """Renumber each book's periods across slices and merge those that span a slice boundary."""
    slices = slice_periods.groupBy("book_key", "slice_no").agg(
        count("*").alias("periods"),
        F.min("valid_from").alias("start"),
        min_by("rating", "version_no").alias("first_rating"),
        max_by("rating", "version_no").alias("last_rating"),
    )
    window = Window.partitionBy("book_key").orderBy("slice_no")
    spans_boundary = col("first_rating").eqNullSafe(lag("last_rating").over(window))
    offsets = slices.withColumn(
        "opened", col("periods") - spans_boundary.cast("int")
    ).select(
        "book_key",
        "slice_no",
        (F.sum("opened").over(window) - col("periods")).alias("offset"),
        lead("start").over(window).alias("next_start"),
    )
    return (
        join_lookup(slice_periods, offsets, ["book_key", "slice_no"])
        .groupBy(
            "book_key",
            (col("version_no") + col("offset")).alias("version_no"),
            "rating",
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_start"), "slice_no").alias("valid_to"),
            F.sum("sightings").alias("sightings"),
        )
    )
