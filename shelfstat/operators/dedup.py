"""Deduplicate records by book key, within a dataset and against existing records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shelfstat.functions.books import book_key
from shelfstat.scaling.grouping import first_per_key
from shelfstat.scaling.joins import join_lookup, prefilter_by_keys
from shelfstat.sources.scratch import checkpoint


def with_book_key(records: DataFrame) -> DataFrame:
    """Add the ``book_key`` column to raw records."""
    return records.withColumn("book_key", book_key())


def filter_keyed_records(records: DataFrame) -> DataFrame:
    """Add ``book_key`` and drop records that have neither a URL nor a title."""
    return with_book_key(records).filter(col("book_key") != "")


def dedup_keep_first(
    records: DataFrame, order_by: str | Sequence[str] = "seq"
) -> DataFrame:
    """Return the earliest record of each book, valid or not, with its columns unchanged."""
    sort_key = order_by if isinstance(order_by, str) else struct(*order_by)
    return first_per_key(with_book_key(records), ["book_key"], sort_key).select(
        *records.columns
    )


def unseen_records(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the batch rows whose book is not in ``existing``, with ``book_key`` added.

    Redelivered rows (identical, including ``seq``) are returned once. Both sides are reduced to
    distinct keys before the join, so full rows are shuffled only for new books.
    """
    keyed_batch = with_book_key(batch)
    new_keys = _exclude_existing(keyed_batch.select("book_key").distinct(), existing)
    return join_lookup(keyed_batch, new_keys, ["book_key"], "left_semi").distinct()


def dedup_new_records(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the batch's earliest record of each book that is not in ``existing``."""
    return _exclude_existing(dedup_keep_first(with_book_key(batch)), existing).select(
        *batch.columns
    )


def append_new_records(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Append the new books from a later batch to an already deduplicated dataset."""
    return existing.unionByName(
        dedup_new_records(batch.select(*existing.columns), existing)
    )


def _exclude_existing(books: DataFrame, existing: DataFrame) -> DataFrame:
    """Anti-join ``books``, which has one row per ``book_key``, against ``existing``."""
    batch = checkpoint(books)
    existing_keys = prefilter_by_keys(
        with_book_key(existing).select("book_key"), batch, ["book_key"]
    )
    return batch.frame.join(existing_keys.distinct(), "book_key", "left_anti")
