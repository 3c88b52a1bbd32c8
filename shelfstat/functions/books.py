"""Column expressions for book keys, author normalization and rating bands."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, struct, when

from shelfstat.functions.text import as_column, first_non_empty, stripped_or_null

# The placeholder for an unknown author.
UNKNOWN_AUTHOR = "未知"

# Rating band edges and labels, in ascending order. The first label means "below 6.0".
BAND_EDGES = (0, 6, 7, 8, 9, 10)
BAND_LABELS = ("6.0以下", "6.0-6.9", "7.0-7.9", "8.0-8.9", "9.0-10.0")


def book_key(url: Column | str = "url", title: Column | str = "title") -> Column:
    """Return the record key: the URL, else the title, else ''. No trimming or case folding."""
    return coalesce(first_non_empty(url, title), lit(""))


def known_author(col: Column | str = "author", unknown: str = UNKNOWN_AUTHOR) -> Column:
    """Return the trimmed author, or null if it is empty or the ``unknown`` placeholder."""
    return nullif(stripped_or_null(col), lit(unknown))


def sighting_order() -> Column:
    """Return a chronological sort key for records: ``fetched_at`` (nulls first), then ``seq``."""
    return struct("fetched_at", "seq")


def rating_band(col: Column | str = "rating") -> Column:
    """Return the report rating band. Outer bands are unbounded: 10 is highest and null lowest."""
    rating = as_column(col)
    bands = zip(BAND_EDGES[1:-1], BAND_LABELS[1:], strict=True)
    band_exprs = [when(rating >= edge, label) for edge, label in bands]
    return coalesce(*reversed(band_exprs), lit(BAND_LABELS[0]))


def cut(
    col: Column | str = "rating",
    edges: Sequence[float] = BAND_EDGES,
    labels: Sequence[str | int] = BAND_LABELS,
) -> Column:
    """Return the label of the value's ``[edge, next edge)`` bin, or null if out of range."""
    value = as_column(col)
    bins = zip(pairwise(edges), labels, strict=True)
    return coalesce(
        *(when((value >= lo) & (value < hi), label) for (lo, hi), label in bins)
    )
