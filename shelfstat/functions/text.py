"""Text cleaning and splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    try_element_at,
    when,
)

# Unicode whitespace: category Z, U+0009 to U+000D, U+001C to U+001F and U+0085.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

PUBLICATION_FIELDS = ("author", "publisher", "pub_date", "price")


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def strip_text(col: Column | str) -> Column:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` removes only spaces."""
    return btrim(col, lit(WHITE_SPACE))


def empty_to_null(col: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(col, lit(""))


def stripped_or_null(col: Column | str) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return empty_to_null(strip_text(col))


def first_non_empty(col: Column | str, fallback: Column | str) -> Column:
    """Return ``col``, or ``fallback`` if ``col`` is null or empty."""
    return coalesce(empty_to_null(col), fallback)


def first_digits(col: Column | str) -> Column:
    """Extract the first run of Unicode decimal digits verbatim, or '': '1,234' gives '1'."""
    return regexp_extract(col, r"\p{Nd}+", 0)


def split_publication(col: Column | str) -> Column:
    """Split a line 'author / [translator /] publisher / date / price' into a struct.

    The author is indexed from the start and the other fields from the end, so extra middle parts
    are dropped and fields overlap on short lines. A field is '' if the line has too few parts.
    """
    parts = split(col, "/", -1)

    def get_part(index: int, min_parts: int) -> Column:
        text = strip_text(try_element_at(parts, lit(index)))
        return when(size(parts) >= min_parts, text).otherwise("")

    return struct(
        get_part(1, 1).alias("author"),
        get_part(-3, 3).alias("publisher"),
        get_part(-2, 2).alias("pub_date"),
        get_part(-1, 2).alias("price"),
    )


def normalize_alphanumeric(col: Column | str) -> Column:
    """Lowercase the text and keep only Unicode letters and decimal digits."""
    return regexp_replace(lower(col), r"[^\p{L}\p{Nd}]+", "")


def title_grams(col: Column | str) -> Column:
    """Return the distinct character bigrams of a title's lowercased letters and digits.

    Bigrams are used instead of words because Chinese titles have no word delimiters.
    """
    return array_distinct(
        regexp_extract_all(normalize_alphanumeric(col), lit("(?=(..))."), 1)
    )
