"""Queries that each apply one field transformation and return its input and output values."""

from pyspark.sql import Column, DataFrame, SparkSession

from shelfstat.functions import books, numbers, text
from shelfstat.queries import sql_parts as sql
from shelfstat.sources.tables import load_table


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing Unicode whitespace from raw titles."""
    return _load_raw_with_derived_columns(
        spark, data_dir, ["title"], stripped=text.strip_text("title")
    )


STRIP_TEXT_SQL = f"SELECT seq, title, {sql.strip('title')} AS stripped FROM raw_books"


def first_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw record's key from its URL, falling back to its title."""
    record_key = text.first_non_empty("url", "title")
    return _load_raw_with_derived_columns(
        spark, data_dir, ["url", "title"], identity=record_key
    )


FIRST_NON_EMPTY_SQL = (
    "SELECT seq, url, title, if(url <> '', url, title) AS identity FROM raw_books"
)


def first_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first sequence of digits from each raw vote count."""
    digits = text.first_digits("rating_people")
    return _load_raw_with_derived_columns(
        spark, data_dir, ["rating_people"], digits=digits
    )


FIRST_DIGITS_SQL = r"""
    SELECT seq, rating_people, regexp_extract(rating_people, '\p{Nd}+') AS digits FROM raw_books"""


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year from each raw publication date."""
    return _load_raw_with_derived_columns(
        spark, data_dir, ["pub_date"], pub_year=numbers.extract_year("pub_date")
    )


EXTRACT_YEAR_SQL = f"SELECT seq, pub_date, {sql.YEAR} AS pub_year FROM raw_books"


def extract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numeric amount from each raw price."""
    return _load_raw_with_derived_columns(
        spark, data_dir, ["price"], amount=numbers.extract_price("price")
    )


EXTRACT_PRICE_SQL = f"SELECT seq, price, {sql.PRICE} AS amount FROM raw_books"


def coerce_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw rating to a number, or null if it cannot be parsed."""
    return _load_raw_with_derived_columns(
        spark, data_dir, ["rating"], number=numbers.coerce_number("rating")
    )


COERCE_NUMBER_SQL = (
    f"SELECT seq, rating, {sql.to_double('rating')} AS number FROM raw_books"
)


def coerce_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw vote count to an integer, or 0 if it cannot be parsed."""
    votes = numbers.coerce_count("rating_people")
    return _load_raw_with_derived_columns(
        spark, data_dir, ["rating_people"], votes=votes
    )


COERCE_COUNT_SQL = f"SELECT seq, rating_people, {sql.VOTES} AS votes FROM raw_books"


def rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each book the rating band used in reports."""
    band = books.rating_band("rating").alias("rating_range")
    return load_table(spark, data_dir, "books").select("seq", "rating", band)


RATING_BAND_SQL = f"SELECT seq, rating, {sql.RATING_BAND} AS rating_range FROM books"


def cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each book the rating band used in charts; a rating of 10 maps to null."""
    band = books.cut("rating").alias("rating_range")
    return load_table(spark, data_dir, "books").select("seq", "rating", band)


CUT_SQL = f"SELECT seq, rating, if(rating < 10, {sql.RATING_BAND}, NULL) AS rating_range FROM books"


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each book's price half up to two decimal places, matching report rounding."""
    rounded = numbers.round_half_up("price").alias("rounded")
    return load_table(spark, data_dir, "books").select("seq", "price", rounded)


ROUND_HALF_UP_SQL = f"SELECT seq, price, {sql.rounded('price')} AS rounded FROM books"


def _load_raw_with_derived_columns(
    spark: SparkSession, data_dir: str, fields: list[str], **derived: Column
) -> DataFrame:
    return (
        load_table(spark, data_dir, "raw_books")
        .select("seq", *fields)
        .withColumns(derived)
    )
