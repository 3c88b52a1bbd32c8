"""Clean raw records into the typed catalog and report the rows dropped at each stage.

Deduplication runs before validation, so a book whose first record is invalid is dropped even if a
later duplicate is valid. ``seq`` defines the record order and may be of any sortable type.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from shelfstat.functions.numbers import (
    coerce_count,
    coerce_number,
    extract_price,
    extract_year,
)
from shelfstat.functions.text import strip_text
from shelfstat.operators.dedup import with_book_key
from shelfstat.scaling.grouping import first_per_key, require_non_null
from shelfstat.scaling.joins import join_lookup
from shelfstat.schemas import CLEAN_COLUMNS, RAW_FIELDS

STAGES = ("raw", "deduplicated", "valid_rating", "titled", "enough_votes")
FAILURE_REASONS = ("invalid_rating", "no_title", "few_votes")


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules for catalog records. Bounds are inclusive."""

    min_rating: float = 0
    max_rating: float = 10
    min_votes: int = 10
    keep_missing_title: bool = False


DEFAULT_RULES = CleaningRules()


def parse_book_fields(raw: DataFrame) -> DataFrame:
    """Strip the title and parse ``pub_year``, price, rating and vote count from free text."""
    return _parse_numeric_fields(raw).withColumn("title", strip_text("title"))


def filter_valid_rating(typed: DataFrame, lo: float = 0, hi: float = 10) -> DataFrame:
    """Keep rows with a rating between ``lo`` and ``hi``, inclusive."""
    return typed.filter(col("rating").between(lo, hi))


def filter_titled(df: DataFrame, keep_missing_title: bool = False) -> DataFrame:
    """Strip titles and drop rows whose title is empty or null, optionally keeping null titles."""
    stripped = df.withColumn("title", strip_text("title"))
    return stripped.filter(_has_title(col("title"), keep_missing_title))


def filter_min_votes(typed: DataFrame, min_votes: int = 10) -> DataFrame:
    """Keep rows with at least ``min_votes`` votes, to exclude unreliable ratings."""
    return typed.filter(col("rating_people") >= min_votes)


def project_books(typed: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Select the ``keep`` columns, followed by the eight clean columns in schema order."""
    return typed.select(*keep, *CLEAN_COLUMNS)


def typed_failure_reason(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return a typed row's first failed check from ``FAILURE_REASONS``, or null if it is valid."""
    return _failure_reason(
        _count_passed_checks(col("rating"), col("rating_people"), rules)
    )


def raw_failure_reason(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return a raw record's first failed check from ``FAILURE_REASONS``, or null if it is valid."""
    return _failure_reason(_count_raw_passed_checks(rules))


def valid_books(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, keep: Sequence[str] = ("seq",)
) -> DataFrame:
    """Parse raw records and keep those that pass validation, without deduplicating them."""
    return (
        _parse_numeric_fields(raw)
        .transform(filter_valid_rating, rules.min_rating, rules.max_rating)
        .transform(filter_titled, rules.keep_missing_title)
        .transform(filter_min_votes, rules.min_votes)
        .transform(project_books, keep)
    )


def clean_books(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    keep: Sequence[str] = ("seq",),
    observation: Observation | None = None,
) -> DataFrame:
    """Deduplicate to each book's first record, then parse and validate it, using one shuffle.

    When the catalog is written, ``observation`` collects the row count of each stage but the first.
    """
    required_cols = dict.fromkeys(
        ["book_key", "seq", *keep, *(f for f in RAW_FIELDS if f != "url")]
    )
    deduped = first_per_key(
        with_book_key(raw).select(*required_cols), ["book_key"], "seq"
    )
    if observation is not None:
        metrics = (
            count_if(col("passed") >= n).alias(name)
            for n, name in enumerate(STAGES[1:])
        )
        deduped = deduped.withColumn("passed", _count_raw_passed_checks(rules)).observe(
            observation, *metrics
        )
    return valid_books(deduped, rules, keep)


def observed_stages(
    raw_count: int, observation: Observation
) -> list[dict[str, int | str]]:
    """Build the rows of :func:`cleaning_funnel` from metrics observed by :func:`clean_books`."""
    counts = [raw_count, *(observation.get[stage] for stage in STAGES[1:])]
    return [
        {
            "stage_no": stage_no,
            "stage": stage,
            "rows_left": rows_out,
            "rows_dropped": rows_in - rows_out,
        }
        for stage_no, (stage, rows_out, rows_in) in enumerate(
            zip(STAGES, counts, [raw_count, *counts]), 1
        )
    ]


def cleaning_funnel(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, deduplicated: bool = False
) -> DataFrame:
    """Compute ``stage_no, stage, rows_left, rows_dropped`` for the five stages in a single scan.

    Set ``deduplicated`` to skip the shuffle by book key when the input has no duplicates.
    """
    checks_passed = _count_raw_passed_checks(rules)
    if deduplicated:
        books = raw.select(lit(1).alias("copies"), checks_passed.alias("passed"))
    else:
        by_book = with_book_key(raw).groupBy("book_key")
        first_checks_passed = min_by(checks_passed, require_non_null("seq")).alias(
            "passed"
        )
        books = by_book.agg(count("*").alias("copies"), first_checks_passed)
    stage_counts = array(
        coalesce(F.sum("copies"), lit(0)),
        *(count_if(col("passed") >= n) for n in range(len(FAILURE_REASONS) + 1)),
    )
    stages = [
        struct(
            lit(index + 1).alias("stage_no"),
            lit(stage).alias("stage"),
            col("left")[index].alias("rows_left"),
            (col("left")[max(index - 1, 0)] - col("left")[index]).alias("rows_dropped"),
        )
        for index, stage in enumerate(STAGES)
    ]
    return books.agg(stage_counts.alias("left")).select(inline(array(*stages)))


def rejected_records(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the records dropped by cleaning, with raw fields and the first applicable ``reason``.

    ``recoverable`` flags a valid duplicate of a book dropped because its first record was invalid.
    """
    validated = with_book_key(raw).withColumn("failure", raw_failure_reason(rules))
    is_valid = col("failure").isNull()
    duplicate_keys = (
        validated.groupBy("book_key")
        .agg(
            count("*").alias("copies"),
            F.min("seq").alias("first_seq"),
            min_by(is_valid, require_non_null("seq")).alias("first_is_valid"),
        )
        .filter(col("copies") > 1)
        .drop("copies")
    )
    is_duplicate = col("seq") != col("first_seq")
    return (
        join_lookup(validated, duplicate_keys, ["book_key"])
        .withColumn("first_seq", coalesce("first_seq", "seq"))
        .filter(is_duplicate | ~is_valid)
        .select(
            "seq",
            "book_key",
            "first_seq",
            when(is_duplicate, "duplicate").otherwise(col("failure")).alias("reason"),
            (is_duplicate & ~col("first_is_valid") & is_valid).alias("recoverable"),
            *RAW_FIELDS,
        )
    )


def _parse_numeric_fields(raw: DataFrame) -> DataFrame:
    parsed_cols = {
        "pub_year": extract_year("pub_date"),
        "price": extract_price("price"),
        "rating": coerce_number("rating"),
        "rating_people": coerce_count("rating_people"),
    }
    return raw.withColumns(parsed_cols).drop("pub_date")


def _has_title(stripped_title: Column, keep_missing_title: bool) -> Column:
    return coalesce(stripped_title != "", lit(keep_missing_title))


def _count_passed_checks(rating: Column, votes: Column, rules: CleaningRules) -> Column:
    """Count the checks a row passes before its first failure, in ``FAILURE_REASONS`` order."""
    has_valid_rating = rating.between(rules.min_rating, rules.max_rating)
    has_title = _has_title(strip_text("title"), rules.keep_missing_title)
    checks_passed = when(votes >= rules.min_votes, 3).otherwise(2)
    return when(
        has_valid_rating, when(has_title, checks_passed).otherwise(1)
    ).otherwise(0)


def _count_raw_passed_checks(rules: CleaningRules) -> Column:
    return _count_passed_checks(
        coerce_number("rating"), coerce_count("rating_people"), rules
    )


def _failure_reason(checks_passed: Column) -> Column:
    return get(lit(list(FAILURE_REASONS)), checks_passed)
