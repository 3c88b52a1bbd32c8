"""Numeric parsing of free text and exact rounding. Safe for any input in ANSI mode."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    greatest,
    left,
    length,
    lit,
    nullifzero,
    regexp_replace,
    regexp_substr,
    repeat,
    rpad,
    signum,
    substr,
    substring_index,
    translate,
    try_divide,
    try_sum,
    when,
    zeroifnull,
)

from shelfstat.functions.text import as_column

# Validate with a regex because Spark's cast also accepts '8d', 'NaN' and hexadecimal notation.
NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
YEAR_PATTERN = r"(?:19|20)[0-9]{2}"
PRICE_PATTERN = r"[0-9]+\.?[0-9]*"

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_INTEGER_LIMITS = {"int": 2.0**31, "bigint": 2.0**63}
_EXACT_TYPE = "decimal(26,16)"
_EXACT_SUM_TYPE = "decimal(36,16)"
# Doubles of at least this magnitude are always integers, with no fractional part to preserve.
_DOUBLE_INTEGER_THRESHOLD = 2.0**53


def coerce_number(col: Column | str) -> Column:
    """Parse the entire string as a finite double in ASCII decimal notation; null if invalid."""
    text = as_column(col)
    number = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def coerce_integer(col: Column | str, integer_type: str = "bigint") -> Column:
    """Parse a number and truncate it toward zero; null if invalid or out of range."""
    text = as_column(col)
    number = text.try_cast("double")
    is_valid = text.rlike(NUMBER_PATTERN) & (number < _INTEGER_LIMITS[integer_type])
    return when(is_valid, number.try_cast(integer_type))


def coerce_count(col: Column | str, default: int = 0) -> Column:
    """Parse a vote count: '12.9' gives 12, '1e3' gives 1000 and invalid input gives ``default``."""
    return coalesce(coerce_integer(col), lit(default))


def extract_year(col: Column | str) -> Column:
    """Extract the first 19xx or 20xx anywhere in the text; null if there is none."""
    return regexp_substr(col, lit(YEAR_PATTERN)).cast("int")


def extract_price(col: Column | str) -> Column:
    """Extract the first unsigned number after removing commas, or null. Currency is ignored."""
    normalized = translate(col, _FULL_WIDTH_DIGITS + ",", "0123456789")
    return regexp_substr(normalized, lit(PRICE_PATTERN)).cast("double")


def round_half_up(col: Column | str, places: int = 2) -> Column:
    """Round half up based on the number's decimal string representation: 8.075 gives 8.08."""
    return F.round(col, places).cast("double")


def rounded_ratio(dividend: Column | str, divisor: Column | str, places: int) -> Column:
    """Divide an integer or decimal by a count exactly and round half up; null if the count is 0.

    The quotient is truncated to one extra decimal place before rounding. Spark's division would
    cause double rounding, which can push a value just below the midpoint over it.
    """
    unit = lit(Decimal(1).scaleb(-places - 1))
    scaled_quotient = call_function(
        "div", as_column(dividend), nullifzero(divisor) * unit
    )
    return round_half_up(scaled_quotient * unit, places)


def exact_sum(col: Column | str) -> Column:
    """Aggregate: sum doubles as decimals, based on their decimal string representation.

    Unlike a floating-point sum, the result does not depend on partitioning. Partial sums can be
    stored and merged later with :func:`merge_exact_sums`.
    """
    return try_sum(as_column(col).try_cast(_EXACT_TYPE))


def merge_exact_sums(col: Column | str) -> Column:
    """Aggregate: merge partial sums from :func:`exact_sum`, preserving their type."""
    return F.sum(col).cast(_EXACT_SUM_TYPE)


def decimal_sum(col: Column | str) -> Column:
    """Aggregate: sum integers as decimals to avoid bigint overflow."""
    return F.sum(as_column(col).cast("decimal(38,0)"))


def exact_mean(
    col: Column | str, places: int | None = None, weight: Column | None = None
) -> Column:
    """Aggregate: compute the mean in decimal arithmetic, rounded half up if ``places`` is given.

    ``weight`` is a frequency weight. Integer and fractional parts are summed separately to avoid
    precision loss. Only values too large to have a fractional part are summed as doubles.
    """
    value = as_column(col)
    freq = lit(1) if weight is None else weight
    in_range = F.abs(value) < _DOUBLE_INTEGER_THRESHOLD
    decimal_freq = freq.cast("decimal(18,0)")
    int_part = when(in_range, value.cast("bigint").cast("decimal(16,0)"))
    frac_part = (when(in_range, value.cast("decimal(32,16)")) - int_part).cast(
        "decimal(17,16)"
    )
    int_sum, frac_sum = (
        zeroifnull(F.sum(part * decimal_freq)) for part in (int_part, frac_part)
    )
    count = F.sum(when(value.isNotNull(), freq))

    # Move the integer quotient one step toward zero, so the remainder is small and keeps its sign.
    quotient = call_function("div", int_sum, count)
    quotient = quotient - signum(quotient).cast("bigint")
    remainder = (int_sum - quotient.cast("decimal(17,0)") * count).cast(_EXACT_SUM_TYPE)
    remainder = remainder + frac_sum.cast(_EXACT_SUM_TYPE)
    if places is None:
        mean = quotient + try_divide(remainder, count).cast("decimal(17,16)")
    else:
        mean = quotient + rounded_ratio(remainder, count, places).cast("decimal(17,16)")
    large_term = (
        F.sum(when(~in_range, value / _DOUBLE_INTEGER_THRESHOLD * freq))
        / count
        * _DOUBLE_INTEGER_THRESHOLD
    )
    mean = mean.cast("double") + coalesce(large_term, lit(0.0))
    return mean if places is None else round_half_up(mean, places)


def format_plain_decimal(col: Column | str) -> Column:
    """Format a double in fixed-point notation with at least one decimal place: 9.0, 0.00025."""
    text = as_column(col).cast("string")
    sign = when(text.startswith("-"), "-").otherwise("")
    digits = regexp_replace(substring_index(text, "E", 1), r"[-.]|0$", "")
    point_pos = substring_index(text, "E", -1).cast("int") + 1
    small_text = concat(lit("0."), repeat(lit("0"), -point_pos), digits)
    padded = rpad(digits, greatest(point_pos + 1, length(digits)), "0")
    large_text = concat(
        left(padded, point_pos), lit("."), substr(padded, point_pos + 1)
    )
    fixed_point = concat(sign, when(point_pos > 0, large_text).otherwise(small_text))
    return when(text.contains("E"), fixed_point).otherwise(text)
