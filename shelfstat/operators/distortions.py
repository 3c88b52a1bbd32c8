"""Data quality issues that cleaning misses: spelling variants, shifted fields and mixed currencies.

Cleaning matches URLs and names exactly, splits publication lines by position and drops currency
symbols. These operators measure the impact and provide a correction where it is safe to do so.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    translate,
    when,
)

from shelfstat.functions.books import known_author
from shelfstat.functions.numbers import YEAR_PATTERN, extract_price
from shelfstat.functions.text import (
    PUBLICATION_FIELDS,
    empty_to_null,
    normalize_alphanumeric,
    strip_text,
)
from shelfstat.scaling.grouping import group_by_key

URL_PATTERN = r"\A(?:[a-zA-Z]+://)?([^/?#]*)([^?#]*)"
COUNTRY_MARK_PATTERN = r"\A[\[【（(][^\]】）)]*[\]】）)]"
# Matches a year with a month, such as '2012-8', '2012年8月' or 'May 1, 2012'.
DATE_PATTERN = rf"\A(?:{YEAR_PATTERN}[-年][0-9]|[A-Z][a-z][a-z] [0-9]+, {YEAR_PATTERN})"
# Matches any four digits, to detect a date regardless of its age or format.
DATED_PATTERN = "[0-9０-９]{4}"
# Markers for each currency. The first match is used, so '日元' must precede the plain '元'.
CURRENCY_PATTERNS = {
    "JPY": "JPY|日元|円",
    "TWD": r"TWD|NT\$|台币",
    "HKD": r"HKD|HK\$|港元|港币",
    "USD": r"USD|\$|美元",
    "EUR": "EUR|€|欧元",
    "GBP": "GBP|£|英镑",
    "CNY": "CNY|RMB|￥|¥|元",
}
_NUMBER = "([0-9]+(?:[.,][0-9]+){0,5})"
_MARK = "(?:{})".format("|".join(CURRENCY_PATTERNS.values()))
# Amount patterns in priority order: before a currency marker, after one, or anywhere.
AMOUNT_PATTERNS = (f"{_NUMBER} *{_MARK}", f"{_MARK} *{_NUMBER}", _NUMBER)
DECIMAL_COMMA_PATTERN = r",[0-9][0-9]?\z"


def url_spelling_variants(raw: DataFrame) -> DataFrame:
    """Find duplicate books that deduplication misses because their URL has several variants.

    Ignores surrounding whitespace, scheme, host case, query, fragment and trailing slashes.
    """
    host, path = (
        regexp_extract(strip_text("spelling"), URL_PATTERN, group) for group in (1, 2)
    )
    canonical = concat(lower(host), rtrim(path, lit("/")))
    return _spelling_variants(raw, col("url"), canonical)


def author_spelling_variants(books: DataFrame) -> DataFrame:
    """Find authors whose book counts are split across several spellings of their name.

    Ignores a country prefix such as '[美]', case, whitespace and punctuation.
    """
    canonical = normalize_alphanumeric(
        regexp_replace("spelling", COUNTRY_MARK_PATTERN, "")
    )
    return _spelling_variants(books, known_author(), canonical)


def realign_publication_fields(raw: DataFrame) -> DataFrame:
    """Move misaligned values from incomplete publication lines to the correct fields.

    ``shift`` is null for unchanged records, and otherwise identifies the misalignment:

    * 'no_price': the date was parsed as the price, and the publisher, if any, as the date.
    * 'slash_in_date': the year was parsed as the publisher, whose name cannot be recovered.
    * 'no_author': the publisher was also parsed as the author.
    """
    author, publisher, pub_date, price = map(col, PUBLICATION_FIELDS)

    def correct_field(field: Column, **value_by_shift: Column | None) -> Column:
        for shift, value in value_by_shift.items():
            field = when(col("shift") == shift, value).otherwise(field)
        return field

    full_date = concat_ws("/", strip_text(publisher), strip_text(pub_date))
    shifted_publisher = when(
        ~strip_text(pub_date).eqNullSafe(strip_text(author)), pub_date
    )
    fields = {
        "author": correct_field(author, no_author=None),
        "publisher": correct_field(
            publisher, no_price=shifted_publisher, slash_in_date=None
        ),
        "pub_date": correct_field(pub_date, no_price=price, slash_in_date=full_date),
        "price": correct_field(price, no_price=None),
    }
    return raw.withColumn("shift", _detect_field_shift()).withColumns(fields)


def price_currency_mix(raw: DataFrame) -> DataFrame:
    """Return the priced record count, mean amount and mean cleaned price per tag and currency.

    The amount is the number next to the currency marker, and may use a decimal comma. Dates
    shifted into the price field are excluded. Prices without a marker have a null currency.
    """
    price = translate("price", "０１２３４５６７８９", "0123456789")
    number = col("number")
    currency = coalesce(
        *(when(price.rlike(p), code) for code, p in CURRENCY_PATTERNS.items())
    )
    amount_text = coalesce(
        *(empty_to_null(regexp_extract(price, p, 1)) for p in AMOUNT_PATTERNS)
    )
    is_date = strip_text("price").rlike(
        DATE_PATTERN
    ) | _detect_field_shift().eqNullSafe("no_price")
    prices = raw.filter(~is_date).withColumns(
        {"currency": currency, "number": amount_text}
    )
    normalized = when(number.rlike(DECIMAL_COMMA_PATTERN), translate(number, ",.", "."))
    amount = normalized.otherwise(translate(number, ",", "")).try_cast("double")
    currency_stats = prices.groupBy("tag", "currency").agg(
        count(amount).alias("records"),
        avg(amount).alias("avg_amount"),
        avg(when(amount.isNotNull(), extract_price("price"))).alias(
            "avg_cleaned_amount"
        ),
    )
    return currency_stats.filter(col("records") > 0)


def _detect_field_shift() -> Column:
    author, publisher, pub_date, price = map(strip_text, PUBLICATION_FIELDS)
    year_only = rf"\A{YEAR_PATTERN}\z"
    has_date = pub_date.rlike(DATED_PATTERN)
    price_is_date = price.rlike(DATE_PATTERN) | price.rlike(year_only) & (
        pub_date != ""
    )
    return (
        when(
            publisher.rlike(year_only) & pub_date.rlike(r"\A[0-9][0-9]?\z"),
            "slash_in_date",
        )
        .when(price_is_date & ~has_date, "no_price")
        .when((author == publisher) & (author != "") & has_date, "no_author")
    )


def _spelling_variants(df: DataFrame, spelling: Column, canonical: Column) -> DataFrame:
    """Return ``canonical, spellings, records, usual_spelling`` for values spelled multiple ways."""
    spelling_counts = df.groupBy(spelling.alias("spelling")).count()
    keyed_counts = spelling_counts.withColumn("canonical", empty_to_null(canonical))
    variants = group_by_key(keyed_counts, ["canonical"]).agg(
        count("canonical").alias("spellings"),
        F.sum("count").alias("records"),
        min_by("spelling", struct(-col("count"), "spelling")).alias("usual_spelling"),
    )
    return variants.filter(col("spellings") > 1).drop("key_hash")
