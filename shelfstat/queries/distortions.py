"""Queries for data quality issues that the basic cleaning rules miss or introduce."""

from pyspark.sql import DataFrame, SparkSession

from shelfstat.functions.numbers import YEAR_PATTERN
from shelfstat.operators import distortions
from shelfstat.queries import sql_parts as sql
from shelfstat.sources.tables import load_table

_VARIANTS = """
    SELECT canonical, count(*) AS spellings, sum(n)::BIGINT AS records,
           first(spelling ORDER BY n DESC, spelling) AS usual_spelling
    FROM (SELECT canonical, spelling, count(*) AS n FROM spelled GROUP BY ALL)
    WHERE canonical <> '' GROUP BY canonical HAVING spellings > 1"""


def url_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books that deduplication misses because their URL has multiple variants."""
    return distortions.url_spelling_variants(load_table(spark, data_dir, "raw_books"))


URL_SPELLING_VARIANTS_SQL = f"""
    WITH spelled AS (
        SELECT url AS spelling,
               regexp_extract({sql.strip("url")}, '^(?:[a-zA-Z]+://)?([^/?#]*)([^?#]*)',
                              ['host', 'path']) AS parts,
               lower(parts['host']) || rtrim(parts['path'], '/') AS canonical
        FROM raw_books)
    {_VARIANTS}"""


def author_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authors whose name has multiple spellings, along with the most frequent one."""
    return distortions.author_spelling_variants(load_table(spark, data_dir, "books"))


AUTHOR_SPELLING_VARIANTS_SQL = rf"""
    WITH spelled AS (
        SELECT author AS spelling,
               regexp_replace(lower(author), '{distortions.COUNTRY_MARK_PATTERN}|[^\pL\p{{Nd}}]',
                              '', 'g') AS canonical
        FROM {sql.KNOWN_AUTHOR_BOOKS})
    {_VARIANTS}"""


def realign_publication_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move raw values misaligned by incomplete publication lines into the correct columns."""
    return distortions.realign_publication_fields(
        load_table(spark, data_dir, "raw_books")
    )


_SHIFTED = rf"""(
    SELECT *, {sql.strip("author")} AS a, {sql.strip("publisher")} AS p,
           {sql.strip("pub_date")} AS d, {sql.strip("price")} AS c,
           regexp_matches(d, '{distortions.DATED_PATTERN}') AS dated,
           regexp_matches(c, '{distortions.DATE_PATTERN}') AS price_has_month,
           CASE WHEN regexp_full_match(p, '{YEAR_PATTERN}') AND regexp_full_match(d, '\d\d?')
                THEN 'slash_in_date'
                WHEN (price_has_month OR regexp_full_match(c, '{YEAR_PATTERN}') AND d <> '')
                     AND NOT dated THEN 'no_price'
                WHEN nullif(a, '') = p AND dated THEN 'no_author' END AS shift
    FROM raw_books)"""
REALIGN_PUBLICATION_FIELDS_SQL = f"""
    SELECT seq, tag, title, f[1] AS author, f[2] AS publisher, f[3] AS pub_date, f[4] AS price,
           rating, rating_people, url, shift
    FROM (SELECT *, CASE shift
              WHEN 'no_price' THEN [author, if(d = a, NULL, pub_date), price, NULL]
              WHEN 'slash_in_date' THEN [author, NULL, p || '/' || d, price]
              WHEN 'no_author' THEN [NULL, publisher, pub_date, price]
              ELSE [author, publisher, pub_date, price] END AS f
          FROM {_SHIFTED})"""


def price_currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's prices by currency, since cleaning strips the currency symbols."""
    return distortions.price_currency_mix(load_table(spark, data_dir, "raw_books"))


_CURRENCIES = " ".join(
    f"WHEN regexp_matches(price, '{pattern}') THEN '{code}'"
    for code, pattern in distortions.CURRENCY_PATTERNS.items()
)
_NUMBERS = ", ".join(
    f"nullif(regexp_extract(digits, '{pattern}', 1), '')"
    for pattern in distortions.AMOUNT_PATTERNS
)
PRICE_CURRENCY_MIX_SQL = f"""
    SELECT tag, CASE {_CURRENCIES} END AS currency, count(*) AS records, avg(amount) AS avg_amount,
           avg({sql.PRICE}) AS avg_cleaned_amount
    FROM (SELECT *, translate(price, '０１２３４５６７８９', '0123456789') AS digits,
                 coalesce({_NUMBERS}) AS n,
                 try_cast(if(regexp_matches(n, '{distortions.DECIMAL_COMMA_PATTERN}'),
                             translate(n, ',.', '.'), replace(n, ',', '')) AS DOUBLE) AS amount
          FROM {_SHIFTED} WHERE NOT price_has_month AND shift IS DISTINCT FROM 'no_price')
    WHERE amount NOTNULL GROUP BY ALL"""
