"""Data quality queries: duplicates, editions, invalid fields and column profiles."""

from pyspark.sql import DataFrame, SparkSession

from shelfstat.operators import audits, editions, profiling, similar_titles
from shelfstat.queries import sql_parts as sql
from shelfstat.schemas import NUMERIC_COLUMNS, TEXT_COLUMNS
from shelfstat.sources.tables import load_table


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books with conflicting duplicate records, and the fields that differ."""
    return audits.duplicate_conflicts(load_table(spark, data_dir, "raw_books"))


_CONFLICTS = ", ".join(
    f"if(count(DISTINCT nullif({sql.strip(name)}, '')) > 1, '{name}', NULL)"
    for name in audits.DESCRIPTIVE_FIELDS
)
DUPLICATE_CONFLICTS_SQL = f"""
    SELECT book_key, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
           concat_ws(',', {_CONFLICTS}) AS conflict_fields
    FROM {sql.KEYED_RAW_BOOKS} GROUP BY book_key HAVING conflict_fields <> ''"""


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books shared by each pair of categories."""
    return audits.category_overlap(load_table(spark, data_dir, "raw_books"))


CATEGORY_OVERLAP_SQL = f"""
    WITH listed AS (
        SELECT *, count(*) OVER (PARTITION BY tag) AS books
        FROM (SELECT DISTINCT book_key, tag FROM {sql.KEYED_RAW_BOOKS}))
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_books, a.books AS books_a,
           b.books AS books_b, count(*) / (a.books + b.books - count(*)) AS jaccard
    FROM listed a JOIN listed b ON a.book_key = b.book_key AND a.tag < b.tag
    GROUP BY a.tag, b.tag, a.books, b.books"""


def category_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how keep-first deduplication affects the book count of each category."""
    return audits.category_attribution(load_table(spark, data_dir, "raw_books"))


CATEGORY_ATTRIBUTION_SQL = f"""
    WITH listed AS (
        SELECT tag, min(seq) = min(min(seq)) OVER book AS is_first, count(*) OVER book AS tags
        FROM {sql.KEYED_RAW_BOOKS} GROUP BY book_key, tag WINDOW book AS (PARTITION BY book_key))
    SELECT tag, count(*) AS listed_books, count(*) FILTER (is_first) AS credited_books,
           count(*) FILTER (tags = 1) AS exclusive_books, sum(1 / tags) AS fair_share
    FROM listed GROUP BY tag"""


def field_quality_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values in each raw field, per category."""
    return audits.field_quality_by_category(load_table(spark, data_dir, "raw_books"))


_IS_USABLE = dict.fromkeys(("title", "author", "publisher", "url"), "true") | {
    "pub_date": f"{sql.YEAR} NOTNULL",
    "price": f"{sql.PRICE} NOTNULL",
    "rating": f"{sql.to_double('rating')} BETWEEN 0 AND 10",
    "rating_people": f"{sql.to_double('rating_people')} NOTNULL",
}
FIELD_QUALITY_BY_CATEGORY_SQL = " UNION ALL ".join(f"""
    SELECT tag, '{name}' AS field_name, count(*) AS total, count(*) - count(works) AS missing,
           count(*) FILTER (NOT works) AS unusable, count(*) FILTER (works) AS usable
    FROM (SELECT tag, if({sql.strip(name)} <> '', coalesce({predicate}, false), NULL) AS works
          FROM raw_books)
    GROUP BY tag""" for name, predicate in _IS_USABLE.items())


def group_book_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw records into works by transitive matches on URL or on title and author."""
    return editions.group_book_editions(load_table(spark, data_dir, "raw_books"))


def closest_similar_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's closest other title by the same author, if similarity is at least 0.5."""
    return similar_titles.closest_similar_title(load_table(spark, data_dir, "books"))


CLOSEST_SIMILAR_TITLE_SQL = rf"""
    WITH titles AS (
        SELECT author, title, list_distinct([s[i:i + 1] FOR i IN range(1, length(s))]) AS grams
        FROM (SELECT DISTINCT author, title,
                     regexp_replace(lower(title), '[^\pL\p{{Nd}}]', '', 'g') AS s
              FROM {sql.KNOWN_AUTHOR_BOOKS})),
    uses AS (SELECT author, title, len(grams) AS size, unnest(grams) AS gram FROM titles)
    SELECT author, a.title, b.title AS closest_title,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM uses a JOIN uses b USING (author, gram) WHERE a.title <> b.title
    GROUP BY author, a.title, b.title, a.size, b.size HAVING similarity >= 0.5
    QUALIFY row_number()
            OVER (PARTITION BY author, a.title ORDER BY similarity DESC, b.title) = 1"""


def preview_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the catalog."""
    return profiling.preview(load_table(spark, data_dir, "books"))


PREVIEW_BOOKS_SQL = "FROM books ORDER BY seq LIMIT 10"


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles for each numeric catalog column."""
    return profiling.profile_numeric(load_table(spark, data_dir, "books"))


PROFILE_NUMERIC_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS cnt, avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM books)""" for name in NUMERIC_COLUMNS)


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, distinct count and most frequent value for each text column in the catalog."""
    return profiling.profile_text(load_table(spark, data_dir, "books"))


PROFILE_TEXT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS cnt, count(*) AS distinct_values,
           first(x ORDER BY n DESC, x) AS top_value, max(n) AS top_count
    FROM (SELECT {name} AS x, count(*) AS n FROM books WHERE x NOTNULL GROUP BY x)"""
    for name in TEXT_COLUMNS
)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books whose price is an outlier within their category by the 1.5 * IQR rule."""
    return profiling.price_outliers(load_table(spark, data_dir, "books"))


PRICE_OUTLIERS_SQL = """
    SELECT *, CASE WHEN price < p25 - 1.5 * (p75 - p25) THEN 'low'
                   WHEN price > p75 + 1.5 * (p75 - p25) THEN 'high' END AS side
    FROM (SELECT seq, tag, price, quantile_cont(price, 0.25) OVER (PARTITION BY tag) AS p25,
                 quantile_cont(price, 0.75) OVER (PARTITION BY tag) AS p75
          FROM books)
    WHERE side NOTNULL"""
