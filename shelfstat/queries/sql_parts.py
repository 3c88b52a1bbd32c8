"""Shared DuckDB fragments for building the queries' reference SQL."""

from collections.abc import Sequence

from shelfstat.schemas import CLEAN_COLUMNS, RAW_FIELDS
from shelfstat.sources.csv_files import NULL_MARKERS

RAW_FIELDS_SQL = ", ".join(RAW_FIELDS)
CLEAN_COLUMNS_SQL = ", ".join(CLEAN_COLUMNS)
BOOK_KEY = "coalesce(nullif(url, ''), title, '')"
IS_VALID = (
    "coalesce(rating BETWEEN 0 AND 10 AND title <> '' AND rating_people >= 10, false)"
)
IS_ACCLAIMED = "rating >= 9 AND rating_people >= 1000"
IS_LATEST = """
    row_number() OVER (PARTITION BY book_key ORDER BY fetched_at DESC NULLS LAST, seq DESC) = 1"""
# Maps a rating to the band label used in reports.
RATING_BAND = """CASE WHEN rating >= 9 THEN '9.0-10.0' WHEN rating >= 8 THEN '8.0-8.9'
    WHEN rating >= 7 THEN '7.0-7.9' WHEN rating >= 6 THEN '6.0-6.9' ELSE '6.0以下' END"""

_WHITESPACE_PATTERN = r"[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+"
_NUMBER_PATTERN = r"[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*"


def strip(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def to_double(expr: str) -> str:
    """Build SQL that casts a string to a finite double, or null if invalid."""
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{_NUMBER_PATTERN}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def to_integer(expr: str, data_type: str = "BIGINT") -> str:
    """Build SQL that casts a string to an integer, truncating toward zero, or null if invalid."""
    return f"try_cast(trunc({to_double(expr)}) AS {data_type})"


def ratio(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL that divides two integers and rounds half up to ``scale`` decimal places."""
    scaled_quotient = (
        f"(2 * {10**scale} * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)"
    )
    return f"(sign({dividend}) * ({scaled_quotient}))::DOUBLE / {10**scale}"


def rounded(expr: str) -> str:
    """Build SQL that rounds a double half up to two decimal places."""
    return ratio(f"round({expr} * 1e9)::HUGEINT", "1000000000::HUGEINT", 2)


def deduplicate(table: str) -> str:
    """Build a subquery that adds ``book_key`` and keeps the lowest-``seq`` row per key."""
    keyed = f"(SELECT *, {BOOK_KEY} AS book_key FROM {table})"
    return f"(FROM {keyed} QUALIFY row_number() OVER (PARTITION BY book_key ORDER BY seq) = 1)"


def cast_fields(table: str) -> str:
    """Build a subquery that parses raw string fields into typed columns."""
    return f"""(
        SELECT * REPLACE ({strip("title")} AS title, {PRICE} AS price,
                          {to_double("rating")} AS rating, {VOTES} AS rating_people),
               {YEAR} AS pub_year
        FROM {table})"""


def clean(table: str) -> str:
    """Build a subquery that deduplicates and casts raw records, then drops invalid rows."""
    return f"(FROM {cast_fields(deduplicate(table))} WHERE {IS_VALID})"


def csv_lines(archive_table: str) -> str:
    """Build a subquery parsing archived CSVs into ``file_id, line_no, cells``, skipping headers."""
    return rf"""(
        SELECT file_id, line_no,
               [nullif(if(cell[2] = '"', replace(cell[3:-2], '""', '"'), cell[2:]), '')
                FOR cell IN regexp_extract_all(',' || rtrim(line, chr(13)), ',(?:"[^"]*"|[^",])*')]
               AS cells
        FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
              FROM (SELECT file_id, regexp_extract_all(content, '(?:"[^"]*"|[^"\n])+') AS lines
                    FROM {archive_table}))
        WHERE line_no > 1 AND NOT regexp_full_match(line, '[ \t]*\r?'))"""


def csv_records(
    archive_table: str, columns: Sequence[str], null_markers: Sequence[str] = ("",)
) -> str:
    """Build a subquery of numbered CSV records as strings, dropping those with extra fields."""
    select_list = ", ".join(
        f"if(cells[{index}] IN {list(null_markers)}, NULL, cells[{index}]) AS {name}"
        for index, name in enumerate(columns, start=1)
    )
    return f"""(
        SELECT row_number() OVER (ORDER BY file_id, line_no) AS seq, file_id,
               row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS record_no, {select_list}
        FROM {csv_lines(archive_table)} WHERE len(cells) <= {len(columns)})"""


YEAR = r"try_cast(regexp_extract(pub_date, '(19|20)\d\d') AS INTEGER)"
PRICE = r"""try_cast(regexp_extract(
    translate(replace(price, ',', ''), '０１２３４５６７８９', '0123456789'), '\d+\.?\d*') AS DOUBLE)"""
VOTES = f"coalesce({to_integer('rating_people')}, 0)"
AUTHOR = f"nullif(nullif({strip('author')}, ''), '未知')"
MEAN_RATING = ratio(
    "sum(round(rating * 1e9)::HUGEINT)", "(count(rating) * 1000000000::HUGEINT)", 2
)
RATING_STATS = f"""{MEAN_RATING} AS avg_rating,
    {rounded("max(rating)")} AS max_rating, {rounded("min(rating)")} AS min_rating"""

KNOWN_AUTHOR_BOOKS = (
    f"(SELECT * REPLACE ({AUTHOR} AS author) FROM books WHERE {AUTHOR} NOTNULL)"
)
KEYED_RAW_BOOKS = (
    f"(SELECT *, {BOOK_KEY} AS book_key FROM raw_books WHERE {BOOK_KEY} <> '')"
)
SIGHTINGS = f"(SELECT DISTINCT *, {BOOK_KEY} AS book_key FROM recrawl_books)"
VALID_SIGHTINGS = f"(FROM {cast_fields(SIGHTINGS)} WHERE {IS_VALID})"
RAW_CSV = csv_records("raw_csv_files", RAW_FIELDS, NULL_MARKERS)
BOOKS_CSV_CELLS = csv_records("books_csv_files", CLEAN_COLUMNS)
BOOKS_CSV = f"""(
    SELECT * REPLACE ({to_integer("pub_year", "INTEGER")} AS pub_year, {to_double("price")} AS price,
                      {to_double("rating")} AS rating, {to_integer("rating_people")} AS rating_people)
    FROM {BOOKS_CSV_CELLS})"""
