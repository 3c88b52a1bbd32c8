"""Column lists and DDL schemas for the jobs' input tables."""

RAW_FIELDS = (
    "tag",
    "title",
    "author",
    "publisher",
    "pub_date",
    "price",
    "rating",
    "rating_people",
    "url",
)
TEXT_COLUMNS = ("tag", "title", "author", "publisher")
NUMERIC_COLUMNS = ("pub_year", "price", "rating", "rating_people")
CLEAN_COLUMNS = TEXT_COLUMNS + NUMERIC_COLUMNS

_RAW_FIELDS_DDL = ", ".join(f"{name} string" for name in RAW_FIELDS)

CRAWLS = "crawl_id bigint, started_at timestamp, tags array<string>"
LISTING_PAGES = (
    "page_seq bigint, crawl_id bigint, tag string, page_start int, "
    "fetched_at timestamp, html string"
)
TAGGED_PAGES = "page_seq bigint, tag string, html string"
WEB_PAGES = "page_id bigint, url string, html string"
RAW_BOOKS = f"seq bigint, {_RAW_FIELDS_DDL}"
SIGHTINGS = f"seq bigint, fetched_at timestamp, {_RAW_FIELDS_DDL}"
BOOKS = (
    "seq bigint, tag string, title string, author string, publisher string, "
    "pub_year int, price double, rating double, rating_people bigint"
)
CSV_ARCHIVE = "file_id bigint, content string"

TABLES = {
    "crawls": CRAWLS,
    "listing_pages": LISTING_PAGES,
    "damaged_pages": TAGGED_PAGES,
    "pages": WEB_PAGES,
    "raw_books": RAW_BOOKS,
    "recrawl_books": SIGHTINGS,
    "books": BOOKS,
    "raw_csv_files": CSV_ARCHIVE,
    "books_csv_files": CSV_ARCHIVE,
}
