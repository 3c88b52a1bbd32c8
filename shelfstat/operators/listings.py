"""Parse stored listing pages into raw book records."""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, inline, lit, transform
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from shelfstat import settings
from shelfstat.functions.books import book_key
from shelfstat.functions.text import (
    PUBLICATION_FIELDS,
    empty_to_null,
    first_digits,
    split_publication,
)
from shelfstat.operators import markup
from shelfstat.operators.dedup import dedup_keep_first
from shelfstat.schemas import RAW_FIELDS

# Serialize the markup module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

RECORD_ORDER = ("page_seq", "item_pos")

ITEM_FIELDS = {
    "item_pos": pa.int32(),
    "has_link": pa.bool_(),
    "title": pa.string(),
    "url": pa.string(),
    "pub_line": pa.string(),
    "rating": pa.string(),
    "votes_text": pa.string(),
    "repairs": pa.string(),
}
RECORD_FIELDS = tuple(name for name in ITEM_FIELDS if name != "repairs")
KEY_FIELDS = ("has_link", "title", "url")

# A task buffers parsed items as Python objects for at most this many bytes of HTML, plus one page.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Selectors:
    """CSS selectors for a site's listing items and the fields within each item.

    A selector is a chain of descendants, each an element name with any number of classes.
    """

    item: str = "li.subject-item"
    link: str = "h2 a"
    publication: str = "div.pub"
    rating: str = "span.rating_nums"
    votes: str = "span.pl"


BOOK_SELECTORS = Selectors()


def was_fetched() -> Column:
    """Return whether a stored page has a body; a failed fetch is stored as null or ''."""
    return coalesce(col("html") != "", lit(False))


def filter_fetched_pages(pages: DataFrame) -> DataFrame:
    """Keep pages that were fetched successfully."""
    return pages.where(col("html") != "")


def filter_linked_items(items: DataFrame) -> DataFrame:
    """Keep items with a link element, which count as books even if it has no ``href``."""
    return items.where("has_link")


def parse_pages(
    pages: DataFrame,
    keep: Sequence[Column | str],
    selectors: Selectors = BOOK_SELECTORS,
    fields: Sequence[str] = RECORD_FIELDS,
) -> DataFrame:
    """Parse ``html`` into an ``items`` array, returning one row per page with the ``keep`` columns.

    Pages are parsed in Arrow batches without a shuffle, and only the requested ``fields`` are
    extracted. Each selector uses its first match within an item, and missing values are ''.
    Invalid UTF-8 bytes are replaced with U+FFFD.

    Task memory does not grow with the number of pages: items are yielded in slices, and
    :func:`settings.limit_arrow_batches` sets the session's batch size unless already configured.
    """
    item, link, publication, rating, votes = map(
        markup.compile_selector, astuple(selectors)
    )
    items_type = pa.list_(pa.struct({name: ITEM_FIELDS[name] for name in fields}))

    def parse_items(html: str) -> Iterator[tuple]:
        page = markup.Page(html)
        items = page.find_all(item)

        def find_first_matches(selector: tuple) -> list[int | None]:
            return list(page.first_in_each(selector, items))

        def get_text(element: int | None) -> str:
            return "".join(map(str.strip, page.text_nodes(element)))

        links = find_first_matches(link)
        get_attrs = cache(page.attributes)
        extractors = {
            "item_pos": lambda: range(len(items)),
            "has_link": lambda: (a is not None for a in links),
            "title": lambda: (
                (get_attrs(a).get("title") or get_text(a)).strip() for a in links
            ),
            "url": lambda: (get_attrs(a).get("href", "").strip() for a in links),
            "pub_line": lambda: map(get_text, find_first_matches(publication)),
            "rating": lambda: map(get_text, find_first_matches(rating)),
            "votes_text": lambda: map(
                "".join, map(page.text_nodes, find_first_matches(votes))
            ),
            "repairs": lambda: map(",".join, map(page.repairs, items)),
        }
        return zip(*(extractors[name]() for name in fields), strict=True)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, buffered_bytes, items = 0, 0, []
            for end, html in enumerate(batch["html"], 1):
                body = html.as_py() or b""
                items.append(list(parse_items(body.decode(errors="replace"))))
                buffered_bytes += len(body)
                if buffered_bytes >= _SLICE_BYTES or end == len(batch):
                    parsed = batch[start:end].append_column(
                        "items", pa.array(items, items_type)
                    )
                    yield parsed.drop_columns("html")
                    start, buffered_bytes, items = end, 0, []

    settings.limit_arrow_batches(pages.sparkSession)
    input_df = pages.select(*keep, col("html").cast("binary"))
    items_field = StructField("items", from_arrow_type(items_type))
    return input_df.mapInArrow(
        parse_batches, StructType([*input_df.schema.fields[:-1], items_field])
    )


def record_keys() -> Column:
    """Return the book keys of a parsed page's records, in page order."""
    linked_items = F.filter("items", lambda item: item.has_link)
    return transform(linked_items, lambda item: book_key(item.url, item.title))


def has_no_record() -> Column:
    """Return whether a parsed page contains no book records."""
    return ~array_contains("items.has_link", True)


def explode_records(parsed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Explode parsed pages with a ``tag`` into nine-field records, keeping ``extra`` columns."""
    items = filter_linked_items(parsed.select("*", inline("items")).drop("items"))
    split_items = items.withColumn("publication", split_publication("pub_line"))
    fields = {name: col("publication")[name] for name in PUBLICATION_FIELDS}
    records = split_items.withColumns(
        {**fields, "rating_people": first_digits("votes_text")}
    )
    return records.select(*RECORD_ORDER, *RAW_FIELDS, *extra)


def extract_page_items(
    pages: DataFrame, selectors: Selectors = BOOK_SELECTORS, page_id: str = "page_seq"
) -> DataFrame:
    """Return one row per item with its link and unparsed publication line, rating and vote text."""
    parsed = parse_pages(filter_fetched_pages(pages), [page_id], selectors)
    return parsed.select(page_id, inline("items"))


def extract_links(
    pages: DataFrame, item: str, link: str, page_id: str = "page_id"
) -> DataFrame:
    """Extract the title and URL of each item's first link, using custom selectors."""
    selectors = Selectors(item=item, link=link)
    fields = ["item_pos", *KEY_FIELDS]
    items = parse_pages(pages, [page_id], selectors, fields).select(
        page_id, inline("items")
    )
    return filter_linked_items(items).select(page_id, "item_pos", "title", "url")


def recover_listings(
    pages: DataFrame, selectors: Selectors = BOOK_SELECTORS
) -> DataFrame:
    """Extract all recoverable records and report the HTML errors repaired in each.

    ``repairs`` is '' for well-formed HTML, otherwise a comma-separated subset of ``cut_off`` (the
    page is truncated inside the item), ``stray_end_tag`` (ignored) and ``unclosed_element`` (closed
    by its parent or next sibling). A truncated record may lack fields that the site displayed.
    """
    fetched = filter_fetched_pages(pages)
    parsed = parse_pages(fetched, ["page_seq", "tag"], selectors, list(ITEM_FIELDS))
    return explode_records(parsed, extra=["repairs"])


def extract_listings(
    pages: DataFrame, selectors: Selectors = BOOK_SELECTORS
) -> DataFrame:
    """Extract a nine-field record per listed book, including duplicates. Missing values are ''."""
    return explode_records(
        parse_pages(filter_fetched_pages(pages), ["page_seq", "tag"], selectors)
    )


def absent_to_null(records: DataFrame) -> DataFrame:
    """Replace empty strings in extracted fields with null, to match the raw tables."""
    return records.withColumns({name: empty_to_null(name) for name in RAW_FIELDS})


def pages_to_raw(pages: DataFrame, selectors: Selectors = BOOK_SELECTORS) -> DataFrame:
    """Return each book's first raw record in page order, across all crawls and tags."""
    return absent_to_null(
        dedup_keep_first(extract_listings(pages, selectors), RECORD_ORDER)
    )
