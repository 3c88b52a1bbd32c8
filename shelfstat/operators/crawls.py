"""Reconstruct crawl results from stored pages: stop rules, yield, coverage and gaps.

A listing is one tag within one crawl, and a position is a page offset within a listing. If a
position was stored more than once, the first successful fetch is used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from shelfstat.operators.dedup import with_book_key
from shelfstat.operators.listings import (
    BOOK_SELECTORS,
    KEY_FIELDS,
    Selectors,
    filter_fetched_pages,
    has_no_record,
    parse_pages,
    record_keys,
    explode_records,
    was_fetched,
)
from shelfstat.scaling.grouping import first_per_key
from shelfstat.scaling.ordering import running_totals, sum_preceding
from shelfstat.schemas import RAW_FIELDS
from shelfstat.sources.scratch import checkpoint

LISTING_KEY = ["crawl_id", "tag"]
POSITION_KEY = [*LISTING_KEY, "page_start"]


@dataclass(frozen=True)
class CrawlRules:
    """Crawler limits: pagination per listing and the record quota that ends a crawl."""

    page_size: int = 20
    pages_per_tag: int = 50
    record_quota: int = 5200

    @property
    def page_starts(self) -> list[int]:
        """The offsets of a listing's planned pages."""
        return list(range(0, self.pages_per_tag * self.page_size, self.page_size))


DEFAULT_CRAWL_RULES = CrawlRules()


def planned_listings(crawls: DataFrame) -> DataFrame:
    """Return ``crawl_id, tag_no, tag`` for each crawl's distinct non-null tags in visit order."""
    tags = array_distinct(array_compact("tags"))
    return crawls.select("crawl_id", posexplode(tags).alias("tag_no", "tag"))


def listing_positions(
    pages: DataFrame, selectors: Selectors = BOOK_SELECTORS
) -> DataFrame:
    """Return ``fetches`` and ``is_empty`` (null if every fetch failed) per stored position."""
    keep = [*POSITION_KEY, "page_seq", was_fetched().alias("fetched")]
    parsed = parse_pages(pages, keep, selectors, ["has_link"])
    fetch_order = when(col("fetched"), col("page_seq"))
    return parsed.groupBy(*POSITION_KEY).agg(
        count("*").alias("fetches"),
        min_by(has_no_record(), fetch_order).alias("is_empty"),
    )


def pages_to_refetch(
    crawls: DataFrame,
    pages: DataFrame,
    rules: CrawlRules = DEFAULT_CRAWL_RULES,
    selectors: Selectors = BOOK_SELECTORS,
) -> DataFrame:
    """Return planned positions that failed or were never attempted, up to each listing's end."""
    offsets = lit(rules.page_starts)
    planned = planned_listings(crawls).select(
        *LISTING_KEY, explode(offsets).alias("page_start")
    )
    stored = listing_positions(_filter_planned_offsets(pages, rules), selectors)
    return (
        _truncate_at_listing_end(planned.join(stored, POSITION_KEY, "left"))
        .filter(isnull("is_empty"))
        .select(*POSITION_KEY, zeroifnull("fetches").alias("failed_fetches"))
    )


def collect_with_stop_rules(
    crawls: DataFrame,
    pages: DataFrame,
    rules: CrawlRules = DEFAULT_CRAWL_RULES,
    selectors: Selectors = BOOK_SELECTORS,
) -> DataFrame:
    """Return the records each crawl keeps under the stop rules, numbered by ``record_no``.

    A crawl ends a tag after two consecutive empty pages, deduplicates by book, and stops after the
    tag in which it reaches its quota. A book's first record does not depend on the quota, so
    deduplication runs first and the quota only filters whole tags. Window partitions are limited
    to one listing's pages or one crawl's tags.
    """
    fetched = filter_fetched_pages(_filter_planned_offsets(pages, rules))
    parsed = parse_pages(fetched, [*POSITION_KEY, "page_seq"], selectors)
    first_fetches = first_per_key(parsed, POSITION_KEY, "page_seq")
    visited = _truncate_at_listing_end(
        first_fetches.withColumn("is_empty", has_no_record())
    )
    records = explode_records(
        visited.join(planned_listings(crawls), LISTING_KEY),
        extra=["crawl_id", "tag_no", "page_start"],
    )
    visit_order = struct("tag_no", "page_start", "item_pos")
    first_records = first_per_key(
        with_book_key(records), ["crawl_id", "book_key"], visit_order
    )
    deduped = checkpoint(first_records).frame

    crawl_window = Window.partitionBy("crawl_id").orderBy("tag_no")
    tags_within_quota = (
        deduped.groupBy("crawl_id", "tag_no")
        .count()
        .withColumn("kept_before", sum_preceding("count", crawl_window))
        .filter(col("kept_before") < rules.record_quota)
    )
    tag_window = Window.partitionBy("crawl_id", "tag_no").orderBy(
        "page_start", "item_pos"
    )
    record_no = col("kept_before") + row_number().over(tag_window)
    return deduped.join(tags_within_quota, ["crawl_id", "tag_no"]).select(
        "crawl_id",
        record_no.alias("record_no"),
        "page_seq",
        "item_pos",
        "book_key",
        *RAW_FIELDS
    )


def page_yield(pages: DataFrame, selectors: Selectors = BOOK_SELECTORS) -> DataFrame:
    """Count records ``parsed``, new books ``added`` and a running ``total`` per non-empty page."""
    parsed = parse_pages(
        filter_fetched_pages(pages), ["page_seq", "tag"], selectors, KEY_FIELDS
    )
    keys_by_page = checkpoint(
        parsed.select("page_seq", "tag", record_keys().alias("keys"))
    ).frame
    new_book_counts = (
        keys_by_page.select("page_seq", explode("keys").alias("book_key"))
        .groupBy("book_key")
        .agg(F.min("page_seq").alias("page_seq"))
        .groupBy("page_seq")
        .count()
    )
    page_counts = (
        keys_by_page.select(
            "page_seq", "tag", size("keys").cast("bigint").alias("parsed")
        )
        .filter(col("parsed") > 0)
        .join(new_book_counts, "page_seq", "left")
        .select("page_seq", "tag", "parsed", zeroifnull("count").alias("added"))
    )
    total = col("added_before") + col("added")
    cumulative = running_totals(page_counts, [], ["page_seq"], ["added"]).frame
    return cumulative.select(*page_counts.columns, total.alias("total"))


def crawl_coverage(
    crawls: DataFrame, pages: DataFrame, selectors: Selectors = BOOK_SELECTORS
) -> DataFrame:
    """Count failed, empty and non-empty pages, records and books per planned or stored listing."""
    parsed = parse_pages(
        pages, [*LISTING_KEY, was_fetched().alias("fetched")], selectors, KEY_FIELDS
    )
    records = parsed.select(
        *LISTING_KEY,
        "fetched",
        posexplode_outer(record_keys()).alias("record_pos", "book_key")
    )
    combined = records.unionByName(planned_listings(crawls), allowMissingColumns=True)
    failed_count = count_if(~col("fetched"))
    empty_count = count_if(col("fetched") & isnull("record_pos"))
    non_empty_count = count_if(col("record_pos") == 0)
    return combined.groupBy(*LISTING_KEY).agg(
        (count("tag_no") > 0).alias("planned"),
        (failed_count + empty_count + non_empty_count).alias("stored_pages"),
        failed_count.alias("failed_pages"),
        empty_count.alias("empty_pages"),
        non_empty_count.alias("filled_pages"),
        count("record_pos").alias("record_count"),
        count_distinct("book_key").alias("distinct_books"),
    )


def _filter_planned_offsets(pages: DataFrame, rules: CrawlRules) -> DataFrame:
    return pages.filter(col("page_start").isin(rules.page_starts))


def _empty_streak() -> Column:
    """Return the offsets of the previous fetched page and this one if both are empty, else null."""
    preceding_window = (
        Window.partitionBy(*LISTING_KEY)
        .orderBy("page_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fetched_page = when(isnotnull("is_empty"), struct("page_start", "is_empty"))
    prev_page = last(fetched_page, ignorenulls=True).over(preceding_window)
    offsets = struct(
        prev_page.page_start.alias("first_empty_start"),
        col("page_start").alias("end_start"),
    )
    return when(col("is_empty") & prev_page.is_empty, offsets)


def _truncate_at_listing_end(positions: DataFrame) -> DataFrame:
    end_start = F.min("streak.end_start").over(Window.partitionBy(*LISTING_KEY))
    return (
        positions.withColumn("streak", _empty_streak())
        .withColumn("end_start", end_start)
        .filter(isnull("end_start") | (col("page_start") <= col("end_start")))
        .drop("streak", "end_start")
    )
