"""Streaming jobs that monitor the crawler."""

from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, octet_length, zeroifnull
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from shelfstat import schemas
from shelfstat.functions.times import utc_hour
from shelfstat.operators import crawls, listings
from shelfstat.operators.listings import BOOK_SELECTORS, Selectors
from shelfstat.sources.stored import KeyedTable
from shelfstat.streaming.job import StreamJob

_SIGNAL_SCHEMA = (
    StructType()
    .add("crawl_id", "long")
    .add("tag", "string")
    .add("first_empty_start", "integer")
    .add("end_start", "integer")
)
_LISTING_STATE_SCHEMA = (
    "page_start array<int>, page_seq array<bigint>, is_empty array<boolean>"
)


class HourlyFetchHealth(StreamJob):
    """Aggregate pages, failures and bytes by UTC hour and tag; late pages update their own hour."""

    schema = schemas.LISTING_PAGES

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.hours = KeyedTable(spark, f"{store}/hours", ["hour_start", "tag"])

    def transform(self, input_df: DataFrame) -> DataFrame:
        page_count = count("*")
        failed_count = count_if(~listings.was_fetched())
        return (
            input_df.where(isnotnull("fetched_at"))
            .groupBy(utc_hour("fetched_at").alias("hour_start"), "tag")
            .agg(
                page_count.alias("page_count"),
                failed_count.alias("failed_pages"),
                (failed_count / page_count).alias("failure_rate"),
                zeroifnull(F.sum(octet_length("html"))).alias("html_bytes"),
            )
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.hours.upsert(batch_df, version)

    def result(self) -> DataFrame:
        return self.hours.read()


class ListingEnds(StreamJob):
    """Signal listings with two consecutive empty pages; late pages can update or retract a signal.

    Each listing's state holds the first successful fetch at each offset, so a batch reads only the
    state of its own listings and never the previously written output.
    """

    schema = schemas.LISTING_PAGES

    def __init__(
        self, spark: SparkSession, store: str, selectors: Selectors = BOOK_SELECTORS
    ):
        super().__init__(spark, store)
        self.selectors = selectors
        self.signals = KeyedTable(spark, f"{store}/signals", crawls.LISTING_KEY)

    def transform(self, input_df: DataFrame) -> DataFrame:
        position_key = crawls.POSITION_KEY

        def deduplicate_pages(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for pages_pdf in batches:
                yield pages_pdf.sort_values("page_seq").drop_duplicates(position_key)

        def detect_listing_end(
            listing_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            pages_by_offset = (
                {page[0]: page for page in zip(*state.get)} if state.exists else {}
            )
            for pages_pdf in batches:
                for page in zip(
                    pages_pdf.page_start, pages_pdf.page_seq, pages_pdf.is_empty
                ):
                    pages_by_offset[page[0]] = min(
                        page, pages_by_offset.get(page[0], page)
                    )
            sorted_pages = sorted(pages_by_offset.values())
            state.update(tuple(map(list, zip(*sorted_pages))))
            empty_pairs = (
                (prev[0], curr[0])
                for prev, curr in pairwise(sorted_pages)
                if prev[2] and curr[2]
            )
            row = (*listing_key, *next(empty_pairs, (None, None)))
            yield pd.DataFrame([row], columns=_SIGNAL_SCHEMA.names)

        fetched_df = listings.filter_fetched_pages(input_df)
        passthrough_columns = [*position_key, "page_seq"]
        parsed_df = listings.parse_pages(
            fetched_df, passthrough_columns, self.selectors, ["has_link"]
        )
        pages_df = parsed_df.withColumn("is_empty", listings.has_no_record()).drop(
            "items"
        )
        # Deduplicate refetches before the shuffle so a hot listing key sends few rows per task.
        by_listing = pages_df.mapInPandas(deduplicate_pages, pages_df.schema).groupBy(
            *crawls.LISTING_KEY
        )
        return by_listing.applyInPandasWithState(
            detect_listing_end,
            _SIGNAL_SCHEMA,
            _LISTING_STATE_SCHEMA,
            "update",
            "NoTimeout",
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.signals.upsert(batch_df, version)

    def result(self) -> DataFrame:
        return self.signals.read().where(isnotnull("end_start"))
