"""Incremental jobs that update stored tables. Each is idempotent and writes only new data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from shelfstat import schemas
from shelfstat.operators import reports, sightings
from shelfstat.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    raw_failure_reason,
    valid_books,
)
from shelfstat.operators.dedup import dedup_keep_first, dedup_new_records, with_book_key
from shelfstat.operators.listings import (
    BOOK_SELECTORS,
    RECORD_ORDER,
    Selectors,
    extract_listings,
)
from shelfstat.plans.result import JobResult, finish_job, write_and_finish_job
from shelfstat.scaling.concurrency import run_concurrently
from shelfstat.sources.stored import KeyedTable, StoredTable
from shelfstat.sources.tables import read_pages, read_table


def append_new_records(spark: SparkSession, batch: str, store: str) -> JobResult:
    """Append previously unseen books from a batch of raw records to a stored collection.

    The first batch initializes the collection with ``origin`` set to 'existing'; later batches use
    'added'. Stored rows are never updated.
    """
    collection = StoredTable(spark, store)
    origin = lit("added" if collection.versions() else "existing").alias("origin")
    records = with_book_key(read_table(spark, batch, schemas.RAW_BOOKS))
    added_count = _collect(
        collection, records.select("book_key", origin, "seq", *schemas.RAW_FIELDS)
    )
    stored_df = collection.read()
    return finish_job("append", stored_df, added=added_count, total=stored_df.count())


def load_live_catalog(
    spark: SparkSession, raw: str, store: str, rules: CleaningRules = DEFAULT_RULES
) -> JobResult:
    """Initialize the live catalog from raw records if it does not exist. Sightings update it."""
    catalog = _open_live_catalog(spark, store)
    loaded_count = 0
    if not catalog.versions():
        books = sightings.build_live_catalog(
            read_table(spark, raw, schemas.RAW_BOOKS), rules
        )
        loaded_count = catalog.upsert(books, version=0)
    return finish_job("load", catalog.read(), loaded=loaded_count)


def upsert_latest_ratings(
    spark: SparkSession, batch: str, store: str, rules: CleaningRules = DEFAULT_RULES
) -> JobResult:
    """Update a live catalog's ratings and votes from a batch of sightings, and insert new books.

    Sightings that fail validation are written to the store's ``quarantine`` table. Returns the
    catalog with each book's outcome since the initial load.
    """
    catalog = _open_live_catalog(spark, store)
    quarantine = KeyedTable(spark, f"{store}/quarantine", ["seq"])
    batch_df = read_table(spark, batch, schemas.SIGHTINGS)
    invalid_df = (
        batch_df.withColumn("reason", raw_failure_reason(rules))
        .dropna(subset="reason")
        .distinct()
    )
    latest_df = sightings.latest_valid_sightings(batch_df, rules)
    updates_df = sightings.compute_rating_upserts(catalog.read(), latest_df)
    metrics = run_concurrently(
        spark,
        {
            "upserted": lambda: catalog.upsert(updates_df, catalog.next_version()),
            "quarantined": lambda: quarantine.upsert(
                invalid_df, quarantine.next_version()
            ),
        },
    )
    return finish_job("upsert", sightings.catalog_outcomes(catalog.read()), **metrics)


def store_rating_history(spark: SparkSession, feed: str, output: str) -> JobResult:
    """Build and write each book's ``rating_history`` from a table of sightings."""
    history = sightings.rating_history(read_table(spark, feed, schemas.SIGHTINGS))
    return write_and_finish_job("history", history, f"{output}/rating_history")


class ReportStore:
    """Keeps a raw collection, its clean catalog and the category totals in sync by version.

    Version ``n`` of the catalog and the totals applies only the changes in version ``n`` of the
    collection. A run interrupted between the three writes is therefore completed by the next run,
    and existing books are never cleaned or counted again.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self.collection = StoredTable(spark, f"{path}/collection")
        self.catalog = StoredTable(spark, f"{path}/catalog")
        self.totals = StoredTable(spark, f"{path}/category_totals")
        self.rules = rules

    def add(self, records: DataFrame) -> int:
        """Ingest raw records and return the number of new books."""
        added_count = _collect(self.collection, records)
        for version in range(
            self.totals.next_version(), self.collection.next_version()
        ):
            self.catalog.append(
                valid_books(self.collection.changes(version), self.rules), version
            )
            self.totals.replace(self._totals_after(version), version)
        return added_count

    def report(self) -> DataFrame:
        """Return the category report with the initial book counts and the number added since."""
        totals = self.totals.read()
        books_added = col("book_count") - col("books_before")
        return reports.category_report(
            totals, extra=["books_before", books_added.alias("books_added")]
        )

    def _totals_after(self, version: int) -> DataFrame:
        batch_totals = reports.category_totals(self.catalog.changes(version))
        if version == 0:
            return batch_totals.withColumn("books_before", col("book_count"))
        combined_totals = self.totals.read(version - 1).unionByName(
            batch_totals.withColumn("books_before", lit(0))
        )
        return reports.merge_category_totals(combined_totals, extra=["books_before"])


def start_catalog_report(
    spark: SparkSession, raw: str, store: str, rules: CleaningRules = DEFAULT_RULES
) -> JobResult:
    """Initialize the stored collection, catalog and category report from a table of raw records."""
    report_store = ReportStore(spark, store, rules)
    # Records from pages are ordered by (page_seq, item_pos), so ``seq`` needs the same struct type.
    seq_col = struct(col("seq").alias("page_seq"), lit(0).alias("item_pos"))
    added_count = report_store.add(
        read_table(spark, raw, schemas.RAW_BOOKS).withColumn("seq", seq_col)
    )
    return finish_job("start-report", report_store.report(), new_records=added_count)


def refresh_catalog_report(
    spark: SparkSession,
    pages: str,
    store: str,
    rules: CleaningRules = DEFAULT_RULES,
    selectors: Selectors = BOOK_SELECTORS,
) -> JobResult:
    """Incrementally update a stored collection, catalog and category report from new pages."""
    report_store = ReportStore(spark, store, rules)
    records = extract_listings(read_pages(spark, pages), selectors)
    seq_col = struct(*RECORD_ORDER).alias("seq")
    added_count = report_store.add(records.select(seq_col, *schemas.RAW_FIELDS))
    return finish_job("refresh", report_store.report(), new_records=added_count)


def _collect(collection: StoredTable, records: DataFrame) -> int:
    """Append the first record of each book that is not already in the collection."""
    version = collection.next_version()
    new_records = (
        dedup_new_records(records, collection.read())
        if version
        else dedup_keep_first(records)
    )
    return collection.append(new_records, version)


def _open_live_catalog(spark: SparkSession, store: str) -> KeyedTable:
    return KeyedTable(spark, f"{store}/catalog", ["book_key"])
