"""Streaming jobs that ingest pages, CSV files and raw records."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import count, isnotnull, isnull, struct, when
from pyspark.sql.streaming import DataStreamReader

from shelfstat import schemas
from shelfstat.operators import cleaning, listings
from shelfstat.operators.cleaning import DEFAULT_RULES, CleaningRules
from shelfstat.operators.dedup import with_book_key
from shelfstat.operators.listings import BOOK_SELECTORS, Selectors
from shelfstat.scaling.concurrency import run_concurrently
from shelfstat.scaling.grouping import first_per_key
from shelfstat.sources import csv_files, filesystem
from shelfstat.sources.stored import KeyedTable, StoredTable
from shelfstat.streaming.job import StreamJob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class CollectPages(StreamJob):
    """Keep one raw record per book, taken from the earliest page even if that page arrives late."""

    schema = schemas.LISTING_PAGES

    def __init__(
        self, spark: SparkSession, store: str, selectors: Selectors = BOOK_SELECTORS
    ):
        super().__init__(spark, store)
        self.selectors = selectors
        self.collection = KeyedTable(spark, f"{store}/collection", ["book_key"])

    def transform(self, input_df: DataFrame) -> DataFrame:
        records_df = with_book_key(listings.extract_listings(input_df, self.selectors))
        deduped_df = first_per_key(
            records_df, ["book_key"], struct(*listings.RECORD_ORDER)
        )
        return listings.absent_to_null(deduped_df)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.collection.upsert(batch_df, version)

    def result(self) -> DataFrame:
        return self.collection.read().drop("book_key")


class IngestCsvFiles(StreamJob):
    """Ingest each incoming raw CSV export exactly once and quarantine malformed records.

    The stream carries only file paths. Each micro-batch loads its files with the batch reader, so a
    large export is split across many tasks.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.raw = StoredTable(spark, f"{store}/raw")
        self.quarantine = StoredTable(spark, f"{store}/quarantine")

    def read(
        self, reader: DataFrameReader | DataStreamReader, input_dir: str
    ) -> DataFrame:
        return (
            reader.schema(_BINARY_FILE_SCHEMA)
            .format("binaryFile")
            .load(input_dir)
            .select("path")
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        # Deduplicate paths: Spark repeats a batch's files if any name looks like a glob pattern.
        paths = sorted({filesystem.escape_glob(row.path) for row in batch_df.collect()})
        csv_result = csv_files.read_raw_csv(self.spark, paths)
        records_df = csv_result.records.drop("seq")
        writes = {
            "loaded": lambda: self.raw.append(records_df, version),
            "set_aside": lambda: self.quarantine.append(csv_result.set_aside, version),
        }
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        """Return per-file counts of records loaded, loaded without a URL, and quarantined."""
        combined_df = self.raw.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return combined_df.groupBy("source_file", "file_id").agg(
            count("record_no").alias("loaded"),
            (count("record_no") - count("url")).alias("without_url"),
            count("record_text").alias("set_aside"),
        )


class CleanBooks(StreamJob):
    """Clean incoming raw records into a catalog, quarantining books whose first record is invalid.

    An earlier record that arrives late can move a book between the catalog and the quarantine. Both
    are therefore views of one stored table, which each batch updates in a single write.
    """

    schema = schemas.SIGHTINGS

    def __init__(
        self, spark: SparkSession, store: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, store)
        self.rules = rules
        self.books = KeyedTable(spark, f"{store}/books", ["book_key"])

    def transform(self, input_df: DataFrame) -> DataFrame:
        deduped_df = first_per_key(
            with_book_key(input_df.drop("fetched_at")), ["book_key"], "seq"
        )
        validated_df = deduped_df.withColumn(
            "reason", cleaning.raw_failure_reason(self.rules)
        ).withColumn("rejected", when(isnotnull("reason"), struct(*schemas.RAW_FIELDS)))
        passthrough_columns = ["book_key", "seq", "reason", "rejected"]
        return cleaning.project_books(
            cleaning.parse_book_fields(validated_df), passthrough_columns
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.books.upsert(batch_df, version)

    def result(self) -> DataFrame:
        return cleaning.project_books(self.books.read().filter(isnull("reason")))

    def quarantine(self) -> DataFrame:
        """Return the failure reason and raw fields for each book whose first record is invalid."""
        return (
            self.books.read()
            .filter(isnotnull("reason"))
            .select("seq", "reason", "rejected.*")
        )
