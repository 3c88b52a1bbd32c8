"""Jobs that write compact sketches of raw records and query them without rereading the records."""

from pyspark.sql import SparkSession

from shelfstat import schemas
from shelfstat.operators import sketches
from shelfstat.plans.result import JobResult, finish_job, write_and_finish_job
from shelfstat.sources.tables import read_table


def summarize_delivery(
    spark: SparkSession, records: str, store: str, name: str
) -> JobResult:
    """Write distinct-count sketches for one delivery of raw records to the partition ``name``."""
    sketches_df = sketches.build_distinct_sketches(
        read_table(spark, records, schemas.RAW_BOOKS)
    )
    return write_and_finish_job("summarize", sketches_df, f"{store}/delivery={name}")


def estimate_distinct(spark: SparkSession, store: str) -> JobResult:
    """Estimate distinct books and authors per tag from the sketches of all deliveries."""
    return finish_job("distinct", sketches.estimate_distinct(spark.read.parquet(store)))


def store_key_filter(spark: SparkSession, records: str, output: str) -> JobResult:
    """Write a Bloom filter of the book keys in a table of raw records to ``key_filter``."""
    bloom_filter = sketches.key_filter(read_table(spark, records, schemas.RAW_BOOKS))
    return write_and_finish_job("key-filter", bloom_filter, f"{output}/key_filter")


def screen_batch(spark: SparkSession, batch: str, key_filter: str) -> JobResult:
    """Find a batch's new books using a stored Bloom filter, without reading the collection."""
    records = read_table(spark, batch, schemas.RAW_BOOKS)
    return finish_job(
        "screen", sketches.filter_new_books(records, spark.read.parquet(key_filter))
    )
