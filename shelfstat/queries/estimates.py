"""Approximate queries based on sketches and models. The tests verify their error bounds."""

from pyspark.sql import DataFrame, SparkSession

from shelfstat.models import effects
from shelfstat.operators import sketches
from shelfstat.plans import learning, summaries
from shelfstat.sources.scratch import new_scratch_dir
from shelfstat.sources.tables import load_table, table_path


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the catalog's numeric columns, per category and overall."""
    return sketches.approx_profile_quartiles(load_table(spark, data_dir, "books"))


def approx_distinct_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct books and authors per category from sketches of raw and recrawl records."""
    store = new_scratch_dir(spark, "summaries")
    for name in ("raw_books", "recrawl_books"):
        summaries.summarize_delivery(spark, table_path(data_dir, name), store, name)
    return summaries.estimate_distinct(spark, store).table


def approx_frequent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent authors using a bounded-size sketch."""
    return sketches.approx_frequent_authors(load_table(spark, data_dir, "books"))


def approx_unseen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new books in the recrawl feed using a stored Bloom filter of existing book keys."""
    output = new_scratch_dir(spark, "screening")
    summaries.store_key_filter(spark, table_path(data_dir, "raw_books"), output)
    batch_path = table_path(data_dir, "recrawl_books")
    return summaries.screen_batch(spark, batch_path, f"{output}/key_filter").table


def adjusted_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate category, author and publisher rating effects, each adjusted for the other two."""
    return effects.adjusted_rating_effects(load_table(spark, data_dir, "books"))


def predict_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every book's rating using a saved model trained without the held-out books."""
    catalog_path = table_path(data_dir, "books")
    return learning.predict_rating(
        spark, catalog_path, new_scratch_dir(spark, "rating-model")
    ).table


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every book's category using a saved model trained without the held-out books."""
    catalog_path = table_path(data_dir, "books")
    return learning.predict_category(
        spark, catalog_path, new_scratch_dir(spark, "category-model")
    ).table


def segment_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster books into eight segments by rating, popularity, age and price."""
    catalog_path = table_path(data_dir, "books")
    return learning.segment_books(
        spark, catalog_path, new_scratch_dir(spark, "segments")
    ).table
