"""Loaders for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfstat.sources import filesystem
from shelfstat.sources.tables import table_path

_ROW_GROUP_BYTES = 128 << 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``conversations``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_with_parallelism(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing.

    A single small file would be read by one task, so it is repartitioned across all cores. Any
    other table keeps its input partitioning.
    """
    df = load(spark, data_dir, name)
    path = table_path(data_dir, name)
    is_single_file = filesystem.file_count(spark, path) == 1
    if is_single_file and filesystem.size_in_bytes(spark, path) <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
