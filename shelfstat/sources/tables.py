"""Read and write Parquet tables with explicit schemas."""

from collections.abc import Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shelfstat import schemas
from shelfstat.scaling.concurrency import run_concurrently


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema, raising on missing columns instead of reading nulls."""
    df = spark.read.schema(schema).parquet(path)
    try:
        stored_columns = {name.lower() for name in spark.read.parquet(path).columns}
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return df
    if missing_columns := [name for name in df.columns if name not in stored_columns]:
        raise ValueError(f"The table at {path} lacks the columns {missing_columns}.")
    return df


def read_pages(
    spark: SparkSession, path: str, schema: str = schemas.TAGGED_PAGES
) -> DataFrame:
    """Read stored pages with enough partitions to parse them on all cores.

    HTML compresses so well that a single file split can take minutes to parse. The input is
    repartitioned only if it has far fewer splits than cores, so large inputs avoid a shuffle.
    """
    return _ensure_parallelism(read_table(spark, path, schema))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known table from ``data_dir`` without triggering a schema inference job."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def load_pages(
    spark: SparkSession, data_dir: str, name: str = "listing_pages"
) -> DataFrame:
    """Read a pages table from ``data_dir`` for parsing; see :func:`read_pages`."""
    return _ensure_parallelism(load_table(spark, data_dir, name))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the named tables under ``output_dir`` concurrently and read them back."""
    writes = {
        name: partial(replace_table, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    }
    return run_concurrently(next(iter(tables.values())).sparkSession, writes)


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an observation whose ``rows`` metric holds the row count after a write."""
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")), observation


def _ensure_parallelism(df: DataFrame) -> DataFrame:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
