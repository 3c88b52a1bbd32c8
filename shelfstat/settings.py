"""Session settings: size thresholds for choosing execution plans, and per-job defaults.

None of these settings affect results.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.shelfstat.broadcastBytes"
GROUP_ROWS = "spark.shelfstat.groupRows"
WHOLE_FILE_BYTES = "spark.shelfstat.wholeFileBytes"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in measured, uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key or an ordered group is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS, "100000"))


def whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size at which a CSV file is read without splitting."""
    return int(spark.conf.get(WHOLE_FILE_BYTES, str(32 * 1024 * 1024)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def local_config_overrides(spark: SparkSession) -> dict[str, str]:
    """Return config overrides for local mode, or an empty dict on a cluster.

    Spark defaults to 200 shuffle partitions, each of which commits a state store per micro-batch,
    and to a file open cost that limits each task to 32 small files.
    """
    if not is_local(spark):
        return {}
    cores = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.files.openCostInBytes": "32k",
    }


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 8 MB instead of 64 MB, unless already configured.

    Spark reads this setting when a plan runs, not when it is built, so it has to stay set.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "8m")


@contextmanager
def defaults(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``values`` for config keys that are not already set on the session."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
