"""SparkSession builders tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    # Delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every Column makes building a plan four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One report or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_LOCAL_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Local files are cheap to open, so even tables of a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster specified by ``spark-submit``."""
    config = _COMMON_CONFIG | dict(overrides or {})
    return SparkSession.builder.appName("shelfstat").config(map=config).getOrCreate()


def local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core and no Spark UI."""
    parallelism = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(_LOCAL_CONFIG | parallelism | dict(overrides or {}))
