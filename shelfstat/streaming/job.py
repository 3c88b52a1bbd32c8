"""Base class for streaming jobs: storage directory, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelfstat import settings
from shelfstat.sources import filesystem
from shelfstat.sources.scratch import scratch_scope

# These jobs never evict keys, so keep their state on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StreamJob(ABC):
    """A streaming job that monitors an input directory and updates the tables under ``store``.

    Each micro-batch uses its batch ID as the table version. When Spark replays a batch after a
    restart, it overwrites that version, so no rows are lost or duplicated. No job sets a
    watermark: late rows correct the stored results instead of being dropped.
    """

    schema: str
    output_mode = "update"

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store

    def run(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """:meth:`start` the job, wait for it to terminate, and return its result."""
        # Cap file listing parallelism: by default, Spark runs one task per file in a batch.
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        with settings.defaults(self.spark, {_LISTING_PARALLELISM_KEY: num_cores}):
            self.start(
                input_dir, files_per_batch, interval, bytes_per_batch
            ).awaitTermination()
        has_offsets = (
            filesystem.size_in_bytes(self.spark, f"{self.store}/checkpoint/offsets") > 0
        )
        if not has_offsets:
            self._run_batch(
                self.transform(self.read(self.spark.read, input_dir).limit(0)),
                version=0,
            )
        return self.result()

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
        bytes_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start a query that stops after the available files, or polls at ``interval`` if set."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(self.read(reader, input_dir))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        with settings.defaults(
            self.spark, _STATE_SETTINGS | settings.local_config_overrides(self.spark)
        ):
            return writer.start()

    def read(
        self, reader: DataFrameReader | DataStreamReader, input_dir: str
    ) -> DataFrame:
        """Read the input Parquet files using the job's ``schema``."""
        return reader.schema(self.schema).parquet(input_dir)

    def transform(self, input_df: DataFrame) -> DataFrame:
        """Build the streaming transformation. Spark keeps its state in the checkpoint."""
        return input_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        """Write one transformed micro-batch as the given table ``version``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def _run_batch(self, batch_df: DataFrame, version: int) -> None:
        with scratch_scope(self.spark):
            self.write_batch(batch_df, version)
