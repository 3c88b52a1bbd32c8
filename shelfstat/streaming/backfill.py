"""Backfill a new streaming job's tables from historical data."""

import math

from pyspark.sql import DataFrame

from shelfstat.sources import filesystem
from shelfstat.sources.scratch import new_scratch_dir
from shelfstat.sources.tables import read_table
from shelfstat.streaming.job import StreamJob

_BATCH_BYTES_PER_CORE = 512 << 20


def process_available_files(
    job: StreamJob, input_dir: str, batches: int = 3
) -> DataFrame:
    """Run a job over ``input_dir`` in about ``batches`` micro-batches and return its result.

    Large inputs take more batches because the batch size is capped by the cluster's core count.
    """
    target_bytes = math.ceil(
        filesystem.size_in_bytes(job.spark, input_dir) / (batches - 0.5)
    )
    max_bytes = _BATCH_BYTES_PER_CORE * job.spark.sparkContext.defaultParallelism
    return job.run(input_dir, bytes_per_batch=min(target_bytes, max_bytes))


def backfill(job: StreamJob, source_path: str, batches: int = 3) -> DataFrame:
    """Run a job over a Parquet table in about ``batches`` micro-batches and return its result.

    A stream reads whole files, so a table with too few is first repartitioned into more.
    """
    source_df = read_table(job.spark, source_path, job.schema)
    input_dir = source_path
    if filesystem.file_count(job.spark, source_path) <= batches:
        input_dir = new_scratch_dir(job.spark, "inbox")
        num_files = batches * job.spark.sparkContext.defaultParallelism
        source_df.repartition(num_files).write.parquet(input_dir)
    return process_available_files(job, input_dir, batches)
