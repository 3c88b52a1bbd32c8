"""Archive tables that store each CSV export as one ``file_id, content`` row."""

import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfstat.sources import filesystem
from shelfstat.sources.scratch import new_scratch_dir
from shelfstat.sources.tables import load_table


def unpack_csv_archive(archive: DataFrame, output_dir: str) -> None:
    """Write each export from the executors to its own file under a new ``output_dir``.

    On a mounted file system the files are named ``<file_id>.csv``. Others fall back to Spark's
    slower writer, which cannot set file names and so uses ``file_id=<file_id>`` partitions.
    """
    exports = archive.select("file_id", "content").filter(col("content") != "")
    local_dir = filesystem.to_local_path(archive.sparkSession, output_dir)
    if local_dir is None:
        exports.write.partitionBy("file_id").text(output_dir)
    else:
        _write_named_files(exports, local_dir)


def unpack_exports_to_scratch(
    spark: SparkSession, data_dir: str, table_name: str
) -> str:
    """Unpack an archive table in ``data_dir`` to a new scratch directory and return its path."""
    output_dir = new_scratch_dir(spark, "exports")
    unpack_csv_archive(load_table(spark, data_dir, table_name), output_dir)
    return output_dir


def _write_named_files(exports: DataFrame, output_dir: Path) -> None:
    """Write each export to a temporary file and rename it atomically, so task retries are safe."""

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not output_dir.is_dir():
            raise RuntimeError(
                f"{output_dir} is not on a file system that all executors share."
            )
        for batch in batches:
            for file_id, content in zip(*batch.columns, strict=True):
                temp_path = output_dir / f".{uuid.uuid4().hex}"
                temp_path.write_bytes(content.as_buffer())
                temp_path.replace(output_dir / f"{file_id.as_py()}.csv")
            yield batch.select(["file_id"])

    output_dir.mkdir(parents=True)
    exports.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()
