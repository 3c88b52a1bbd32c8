"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

What is saved there outlives any executor, is computed once however often it is read, and has a
measured size from which later steps can choose their plan.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from shelfstat import settings
from shelfstat.functions.columns import quoted
from shelfstat.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

_WORD_BYTES = 8
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame and its observed metrics. ``size`` is in uncompressed bytes."""

    frame: DataFrame
    rows: int
    size: int
    metrics: Mapping[str, Any]

    def derive(self, df: DataFrame) -> "Measured":
        """Wrap ``df`` with the same metrics and an updated upper bound on its size.

        ``df`` must have the same rows, and may only drop or rename columns or add numeric ones.
        """
        column_delta = len(df.columns) - len(self.frame.columns)
        return replace(
            self, frame=df, size=self.size + _WORD_BYTES * column_delta * self.rows
        )

    def select(self, *columns: Column | str) -> "Measured":
        """Select ``columns`` and wrap the result with :meth:`derive`."""
        return self.derive(self.frame.select(*columns))


def checkpoint(df: DataFrame, **metrics: Column) -> Measured:
    """Checkpoint ``df`` reliably, observing its row count, size and any aggregate ``metrics``."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_shared_scratch_dir(spark))
    return _materialize_with_metrics(
        df, metrics, lambda observed: observed.checkpoint()
    )


def stage_as_parquet(df: DataFrame, **metrics: Column) -> Measured:
    """Like :func:`checkpoint`, but write Parquet so that wide tables benefit from column pruning."""

    def write(observed: DataFrame) -> DataFrame:
        path = new_scratch_dir(df.sparkSession, "table")
        observed.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    return _materialize_with_metrics(df, metrics, write)


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    parent = _scope_folder.get() or _application_scratch_dir(
        spark, _shared_scratch_dir(spark)
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place the block's new scratch directories under one parent that is deleted on exit.

    DataFrames that read from these directories must be consumed inside the block.
    """
    scope_dir = new_scratch_dir(spark, "run")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, path = filesystem.resolve_path(spark, scope_dir)
        file_system.delete(path, True)


def _materialize_with_metrics(
    df: DataFrame,
    metrics: Mapping[str, Column],
    materialize: Callable[[DataFrame], DataFrame],
) -> Measured:
    row_size = " + ".join(
        _size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    observation = Observation()
    observed = df.observe(
        observation,
        F.expr("count(*) AS rows"),
        F.expr(f"coalesce(sum({row_size}), 0) AS size"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    materialized = materialize(observed)
    stats = dict(observation.get)
    return Measured(materialized, stats.pop("rows"), stats.pop("size"), stats)


def _size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for a value's in-memory size in bytes: one word plus any variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        return f"{_WORD_BYTES}L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _size_sql(f"{expr}.{quoted(f.name)}", f.dataType) for f in data_type
        )
        return " + ".join(field_sizes) or f"{_WORD_BYTES}L"
    if isinstance(data_type, VariantType):
        return _size_sql(f"to_json({expr})", StringType())
    if isinstance(data_type, MapType):
        keys_size = _size_sql(f"map_keys({expr})", ArrayType(data_type.keyType))
        values_size = _size_sql(f"map_values({expr})", ArrayType(data_type.valueType))
        return f"{keys_size} + {values_size}"
    if isinstance(data_type, ArrayType):
        element_size = _size_sql("element", data_type.elementType)
        total_size = (
            f"aggregate({expr}, 0L, (bytes, element) -> bytes + {element_size})"
        )
        return f"{_WORD_BYTES}L + coalesce({total_size}, 0)"
    return f"{_WORD_BYTES}L"


def _shared_scratch_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not settings.is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
        )
    return f"file:{_local_scratch_dir().name}"


@cache
def _application_scratch_dir(spark: SparkSession, shared_folder: str) -> str:
    app_dir = f"{shared_folder}/application-{uuid.uuid4().hex}"
    file_system, path = filesystem.resolve_path(spark, app_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return app_dir


@cache
def _local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shelfstat-", ignore_cleanup_errors=True)
