"""Deduplicate rows by key using aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    max_by,
    min_by,
    raise_error,
    struct,
    xxhash64,
)


def group_by_key(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys``, optimized for the sort-based aggregation Spark uses for string values.

    The sort compares an eight-byte key prefix before fetching the full row, but all URLs share
    the same prefix. Adding a hash as the leading grouping column, ``key_hash``, makes the prefix
    comparison effective again.
    """
    return df.groupBy(xxhash64(*keys).alias("key_hash"), *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value per key. Supports streaming DataFrames.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of
    the number of duplicates. A null ``order_by`` value fails the job.
    """
    return _pick_per_key(
        df, keys, min_by(_non_key_struct(df, keys), require_non_null(order_by))
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value per key; see :func:`first_per_key`."""
    return _pick_per_key(
        df, keys, max_by(_non_key_struct(df, keys), require_non_null(order_by))
    )


def require_non_null(order_by: Column | str) -> Column:
    """Wrap ``order_by`` to fail the job on nulls, which ``min_by`` would silently skip."""
    return coalesce(
        order_by, raise_error("A record has no place in the order, such as 'seq'.")
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _pick_per_key(df: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    agg_df = group_by_key(df, keys).agg(agg_expr.alias("picked"))
    return agg_df.select(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )
