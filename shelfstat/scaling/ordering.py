"""Running totals, exact quantiles and top-N queries that never sort a large group in one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    floor,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from shelfstat import settings
from shelfstat.scaling.joins import join_lookup
from shelfstat.sources.scratch import Measured, checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def sum_preceding(col: Column | str, window: WindowSpec) -> Column:
    """Return the sum over the window's preceding rows, or 0 for its first row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(col).over(preceding), lit(0))


def partition_by_range(table: Measured, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition a table evenly on ``order_by`` and add the partition id as ``slice_no``.

    The result is checkpointed so that all consumers see the same partition boundaries.
    """
    spark = table.frame.sparkSession
    target_partitions = math.ceil(4 * table.rows / settings.group_rows(spark))
    num_partitions = max(
        1, min(target_partitions, 4 * settings.shuffle_partitions(spark))
    )
    partitioned = table.frame.repartitionByRange(num_partitions, *order_by)
    return checkpoint(partitioned.withColumn("slice_no", spark_partition_id())).frame


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> Measured:
    """Add ``<col>_before``, the sum over a group's preceding rows, and the group's ``<col>_total``.

    ``order_by`` must be unique within each group of ``keys``; without keys the table is one group.
    Tables with a small row count use a plain window. Larger ones are range-partitioned, summed per
    partition and offset by the totals of the preceding partitions, so combining a group takes only
    one row per partition in a single task.
    """
    table = checkpoint(df)
    if table.rows <= settings.group_rows(df.sparkSession):
        return table.derive(_window_totals(table.frame, keys, order_by, value_cols))

    partitioned = partition_by_range(table, [*keys, *order_by])
    partition_keys = [*keys, "slice_no"]
    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = _window_totals(subtotals, keys, ["slice_no"], value_cols).drop(
        *value_cols
    )
    partition_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before")
        + sum_preceding(name, partition_window)
        for name in value_cols
    }
    return table.derive(
        join_lookup(partitioned, offsets, partition_keys)
        .withColumns(prefix_sums)
        .drop("slice_no")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the named quantiles of each group's non-null values, with linear interpolation.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This instead
    counts each value and uses the cumulative counts to find the values at the quantile positions.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative_counts = running_totals(value_counts, keys, [value_col], ["count"]).frame

    def quantile(fraction: float) -> Column:
        position = (F.col("count_total") - 1) * fraction
        lower = F.max(when(F.col("count_before") <= floor(position), F.col(value_col)))
        upper = F.max(when(F.col("count_before") <= ceil(position), F.col(value_col)))
        interpolated = lower + (upper - lower) * (position - floor(position))
        return when(lower == upper, lower).otherwise(interpolated)

    agg_exprs = [quantile(fraction).alias(name) for name, fraction in quantiles.items()]
    return (
        cumulative_counts.groupBy(*keys, "count_total")
        .agg(*agg_exprs)
        .drop("count_total")
    )


def with_rank(report: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort and rank a small report (one row per category, year or band) in a single task."""
    return _with_row_number(report.coalesce(1).orderBy(*order_by), order_by)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, with their rank in ``place``. Each task emits at most ``n``."""
    return _with_row_number(df.orderBy(*order_by).limit(n), order_by)


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``place``.

    Spark also applies the limit before the shuffle, so a task emits at most ``n`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def _with_row_number(
    small_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    return small_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def _window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums = {f"{name}_before": sum_preceding(name, window) for name in value_cols}
    totals = {f"{name}_total": F.sum(name).over(full_window) for name in value_cols}
    return df.withColumns(prefix_sums | totals)
