"""Detect hot (skewed) keys that have too many rows for a single task."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from shelfstat import settings
from shelfstat.functions.columns import quoted

# Any key excluded by this cap accounts for less than 1/4096 of the rows.
_MAX_HOT_KEYS = 4096
_SAMPLED_ROWS_PER_GROUP = 100


def rows_per_task_limit(rows: DataFrame) -> int:
    """Return a :class:`HotKeys` limit: rows per shuffle partition, capped at the session limit."""
    spark = rows.sparkSession
    rows_per_partition = rows.count() // settings.shuffle_partitions(spark) + 1
    return min(rows_per_partition, settings.group_rows(spark))


class HotKeys:
    """The values of ``keys`` that have too many rows for a single task.

    Hot keys are estimated lazily from a sample. The estimate only affects partitioning, so false
    positives and false negatives do not change results. ``limit`` is the row count above which a
    key is hot, and defaults to the session setting.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], limit: int | None = None):
        self._rows = rows
        self._limit = limit
        self._hash_sql = "xxhash64({})".format(", ".join(map(quoted, keys)))

    def __bool__(self) -> bool:
        return bool(self._tasks_by_hash)

    def contains(self) -> Column:
        """Return a boolean column that is true when the row's key is hot."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self._tasks_by_hash)
        return expr(f"{self._hash_sql} IN ({hashes})") if self else lit(False)

    def tasks(self) -> Column:
        """Return the number of tasks to distribute the row's key across; 1 unless it is hot."""
        if not self:
            return lit(1)
        entries = ", ".join(
            f"{key_hash}L, {n}" for key_hash, n in self._tasks_by_hash.items()
        )
        return when(
            self.contains(), expr(f"map({entries})[{self._hash_sql}]")
        ).otherwise(1)

    @cached_property
    def _tasks_by_hash(self) -> dict[int, int]:
        spark = self._rows.sparkSession
        limit = self._limit or settings.group_rows(spark)
        sample_threshold = min(limit, _SAMPLED_ROWS_PER_GROUP)
        hot_key_counts = (
            self._rows.sample(sample_threshold / limit, seed=0)
            .groupBy(expr(self._hash_sql))
            .count()
            .filter(col("count") > sample_threshold)
            .orderBy(desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        max_tasks = 4 * settings.shuffle_partitions(spark)
        return {
            key_hash: min(max_tasks, math.ceil(4 * count / sample_threshold))
            for key_hash, count in hot_key_counts
        }
