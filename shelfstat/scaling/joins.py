"""Skew-resistant joins that only broadcast tables of known size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfstat import settings
from shelfstat.functions.columns import quoted, row_hash
from shelfstat.scaling.hot_keys import HotKeys
from shelfstat.sources.scratch import Measured, checkpoint


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Measured,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key, using null-safe equality.

    The lookup is checkpointed and measured first. A small lookup is broadcast to avoid shuffling
    ``df``. A large one uses a shuffle join, salting the hot keys of ``df``. Pass ``hot`` to reuse
    a hot key estimate, or to supply one from a table that is cheaper to sample.
    """
    table = lookup if isinstance(lookup, Measured) else checkpoint(lookup)
    if any(dict(df.dtypes)[key] != dict(table.frame.dtypes)[key] for key in on):
        raise TypeError(f"The keys {list(on)} must have the same types on both sides.")
    if table.size <= settings.broadcast_bytes(df.sparkSession):
        return _null_safe_join(df, broadcast(table.frame), on, how)
    return shuffle_join_lookup(df, table.frame, on, how, hot)


def shuffle_join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like :func:`join_lookup`, but skip the size check for a lookup that grows with ``df``."""
    if hot is None:
        hot = HotKeys(df, on)
    if not hot:
        return _null_safe_join(df, lookup.hint("merge"), on, how)
    return salted_join(df, lookup, on, hot.tasks(), how)


def prefilter_by_keys(df: DataFrame, batch: Measured, on: Sequence[str]) -> DataFrame:
    """Drop most rows of a large table that cannot match a batch, so a join need not shuffle them.

    Only the hashes of the batch's join keys are broadcast, so this scales to millions of keys. If
    the hashes exceed the broadcast threshold, the table is returned unfiltered.
    """
    if 8 * batch.rows > settings.broadcast_bytes(df.sparkSession):
        return df
    key_hashes = batch.frame.select(xxhash64(*on).alias("_wanted"))
    return df.join(broadcast(key_hashes), xxhash64(*on) == col("_wanted"), "left_semi")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    num_salts: Column,
    how: str = "inner",
) -> DataFrame:
    """Join by salting left rows into ``num_salts`` buckets and replicating right rows to each.

    ``num_salts`` must evaluate to the same value for a key on both sides. The salt is
    deterministic, so task retries assign each row to the same bucket. It hashes the row together
    with its partition id, which also spreads exact duplicates.
    """
    salt_hash = F.hash(row_hash(left), spark_partition_id())
    salt = when(num_salts > 1, pmod(salt_hash, num_salts)).otherwise(0)
    salted = left.withColumn("_salt", salt)
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return _null_safe_join(salted, replicated.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in on}
    condition = " AND ".join(
        f"{quoted(key)} {'<=>' if right.schema[key].nullable else '='} {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    return joined.drop(*right_keys.values())
