"""Helpers for exhaustive vector search over memory-bounded tiles of candidates and queries."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from shelfstat import settings
from shelfstat.llm import arrays
from shelfstat.llm.frames import named, checkpoint_and_cleanup
from shelfstat.scaling.ordering import top_rows_per_group
from shelfstat.sources.scratch import Measured


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, predicate: Callable[[Column], Column]
) -> Measured:
    """Checkpoint ``id, vector`` for finite vectors that have an id and satisfy ``predicate``.

    Rows are deduplicated by id, keeping the lexicographically smallest vector. The ``dimensions``
    metric is the maximum vector length, and at least 1.
    """
    vectors_df = df.select(
        named(id_col).cast("long").alias("id"), named(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = vectors_df.filter(
        isnotnull("id") & when(is_finite, predicate(col("vector")))
    )
    deduped_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    return checkpoint_and_cleanup(
        deduped_df, dimensions=greatest(F.max(size("vector")), lit(1))
    )


def as_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padding short vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(len(lengths) * dimensions)
    flat_idx = arrays.concat_ranges(np.arange(len(lengths)) * dimensions, lengths)
    matrix[flat_idx] = pc.list_flatten(vectors).to_numpy()
    return matrix.reshape(-1, dimensions)


def search_tiles(
    candidates: Measured,
    queries: Measured,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    """Run ``search_fn`` on every pair of candidate shard and query block.

    Returns ``query_id, vec_id, score``. Rows are hash-partitioned by id, so duplicate vectors do
    not cause skew. Neither side is broadcast.
    """
    num_shards = max(1, math.ceil(candidates.rows / shard_rows))
    num_blocks = max(1, math.ceil(queries.rows / block_rows))
    num_partitions = min(
        4 * num_shards * num_blocks,
        4 * settings.shuffle_partitions(queries.frame.sparkSession),
    )

    def group_by_tile(
        vectors: Measured,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        tiled_df = vectors.frame.withColumn(
            bucket_col, pmod(xxhash64("id"), lit(num_buckets)).cast("int")
        )
        tiled_df = tiled_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return tiled_df.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    tiles = group_by_tile(candidates, "shard", num_shards, "block", num_blocks).cogroup(
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    )
    empty_hits = build_hits_table(
        *np.zeros((2, 0), int), np.zeros(0, {"long": int, "double": float}[score_type])
    )
    return tiles.applyInArrow(
        lambda shard, block: (
            search_fn(shard.sort_by("id"), block) if shard and block else empty_hits
        ),
        f"query_id long, vec_id long, score {score_type}",
    )


def build_hits_table(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Build the Arrow table of search results for one tile."""
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})


def top_k_per_query(hits_df: DataFrame, order: Column, k: int) -> DataFrame:
    """Return each query's top ``k`` as ``query_id, rank, vec_id, score``, breaking ties by id."""
    ranked_df = top_rows_per_group(hits_df, ["query_id"], [order, "vec_id"], k)
    return ranked_df.select("query_id", col("place").alias("rank"), "vec_id", "score")
