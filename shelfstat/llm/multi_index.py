"""Approximate nearest neighbours by multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Vectors are encoded as binary codes using a rotation learned by iterative quantization (ITQ; Gong
and Lazebnik, CVPR 2011). Codes are split into substrings, each with its own hash table. Two codes
within a Hamming radius must be close in at least one substring, so probing the tables finds every
such code. The resulting candidates are then reranked by exact distance.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, exists, lit

from shelfstat.llm import arrays
from shelfstat.llm.frames import checkpoint_and_cleanup
from shelfstat.llm.vectors import (
    as_matrix,
    top_k_per_query,
    build_hits_table,
    search_tiles,
    select_valid_vectors,
)
from shelfstat.scaling.joins import join_lookup
from shelfstat.sources.scratch import Measured

_ROTATION_STEPS = 30
_CALIBRATION_QUERIES = 256


@dataclass(frozen=True)
class HashingIndex:
    """Training and sharding parameters for the index.

    The rotation and search radius are fitted on at most ``sample_rows`` vectors, sampled by id
    hash. The radius is the smallest that reaches ``target_recall`` on that sample; in a larger
    table, neighbours can only be closer. All rows are indexed, in shards of about ``shard_rows``.
    Lookups work best when a substring has about as many possible values as a shard has rows.
    """

    bits: int = 64
    substrings: int = 5
    target_recall: float = 0.97
    sample_rows: int = 8_192
    shard_rows: int = 16_384
    block_rows: int = 4_096


@dataclass(frozen=True, eq=False)
class Coder:
    """ITQ encoder that maps vectors to the sign bits of their rotated principal components."""

    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int) -> "Coder":
        """Fit PCA, then iteratively learn the rotation that minimizes quantization error."""
        center = np.median(sample, axis=0)
        norms = np.linalg.norm(sample - center, axis=1, keepdims=True)
        normalized = (sample - center) / np.where(norms > 0, norms, 1)
        components = np.linalg.eigh(normalized.T @ normalized)[1][:, -bits:]
        projected = normalized @ components
        cross_covariance = np.random.default_rng(0).normal(
            size=(projected.shape[1], bits)
        )
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
            cross_covariance = projected.T @ np.sign(projected @ rotation)
        return cls(center, components @ rotation)

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        """Encode each row as a binary code of up to 64 bits."""
        signs = ((matrix - self.mean) @ self.projection > 0).astype(np.uint64)
        return (signs << np.arange(signs.shape[1], dtype=np.uint64)).sum(axis=1)


class SubstringTables:
    """One hash table per code substring, for finding all codes within a Hamming ``radius``.

    If substring ``j`` of ``m`` differed by over ``(radius - j) // m`` bits for every ``j``, the
    codes would differ by more than ``radius``, so each table is only probed up to that distance.
    """

    def __init__(self, codes: np.ndarray, bits: int, substrings: int, radius: int):
        self._codes = codes
        self._radius = radius
        self._tables = []
        bit_bounds = [bits * j // substrings for j in range(substrings + 1)]
        for j, (low, high) in enumerate(pairwise(bit_bounds)):
            values = np.arange(1 << high - low)
            keys = (codes >> np.uint64(low)).astype(int) & len(values) - 1
            flip_masks = values[
                np.bitwise_count(values).astype(int) <= (radius - j) // substrings
            ]
            sizes = np.bincount(keys, minlength=len(values))
            self._tables.append(
                (
                    low,
                    flip_masks,
                    arrays.lengths_to_offsets(sizes),
                    sizes,
                    np.argsort(keys),
                )
            )

    def near(self, code: np.uint64) -> np.ndarray:
        """Return the sorted row indices of exactly the codes within the radius of ``code``."""
        is_candidate = np.zeros(len(self._codes), bool)
        for low, flip_masks, offsets, sizes, rows in self._tables:
            keys = flip_masks ^ (int(code) >> low & len(sizes) - 1)
            is_candidate[rows[arrays.concat_ranges(offsets[keys], sizes[keys])]] = True
        candidate_rows = np.flatnonzero(is_candidate)
        return candidate_rows[
            np.bitwise_count(self._codes[candidate_rows] ^ code) <= self._radius
        ]


def nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    index: HashingIndex = HashingIndex(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Returns ``query_id, rank, vec_id, score``, where ``score`` is the Euclidean distance in double
    precision. Ties are broken by the smaller id. Queries with fewer than ``k`` results are retried
    with a larger radius until they have ``k`` or all rows have been searched.

    Rows with a null id, or a vector that is null, zero, or has a null or non-finite component, are
    skipped. Short vectors are zero-padded. Rows are deduplicated by id, keeping the smallest
    vector. Other columns are ignored; empty input returns no rows.
    """
    corpus, pending, dimensions = _prepare_vectors(
        candidates, queries, id_col, vector_col
    )
    sample_table = (
        corpus.frame.orderBy(F.hash("id"), "id").limit(index.sample_rows).toArrow()
    )
    sample = (
        as_matrix(sample_table["vector"], dimensions)
        if sample_table
        else np.zeros((1, dimensions))
    )
    coder = Coder.fit(sample, index.bits)
    radius = _calibrate_radius(sample, coder, k, index)
    results = []
    while True:
        hits = checkpoint_and_cleanup(_search(corpus, pending, coder, radius, k, index))
        if hits.rows == k * pending.rows or radius >= index.bits:
            return reduce(DataFrame.union, results, hits.frame)
        completed = checkpoint_and_cleanup(
            hits.frame.filter(col("rank") == k).select("query_id")
        )
        results.append(join_lookup(hits.frame, completed, ["query_id"], "inner"))
        completed_ids = completed.select(col("query_id").alias("id"))
        pending = checkpoint_and_cleanup(
            join_lookup(pending.frame, completed_ids, ["id"], "left_anti")
        )
        radius += max(radius // 2, math.ceil(index.bits / 8))


def measure_recall(
    results: DataFrame,
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    index: HashingIndex = HashingIndex(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return the recall@k of ``results`` for ``queries``, or 1 if there are no true neighbours.

    The ground truth requires a full scan, so pass only as many queries as the estimate needs.
    """
    corpus, valid_queries, dimensions = _prepare_vectors(
        candidates, queries, id_col, vector_col
    )

    def scan_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _rerank_candidates(
            shard, block, [np.arange(len(shard))] * len(block), dimensions, k
        )

    exact_hits = search_tiles(
        corpus, valid_queries, scan_shard, "double", index.shard_rows, index.block_rows
    )
    ground_truth = top_k_per_query(exact_hits, asc("score"), k)
    retrieved = results.select("query_id", "vec_id", lit(1).alias("hit")).hint("merge")
    joined = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
    n_hits, n_expected = joined.agg(count("hit"), count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


def _prepare_vectors(
    candidates: DataFrame, queries: DataFrame, id_col: str, vector_col: str
) -> tuple[Measured, Measured, int]:
    def is_nonzero(vector: Column) -> Column:
        return exists(vector, lambda x: x != 0)

    corpus = select_valid_vectors(candidates, id_col, vector_col, is_nonzero)
    valid_queries = select_valid_vectors(queries, id_col, vector_col, is_nonzero)
    return (
        corpus,
        valid_queries,
        max(corpus.metrics["dimensions"], valid_queries.metrics["dimensions"]),
    )


def _calibrate_radius(
    sample: np.ndarray, coder: Coder, k: int, index: HashingIndex
) -> int:
    if len(sample) <= k:
        return index.bits
    codes = coder.encode(sample)
    hamming_distances = []
    squared_norms = np.square(sample).sum(axis=1)
    for row, vector in enumerate(sample[:_CALIBRATION_QUERIES]):
        scores = squared_norms - 2 * (sample @ vector)
        scores[row] = np.inf
        hamming_distances.append(
            np.bitwise_count(codes[np.argpartition(scores, k - 1)[:k]] ^ codes[row])
        )
    return int(
        np.quantile(
            np.concatenate(hamming_distances), index.target_recall, method="higher"
        )
    )


def _search(
    corpus: Measured,
    queries: Measured,
    coder: Coder,
    radius: int,
    k: int,
    index: HashingIndex,
) -> DataFrame:
    def probe_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard_codes, query_codes = (
            coder.encode(as_matrix(table["vector"], len(coder.mean)))
            for table in (shard, block)
        )
        tables = SubstringTables(shard_codes, index.bits, index.substrings, radius)
        return _rerank_candidates(
            shard, block, map(tables.near, query_codes), len(coder.mean), k
        )

    hits = search_tiles(
        corpus, queries, probe_shard, "double", index.shard_rows, index.block_rows
    )
    return top_k_per_query(hits, asc("score"), k)


def _rerank_candidates(
    shard: pa.Table,
    block: pa.Table,
    candidate_rows: Iterable[np.ndarray],
    dimensions: int,
    k: int,
) -> pa.Table:
    ids = shard["id"].to_numpy()
    matrix = as_matrix(shard["vector"], dimensions)
    queries = as_matrix(block["vector"], dimensions)
    hits = []
    for query_id, query, rows in zip(
        block["id"].to_numpy(), queries, candidate_rows, strict=True
    ):
        rows = rows[ids[rows] != query_id]
        differences = matrix[rows] - query
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        top_k = np.argsort(distances, kind="stable")[:k]
        hits.append((np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k]))
    return build_hits_table(*map(np.concatenate, zip(*hits, strict=True)))
