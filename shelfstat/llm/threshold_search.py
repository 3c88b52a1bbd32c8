"""Exact top-k inner product search with the threshold algorithm (Fagin, Lotem and Naor, PODS 2001).

Each shard of candidates is sorted once per dimension. The lists are scanned from both ends, since a
negative query component favours low values, and every vector seen is scored in full. The values at
the current scan depth give an upper bound on the score of all unseen vectors. A query terminates
once that bound falls below its k-th best score.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, desc, lit, transform

from shelfstat.llm.vectors import (
    as_matrix,
    top_k_per_query,
    build_hits_table,
    search_tiles,
    select_valid_vectors,
)

_NO_SCORE = -(2**63) + 1
_QUERY_BATCH_SIZE = 128


def top_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id, rank, vec_id, score``, excluding its own id.

    Components are quantized to ``floor(scale * x)``, so scores are exact integers; ties go to the
    smaller id. ``shard_rows`` and ``block_rows`` limit memory per task without affecting results.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or their scores
    could overflow 64 bits. Short vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored; empty input returns no rows.
    """

    def score_fits_int64(vector: Column) -> Column:
        squares = transform(
            vector, lambda x: F.pow(F.abs(x.cast("double")) * scale + 1, 2)
        )
        return aggregate(squares, lit(0.0), lambda total, x: total + x) < 0.999 * 2**63

    valid_candidates = select_valid_vectors(
        candidates, id_col, vector_col, score_fits_int64
    )
    valid_queries = select_valid_vectors(queries, id_col, vector_col, score_fits_int64)
    dimensions = max(
        valid_candidates.metrics["dimensions"], valid_queries.metrics["dimensions"]
    )

    def quantize(table: pa.Table) -> np.ndarray:
        return np.floor(scale * as_matrix(table["vector"], dimensions))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        index = SortedLists(shard["id"].to_numpy(), quantize(shard))
        hit_tables = []
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = block.slice(start, _QUERY_BATCH_SIZE)
            hit_tables.append(index.top(batch["id"].to_numpy(), quantize(batch), k))
        return pa.concat_tables(hit_tables)

    hits_df = search_tiles(
        valid_candidates, valid_queries, search, "long", shard_rows, block_rows
    )
    return top_k_per_query(hits_df, desc("score"), k)


class SortedLists:
    """Per-dimension sorted index of integer vectors. ``scored`` counts inner products computed."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self._ids, self._matrix = ids, matrix
        self._lists = np.argsort(matrix, axis=0)
        self._values = np.take_along_axis(matrix, self._lists, axis=0)
        self._largest = np.abs(self._values[[0, -1]]).max(axis=0)
        self.scored = 0

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return each query's top ``k`` hits, using one shared scan that doubles in depth."""
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros((len(queries), k), int)
        active = np.arange(len(queries))
        seen = np.zeros(len(self._ids), bool)
        depth = 0
        while len(active) and not seen.all():
            next_depth = min(2 * depth + 1, len(seen))
            next_seen = seen.copy()
            next_seen[self._lists[depth:next_depth]] = next_seen[
                self._lists[::-1][depth:next_depth]
            ] = True
            new_idx = np.flatnonzero(next_seen & ~seen)
            seen = next_seen
            depth = next_depth

            new_scores = self._products(queries[active], new_idx)
            new_scores[query_ids[active, None] == self._ids[new_idx]] = _NO_SCORE
            top_k = _merge_top_k(
                scores[active], ids[active], new_scores, self._ids[new_idx]
            )
            scores[active], ids[active] = top_k
            # An unseen vector could still win a tie on id, so stop only at a strictly lower bound.
            active = active[self._bound(queries[active], depth) >= scores[active, -1]]
        query_idx, rank_idx = np.nonzero(scores != _NO_SCORE)
        return build_hits_table(
            query_ids[query_idx], ids[query_idx, rank_idx], scores[query_idx, rank_idx]
        )

    def _products(self, queries: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        self.scored += len(queries) * len(row_idx)
        # Doubles multiply much faster than integers and are exact while sums stay below 2**53.
        exact_type = float if (np.abs(queries) @ self._largest).max() < 2**52 else int
        return (
            queries.astype(exact_type) @ self._matrix[row_idx].astype(exact_type).T
        ).astype(int)

    def _bound(self, queries: np.ndarray, depth: int) -> np.ndarray:
        terms = queries * np.where(
            queries > 0, self._values[-depth], self._values[depth - 1]
        )
        rounding_margin = (
            np.abs(terms).sum(axis=1) * terms.shape[1] * np.finfo(float).eps
        )
        return terms.sum(axis=1) + rounding_margin


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``new_scores`` into each query's sorted top-k, returning the updated scores and ids."""
    num_queries, k = scores.shape
    kth_score, kth_id = scores[:, -1:], ids[:, -1:]
    query_idx, new_idx = np.nonzero(
        (new_scores > kth_score) | (new_scores == kth_score) & (new_ids < kth_id)
    )
    all_scores = np.append(scores, new_scores[query_idx, new_idx])
    all_ids = np.append(ids, new_ids[new_idx])
    query_idx = np.append(np.repeat(np.arange(num_queries), k), query_idx)
    order = np.lexsort((all_ids, -all_scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    return all_scores[top_idx], all_ids[top_idx]
