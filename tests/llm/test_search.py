"""Tests for vector search against brute-force scans."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstat.llm import queries
from shelfstat.llm.multi_index import (
    HashingIndex,
    SubstringTables,
    measure_recall,
    nearest_neighbours,
)
from shelfstat.llm.tables import load
from shelfstat.llm.threshold_search import SortedLists, top_inner_products
from tests.compare import assert_same_rows, rows
from tests.llm import corpora
from tests.odd_data import read_rows

SCHEMA = "vec_id bigint, embedding array<float>"
INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [-math.inf]),
    (None, [1.0]),
]


def brute_force_top_k(vectors, query_ids, k, score_fn, sort_sign):
    for query_id in query_ids:
        scores = (
            (score_fn(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        top_k = sorted(scores, key=lambda hit: (sort_sign * hit[0], hit[1]))[:k]
        yield from (
            (query_id, rank, n, score) for rank, (score, n) in enumerate(top_k, 1)
        )


def product(one, other):
    return sum(
        math.floor(64 * x) * math.floor(64 * y)
        for x, y in zip(one, other, strict=False)
    )


@pytest.fixture(scope="module")
def stored(sample_dir):
    return {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }


def test_top_inner_products_on_sample_vectors(spark, sample_dir, stored):
    expected = brute_force_top_k(
        stored, [n for n in stored if n % 20 == 0], 20, product, -1
    )
    assert_same_rows(queries.exact_top_products(spark, sample_dir), expected)


def test_top_inner_products_with_ties_duplicates_and_invalid_rows_across_tiles(spark):
    small_vectors = (np.random.default_rng(1).integers(-2, 3, (150, 3)) / 64).tolist()
    large_vectors = [[2.0**24, 1 / 64], [2.0**24, 2 / 64], [2.0**24, 3 / 64]]
    vectors = dict(
        enumerate([*small_vectors, *small_vectors[:1] * 70, [], [0.5], *large_vectors])
    )
    edge_case_rows = [*INVALID_VECTORS, (-5, [1e30]), (0, small_vectors[0]), (1, [9.0])]
    vectors_df = corpora.table(spark, [*vectors.items(), *edge_case_rows], SCHEMA)
    result_df = top_inner_products(
        vectors_df, vectors_df, 7, shard_rows=60, block_rows=90
    )
    assert_same_rows(result_df, brute_force_top_k(vectors, vectors, 7, product, -1))


def test_threshold_prunes_most_vectors_when_dimensions_are_correlated():
    rng = np.random.default_rng(2)
    matrix = np.floor(rng.normal(size=(5000, 1)) * 100 + rng.normal(size=(5000, 4)) * 5)
    index = SortedLists(np.arange(5000), matrix)
    query_vectors = np.array([[1.0, 2, 3, 4], [-4, -1, 0, -2]])
    top_ids = index.top(np.array([-1, -2]), query_vectors, 10)["vec_id"].to_pylist()
    assert (
        top_ids
        == np.argsort(-query_vectors @ matrix.T, kind="stable")[:, :10].ravel().tolist()
    )
    assert index.scored < 0.05 * 2 * 5000


@settings(deadline=None)
@given(st.integers(0, 64), st.integers(4, 9))
def test_probing_finds_exactly_the_codes_within_hamming_radius(radius, n_substrings):
    rng = np.random.default_rng(radius)
    flipped_bits = rng.random((500, 64)) < np.linspace(0, 1, 500)[:, None]
    codes = np.packbits(flipped_bits, axis=1).view(np.uint64).ravel() ^ np.uint64(
        0xF00DFACE12345678
    )
    matches = SubstringTables(codes, 64, n_substrings, radius).near(codes[0])
    assert (
        matches.tolist() == np.flatnonzero(flipped_bits.sum(axis=1) <= radius).tolist()
    )


def test_recall_and_distances_on_sample_vectors(spark, sample_dir, stored):
    result_df = queries.hashed_neighbours(spark, sample_dir)
    ground_truth = list(
        brute_force_top_k(stored, [n for n in stored if n % 100 == 0], 10, math.dist, 1)
    )
    hits = sorted(rows(result_df))
    assert [hit[:2] for hit in hits] == sorted(hit[:2] for hit in ground_truth)
    for query_id, _, neighbour_id, score in hits:
        assert score == pytest.approx(
            math.dist(stored[query_id], stored[neighbour_id]), rel=1e-12
        )
    recall = len({hit[::2] for hit in hits} & {hit[::2] for hit in ground_truth}) / len(
        ground_truth
    )
    vectors_df = load(spark, sample_dir, "embeddings")
    assert (
        measure_recall(result_df, vectors_df, vectors_df.filter("vec_id % 100 = 0"))
        == recall
        >= 0.9
    )


def test_recall_with_sampled_fit_many_shards_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(30, 96))[rng.integers(30, size=3000)] + rng.normal(
        size=(3000, 96)
    )
    matrix[::3] = matrix[0]
    vectors_df = corpora.table(spark, list(enumerate(matrix.tolist())), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = nearest_neighbours(
        vectors_df, queries_df, index=HashingIndex(sample_rows=600, shard_rows=700)
    )
    assert result_df.count() == 1500
    assert measure_recall(result_df, vectors_df, queries_df) >= 0.9


def test_expands_radius_for_outlier_queries_and_ignores_invalid_rows(spark):
    vectors = dict(enumerate([[1.0, 1.0]] * 200 + [[-1.0, 0.5], [3.0, 0.0]]))
    edge_case_rows = [
        *INVALID_VECTORS,
        (-5, [0.0, -0.0]),
        (-6, []),
        (0, [1.0, 1.0]),
        (201, [3.0]),
    ]
    vectors_df = corpora.table(spark, [*vectors.items(), *edge_case_rows], SCHEMA)
    result_df = nearest_neighbours(vectors_df, vectors_df, 3)
    assert_same_rows(result_df, brute_force_top_k(vectors, vectors, 3, math.dist, 1))


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
@pytest.mark.parametrize("count", [0, 3])
def test_fewer_than_k_candidates(spark, search, count):
    vectors_df = corpora.table(spark, [(n, [n + 1.0]) for n in range(count)], SCHEMA)
    assert search(vectors_df, vectors_df).count() == count * (count - 1)
