"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfstat.llm import queries
from shelfstat.llm.minhash import MinHash, SignatureGenerator
from shelfstat.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests import brute_force
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.odd_data import read_rows


def brute_force_groups(docs, shingle_size):
    shingles = {}
    for doc_id, text in docs:
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 5 * n >= 4 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    groups = brute_force.find_components(shingles, edges)
    return [
        (n, len(shingles[n]), min(group), n == min(group))
        for group in groups
        for n in group
    ]


def make_near_duplicate_docs(seed):
    """Generate a large cluster around the similarity threshold, an edit chain, and short or unrelated texts."""
    rng = random.Random(seed)
    base = corpora.words(rng, 120)
    chain = [corpora.words(rng, 100)]
    texts = [
        corpora.replace_random_words(rng, base, rng.randint(1, 3)) for _ in range(200)
    ]
    for _ in range(25):
        chain.append(corpora.replace_random_words(rng, chain[-1], 2))
    long_doc = corpora.words(rng, 30_000)
    texts += [
        *chain,
        *chain[:1] * 30,
        long_doc,
        corpora.replace_random_words(rng, long_doc, 300),
        long_doc[:20_000],
    ]
    texts += [corpora.words(rng, rng.randrange(30), vocabulary=3) for _ in range(60)]
    doc_texts = [" ".join(text) for text in texts] + [
        "A b",
        "a\n\tB ",
        "É",
        "é",
        "",
        " ",
        None,
        None,
    ]
    return list(
        zip(rng.sample(range(-99, 10**6), len(doc_texts)), doc_texts, strict=True)
    )


def test_signature_uses_circular_shifts_and_estimates_jaccard_similarity():
    generator = SignatureGenerator(MinHash(universe=5000))
    left = np.arange(900, dtype=np.uint64)
    right = np.arange(100, 1000, dtype=np.uint64)
    expected = [
        np.roll(generator.second, -k)[generator.first[left]].min() for k in range(252)
    ]
    assert generator.signature(left).tolist() == expected
    assert (
        generator.signature(left) == generator.signature(right)
    ).mean() == pytest.approx(0.8, abs=0.08)


def test_threshold_is_inclusive_and_empty_sets_never_match():
    left = pa.array(["a b c d", "a b c", "", None])
    right = pa.array(["d c b a e"] * 2 + [""] * 2)
    assert MinHash(shingle_words=1).similar(left, right).tolist() == [
        True,
        False,
        False,
        False,
    ]


def test_groups_match_brute_force(spark):
    docs = make_near_duplicate_docs(1)
    result_df = find_near_duplicates(
        corpora.table(spark, docs), MinHash(shingle_words=4)
    )
    assert_same_rows(result_df, brute_force_groups(docs, 4))


def test_groups_match_brute_force_with_skewed_buckets_and_small_tiles(spark):
    docs = make_near_duplicate_docs(2)
    result_df = find_near_duplicates(corpora.table(spark, docs), tile_nodes=3)
    assert_same_rows(result_df, brute_force_groups(docs, 5))


def test_groups_match_brute_force_on_sample_documents(spark, sample_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir), brute_force_groups(docs, 4)
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    docs = [
        (None, "a"),
        (7, "a"),
        (7, "a"),
        (7, "b"),
        (9, "B"),
        (None, "c"),
        (None, "c"),
    ]
    docs_df = corpora.table(spark, [*docs, (1, ""), (2, None)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(7, "a"), (7, "b"), (None, "c"), (1, ""), (2, None)]
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected)
    null_id_df = find_near_duplicates(docs_df).filter("doc_id IS NULL")
    assert_same_rows(null_id_df, [(None, 1, 7, False), *[(None, 1, None, True)] * 2])


def test_empty_table(spark):
    assert drop_near_duplicates(corpora.table(spark, [])).collect() == []
