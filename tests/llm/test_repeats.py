"""Tests for suffix-array and substring deduplication against brute-force sliding-window scans."""

from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfstat.llm import queries
from shelfstat.llm.substring_dedup import remove_repeated_passages
from shelfstat.llm.suffix_dedup import radix_sort, remove_repeated_bytes
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.odd_data import read_rows


def to_spans(removed: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for is_removed, run in groupby(range(len(removed)), removed.__getitem__)
        if is_removed
    )
    return [(run[0], run[-1] + 1) for run in runs]


def expected_byte_results(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed[start : start + window_size] = [True] * window_size
            seen.add(data[start : start + window_size])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results[doc_id] = to_spans(removed), kept_bytes
    return results


def expected_word_results(rows, window_size):
    words_by_doc = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in rows
    }
    ngram_counts = Counter(
        w[i : i + window_size]
        for w in words_by_doc.values()
        for i in range(len(w) - window_size + 1)
    )
    results = {}
    for doc_id, words in words_by_doc.items():
        removed = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            if ngram_counts[words[start : start + window_size]] > 1:
                removed[start : start + window_size] = [True] * window_size
        kept_words = [
            word for word, is_removed in zip(words, removed) if not is_removed
        ]
        results[doc_id] = len(words), to_spans(removed), kept_words
    return results


def actual_byte_results(docs_df, *args, **kwargs):
    rows = remove_repeated_bytes(docs_df, *args, **kwargs).collect()
    return {
        r.doc_id: (list(map(tuple, r.removed_spans)), bytes(r.kept_bytes)) for r in rows
    }


def actual_word_results(docs_df, *args, **kwargs):
    def to_entry(row):
        kept_words = (row.kept_text or "").encode().split()
        return row.doc_id, (
            row.n_words,
            list(map(tuple, row.removed_spans)),
            kept_words,
        )

    return dict(
        map(to_entry, remove_repeated_passages(docs_df, *args, **kwargs).collect())
    )


@given(
    st.lists(st.sampled_from(b"\x00a\xff"), min_size=20, max_size=80),
    st.integers(1, 20),
)
def test_radix_sort_compares_suffixes_only_up_to_depth(values, depth):
    data = bytes(values)
    suffixes = np.arange(len(values) - depth + 1)
    order, is_group_start = radix_sort(
        np.frombuffer(data, np.uint8), suffixes, suffixes == 0, depth
    )
    assert list(order) == sorted(
        suffixes, key=lambda start: data[start : start + depth]
    )
    windows = [data[start : start + depth] for start in order]
    assert list(is_group_start) == [a != b for a, b in zip(windows, [None, *windows])]


@pytest.mark.parametrize("size, bucket_pieces", [(100, 4096), (7, 40)])
def test_byte_dedup_keeps_only_first_occurrence(spark, size, bucket_pieces):
    rows = corpora.make_docs_with_repeats(size)
    actual = actual_byte_results(
        corpora.table(spark, rows), size, bucket_pieces=bucket_pieces
    )
    assert actual == expected_byte_results(rows, size)


@pytest.mark.parametrize("size, bucket_pieces", [(35, 4096), (3, 40)])
def test_passage_dedup_removes_all_occurrences(spark, size, bucket_pieces):
    rows = corpora.make_docs_with_repeats(size)
    actual = actual_word_results(
        corpora.table(spark, rows), size, bucket_pieces=bucket_pieces
    )
    assert actual == expected_word_results(rows, size)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_anchors_and_shuffle_joins_do_not_affect_results(spark):
    rows = corpora.make_docs_with_repeats(1)
    docs_df = corpora.table(spark, rows)
    assert actual_byte_results(docs_df, bucket_pieces=5) == expected_byte_results(
        rows, 100
    )
    assert actual_word_results(docs_df, bucket_pieces=5) == expected_word_results(
        rows, 35
    )


def test_digests_of_sample_and_edge_case_documents(spark, sample_dir, tmp_path):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    rows += [(-1, None), (-2, "\x0b a \t\xa0\x00b\r"), (-3, "\x01 ")]
    corpora.table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def sum_lengths(spans):
        return sum(end - start for start, end in spans)

    expected_byte_digests = [
        (
            n,
            len(kept_bytes) + sum_lengths(spans),
            sum_lengths(spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for n, (spans, kept_bytes) in expected_byte_results(rows, 100).items()
    ]
    assert_same_rows(queries.suffix_dedup(spark, str(tmp_path)), expected_byte_digests)
    expected_word_digests = [
        (n, word_count, sum_lengths(spans), sha256(b" ".join(kept_words)).hexdigest())
        for n, (word_count, spans, kept_words) in expected_word_results(
            rows, 35
        ).items()
    ]
    assert_same_rows(
        queries.substring_dedup(spark, str(tmp_path)), expected_word_digests
    )


def test_null_ids_sort_last_and_duplicate_rows_tie(spark):
    docs_df = corpora.table(
        spark, [(None, "abcdef"), (3, "abcdX"), (3, "abcdX"), (3, "other")]
    )
    result_df = remove_repeated_bytes(
        docs_df.withColumn("kept_bytes", docs_df.doc_id), 4
    )
    assert result_df.columns == [*docs_df.columns, "removed_spans", "kept_bytes"]
    row_counts = Counter(
        (r.doc_id, bytes(r.kept_bytes), r.spans) for r in result_df.collect()
    )
    assert row_counts == {
        (None, b"ef", "extra"): 1,
        (3, b"abcdX", "extra"): 2,
        (3, b"other", "extra"): 1,
    }


def test_passage_dedup_preserves_surrounding_whitespace(spark):
    rows = [(1, " x\ty\na b  c\nz "), (None, "a b c"), (None, "p  q\n"), (2, None)]
    docs_df = corpora.table(spark, [*rows, (4, "k l m"), (4, "k l m")])
    text_counts = Counter(
        r.kept_text for r in remove_repeated_passages(docs_df, 3).collect()
    )
    assert text_counts == {" x\ty\nz ": 1, "p  q\n": 1, None: 1, "": 3}


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_table(spark, operator):
    assert operator(corpora.table(spark, [])).collect() == []
