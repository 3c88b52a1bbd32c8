"""Suffix-array deduplication using a depth-limited MSD radix sort.

Suffixes are sorted on their first ``min_bytes`` bytes only, so the groups still tied at that depth
are exactly the duplicate windows. The suffix array is built per bucket;
:mod:`shelfstat.llm.anchors` partitions the suffixes so that equal windows share a bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shelfstat.llm import anchors, arrays
from shelfstat.llm.anchors import Runs, Windows, span_ranges
from shelfstat.llm.arrays import Texts
from shelfstat.llm.frames import unwrap_rows


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_pieces: int = 4096,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_bytes``-byte substring that also occurs earlier.

    Occurrences are ordered by document id, then by offset; matches never cross documents. Every
    row is returned with ``removed_spans``, its maximal removed byte ranges, and ``kept_bytes``,
    which is binary because a span may split a multi-byte character. These overwrite input columns
    of the same names. ``bucket_pieces`` limits memory per task and does not affect the result.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Different
    texts with the same id are ordered by their hash. Duplicate rows do not count as earlier than
    one another, so they all get the same result. Empty input returns no rows.
    """
    windows = Windows(min_bytes, max(1, min(32, min_bytes // 3)), False, bucket_pieces)
    spans_df = anchors.with_repeated_spans(
        docs, windows, _first_occurrences, id_col, text_col
    )
    kept_bytes = arrow_udf(_remove_byte_spans, "binary")(
        col("row")[text_col].cast("binary"), "spans"
    )
    return unwrap_rows(spans_df, {"removed_spans": "spans", "kept_bytes": kept_bytes})


def radix_sort(
    data: np.ndarray, suffixes: np.ndarray, is_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort each bucket of ``suffixes`` by their first ``depth`` bytes in ``data``.

    ``is_start`` marks each bucket's first suffix. Returns the sort indices and a mask marking the
    start of each group of equal prefixes in sorted order. Each pass sorts only the remaining ties.
    """
    uint64_view = arrays.sliding_uint64(data)
    order = np.arange(len(suffixes))
    is_start = is_start.copy()
    digit_bytes = (64 - max(1, len(suffixes).bit_length())) // 8
    tied = np.arange(len(suffixes))
    for offset in range(0, depth, digit_bytes):
        is_first = is_start[tied]
        tied = tied[~(is_first & np.roll(is_first, -1))]
        if not len(tied):
            break
        bits = np.uint64(8 * min(digit_bytes, depth - offset))
        suffix_idx = order[tied]
        digits = (
            uint64_view[suffixes[suffix_idx] + offset].byteswap()
            >> np.uint64(64) - bits
        )
        keys = np.cumsum(is_start[tied], dtype=np.uint64) << bits | digits
        sort_idx = np.argsort(keys, kind="stable")
        order[tied], is_start[tied] = suffix_idx[sort_idx], arrays.changes(
            keys[sort_idx]
        )
    return order, is_start


def _first_occurrences(pieces: pa.RecordBatch, windows: Windows) -> np.ndarray:
    texts = Texts.of(pieces["content"])
    counts = Runs.unpack(pieces["run"]).count
    # A duplicate of an earlier piece cannot contain a first occurrence, so skip its suffixes.
    content_codes = arrays.factorize(pieces["content"])
    unique_idx = np.sort(np.unique(content_codes, return_index=True)[1])
    suffixes = arrays.concat_ranges(texts.bounds[unique_idx], counts[unique_idx])
    buckets = np.repeat(pieces["bucket"].to_numpy()[unique_idx], counts[unique_idx])
    order, is_start = radix_sort(
        texts.data, suffixes, arrays.changes(buckets), windows.size
    )

    keep_mask = np.zeros(counts.sum(), bool)
    window_idx = arrays.concat_ranges(
        arrays.lengths_to_offsets(counts)[unique_idx], counts[unique_idx]
    )
    keep_mask[window_idx[order[is_start]]] = True
    return keep_mask


def _remove_byte_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    deduped_chunks = []
    for chunk in arrays.iter_chunks(
        [pa.record_batch({"content": contents, "spans": spans})], "content"
    ):
        texts = Texts.of(chunk["content"])
        deduped_chunks.append(texts.without(*span_ranges(chunk["spans"], texts.bounds)))
    return pa.concat_arrays(deduped_chunks)
