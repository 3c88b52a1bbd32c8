"""Substring deduplication by seed and extend.

Documents are joined on winnowed anchors (:mod:`shelfstat.llm.anchors`). From each anchor, matches
are extended word by word in both directions. Those that reach the length threshold are merged into
maximal repeats. All occurrences of an anchor are extended together, as equivalence classes that
split where their words differ. This avoids pairwise comparisons, even for a passage that appears
in a million documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from shelfstat.llm import anchors, arrays
from shelfstat.llm.anchors import Runs, Windows, span_ranges
from shelfstat.llm.arrays import Texts
from shelfstat.llm.frames import unwrap_rows


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_pieces: int = 4096,
) -> DataFrame:
    """Remove every passage of ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including repeats within one document. Every row is returned with ``n_words``,
    ``removed_spans`` (its maximal repeats, as word ranges) and ``kept_text`` (the text without
    those words and their trailing whitespace). These replace input columns of the same names.
    ``bucket_pieces`` bounds memory use per task and does not affect the result.

    Null text has no words and stays null; texts of any length are processed in full. Ids may be
    null or non-unique, and duplicate rows count as repeats. Empty input returns no rows.
    """
    windows = Windows(min_words, max(1, min(8, min_words // 4)), True, bucket_pieces)
    with_spans = anchors.with_repeated_spans(
        docs, windows, _unmatched_windows, id_col, text_col
    )
    text = col("row")[text_col].cast("binary")
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    remove_spans_udf = arrow_udf(
        _remove_spans, "n_words bigint, kept binary"
    ).asNondeterministic()
    kept_text = when(text.isNotNull(), col("cut.kept").cast("string"))
    output_columns = {
        "n_words": "cut.n_words",
        "removed_spans": "spans",
        "kept_text": kept_text,
    }
    return unwrap_rows(
        with_spans.withColumn("cut", remove_spans_udf(text, "spans")), output_columns
    )


class _MatchExtension:
    """Longest common prefix (LCP) index over the rows of a matrix of word ids."""

    def __init__(self, words: np.ndarray):
        rows = np.ascontiguousarray(words)
        self._order = np.argsort(rows.view(f"S{rows[0].nbytes}").ravel())
        matches_previous = rows[self._order[1:]] == rows[self._order[:-1]]
        self._matched = np.append(
            0, np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)
        )

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return a class id per row, equal exactly when the first ``prefix_length`` words match."""
        class_ids = np.empty(len(self._order), np.int64)
        class_ids[self._order] = np.cumsum(self._matched < prefix_length)
        return class_ids


def _unmatched_windows(pieces: pa.RecordBatch, windows: Windows) -> np.ndarray:
    runs = Runs.unpack(pieces["run"])
    max_extension = windows.size - windows.seed
    aligned = _align_at_seed(
        pieces["content"], max_extension - runs.lead, windows.size + max_extension
    )
    left_matches = _MatchExtension(aligned[:, windows.size - 1 :: -1])
    right_matches = _MatchExtension(aligned[:, max_extension:])

    offsets = arrays.lengths_to_offsets(runs.count)
    copies = pieces["copies"].to_numpy()
    unmatched = np.zeros(offsets[-1], bool)
    for n_left in range(max_extension + 1):
        piece_idx = np.flatnonzero(
            (n_left <= runs.lead) & (runs.lead - n_left < runs.count)
        )
        window_keys = left_matches.classes(
            windows.seed + n_left
        ) << 32 | right_matches.classes(windows.size - n_left)
        group_ids = np.unique(window_keys[piece_idx], return_inverse=True)[1]
        unique_idx = piece_idx[
            np.bincount(group_ids, copies[piece_idx])[group_ids] == 1
        ]
        unmatched[offsets[unique_idx] + runs.lead[unique_idx] - n_left] = True
    return unmatched


def _align_at_seed(
    contents: pa.Array, left_padding: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of word ids per piece, padded with a sentinel unique to that row."""
    texts = Texts.of(contents)
    words = arrays.split_words(texts)
    word_ids = arrays.factorize(texts.cut(words.starts, words.ends))
    rows = np.arange(len(contents))
    aligned = np.repeat(-1 - rows.astype(np.int32), width)
    aligned[
        arrays.concat_ranges(rows * width + left_padding, np.diff(words.bounds))
    ] = word_ids
    return aligned.reshape(-1, width)


def _remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for chunk in arrays.iter_chunks(
        [pa.record_batch({"content": contents, "spans": spans})], "content"
    ):
        texts = Texts.of(chunk["content"])
        words = arrays.split_words(texts)
        start_word, end_word = span_ranges(chunk["spans"], words.bounds)
        starts = words.starts[start_word]
        text_ends = texts.bounds[np.searchsorted(texts.bounds, starts, "right")]
        ends = np.minimum(np.append(words.starts, len(texts.data))[end_word], text_ends)
        columns = [np.diff(words.bounds), texts.without(starts, ends)]
        results.append(pa.StructArray.from_arrays(columns, ["n_words", "kept"]))
    return pa.concat_arrays(results)
