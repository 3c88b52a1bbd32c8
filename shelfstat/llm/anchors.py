"""Co-locate identical token windows in a corpus without shuffling every window.

A window's *anchor* is its minimum-hash n-gram (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD
2003). Identical windows have the same anchor, and dozens of consecutive windows share one. So:

1. Only anchors are shuffled, to find those that occur more than once. A window with a unique
   anchor cannot be a duplicate.
2. Consecutive windows with a shared anchor are shuffled to its bucket as one *piece* of text. To
   avoid skew, pieces of high-frequency (``crowded``) anchors are deduplicated and redistributed
   as single windows, which keeps every bucket small.
3. The calling operator compares the text in each bucket and selects the windows to retain.

Hashes are used only for partitioning; duplicates are identified by comparing the text itself.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    struct,
    when,
    xxhash64,
)

from shelfstat import settings
from shelfstat.llm import arrays
from shelfstat.llm.arrays import Texts
from shelfstat.llm.frames import (
    DOCUMENT_KEY,
    wrap_with_document_key,
    checkpoint_and_cleanup,
)
from shelfstat.scaling.hot_keys import HotKeys
from shelfstat.scaling.joins import shuffle_join_lookup
from shelfstat.sources.scratch import Measured

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_PIECE_SCHEMA = "bucket bigint, id bigint, version bigint, run bigint, copies bigint, content binary"
_SAMPLING_INTERVAL = 32
_STRIDE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)

# Takes complete buckets of pieces, each in corpus order, and returns a keep mask over all windows
# in piece order. A piece with ``copies`` > 1 is the first occurrence of that many duplicates.
WindowFilter = Callable[[pa.RecordBatch, "Windows"], np.ndarray]


@dataclass(frozen=True)
class Windows:
    """Sliding window settings: ``size`` tokens (words or bytes) per window and ``seed`` per anchor.

    An anchor that occurs more than ``crowd`` times is treated as skewed. Neither ``seed`` nor
    ``crowd`` affects the result.
    """

    size: int
    seed: int
    words: bool
    crowd: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.seed <= self.size < 1 << 16:
            raise ValueError("Windows need 1 <= seed <= size < 65536.")


class Runs(NamedTuple):
    """Runs of ``count`` consecutive windows from token ``first``, anchored at ``first + lead``."""

    first: np.ndarray
    count: np.ndarray
    lead: np.ndarray

    @classmethod
    def unpack(cls, column: pa.Array) -> "Runs":
        """Decode runs encoded by :meth:`pack`."""
        packed = column.to_numpy()
        return cls(packed >> 32, packed >> 16 & 0xFFFF, packed & 0xFFFF)

    def pack(self) -> np.ndarray:
        """Bit-pack each run into a single integer that sorts by ``first``."""
        return self.first << 32 | self.count << 16 | self.lead


class _TokenizedTexts:
    """Numeric tokens for a batch of texts, with a mapping back to their byte ranges."""

    def __init__(self, column: pa.Array, words: bool):
        self._texts = Texts.of(column)
        self._words = arrays.split_words(self._texts) if words else None
        self.values, self.bounds = self._texts
        if self._words:
            starts, ends, self.bounds = self._words
            self.values = arrays.hash_ranges(self._texts.data, starts, ends)

    def hash(self, starts: np.ndarray, length: int) -> np.ndarray:
        width = self.values.itemsize
        data = self.values.view(np.uint8)
        return arrays.hash_ranges(data, starts * width, (starts + length) * width).view(
            np.int64
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        if self._words:
            starts = self._words.starts[starts]
            ends = self._words.ends[ends - 1]
        return self._texts.cut(starts, ends)


def with_repeated_spans(
    docs: DataFrame, windows: Windows, decide: WindowFilter, id_col: str, text_col: str
) -> DataFrame:
    """Return wrapped documents with ``spans``, the merged token ranges of the rejected windows."""
    settings.limit_arrow_batches(docs.sparkSession)
    keyed_df = wrap_with_document_key(docs, id_col, text_col)
    texts_df = keyed_df.select(
        *DOCUMENT_KEY, col("row")[text_col].cast("binary").alias("content")
    )
    hot_keys = HotKeys(texts_df, DOCUMENT_KEY)
    shared_runs = _find_shared_runs(texts_df, windows)

    def extract_pieces(runs_col: str) -> DataFrame:
        runs_df = shared_runs.frame.select(
            *DOCUMENT_KEY, col(runs_col).alias("runs")
        ).filter("size(runs) > 0")
        joined_df = shuffle_join_lookup(
            texts_df, runs_df, DOCUMENT_KEY, "inner", hot_keys
        )
        return joined_df.mapInArrow(partial(_cut_pieces, windows), _PIECE_SCHEMA)

    pieces_df = extract_pieces("ordinary")
    if shared_runs.metrics["crowded"]:
        split_df = _deduplicate_pieces(extract_pieces("crowded")).mapInArrow(
            partial(_split_pieces, windows), _PIECE_SCHEMA
        )
        pieces_df = pieces_df.unionByName(_deduplicate_pieces(split_df))
    retained_df = (
        pieces_df.repartition("bucket")
        .sortWithinPartitions("bucket", *DOCUMENT_KEY, "run")
        .mapInArrow(
            partial(_retained_runs, windows, decide), "id long, version long, run long"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("run").alias("staying"))
    )
    spans_udf = arrow_udf(
        lambda runs, retained: _compute_removed_spans(runs, retained, windows.size),
        SPANS_TYPE,
    )
    spans_df = shared_runs.frame.join(
        retained_df.hint("merge"), DOCUMENT_KEY, "left"
    ).select(
        *DOCUMENT_KEY,
        spans_udf(concat("ordinary", "crowded"), "staying").alias("spans")
    )
    annotated_df = shuffle_join_lookup(
        keyed_df, checkpoint_and_cleanup(spans_df).frame, DOCUMENT_KEY, hot=hot_keys
    )
    return annotated_df.select(
        "row", coalesce("spans", array().cast(SPANS_TYPE)).alias("spans")
    )


def span_ranges(spans: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-row spans to start and end offsets into the concatenated tokens of all rows."""
    flat = spans.flatten()
    base = offsets[_list_parent_indices(spans)]
    return base + flat.field("start").to_numpy(), base + flat.field("end").to_numpy()


def winnow(
    tokens: np.ndarray, offsets: np.ndarray, windows: Windows
) -> Iterator[tuple[np.ndarray, np.ndarray, Runs]]:
    """Yield anchor hashes, text indices and runs that cover each text's windows exactly once."""
    ngrams_per_window = windows.size - windows.seed + 1
    for start in range(0, len(tokens) - windows.size + 1, _STRIDE):
        block = tokens[start : start + _STRIDE + windows.size - 1].astype(np.uint64)
        hashes = arrays.hash_ngrams(block, windows.seed) * arrays.GOLDEN_RATIO_64
        min_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        run_starts = np.flatnonzero(arrays.changes(min_hashes))
        anchor_pos = start + (min_hashes[run_starts] & _POSITION_MASK).astype(np.int64)
        text_idx = np.searchsorted(offsets, anchor_pos, "right") - 1
        first = np.maximum(start + run_starts, offsets[text_idx])
        end = start + np.append(run_starts[1:], len(min_hashes))
        count = np.minimum(end, offsets[text_idx + 1] - windows.size + 1) - first
        anchor_pos, text_idx, first, count = (
            a[count > 0] for a in (anchor_pos, text_idx, first, count)
        )
        yield hashes[anchor_pos - start], text_idx, Runs(
            first - offsets[text_idx], count, anchor_pos - first
        )


def _find_shared_runs(texts_df: DataFrame, windows: Windows) -> Measured:
    def extract_anchors(df: DataFrame) -> DataFrame:
        schema = "anchor bigint, id bigint, version bigint, run bigint"
        return df.mapInArrow(partial(_anchor_rows, windows), schema)

    sample_df = extract_anchors(texts_df.sample(1 / _SAMPLING_INTERVAL, seed=0))
    hot_keys = HotKeys(
        sample_df, ["anchor"], limit=max(1, windows.crowd // _SAMPLING_INTERVAL)
    )
    # Hot anchors are already known to be skewed, so salt their keys and flag them in the low bit.
    salted_key = xxhash64(*DOCUMENT_KEY, "run").bitwiseOR(1)
    key = when(hot_keys.contains(), salted_key).otherwise(col("anchor").bitwiseAND(-2))
    anchors_df = extract_anchors(texts_df).withColumn("anchor", key)
    anchors_df = anchors_df.withColumn(
        "uses", F.count("*").over(Window.partitionBy("anchor"))
    )
    is_skewed = (col("anchor").bitwiseAND(1) == 1) | (col("uses") > windows.crowd)
    runs_df = (
        anchors_df.filter(is_skewed | (col("uses") > 1))
        .select(*DOCUMENT_KEY, "run", is_skewed.alias("crowded"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set(when(~col("crowded"), col("run"))).alias("ordinary"),
            collect_set(when(col("crowded"), col("run"))).alias("crowded"),
        )
    )
    return checkpoint_and_cleanup(runs_df, crowded=count_if(F.size("crowded") > 0))


def _deduplicate_pieces(pieces_df: DataFrame) -> DataFrame:
    earliest = F.min(struct(*DOCUMENT_KEY, "run")).alias("earliest")
    deduped_df = pieces_df.groupBy("bucket", "content").agg(
        earliest, F.sum("copies").alias("copies")
    )
    return deduped_df.select("bucket", "earliest.*", "copies", "content")


def _anchor_rows(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, "content"):
        tokens = _TokenizedTexts(chunk["content"], windows.words)
        anchor_batches = [
            pa.record_batch(
                {
                    "anchor": hashes.view(np.int64),
                    **_run_location_columns(chunk, text_idx, runs),
                }
            )
            for hashes, text_idx, runs in winnow(tokens.values, tokens.bounds, windows)
        ]
        if anchor_batches:
            yield pa.concat_batches(anchor_batches)


def _cut_pieces(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, "content"):
        tokens = _TokenizedTexts(chunk["content"], windows.words)
        text_idx = _list_parent_indices(chunk["runs"])
        runs = Runs.unpack(chunk["runs"].flatten())
        buckets = tokens.hash(
            tokens.bounds[text_idx] + runs.first + runs.lead, windows.seed
        )
        columns = {
            "bucket": buckets,
            **_run_location_columns(chunk, text_idx, runs),
            "copies": np.ones_like(text_idx),
        }
        yield from _with_content(
            columns, tokens, tokens.bounds[text_idx] + runs.first, windows
        )


def _split_pieces(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, "content", arrays.CHUNK_BYTES // 16):
        tokens = _TokenizedTexts(chunk["content"], windows.words)
        runs = Runs.unpack(chunk["run"])
        piece_idx = arrays.parent_indices(arrays.lengths_to_offsets(runs.count))
        offsets = arrays.concat_ranges(np.zeros_like(runs.count), runs.count)
        split_runs = Runs(
            runs.first[piece_idx] + offsets,
            np.ones_like(offsets),
            runs.lead[piece_idx] - offsets,
        )
        starts = tokens.bounds[piece_idx] + offsets
        columns = {
            "bucket": tokens.hash(starts, windows.size),
            **_run_location_columns(chunk, piece_idx, split_runs),
        }
        columns["copies"] = chunk["copies"].take(piece_idx)
        yield from _with_content(columns, tokens, starts, windows)


def _with_content(
    columns: dict, tokens: _TokenizedTexts, starts: np.ndarray, windows: Windows
) -> Iterator[pa.RecordBatch]:
    pieces = pa.record_batch(columns)
    batch_size = arrays.CHUNK_BYTES // 4 // windows.size
    ends = starts + Runs.unpack(pieces["run"]).count + windows.size - 1
    for offset in range(0, len(pieces), batch_size):
        rows = slice(offset, offset + batch_size)
        yield pieces[rows].append_column(
            "content", tokens.cut(starts[rows], ends[rows])
        )


def _retained_runs(
    windows: Windows, decide: WindowFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pieces in arrays.rebatch_by_key(
        arrays.iter_chunks(batches, "content"), "bucket"
    ):
        runs = Runs.unpack(pieces["run"])
        keep_mask = decide(pieces, windows)
        offsets = arrays.lengths_to_offsets(runs.count)
        is_boundary = arrays.changes(keep_mask)
        is_boundary[offsets[:-1]] = True
        starts = np.flatnonzero(is_boundary)
        count = np.diff(starts, append=len(keep_mask))[keep_mask[starts]]
        starts = starts[keep_mask[starts]]
        piece_idx = np.searchsorted(offsets, starts, "right") - 1
        retained = Runs(
            runs.first[piece_idx] + starts - offsets[piece_idx],
            count,
            np.zeros_like(count),
        )
        yield pa.record_batch(_run_location_columns(pieces, piece_idx, retained))


def _compute_removed_spans(
    candidates: pa.Array, retained: pa.Array, window_size: int
) -> pa.Array:
    def get_endpoints(run_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        runs = Runs.unpack(run_lists.flatten())
        run_starts = _list_parent_indices(run_lists) << 32 | runs.first
        return np.sort(run_starts), np.sort(run_starts + runs.count)

    def is_covered(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.searchsorted(starts, points, "right") > np.searchsorted(
            ends, points, "right"
        )

    candidate_ranges = get_endpoints(candidates)
    retained_ranges = get_endpoints(retained)
    points = np.sort(np.concatenate([*candidate_ranges, *retained_ranges]))
    points = points[arrays.changes(points)]
    removed_idx = np.flatnonzero(
        is_covered(*candidate_ranges) & ~is_covered(*retained_ranges)
    )
    starts, ends = points[removed_idx], points[removed_idx + 1] + window_size - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return arrays.to_list_array(
        np.searchsorted(starts >> 32, np.arange(len(candidates) + 1)), spans
    )


def _run_location_columns(
    batch: pa.RecordBatch, row_idx: np.ndarray, runs: Runs
) -> dict:
    return {
        "id": batch["id"].take(row_idx),
        "version": batch["version"].take(row_idx),
        "run": runs.pack(),
    }


def _list_parent_indices(list_array: pa.Array) -> np.ndarray:
    lengths = pc.fill_null(pc.list_value_length(list_array), 0).to_numpy()
    return np.repeat(np.arange(len(list_array)), lengths)
