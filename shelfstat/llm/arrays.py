"""NumPy views of Arrow text columns, plus word and n-gram hashing shared by the text operators."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per chunk. A task's temporary arrays use dozens of times this size (or that of a
# single larger text), and the worker's allocator retains that memory across all later jobs.
CHUNK_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """UTF-8 texts in one contiguous buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty strings."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[column.offset :][
            : len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper * np.uint8(32), self.bounds)

    def column(self) -> pa.Array:
        """Convert the texts to an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        column = pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
        return column.cast(pa.binary())

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges as a binary column."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        ).column()

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts as a binary column with the given byte ranges removed.

        Ranges must be sorted and disjoint, and must not cross text boundaries.
        """
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_bytes = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return Texts(self.data[keep_mask], self.bounds - removed_bytes).column()


class WordOffsets(NamedTuple):
    """Byte ranges of words; the slice ``bounds[i]:bounds[i + 1]`` selects those of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: Texts, word_mask: np.ndarray | None = None) -> WordOffsets:
    """Tokenize into maximal runs of ``word_mask`` bytes; by default, split on ASCII whitespace."""
    if word_mask is None:
        word_mask = (texts.data != 32) & (texts.data - np.uint8(9) > 4)
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return WordOffsets(starts, ends, np.searchsorted(starts, texts.bounds))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each range."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    heads = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        tail_counts = (lengths[long_idx] - 1) // 8
        range_idx = np.repeat(long_idx, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tails = (
            blocks[starts[range_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - offsets, 8)]
        )
        salts = mix64(hashes[range_idx] + offsets.astype(np.uint64))
        hashes[long_idx] = np.add.reduceat(
            mix64(tails ^ salts), lengths_to_offsets(tail_counts)[:-1]
        )
    return hashes


def pack_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Pack each range into a row of ``width`` uint64s; collision-free below 8 * width bytes."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    columns = [
        blocks[np.minimum(starts + offset, ends)]
        & _LOW_BYTE_MASKS[np.clip(lengths - offset, 0, 8)]
        for offset in range(0, 8 * width, 8)
    ]
    columns[-1] |= np.minimum(lengths, 255).astype(np.uint64) << np.uint64(56)
    return np.column_stack(columns)


def hash_ngrams(tokens: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of each n-gram of ``size`` 64-bit tokens by repeated doubling."""
    if len(tokens) < size:
        return tokens[:0]
    hashes, width = tokens, 1
    for bit in f"{size:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(int(GOLDEN_RATIO_64), width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + tokens[width:]
            width += 1
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * _MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def factorize(column: pa.Array) -> np.ndarray:
    """Encode a column as integer codes, with one code per distinct value."""
    return column.dictionary_encode().indices.to_numpy()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list column whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with at most ``chunk_bytes`` bytes of ``column``, plus one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        offsets = [
            *np.flatnonzero(changes(lengths_to_offsets(lengths)[:-1] // chunk_bytes)),
            len(batch),
        ]
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (pending and pending[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, last_key_start)])
            pending = []
        pending.append(batch.slice(last_key_start))
    if pending:
        yield pa.concat_batches(pending)
