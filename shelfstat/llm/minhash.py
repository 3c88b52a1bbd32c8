"""Circulant MinHash (Li and Li, ICML 2022) of word shingles, and exact Jaccard similarity checks."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfstat.llm import arrays
from shelfstat.llm.arrays import Texts

PARITY_BITS = 2048

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """Settings for near-duplicate detection and LSH candidate generation.

    Each text is represented by its set of ``shingle_words``-word shingles, with A-Z lowercased. A
    shorter text has one shingle, and a text with no words has none. Two sets are similar if their
    Jaccard similarity is at least ``percent`` percent. The signature has ``bands * band_rows``
    coordinates. The defaults miss about three in a million pairs at exactly 80% similarity and
    almost none above it. Lower thresholds need fewer rows per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6
    universe: int = 1 << 20
    seed: int = 0

    def sets(self, contents: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted 64-bit hashes."""
        texts = Texts.of(contents).lowered()
        words = arrays.split_words(texts)
        word_hashes = arrays.hash_ranges(texts.data, words.starts, words.ends)
        padded, starts, bounds = self._shingles(word_hashes, words.bounds)
        hashes = arrays.mix64(arrays.hash_ngrams(padded, self.shingle_words)[starts])
        for start, end in pairwise(bounds):
            sorted_hashes = np.sort(hashes[start:end])
            yield sorted_hashes[arrays.changes(sorted_hashes)]

    def parities(self, contents: pa.Array) -> pa.Array:
        """Return a parity bitmap per text, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
        difference of their shingle sets, so it can safely rule out dissimilar pairs.
        """
        high_bits = (shingles >> np.uint64(32) for shingles in self.sets(contents))
        flip_counts = (
            np.bincount(bits.astype(int) % PARITY_BITS, minlength=PARITY_BITS)
            for bits in high_bits
        )
        return pa.array(
            [np.packbits(count & 1).tobytes() for count in flip_counts], pa.binary()
        )

    def similar(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Check each text pair against the Jaccard threshold, comparing words instead of hashes."""
        texts = Texts.of(pa.concat_arrays([left, right])).lowered()
        words = arrays.split_words(texts)
        word_ids = arrays.factorize(texts.cut(words.starts, words.ends)) + 1
        padded, starts, bounds = self._shingles(word_ids, words.bounds)
        shingle_bytes = sliding_window_view(padded, self.shingle_words)[starts].view(
            np.uint8
        )
        shingles = Texts(
            shingle_bytes.ravel(),
            np.arange(len(shingle_bytes) + 1) * shingle_bytes.shape[1],
        ).column()

        side, pair_index = np.divmod(arrays.parent_indices(bounds), len(left))
        packed_keys = np.sort(
            (pair_index << 32 | arrays.factorize(shingles)) << 1 | side
        )
        packed_keys = packed_keys[arrays.changes(packed_keys)] >> 1
        total_sizes = np.bincount(packed_keys >> 32, minlength=len(left))
        union_sizes = np.bincount(
            packed_keys[arrays.changes(packed_keys)] >> 32, minlength=len(left)
        )
        return (union_sizes > 0) & (
            100 * (total_sizes - union_sizes) >= self.percent * union_sizes
        )

    def _shingles(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return tokens zero-padded after each text, shingle starts and per-text shingle offsets."""
        lengths = np.diff(bounds)
        shingle_counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        starts = bounds[:-1] + self.shingle_words * np.arange(len(lengths))
        padded = np.zeros(len(tokens) + self.shingle_words * len(lengths), tokens.dtype)
        padded[arrays.concat_ranges(starts, lengths)] = tokens
        return (
            padded,
            arrays.concat_ranges(starts, shingle_counts),
            arrays.lengths_to_offsets(shingle_counts),
        )


class SignatureGenerator:
    """Generates circulant MinHash signatures from two permutations.

    The first permutes the universe. Coordinate ``k`` is the minimum of the second, circularly
    shifted by ``k``, over the permuted set, so each shingle's values are a single contiguous read.
    """

    def __init__(self, minhash: MinHash):
        self._minhash = minhash
        rng = np.random.default_rng(minhash.seed)
        identity = np.arange(minhash.universe, dtype="i4")
        self.first = rng.permutation(identity)
        self.second = rng.permutation(identity)
        n_hashes = minhash.bands * minhash.band_rows
        self._shifts = sliding_window_view(
            np.resize(self.second, len(identity) + n_hashes), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one shingle set."""
        permuted_indices = self.first[shingles % np.uint64(len(self.first))]
        min_values = np.full(self._shifts.shape[1], len(self.first), np.int32)
        for start in range(0, len(permuted_indices), _SHINGLE_BATCH_SIZE):
            values = self._shifts[permuted_indices[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_values, values.min(axis=0), out=min_values)
        return min_values

    def sketch(self, contents: pa.Array) -> dict[str, pa.Array]:
        """Return each text's ``n_shingles``, 128-bit set ``digest`` and one LSH bucket per band."""
        shingle_sets = list(self._minhash.sets(contents))
        bands = self._minhash.bands
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        buckets = arrays.mix64(np.arange(1, bands + 1, dtype=np.uint64))
        for coordinates in np.split(signatures, self._minhash.band_rows, axis=1):
            buckets = arrays.mix64(buckets + coordinates)
        buckets = buckets.view(np.int64)
        return {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [hashlib.blake2b(s, digest_size=16).digest() for s in shingle_sets]
            ),
            "buckets": arrays.to_list_array(
                bands * np.arange(len(shingle_sets) + 1), buckets.ravel()
            ),
        }
