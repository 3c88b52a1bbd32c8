"""FTRL-proximal logistic regression (McMahan et al., KDD 2013) over hashed word features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfstat.llm import arrays
from shelfstat.llm.arrays import Texts

_WORD_BYTE_MASK = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])


@dataclass(frozen=True)
class FeatureConfig:
    """Text feature settings: word n-grams, and skip-bigrams that skip up to ``skips`` words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The first
    ``stem_bytes`` bytes of a word form an extra unigram shared by its inflected forms. Features
    are hashed to ``bits`` bits and are binary, so text length does not dilute them.
    """

    ngram: int = 2
    skips: int = 1
    stem_bytes: int = 5
    bits: int = 24

    def occurrences(self, contents: pa.Array) -> np.ndarray:
        """Return every feature occurrence, packed as ``text_index << bits | feature_id``."""
        texts = Texts.of(contents).lowered()
        starts, ends, bounds = arrays.split_words(texts, _WORD_BYTE_MASK[texts.data])
        word_hashes = arrays.hash_ranges(texts.data, starts, ends)
        text_indices = arrays.parent_indices(bounds)
        feature_groups = [
            arrays.hash_ngrams(word_hashes, size) for size in range(1, self.ngram + 1)
        ]
        feature_groups += [
            word_hashes[:-gap] * arrays.GOLDEN_RATIO_64 + word_hashes[gap:]
            for gap in range(2, self.skips + 2)
        ]
        if self.stem_bytes:
            stem_ends = np.minimum(ends, starts + self.stem_bytes)
            feature_groups.append(arrays.hash_ranges(texts.data, starts, stem_ends))
        packed = []
        for group_index, hashes in enumerate(feature_groups):
            start_text = text_indices[: len(hashes)]
            end_text = text_indices[len(text_indices) - len(hashes) :]
            feature_ids = arrays.mix64(hashes + np.uint64(group_index)) >> np.uint64(
                64 - self.bits
            )
            packed.append(
                (start_text << self.bits | feature_ids.view(np.int64))[
                    start_text == end_text
                ]
            )
        return np.concatenate(packed)

    def per_text(self, occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate and unpack occurrences into text indices and feature ids, sorted by text."""
        sorted_occurrences = np.sort(occurrences)
        distinct = sorted_occurrences[arrays.changes(sorted_occurrences)]
        return distinct >> self.bits, distinct & (1 << self.bits) - 1


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. A
    weight stays exactly 0 until its accumulated gradient exceeds ``l1``. If ``l1`` is greater than
    ``epochs``, no single document can give a feature a nonzero weight.
    """

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 5.5
    l2: float = 0.0
    epochs: int = 5


class FtrlLearner:
    """Optimizer state for one training run. The last coordinate is the unregularized bias."""

    def __init__(self, config: FtrlConfig, n_features: int):
        self._rates, self._bias = config, n_features
        self._state = np.zeros((n_features + 1, 2), np.float32)

    def learn(self, features: np.ndarray, label: int) -> None:
        """Update the model on one example. Features that always co-occur may share an index."""
        coordinates = np.append(features, self._bias)
        z, n = self._state.take(coordinates, axis=0).T
        weights = self._weights(z, n)
        gradient = np.float32(sigmoid(weights.sum()) - label)
        updated_n = n + gradient**2
        z = (
            z
            + gradient
            - (np.sqrt(updated_n) - np.sqrt(n)) / self._rates.alpha * weights
        )
        self._state[coordinates] = np.column_stack([z, updated_n])

    def model(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of the nonzero weights, with the bias last."""
        z = self._state[:-1, 0]
        active = np.append(
            np.flatnonzero((z > self._rates.l1) | (z < -self._rates.l1)), self._bias
        )
        return active, self._weights(*self._state[active].T)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        config = self._rates
        thresholded_z = z - np.clip(z, -config.l1, config.l1)
        thresholded_z[-1] = z[-1]
        return -thresholded_z / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def fit(
    config: FtrlConfig,
    n_features: int,
    examples: Sequence[np.ndarray],
    labels: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Train on ``examples``, reindexing them in place, and return :meth:`FtrlLearner.model`.

    Only features that can reach a nonzero weight get dedicated state. Features unique to one
    example all receive the same updates, so they share a coordinate.
    """
    dedicated_features = _reindex_features(
        examples, n_features, share=config.l1 >= config.epochs
    )
    learner = FtrlLearner(config, len(dedicated_features) + len(examples))
    for _ in range(config.epochs):
        for example, label in zip(examples, labels, strict=True):
            learner.learn(example, label)
    active, weights = learner.model()
    return np.append(dedicated_features[active[:-1]], n_features), weights


def _reindex_features(
    examples: Sequence[np.ndarray], n_features: int, share: bool
) -> np.ndarray:
    """Reindex ``examples`` in place and return the features that have a dedicated index.

    The shared indices, one per example, come after the dedicated ones.
    """
    seen = np.zeros(n_features, bool)
    is_repeated = np.zeros(n_features, bool)
    for example in examples:
        is_repeated[example] = seen[example]
        seen[example] = True
    is_dedicated = is_repeated if share else seen
    dedicated_features = np.flatnonzero(is_dedicated)
    for shared_index, example in enumerate(examples, len(dedicated_features)):
        dedicated_mask = is_dedicated[example]
        example[dedicated_mask] = np.searchsorted(
            dedicated_features, example[dedicated_mask]
        )
        example[~dedicated_mask] = shared_index
    return dedicated_features


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(margin / 2))
