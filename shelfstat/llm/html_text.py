"""Extract the main text of web pages using a decision tree over flat text blocks."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, rand

from shelfstat.llm import arrays
from shelfstat.llm.frames import named
from shelfstat.llm.html_blocks import FEATURES, features, extract_text_blocks
from shelfstat.llm.html_labels import generate_labelled_blocks


@dataclass(frozen=True)
class Tree:
    """A decision tree node: either a leaf that predicts ``content`` or a split on one feature."""

    content: bool
    feature: int = 0
    threshold: float = 0.0
    branches: "tuple[Tree, Tree] | None" = None

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        max_depth: int = 8,
        min_samples_leaf: int = 3,
    ) -> "Tree":
        """Fit a tree by minimizing Gini impurity, with at least ``min_samples_leaf`` per leaf."""
        majority_label = bool(2 * labels.sum() >= len(labels))
        splits = []
        if max_depth and 0 < labels.sum() < len(labels):
            splits = [
                (impurity, feature, threshold)
                for feature, values in enumerate(samples.T)
                for impurity, threshold in _candidate_splits(
                    values, labels, min_samples_leaf
                )
            ]
        if not splits:
            return cls(majority_label)
        _, feature, threshold = min(splits)
        left_mask = samples[:, feature] <= threshold
        branches = tuple(
            cls.fit(samples[mask], labels[mask], max_depth - 1, min_samples_leaf)
            for mask in (left_mask, ~left_mask)
        )
        return cls(majority_label, feature, threshold, branches)

    def classify(self, samples: np.ndarray) -> np.ndarray:
        """Predict whether each feature row is content."""
        predictions = np.full(len(samples), self.content)
        if self.branches and len(samples):
            left_mask = samples[:, self.feature] <= self.threshold
            for mask, branch in zip(
                (left_mask, ~left_mask), self.branches, strict=True
            ):
                predictions[mask] = branch.classify(samples[mask])
        return predictions


@cache
def default_tree() -> Tree:
    """Return the tree trained on the labelled layouts in :mod:`shelfstat.llm.html_labels`."""
    return Tree.fit(*generate_labelled_blocks())


def extract_main_text(
    pages: DataFrame, tree: Tree | None = None, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks classified as content, joined by single spaces.

    Scripts, styles, comments and hidden elements are excluded. Character references are decoded
    and Unicode whitespace is collapsed. Long or malformed pages are parsed in full, and a null or
    empty page yields ''. Rows are processed independently without a shuffle, so duplicates are
    preserved and empty input returns no rows. An existing ``text`` column is overwritten.
    """
    tree = tree or default_tree()

    def extract_batch(html_array: pa.Array) -> pa.Array:
        texts = []
        for chunk in arrays.iter_chunks(
            [pa.record_batch({"html": html_array})], "html"
        ):
            blocks = _parse_blocks(chunk["html"])
            is_content = tree.classify(np.concatenate(list(map(features, blocks))))
            page_masks = np.split(is_content, np.cumsum(list(map(len, blocks)))[:-1])
            content_blocks = map(compress, blocks, page_masks)
            texts.append(
                pa.array(
                    [" ".join(b.text for b in page) for page in content_blocks],
                    pa.string(),
                )
            )
        return pa.concat_arrays(texts)

    html = named(html_col).cast("binary")
    return pages.withColumn("text", arrow_udf(extract_batch, "string")(html))


def extract_page_blocks(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html"
) -> DataFrame:
    """Return ``page_id, block_no, text`` and the features of every block, ready for labelling."""

    def extract_block_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, "html"):
            blocks = _parse_blocks(chunk["html"])
            block_counts = np.array(list(map(len, blocks)))
            columns = {
                "page_id": chunk["page_id"].take(
                    np.repeat(np.arange(len(chunk)), block_counts)
                ),
                "block_no": arrays.concat_ranges(
                    np.zeros_like(block_counts), block_counts
                ),
                "text": pa.array(
                    [block.text for page in blocks for block in page], pa.string()
                ),
            }
            feature_values = np.concatenate(list(map(features, blocks))).T
            yield pa.record_batch(
                columns | dict(zip(FEATURES, feature_values, strict=True))
            )

    html_df = pages.select(
        named(id_col).cast("long").alias("page_id"),
        named(html_col).cast("binary").alias("html"),
    )
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return html_df.mapInArrow(
        extract_block_batches,
        f"page_id bigint, block_no bigint, text string, {feature_schema}",
    )


def train_tree(
    blocks: DataFrame, label_col: str = "content", max_rows: int = 50_000
) -> Tree:
    """Train on up to ``max_rows`` rows of :func:`extract_page_blocks` that have a boolean label."""
    labelled_df = blocks.select(
        *FEATURES, named(label_col).cast("double").alias("label")
    ).dropna()
    sample_table = (
        labelled_df.withColumn("draw", rand(0))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    samples = np.column_stack([sample_table[name].to_numpy() for name in FEATURES])
    return Tree.fit(samples, sample_table["label"].to_numpy() > 0)


def _parse_blocks(pages: pa.Array) -> list:
    return [
        extract_text_blocks((html or b"").decode(errors="replace"))
        for html in pages.to_pylist()
    ]


def _candidate_splits(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> Iterator[tuple[float, float]]:
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    left_sizes = np.flatnonzero(arrays.changes(values))
    left_sizes = left_sizes[
        (left_sizes >= min_samples_leaf)
        & (left_sizes <= len(values) - min_samples_leaf)
    ]
    branch_counts = (cum_positives[left_sizes - 1], left_sizes), (
        cum_positives[-1] - cum_positives[left_sizes - 1],
        len(values) - left_sizes,
    )
    impurity = sum(
        positives * (size - positives) / size for positives, size in branch_counts
    )
    return zip(
        impurity.tolist(),
        ((values[left_sizes - 1] + values[left_sizes]) / 2).tolist(),
        strict=True,
    )
