"""Train a sparse toxicity classifier on labelled documents and use it to score a corpus."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, lit, pmod, xxhash64

from shelfstat import settings
from shelfstat.llm import arrays
from shelfstat.llm.frames import named, checkpoint_and_cleanup
from shelfstat.llm.ftrl import FeatureConfig, FtrlConfig, fit, sigmoid
from shelfstat.scaling.joins import join_lookup

_WEIGHTS_SCHEMA = "coordinate bigint, weight double"


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Nonzero weights after L1 regularization: usually hundreds, at most one per hashed feature."""

    features: FeatureConfig
    coordinates: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the full text's toxicity probability. Null or empty text uses only the bias."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            has_weight = np.zeros(1 << self.features.bits, bool)
            has_weight[self.coordinates] = True
            for batch in batches:
                chunks = arrays.iter_chunks([pa.record_batch({"text": batch})], "text")
                margins = [self._margins(chunk["text"], has_weight) for chunk in chunks]
                yield pa.array(sigmoid(np.concatenate(margins)))

        return arrow_udf(score_batches, "double")(text.cast("binary"))

    def _margins(self, texts: pa.Array, has_weight: np.ndarray) -> np.ndarray:
        occurrences = self.features.occurrences(texts)
        text_idx, feature_idx = self.features.per_text(
            occurrences[has_weight[occurrences & len(has_weight) - 1]]
        )
        weights = self.weights[np.searchsorted(self.coordinates, feature_idx)]
        return self.bias + np.bincount(text_idx, weights, minlength=len(texts))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    feature_config: FeatureConfig = FeatureConfig(),
    ftrl_config: FtrlConfig = FtrlConfig(),
    max_labels: int = 30_000,
    shard_rows: int = 5_000,
    shard_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on the documents of at most ``max_labels`` labelled ids, sampled by a hash of the id.

    The sample is split into shards of up to roughly ``shard_rows`` rows and ``shard_bytes`` bytes.
    Each runs FTRL in a fixed order and their weights are averaged, so the result is deterministic
    across retries and reruns.

    Features come only from the text. Null ids and labels other than 0 or 1 are ignored, an id with
    both labels is toxic, and duplicate rows are dropped. With no toxic examples, every score is 0.
    """
    settings.limit_arrow_batches(docs.sparkSession)
    label = named(label_col).cast("int")
    sampled_labels_df = (
        labels.filter(label.isin(0, 1) & named(id_col).isNotNull())
        .select(named(id_col).cast("long").alias("id"), label.alias("label"))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"))
        .limit(max_labels)
    )
    texts_df = docs.select(
        named(id_col).cast("long").alias("id"), named(text_col).alias("text")
    )
    sample = checkpoint_and_cleanup(
        join_lookup(texts_df, sampled_labels_df, ["id"], "inner").distinct(),
        toxic=F.sum("label"),
    )
    if not sample.metrics["toxic"]:
        return ToxicityModel(feature_config, np.zeros(0, int), np.zeros(0), -math.inf)

    num_shards = math.ceil(max(sample.rows / shard_rows, sample.size / shard_bytes))
    # The shard count affects the model, so shard on an explicit column rather than by partition.
    sharded_df = sample.frame.withColumn(
        "shard", pmod(F.hash("id", "text"), lit(num_shards))
    )
    weights_table = (
        sharded_df.withColumn("turn", xxhash64("text", "id"))
        .repartition(4 * num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _train_shard(feature_config, ftrl_config, shard),
            _WEIGHTS_SCHEMA,
        )
        .groupBy("coordinate")
        .agg((F.sum(col("weight").cast("decimal(20, 9)")) / num_shards).cast("double"))
        .toArrow()
        .sort_by("coordinate")
    )
    coordinates, weights = (column.to_numpy() for column in weights_table.columns)
    return ToxicityModel(feature_config, coordinates[:-1], weights[:-1], weights[-1])


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add the columns ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    These overwrite input columns of the same names. Needs no shuffle; empty input returns no rows.
    """
    settings.limit_arrow_batches(docs.sparkSession)
    scored_df = docs.withColumn("score", model.score(named(text_col)))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    settings.limit_arrow_batches(docs.sparkSession)
    return docs.filter(model.score(named(text_col)) < threshold)


def held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set; false for a null id."""
    return (crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def _train_shard(
    feature_config: FeatureConfig, ftrl_config: FtrlConfig, shard: pa.Table
) -> pa.Table:
    examples = []
    for chunk in arrays.iter_chunks(shard.to_batches(), "text"):
        text_idx, feature_idx = feature_config.per_text(
            feature_config.occurrences(chunk["text"])
        )
        examples += np.split(
            feature_idx.astype(np.int32),
            np.searchsorted(text_idx, range(1, len(chunk))),
        )
    order = pc.sort_indices(shard["turn"])
    examples, labels = [examples[row] for row in order.to_pylist()], shard[
        "label"
    ].take(order)
    coordinates, weights = fit(
        ftrl_config, 1 << feature_config.bits, examples, labels.to_pylist()
    )
    return pa.table({"coordinate": coordinates, "weight": weights.astype(float)})
