"""Python worker memory usage during corpus preparation. All texts are synthetic."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfstat.llm import ftrl, near_dedup, tokenizing, toxicity
from shelfstat.llm.ftrl import FeatureConfig, FtrlConfig, FtrlLearner
from shelfstat.llm.minhash import MinHash
from shelfstat.llm.substring_dedup import remove_repeated_passages
from tests.llm import corpora

MB = 1 << 20


@pytest.fixture(scope="module")
def texts() -> pa.Array:
    """About 1.4 MB of text."""
    rng = random.Random(1)
    return pa.array([" ".join(corpora.words(rng, 400)) for _ in range(300)])


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_training_keeps_no_state_for_features_that_cannot_gain_weight(texts):
    shard = pa.table({"text": texts, "turn": range(300), "label": [0, 1] * 150})
    assert (
        measure_peak_bytes(
            lambda: toxicity._train_shard(FeatureConfig(), FtrlConfig(), shard)
        )
        < 48 * MB
    )


@pytest.mark.parametrize("l1", [0.1, 5, 5.5])
def test_shared_state_gives_same_weights_as_per_feature_state(l1):
    rng = np.random.default_rng(1)
    config = FtrlConfig(l1=l1)
    labels = [0, 1] * 100
    examples = [np.unique([label, *rng.integers(0, 5000, 30)]) for label in labels]
    examples[7] = examples[7][:0]
    learner = FtrlLearner(config, 5000)
    for example, label in [*zip(examples, labels, strict=True)] * config.epochs:
        learner.learn(example, label)
    assert len(learner.model()[0]) > 2
    assert all(
        map(np.array_equal, ftrl.fit(config, 5000, examples, labels), learner.model())
    )


def test_word_cache_dtype_is_no_wider_than_token_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert measure_peak_bytes(lambda: tokenizing._Encoder(tokenizer, {})) < 56 * MB


@pytest.mark.parametrize("last_id", [65_535, 65_536])
def test_word_cache_preserves_token_ids_for_any_word_length(last_id):
    words = ["a" * length for length in range(1, 300)]
    vocabulary = {"?": 0} | {word: last_id - n for n, word in enumerate(words)}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    encoder = tokenizing._Encoder(tokenizer, {})
    for _ in range(2):
        ids, _ = encoder.by_word(pa.array([" ".join(words)]))
        assert ids.tolist() == [vocabulary[word] for word in words]


def test_pair_verification_uses_bounded_memory(texts):
    pairs = pa.record_batch(
        {"node": [0] * 300, "other": [1] * 300, "left": texts, "right": texts}
    )
    assert (
        measure_peak_bytes(
            lambda: list(near_dedup._filter_similar_pairs(MinHash(), [pairs]))
        )
        < 20 * MB
    )


class BatchSizeScorer:
    """Stub model that scores each text with the row count of its Arrow batch."""

    def score(self, text):
        return arrow_udf(lambda batch: pa.array([len(batch)] * len(batch)), "long")(
            text
        )


def large_documents(spark):
    text_expr = f"concat(id, repeat(' ', {MB})) AS text"
    return (
        spark.newSession()
        .range(20, numPartitions=1)
        .selectExpr("id AS doc_id", text_expr)
    )


def test_texts_are_scored_in_small_batches(spark):
    scored = toxicity.score_toxicity(large_documents(spark), BatchSizeScorer())
    assert scored.agg(F.max("score")).first()[0] == 8
    assert (
        toxicity.drop_toxic(
            large_documents(spark), BatchSizeScorer(), threshold=9
        ).count()
        == 20
    )


def test_batch_size_limit_persists_until_passages_are_removed(spark):
    docs = large_documents(spark)
    deduplicated = remove_repeated_passages(docs)
    assert docs.select(F.max(BatchSizeScorer().score("text"))).first()[0] == 8
    assert deduplicated.filter("kept_text = text").count() == 20
