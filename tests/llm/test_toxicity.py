"""Tests for the toxicity classifier. Nonsense words are placeholders for toxic terms."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit, when

from shelfstat.llm import queries, stages
from shelfstat.llm.ftrl import FtrlConfig, FtrlLearner
from shelfstat.llm.tables import load
from shelfstat.llm.toxicity import drop_toxic, held_out, score_toxicity, train_toxicity
from tests.llm import corpora
from tests.odd_data import read_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_learner_matches_per_coordinate_ftrl_update():
    rng = random.Random(1)
    config = FtrlConfig(alpha=0.5, beta=1, l1=2, l2=0.3)
    learner = FtrlLearner(config, 8)
    z = [0.0] * 9
    n = [0.0] * 9

    def compute_weight(i):
        excess = max(0, abs(z[i]) - (config.l1 if i < 8 else 0))
        return -math.copysign(excess, z[i]) / (
            (config.beta + n[i] ** 0.5) / config.alpha + config.l2
        )

    for _ in range(200):
        active_features = rng.sample(range(8), 3)
        weights = {i: compute_weight(i) for i in [*active_features, 8]}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - (0 in active_features)
        for i, w in weights.items():
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / config.alpha * w
            )
            n[i] += gradient**2
        learner.learn(np.array(active_features), 0 in active_features)
    expected = {i: compute_weight(i) for i in range(9) if compute_weight(i)}
    assert dict(zip(*learner.model(), strict=True)) == pytest.approx(expected, abs=1e-3)


def test_sparse_model_learns_unigrams_and_skip_grams(spark):
    rng = random.Random(2)
    phrase_labels = {
        "Grak!": 1,
        "zub {} vorn": 1,
        "vorn {} zub": 0,
        "zub": 0,
        "vorn": 0,
        "": 0,
    }
    examples = [rng.choice(list(phrase_labels)) for _ in range(1500)]
    docs = [
        (
            n,
            " ".join(
                [*corpora.words(rng, 20), phrase.format(n), *corpora.words(rng, 20)]
            ),
        )
        for n, phrase in enumerate(examples)
    ]
    labels = [(n, phrase_labels[phrase]) for n, phrase in enumerate(examples[:1200])]
    labels += [(None, 1), (1300, None), (1301, 7), *labels[:9]]
    train_dfs = corpora.table(spark, [*docs, (5, None)]), corpora.table(
        spark, labels, LABELS_SCHEMA
    )
    model = train_toxicity(*train_dfs, shard_rows=700)
    assert len(model.weights) < 500
    retrained_model = train_toxicity(
        train_dfs[0].repartition(5), train_dfs[1], shard_rows=700
    )
    assert np.array_equal(model.weights, retrained_model.weights)

    edge_case_rows = [
        (None, None),
        (-1, ""),
        (-2, "plain " * 300_000 + "grak"),
        (-1, ""),
    ]
    test_df = corpora.table(spark, docs[1200:] + edge_case_rows).withColumn(
        "score", lit("own")
    )
    scored = {row.doc_id: row for row in score_toxicity(test_df, model).collect()}
    assert [scored[n].predicted for n in range(1200, 1500)] == [
        phrase_labels[e] for e in examples[1200:]
    ]
    assert 0 < scored[None].score == scored[-1].score < 0.3 < scored[-2].score <= 1
    non_toxic_rows = drop_toxic(test_df, model).collect()
    assert {row.doc_id for row in non_toxic_rows} == {
        n for n, row in scored.items() if not row.predicted
    }
    assert {row.score for row in non_toxic_rows} == {"own"}


def test_model_is_accurate_on_held_out_documents(spark, sample_dir):
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert len(scored) == len(read_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 4 == 2) for n, row in scored.items()
    )
    labels = [
        row for row in read_rows(sample_dir, "labels") if scored[row["doc_id"]].held_out
    ]
    assert (
        np.mean([scored[row["doc_id"]].predicted == row["toxic"] for row in labels])
        > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs_df, labels_df = (
        load(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(held_out(labels_df.doc_id), 1 - labels_df.toxic).otherwise(
        labels_df.toxic
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    base_model, flipped_model = (
        stages.fit_toxicity_model(spark, docs_df, d)
        for d in (sample_dir, str(tmp_path))
    )
    assert np.array_equal(base_model.weights, flipped_model.weights)


def test_empty_tables(spark):
    docs_df = corpora.table(spark, [(1, "text")])
    model = train_toxicity(docs_df, corpora.table(spark, [], LABELS_SCHEMA))
    assert [row.score for row in score_toxicity(docs_df, model).collect()] == [0]
    assert score_toxicity(corpora.table(spark, []), model).collect() == []
