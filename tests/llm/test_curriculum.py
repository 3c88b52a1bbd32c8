"""Tests for curriculum mixing against iterative redistribution and numerical integration."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfstat.llm import queries
from shelfstat.llm.curriculum import (
    assign_round_robin_schedules,
    plan_curriculum,
    training_order,
)
from tests.compare import get_physical_plan
from tests.llm import corpora
from tests.odd_data import read_rows

SCHEMA = "doc_id bigint, text string, source string"


def redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: 1 + i % 3 for i, source in enumerate(sources)}, {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name, share in shares.items()
            if share > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_source_mix(docs, plan_by_id):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc_id, text, source in docs:
        size = len((text or "").encode().split())
        assert plan_by_id[doc_id].size == size and plan_by_id[doc_id].taken <= 3 * size
        source_sizes[source] += size
        sampled_sizes[source] += plan_by_id[doc_id].taken
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = redistributed_targets(source_sizes)
    for doc_id, _, source in docs:
        assert plan_by_id[doc_id].source_size == source_sizes[source]
        assert plan_by_id[doc_id].target == pytest.approx(targets[source])
        assert (
            abs(sampled_sizes[source] - targets[source])
            <= max_doc_sizes[source] / 2 + 1e-6
        )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_sources_reach_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 400
        + ["Z"] * 3
        + ["é"] * 45
        + [None] * 90
        + ["😀"] * 20
        + ["\uffff"] * 60
    )
    docs = [(n, "w\t" * rng.randrange(40), source) for n, source in enumerate(sources)]
    docs += [(None, "w " * 20_000, "hot"), (-1, None, "wordless"), (-2, " ", "")]
    docs_df = corpora.table(spark, docs, SCHEMA)
    plans = [
        {
            row.doc_id: row
            for row in plan_curriculum(df, assign_round_robin_schedules(df)).collect()
        }
        for df in (docs_df, docs_df.repartition(5))
    ]
    assert_source_mix(docs, plans[0])
    assert plans[0] == plans[1]


def test_curriculum_mix_on_sample_documents(spark, sample_dir):
    mix_df = queries.curriculum_mix(spark, sample_dir)
    docs = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_rows(sample_dir, "documents")
    ]
    assert_source_mix(docs, {row.doc_id: row for row in mix_df.collect()})
    assert "text#" not in get_physical_plan(mix_df)


def test_training_order_follows_source_schedules(spark):
    schedules = {
        "early": [4.0, 0.0, 0.0],
        "peak": [0.0, 3.0, 3.0, 0.0],
        "flat": [1.0],
        "off": None,
    }
    docs = [
        (n, "a b", source) for source in [*schedules, "unlisted"] for n in range(400)
    ]
    schedules_df = spark.createDataFrame(
        schedules.items(), "source string, weights array<double>"
    )
    plan_df = plan_curriculum(corpora.table(spark, docs * 2, SCHEMA), schedules_df)
    ordered_rows = training_order(plan_df).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert Counter(row.source for row in ordered_rows) == {
        "early": 1000,
        "peak": 2000,
        "flat": 1000,
    }
    midpoints = (np.arange(10_000) + 0.5) / 10_000
    for source in ("early", "peak", "flat"):
        weights = np.interp(
            midpoints, np.linspace(0, 1, len(schedules[source])), schedules[source]
        )
        for cutoff in (0.1, 0.4, 0.5, 0.9):
            count = sum(
                row.source == source and row.position < cutoff for row in ordered_rows
            )
            assert count == pytest.approx(weights[midpoints < cutoff].sum() / 10, abs=1)


def test_empty_table(spark):
    docs_df = corpora.table(spark, [], SCHEMA)
    assert (
        training_order(
            plan_curriculum(docs_df, assign_round_robin_schedules(docs_df))
        ).collect()
        == []
    )
