"""Tests for correctness and skew handling in the scaling utilities."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    percentile,
    sort_array,
    spark_partition_id,
)

from shelfstat import settings
from shelfstat.scaling.components import connected_components
from shelfstat.scaling.concurrency import run_concurrently
from shelfstat.scaling.joins import join_lookup, prefilter_by_keys
from shelfstat.scaling.linear import solve
from shelfstat.scaling.ordering import exact_quantiles, running_totals
from shelfstat.sources import scratch
from tests import brute_force
from tests.compare import assert_same_rows, get_physical_plan, rows

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with 50% null keys, lowering limits so that group is too big for a task."""
    limits = {
        settings.GROUP_ROWS: "1000",
        settings.BROADCAST_BYTES: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings.defaults(spark, limits):
        yield spark.range(0, ROWS, 1, 8).selectExpr(
            "id", "if(id % 2 = 0, NULL, id % 1000) AS key"
        )


def largest_task_share(df):
    partition_ids = [
        row[-1] for row in rows(df.withColumn("task", spark_partition_id()))
    ]
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed):
    def get_join_plan(text_length):
        lookup_df = spark.range(2).selectExpr(
            "id AS key", f"repeat('x', {text_length}) AS text"
        )
        return get_physical_plan(join_lookup(skewed, lookup_df, ["key"]))

    assert "BroadcastHashJoin" in get_join_plan(text_length=10)
    assert "Broadcast" not in get_join_plan(text_length=100)


@pytest.mark.parametrize(
    "holder", ["map(1, array(@))", "map(@, 1)", "@::variant", "named_struct('a`b', @)"]
)
def test_nested_strings_count_toward_broadcast_limit(spark, skewed, holder):
    lookup_df = spark.range(1).selectExpr(
        "id AS key", holder.replace("@", "repeat('x', 200)") + " v"
    )
    assert 200 < scratch.checkpoint(lookup_df).size < 300
    assert "Broadcast" not in get_physical_plan(join_lookup(skewed, lookup_df, ["key"]))


def test_salting_supports_special_column_names_and_complex_types(skewed):
    extra_columns = (
        "map(id, 1) AS `a.b`",
        "struct(id::variant) AS `c``d`",
        "struct() AS nothing",
    )
    complex_df = scratch.checkpoint(skewed.selectExpr("key", *extra_columns)).frame
    joined_df = join_lookup(complex_df, skewed.groupBy("key").count(), ["key"])
    assert joined_df.columns == ["key", "a.b", "c`d", "nothing", "count"]
    assert joined_df.count() == ROWS
    assert largest_task_share(joined_df.select("count")) < 0.25


def test_join_spreads_hot_key_across_partitions(skewed):
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    expected = [
        (n, n % 1000, 30) if n % 2 else (n, None, ROWS // 2) for n in range(ROWS)
    ]
    assert_same_rows(joined_df, expected)
    assert largest_task_share(joined_df) < 0.25


def test_join_spreads_duplicate_rows_across_partitions(spark, skewed):
    duplicates_df = spark.range(0, ROWS, numPartitions=64).selectExpr("7L AS id")
    joined_df = join_lookup(duplicates_df, spark.range(1000), ["id"], "left_semi")
    assert joined_df.count() == ROWS
    assert largest_task_share(joined_df) < 0.4


def test_prefilter_applies_only_when_key_hashes_fit_broadcast_limit(spark, skewed):
    assert (
        prefilter_by_keys(skewed, scratch.checkpoint(spark.range(12)), ["id"]).count()
        == 12
    )
    assert (
        prefilter_by_keys(skewed, scratch.checkpoint(spark.range(13)), ["id"]) is skewed
    )


def test_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same types"):
        join_lookup(skewed, spark.range(2).selectExpr("int(id) AS key"), ["key"])


def test_running_totals_spread_skewed_group_across_partitions(skewed):
    totals_df = running_totals(skewed, ["key"], [desc("id")], ["id"]).frame
    pdf = skewed.toPandas().sort_values("id", ascending=False)
    groups = pdf.groupby("key", dropna=False).id
    expected = zip(
        pdf.id, groups.cumsum() - pdf.id, groups.transform("sum"), strict=True
    )
    assert_same_rows(totals_df.select("id", "id_before", "id_total"), expected)
    assert largest_task_share(totals_df) < 0.25


def test_exact_quantiles_match_spark_percentile(skewed):
    values_df = skewed.selectExpr("key", "double(hash(id) % 5000) AS value")
    quantiles = {"least": 0.0, "third": 1 / 3, "most": 1.0}
    expected_df = values_df.groupBy("key").agg(
        *(percentile("value", q) for q in quantiles.values())
    )
    assert_same_rows(
        exact_quantiles(values_df, ["key"], "value", quantiles), rows(expected_df)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, skewed):
    edges = [(n, n + 1) for n in range(3000)] + [(-1, -n) for n in range(2, 3000)]
    edges += np.random.default_rng(1).integers(10_000, 14_000, (2000, 2)).tolist()
    edges = [(a, b) for a, b in edges if a != b]
    result_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    components = dict(
        rows(result_df.groupBy("component").agg(sort_array(collect_list("node"))))
    )
    expected = brute_force.find_components([a for a, _ in edges], edges)
    assert sorted(components.values()) == sorted(map(sorted, expected))
    assert all(label in nodes for label, nodes in components.items())


def test_solver_matches_numpy(spark):
    rng = np.random.default_rng(2)
    factor = rng.normal(size=(20, 5))
    target = rng.normal(size=5)
    matrix = (factor.T @ factor).tolist()
    unknowns = [(i, matrix[i][i], target[i].item()) for i in range(5)]
    off_diagonal = [(i, j, matrix[i][j]) for i in range(5) for j in range(i)]
    solution_df = solve(
        scratch.checkpoint(
            spark.createDataFrame(unknowns, ["id", "diagonal", "target"])
        ),
        spark.createDataFrame(off_diagonal, ["id", "other", "value"]),
        tolerance=1e-12,
    )
    assert_same_rows(solution_df, enumerate(np.linalg.solve(matrix, target)))


def test_reliable_checkpoint_is_written_to_shared_directory(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR))
    existing_paths = set(checkpoint_dir.glob("*/rdd-*"))
    df = spark.range(10).selectExpr("array('ab', 'c') AS a", "id")
    result = scratch.checkpoint(df, top=F.max("id"))
    assert (result.rows, result.size, result.metrics) == (
        10,
        10 * (4 * 8 + 3),
        {"top": 9},
    )
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_paths) == 1


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def stage_file():
        return Path(
            scratch.stage_as_parquet(spark.range(1))
            .frame.inputFiles()[0]
            .removeprefix("file://")
        )

    unscoped_path = stage_file()
    with scratch.scratch_scope(spark):
        scoped_paths = [
            stage_file(),
            run_concurrently(spark, {"step": stage_file})["step"],
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists()
    assert not any(path.exists() for path in scoped_paths)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "table")
