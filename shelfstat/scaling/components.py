"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from shelfstat import settings
from shelfstat.scaling.hot_keys import HotKeys
from shelfstat.scaling.joins import join_lookup
from shelfstat.sources.scratch import Measured, checkpoint


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, component`` for every bigint node with an edge to another node.

    ``component`` is the ID of a representative node in the component. Each iteration merges every
    node into its lowest-hash neighbour. This removes a constant fraction of the nodes regardless
    of topology, so even a long chain converges in O(log n) iterations. Once the edge count is low
    enough, a single task finishes with union-find to avoid a long tail of small iterations.
    """
    edges = _distinct_edges(edges_df, src_col, dst_col)
    parent_maps: list[Measured] = []
    while edges.rows > settings.group_rows(edges_df.sparkSession):
        parent_maps.append(_assign_parents(edges.frame, seed=len(parent_maps)))
        edges = _contract_edges(edges.frame, parent_maps[-1])

    components_df = _run_local_union_find(edges.frame)
    for parent_map in reversed(parent_maps):
        parent_components_df = components_df.withColumnRenamed("node", "parent")
        components_df = join_lookup(
            parent_map.frame, parent_components_df, ["parent"]
        ).select("node", coalesce("component", "parent").alias("component"))
    return components_df


def _distinct_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> Measured:
    non_loop_df = edges_df.filter(col(src_col) != col(dst_col))
    canonical_df = non_loop_df.select(
        least(src_col, dst_col).alias("node"), greatest(src_col, dst_col).alias("other")
    )
    return checkpoint(canonical_df.distinct())


def _assign_parents(edges_df: DataFrame, seed: int) -> Measured:
    def node_hash(col_name: str) -> Column:
        return xxhash64(lit(seed), col_name)

    candidate = when(node_hash("node") < node_hash("other"), col("node")).otherwise(
        col("other")
    )
    candidates_df = edges_df.select(
        candidate.alias("offer"), array("node", "other").alias("ends")
    )
    candidates_df = candidates_df.select("offer", explode("ends").alias("node"))
    parent = min_by("offer", node_hash("offer"))
    return checkpoint(candidates_df.groupBy("node").agg(parent.alias("parent")))


def _contract_edges(edges_df: DataFrame, parent_map: Measured) -> Measured:
    dst_node = col("other").alias("node")
    src_mapped_df = join_lookup(edges_df, parent_map, ["node"]).select(
        col("parent").alias("merged"), dst_node
    )
    contracted_df = join_lookup(
        src_mapped_df,
        parent_map,
        ["node"],
        hot=HotKeys(edges_df.select(dst_node), ["node"]),
    )
    return _distinct_edges(contracted_df, "merged", "parent")


def _run_local_union_find(edges_df: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for src, dst in zip(*batch.to_pydict().values(), strict=True):
                parents[find_root(src)] = find_root(dst)
        if parents:
            yield pa.record_batch(
                {"node": list(parents), "component": list(map(find_root, parents))}
            )

    return edges_df.coalesce(1).mapInArrow(union_find, "node bigint, component bigint")
