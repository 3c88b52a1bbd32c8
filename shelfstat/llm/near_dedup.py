"""Near-duplicate detection: circulant MinHash, LSH, exact verification, connected components.

Buckets are never truncated or expanded into all their pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Every node is compared with one pivot per bucket, which resolves almost all buckets.
3. A bucket that still spans several components is partitioned into tiles. Within a tile, a bitmap
   filter prunes pairs that cannot be similar, and each node selects its top candidates from other
   components. This repeats with a growing limit until no bucket has candidate pairs left.

As a result, every pair that shares a bucket is verified, proven dissimilar, or already connected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)

from shelfstat.llm import arrays
from shelfstat.llm.frames import (
    DOCUMENT_KEY,
    wrap_with_document_key,
    checkpoint_and_cleanup,
    unwrap_rows,
)
from shelfstat.llm.minhash import MinHash, SignatureGenerator
from shelfstat.scaling.components import connected_components
from shelfstat.scaling.hot_keys import HotKeys
from shelfstat.scaling.joins import join_lookup, shuffle_join_lookup
from shelfstat.sources.scratch import Measured

_SKETCH_SCHEMA = """doc_id bigint, id bigint, version bigint,
    n_shingles bigint, digest binary, buckets array<bigint>"""


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_nodes: int = 512,
) -> DataFrame:
    """Group near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component of similar documents, and
    ``kept`` is true if that is the row's own id. ``tile_nodes`` bounds memory use and does not
    affect the result.

    Texts that are null or have no words never match; all others are processed in full. Rows that
    share an id are separate documents, and duplicate rows get identical results. Null ids sort
    last, so ``component_id`` is null only if the component has no other id. Other columns are
    ignored; empty input returns no rows.
    """
    grouped = _assign_duplicate_groups(
        wrap_with_document_key(docs, id_col, text_col),
        minhash,
        id_col,
        text_col,
        tile_nodes,
    )
    is_kept = (col("id") == col("leader.id")).alias("kept")
    component_id = col("leader.doc_id").alias("component_id")
    return grouped.select("doc_id", "n_shingles", component_id, is_kept)


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_nodes: int = 512,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by :func:`find_near_duplicates`.

    The row with the smallest id is kept, with ties broken by the lowest text hash.
    """
    keyed_docs = wrap_with_document_key(docs, id_col, text_col)
    grouped = _assign_duplicate_groups(
        keyed_docs, minhash, id_col, text_col, tile_nodes
    ).filter("n_shingles > 0")
    is_leader = (col("id") == col("leader.id")) & (
        col("version") == col("leader.version")
    )
    key_counts = grouped.groupBy(*DOCUMENT_KEY, is_leader.alias("leads")).count()
    duplicates = checkpoint_and_cleanup(
        key_counts.filter("count > 1 OR NOT leads"), repeated=count_if("leads")
    )
    flagged = shuffle_join_lookup(keyed_docs, duplicates.frame, DOCUMENT_KEY)
    deduplicated = flagged.filter("leads IS NULL")
    if duplicates.metrics["repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged.filter("leads").dropDuplicates(DOCUMENT_KEY)
        )
    return unwrap_rows(deduplicated, {})


def _assign_duplicate_groups(
    keyed_docs: DataFrame, minhash: MinHash, id_col: str, text_col: str, tile_nodes: int
) -> DataFrame:
    """Return a narrow row per document, with ``leader`` identifying its group's first document."""
    texts = keyed_docs.select(
        col("row")[id_col].cast("long").alias("doc_id"),
        *DOCUMENT_KEY,
        col("row")[text_col].cast("binary").alias("content"),
    )
    raw_sketches = texts.mapInArrow(partial(_compute_sketches, minhash), _SKETCH_SCHEMA)
    sketches = checkpoint_and_cleanup(
        raw_sketches.withColumn("row_no", monotonically_increasing_id())
    ).frame
    duplicate_digests = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row_no").alias("node"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    nodes = join_lookup(sketches, duplicate_digests, ["digest"]).withColumn(
        "node", coalesce("node", "row_no")
    )
    unique_nodes = nodes.filter("node = row_no AND n_shingles > 0")

    doc_key = struct(*DOCUMENT_KEY, "doc_id")
    assigned = join_lookup(
        nodes,
        _find_connected_components(unique_nodes, texts, minhash, tile_nodes),
        ["node"],
    ).select(
        "doc_id",
        *DOCUMENT_KEY,
        "n_shingles",
        coalesce("component", "node").alias("component"),
    )
    assigned = checkpoint_and_cleanup(assigned).frame
    leaders = assigned.groupBy("component").agg(
        F.min(doc_key).alias("leader"), count("*").alias("n")
    )
    with_leader = join_lookup(
        assigned, leaders.filter("n > 1").drop("n"), ["component"]
    )
    return with_leader.withColumn("leader", coalesce("leader", doc_key))


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, tile_nodes: int
) -> Measured:
    members = _bucket_members(nodes, tile_nodes)
    candidate_keys = nodes.select("node", *DOCUMENT_KEY, "n_shingles")
    candidate_keys = join_lookup(
        candidate_keys, members.select("node").distinct(), ["node"], "inner"
    )
    candidates = shuffle_join_lookup(
        texts, candidate_keys, DOCUMENT_KEY, "inner"
    ).dropDuplicates(DOCUMENT_KEY)
    candidates = checkpoint_and_cleanup(
        candidates.select("node", "n_shingles", "content")
    ).frame
    schema = "node bigint, n_shingles bigint, parity binary"
    parities = checkpoint_and_cleanup(
        candidates.mapInArrow(partial(_compute_parities, minhash), schema)
    )

    pivot_pairs = members.filter("node != pivot").select(
        "node", col("pivot").alias("other")
    )
    edges = _verify_pairs(pivot_pairs, candidates, minhash)
    components = checkpoint_and_cleanup(connected_components(edges, "node", "other"))
    # A pivot has already been compared with every node in its bucket, unless the bucket was split.
    members = members.filter("split OR (node != pivot AND size > 2)").select(
        "bucket", "node"
    )
    max_pairs = 4
    while True:
        tiles = _build_tiles(members, components, parities, tile_nodes)
        candidate_pairs = _generate_candidate_pairs(tiles, minhash.percent, max_pairs)
        if candidate_pairs.rows:
            edges = edges.union(
                _verify_pairs(candidate_pairs.frame, candidates, minhash)
            )
            components = checkpoint_and_cleanup(
                connected_components(edges, "node", "other")
            )
        if not candidate_pairs.metrics["more"]:
            return components
        pending_buckets = (
            candidate_pairs.frame.filter("more").select("bucket").distinct()
        )
        members = join_lookup(members, pending_buckets, ["bucket"], "inner")
        max_pairs = 16 * max_pairs


def _bucket_members(nodes: DataFrame, tile_nodes: int) -> DataFrame:
    """Return nodes that may share a bucket, with their pivots. ``split`` flags salted hot buckets."""
    banded = nodes.select("node", explode("buckets").alias("bucket"))
    hot_keys = HotKeys(banded, ["bucket"], limit=16 * tile_nodes)
    salted_window = Window.partitionBy(
        "bucket", pmod(F.hash("node", "bucket"), hot_keys.tasks())
    )
    members = banded.select(
        "*",
        F.min("node").over(salted_window).alias("pivot"),
        count("*").over(salted_window).alias("size"),
        hot_keys.contains().alias("split"),
    )
    return checkpoint_and_cleanup(members.filter("size > 1 OR split")).frame


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs = pairs.select("node", "other")
    left = candidates.select("node", col("content").alias("left"))
    right = candidates.select(col("node").alias("other"), col("content").alias("right"))
    with_left = shuffle_join_lookup(
        pairs.distinct(), left, ["node"], "inner", HotKeys(pairs, ["node"])
    )
    text_pairs = shuffle_join_lookup(
        with_left, right, ["other"], "inner", HotKeys(pairs, ["other"])
    )
    return checkpoint_and_cleanup(
        text_pairs.mapInArrow(
            partial(_filter_similar_pairs, minhash), "node bigint, other bigint"
        )
    ).frame


def _build_tiles(
    members: DataFrame, components: Measured, parities: Measured, tile_nodes: int
) -> DataFrame:
    """Partition each bucket's comparisons into tiles.

    Nodes outside the bucket's largest component are queries (``seeks``), and all nodes are targets
    (``sought``).
    """
    assigned = join_lookup(members, components, ["node"])
    assigned = assigned.withColumn("component", coalesce("component", "node"))
    grids = (
        assigned.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("largest"),
            ceil((F.sum("count") - F.max("count")) / tile_nodes).alias("height"),
            ceil(F.sum("count") / tile_nodes).alias("width"),
        )
        .filter("height > 0")
    )
    assigned = join_lookup(
        assigned, grids, ["bucket"], "inner", HotKeys(members, ["bucket"])
    )
    assigned = join_lookup(assigned, parities, ["node"], hot=HotKeys(members, ["node"]))
    height = col("height")
    width = col("width")
    tile = col("tile")
    row = pmod(F.hash("node"), height)
    column = pmod(F.hash("node"), width)
    is_query = col("component") != col("largest")
    column_tiles = sequence(column, height * width - 1, width)
    row_tiles = sequence(row * width, (row + 1) * width - 1)
    tiles = when(is_query, array_union(column_tiles, row_tiles)).otherwise(column_tiles)
    return assigned.withColumn("tile", explode(tiles)).select(
        *("bucket", "tile", "node", "component", "n_shingles", "parity"),
        (is_query & (floor(tile / width) == row)).alias("seeks"),
        (tile % width == column).alias("sought"),
    )


def _generate_candidate_pairs(
    tiles: DataFrame, threshold_pct: int, max_pairs: int
) -> Measured:
    """Return up to ``max_pairs`` pairs per tile and query node; ``more`` flags truncation."""
    candidate_pairs = tiles.groupBy("bucket", "tile").applyInArrow(
        lambda tile: _top_candidate_pairs(tile, threshold_pct, max_pairs),
        "bucket bigint, node bigint, other bigint, more boolean",
    )
    return checkpoint_and_cleanup(candidate_pairs, more=count_if("more"))


def _top_candidate_pairs(
    tile: pa.Table, threshold_pct: int, max_pairs: int
) -> pa.Table:
    node, component, n_shingles, is_query, is_target = (
        tile[name].to_numpy()
        for name in ("node", "component", "n_shingles", "seeks", "sought")
    )
    parity = arrays.Texts.of(tile["parity"].combine_chunks()).data
    hamming = np.zeros((is_query.sum(), is_target.sum()), np.int32)
    for word in parity.view(np.uint64).reshape(len(node), -1).T:
        hamming += np.bitwise_count(word[is_query, None] ^ word[is_target])
    total_shingles = n_shingles[is_query, None] + n_shingles[is_target]
    is_candidate = 100 * (total_shingles - hamming) >= threshold_pct * (
        total_shingles + hamming
    )
    is_candidate &= component[is_query, None] != component[is_target]

    query_idx, target_idx = np.nonzero(is_candidate)
    target_idx = target_idx[np.lexsort((hamming[query_idx, target_idx], query_idx))]
    selected = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < max_pairs
    )
    endpoints = (
        node[is_query][query_idx[selected]],
        node[is_target][target_idx[selected]],
    )
    return pa.table(
        {
            "bucket": np.full(selected.sum(), tile["bucket"][0].as_py()),
            "node": np.maximum(*endpoints),
            "other": np.minimum(*endpoints),
            "more": is_candidate.sum(axis=1)[query_idx[selected]] > max_pairs,
        }
    )


def _compute_sketches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    signature_generator = SignatureGenerator(minhash)
    for chunk in arrays.iter_chunks(batches, "content"):
        ids = {name: chunk[name] for name in ("doc_id", *DOCUMENT_KEY)}
        yield pa.record_batch(ids | signature_generator.sketch(chunk["content"]))


def _compute_parities(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, "content"):
        parities = minhash.parities(chunk["content"])
        yield chunk.drop_columns("content").append_column("parity", parities)


def _filter_similar_pairs(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(arrays.iter_chunks(batches, "left"), "right"):
        yield chunk.select(["node", "other"]).filter(
            minhash.similar(chunk["left"], chunk["right"])
        )
