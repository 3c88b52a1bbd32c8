"""Entity resolution: group records of the same work across URL and title changes."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, when, xxhash64

from shelfstat.functions.books import known_author
from shelfstat.functions.text import stripped_or_null
from shelfstat.scaling.components import connected_components
from shelfstat.scaling.hot_keys import HotKeys, rows_per_task_limit
from shelfstat.scaling.joins import join_lookup
from shelfstat.sources.scratch import checkpoint

# Process the wider key first so that its columns are shuffled only once.
_ANCHOR_KEYS = {"work_anchor": ["title", "author"], "url_anchor": ["url"]}


def group_book_editions(raw: DataFrame) -> DataFrame:
    """Group records that are transitively linked by URL, or by title and author.

    Returns ``seq, group_seq, group_size``. To avoid pairwise links, records with the same URL share
    an anchor (their minimum ``seq``), as do records with the same title and author. Only a record
    whose two anchors differ adds an edge, which keeps the graph far smaller than the table.
    """
    records = raw.select(
        "seq",
        stripped_or_null("url").alias("url"),
        stripped_or_null("title").alias("title"),
        known_author().alias("author"),
    )
    hot_key_threshold = rows_per_task_limit(records)
    linked = records
    for anchor_col, keys in _ANCHOR_KEYS.items():
        has_shared_key = _has_complete_key(keys) & (col("copies") > 1)
        linked = (
            _with_anchors(linked, records, keys, hot_key_threshold)
            .withColumn(anchor_col, when(has_shared_key, col("anchor")))
            .drop(*keys, "anchor", "copies")
        )
    anchors = checkpoint(linked).frame

    nodes = anchors.select("seq", coalesce(*_ANCHOR_KEYS, "seq").alias("node"))
    labeled = join_lookup(nodes, connected_components(anchors, *_ANCHOR_KEYS), ["node"])
    members = checkpoint(
        labeled.selectExpr("seq", "coalesce(component, node) AS component")
    ).frame
    groups = _with_anchors(members, members, ["component"], hot_key_threshold)
    return groups.selectExpr("seq", "anchor AS group_seq", "copies AS group_size")


def _with_anchors(
    df: DataFrame, source: DataFrame, keys: Sequence[str], hot_key_threshold: int
) -> DataFrame:
    """Add the :func:`_compute_anchors` columns to rows with non-null ``keys``, in one shuffle.

    Rows with a hot key or a null key column are salted across all tasks. Hot keys, whose number is
    bounded, are aggregated separately from ``source``, which has the same ``seq`` and keys but is
    cheap to read.
    """
    hot_keys = HotKeys(source, keys, hot_key_threshold)
    salt = when(hot_keys.contains() | ~_has_complete_key(keys), F.hash("seq"))
    salted = df.withColumn("salt", salt).repartition(*keys, "salt")
    # URLs share a common prefix, so sorting by a hash first is faster.
    key_window = Window.partitionBy(xxhash64(*keys, "salt"), *keys, "salt")
    windowed = salted.withColumns(
        {
            "seen_anchor": F.min("seq").over(key_window),
            "seen_copies": count("*").over(key_window),
        }
    )
    return join_lookup(
        windowed,
        _compute_anchors(source.filter(hot_keys.contains()), keys),
        keys,
        hot=hot_keys,
    ).select(
        *df.columns,
        coalesce("anchor", "seen_anchor").alias("anchor"),
        coalesce("copies", "seen_copies").alias("copies"),
    )


def _compute_anchors(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum ``seq`` (``anchor``) and row count (``copies``) per fully non-null key."""
    by_key = records.filter(_has_complete_key(keys)).groupBy(*keys)
    return by_key.agg(F.min("seq").alias("anchor"), count("*").alias("copies"))


def _has_complete_key(keys: Sequence[str]) -> Column:
    return reduce(and_, map(isnotnull, keys))
