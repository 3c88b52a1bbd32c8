"""Parallel record splitting for multiline CSV files that are too large for one task.

A task reading a block of lines cannot tell whether the block starts inside a quoted cell. Each
line therefore gets a state transition (the ``move`` column): whether it ends inside quotes when it
starts outside them, and when it starts inside. Composing the transitions within each block and
then across a file's blocks resolves the starting state of every line. The lines of each record are
then concatenated.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    ifnull,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from shelfstat import settings
from shelfstat.scaling.joins import join_lookup
from shelfstat.scaling.ordering import running_totals
from shelfstat.sources.csv_records import BLOCK_KEYS, has_unclosed_quote
from shelfstat.sources.scratch import checkpoint

_LINE_COLUMNS = [*BLOCK_KEYS, "line_id", "text"]
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def reassemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into the same records as ``split_records``, ordered within each block."""
    annotated = _with_quote_states(lines)
    is_complete = ~col("begins_inside") & ~col("ends_inside")
    fragments = annotated.filter(~is_complete).select(
        *_LINE_COLUMNS, expr("int(NOT ends_inside) AS ends")
    )
    fragments = running_totals(
        fragments, ["source_file"], ["block_start", "line_id"], ["ends"]
    ).frame
    is_closed = col("ends_before") < col("ends_total")

    sorted_lines = sort_array(collect_list(struct("block_start", "line_id", "text")))
    multi_line_records = (
        fragments.filter(is_closed)
        .groupBy("source_file", "ends_before")
        .agg(
            sorted_lines[0].block_start.alias("block_start"),
            sorted_lines[0].line_id.alias("line_id"),
            array_join(sorted_lines.text, "\n").alias("text"),
        )
    )
    single_line_records = (
        annotated.filter(is_complete)
        .select(_LINE_COLUMNS)
        .union(fragments.filter(~is_closed).select(_LINE_COLUMNS))
    )
    records = single_line_records.union(multi_line_records.select(_LINE_COLUMNS))
    return (
        records.repartition(*BLOCK_KEYS)
        .sortWithinPartitions(*BLOCK_KEYS, "line_id")
        .drop("line_id")
    )


def _with_quote_states(lines: DataFrame) -> DataFrame:
    text = col("text")
    transition_cols = {
        "line_id": monotonically_increasing_id(),
        "move": array(
            has_unclosed_quote(text), has_unclosed_quote(concat(lit('"'), text))
        ),
    }
    block_window = Window.partitionBy(*BLOCK_KEYS).orderBy("line_id")
    # Blocks are hash-partitioned, so many of them are needed to balance the load across tasks.
    min_partitions = str(8 * settings.shuffle_partitions(lines.sparkSession))
    with settings.defaults(lines.sparkSession, {_MIN_PARTITIONS_KEY: min_partitions}):
        composed = checkpoint(
            _compose_transitions(lines.withColumns(transition_cols), block_window)
        ).frame

    blocks = composed.groupBy(*BLOCK_KEYS).agg(max_by("after", "line_id").alias("move"))
    blocks = _compose_transitions(
        blocks, Window.partitionBy("source_file").orderBy("block_start")
    )
    entry_states = blocks.select(
        *BLOCK_KEYS, col("before")[0].cast("int").alias("entry")
    )
    state_cols = {
        "begins_inside": get("before", "entry"),
        "ends_inside": get("after", "entry"),
    }
    return join_lookup(composed, entry_states, BLOCK_KEYS).withColumns(state_cols)


def _compose_transitions(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add cumulative transitions: ``before`` excludes the current row and ``after`` includes it.

    A transition preserves, toggles or resets the quote state. The current state is therefore the
    last reset value, or the initial state if there was no reset, flipped once per later toggle.
    """
    from_outside = col("move")[0]
    from_inside = col("move")[1]
    with_parity = df.withColumn(
        "odd", count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    reset_state = when(from_outside == from_inside, from_outside != col("odd"))
    last_reset_state = last(reset_state, ignorenulls=True).over(window)

    def resolve_state(initial_state: bool) -> Column:
        return coalesce(last_reset_state, lit(initial_state)) != col("odd")

    composed = with_parity.withColumn(
        "after", array(resolve_state(False), resolve_state(True))
    )
    return composed.withColumn(
        "before", ifnull(lag("after").over(window), lit([False, True]))
    )
