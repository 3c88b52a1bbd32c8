"""Mix data sources using weights that change over the course of training.

A source's schedule defines its weight at evenly spaced points from the start (0) to the end (1) of
training, with linear interpolation in between. Its integral is the source's token demand. The total
integral determines the source's share of the budget. The inverse of the cumulative integral maps
each token to a point in training, which is the position of the document containing that token.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfstat import settings
from shelfstat.llm.frames import named, checkpoint_and_cleanup, unwrap_rows, wrap_rows
from shelfstat.scaling.joins import join_lookup
from shelfstat.scaling.ordering import running_totals, sum_preceding

# The weights start equal and diverge, averaging 1, 2 and 3 over the full run.
DIVERGING_SCHEDULES = ((2.0, 1.0, 0.0), (2.0, 2.0, 2.0), (2.0, 3.0, 4.0))


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def assign_round_robin_schedules(
    docs: DataFrame,
    cycle: Sequence[Sequence[float]] = DIVERGING_SCHEDULES,
    source_col: str = "source",
) -> DataFrame:
    """Return ``source, weights``, assigning the schedules in ``cycle`` round-robin.

    Sources are ordered by code point, nulls last.
    """
    sources_df = (
        docs.select(named(source_col).alias("source"))
        .distinct()
        .withColumn("n", lit(1))
    )
    ranked_df = running_totals(sources_df, [], [asc_nulls_last("source")], ["n"]).frame
    schedules = lit([list(map(float, weights)) for weights in cycle])
    schedule_index = (col("n_before") % len(cycle)).cast("int")
    return ranked_df.select("source", get(schedules, schedule_index).alias("weights"))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add ``size, source_size, target, taken`` and ``positions`` to every row.

    The total budget is ``budget`` times the corpus size. Each ``target`` is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources by
    weight. Each source is cycled through in hash order of the ``identity`` columns, and a document
    is sampled if its midpoint falls within the target, so the sampled total is within half a
    document of the target. ``positions`` holds the training position (0 to 1) of each occurrence.
    ``size`` defaults to the word count of ``text``.

    Output columns overwrite input columns of the same name. Null is treated as its own source, and
    sources without a schedule are not sampled. If a source has several schedules, the maximum is
    used. Null or negative weights count as 0. Null or empty texts have size 0 and are never
    sampled; long texts are not truncated. Rows are not deduplicated by id. The result is
    deterministic, and empty input returns no rows.
    """
    sort_hash = xxhash64(lit(seed), *map(named, identity))
    size = (
        word_count(col("text")) if size is None else greatest(size.cast("long"), lit(0))
    )
    wrapped_df = wrap_rows(docs, source=named(source_col), size=size, draw=sort_hash)
    # Slice by hash range so that the sum over a skewed source is spread across many tasks.
    slice_bits = (4 * settings.shuffle_partitions(docs.sparkSession)).bit_length()
    wrapped_df = wrapped_df.withColumn("slice", shiftright("draw", 64 - slice_bits))

    slice_sizes_df = checkpoint_and_cleanup(
        wrapped_df.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    ).frame
    sources_df = slice_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    slice_offset = sum_preceding("size", Window.partitionBy("source").orderBy("slice"))
    offsets_df = slice_sizes_df.select("source", "slice", slice_offset.alias("earlier"))
    offsets_df = join_lookup(
        offsets_df,
        _compute_source_targets(sources_df, schedules, budget, max_epochs),
        ["source"],
    )

    offset_in_slice = sum_preceding(
        "size", Window.partitionBy("source", "slice").orderBy("draw", "size")
    )
    midpoint = col("earlier") + offset_in_slice + col("size") / 2
    wrapped_df = join_lookup(wrapped_df, offsets_df, ["source", "slice"]).withColumn(
        "middle", midpoint
    )
    epochs = ceil((col("target") - col("middle")) / col("source_size"))
    wrapped_df = wrapped_df.withColumn(
        "uses", when(col("size") > 0, epochs).otherwise(0)
    )

    def compute_position(epoch: Column) -> Column:
        return _inverse_demand_cdf(
            (epoch * col("source_size") + col("middle")) / col("target")
        )

    epoch_indices = F.slice(sequence(lit(0), "uses"), 1, col("uses").cast("int"))
    output_cols = {name: name for name in ("size", "source_size", "target")}
    output_cols |= {
        "taken": col("size") * col("uses"),
        "positions": transform(epoch_indices, compute_position),
    }
    return unwrap_rows(wrapped_df, output_cols)


def training_order(plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Explode the plan to one row per document occurrence, range-sorted by ``position`` and id."""
    exploded_df = plan.withColumn("position", explode("positions")).drop("positions")
    return exploded_df.orderBy("position", named(id_col))


def _compute_source_targets(
    sources: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add ``target``, ``weights`` and ``demand`` (the cumulative integral at each weight)."""
    schedules_df = schedules.groupBy("source").agg(
        F.max("weights").cast("array<double>").alias("given")
    )
    weights = transform("given", lambda weight: greatest(weight, lit(0.0)))
    constant_weights = array_repeat(coalesce(get(weights, 0), lit(0.0)), 2)
    demand = expr(
        """aggregate(sequence(1, size(weights) - 1), array(0D), (sums, i) -> array_append(
            sums, sums[i - 1] + (weights[i - 1] + weights[i]) / 2 / (size(weights) - 1)))"""
    )
    weighted_sources = (
        join_lookup(sources, schedules_df, ["source"])
        .withColumn(
            "weights", when(F.size("given") > 1, weights).otherwise(constant_weights)
        )
        .withColumn("demand", demand)
        .withColumn("weight", element_at("demand", -1))
        .withColumn("limit", col("source_size") * max_epochs)
    )
    weighted_sources = checkpoint_and_cleanup(
        weighted_sources, corpus=coalesce(F.sum("source_size"), lit(0))
    )

    # Water-filling: sources reach their caps in this order. The budget per unit of weight grows as
    # each capped source is removed, up to the first uncapped one, so the final value is the max.
    saturation_order = [col("limit") / col("weight"), "source"]
    totals = running_totals(
        weighted_sources.frame.filter("weight > 0"),
        [],
        saturation_order,
        ["limit", "weight"],
    )
    remaining_budget = budget * weighted_sources.metrics["corpus"] - col("limit_before")
    remaining_weight = greatest(col("weight_total") - col("weight_before"), "weight")
    budget_per_weight = (
        totals.frame.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = least(
        col("limit").cast("double"), col("weight") * budget_per_weight
    ).alias("target")
    return weighted_sources.frame.select(
        "source", "source_size", "weights", "demand", target
    )


def _inverse_demand_cdf(fraction: Column) -> Column:
    """Map a fraction of demand to a training position by solving a quadratic within one segment."""
    weights = col("weights")
    demand = col("demand")
    n_segments = F.size("weights") - 1
    target_demand = fraction * element_at(demand, -1)
    segment = (
        least(F.size(F.filter(demand, lambda x: x <= target_demand)), n_segments) - 1
    )
    area = (target_demand - demand[segment]) * n_segments
    start_weight = weights[segment]
    end_weight_squared = (
        start_weight * start_weight + 2 * (weights[segment + 1] - start_weight) * area
    )
    segment_fraction = try_divide(
        2 * area, start_weight + sqrt(greatest(end_weight_squared, lit(0.0)))
    )
    return (segment + coalesce(segment_fraction, lit(0.0))) / n_segments
