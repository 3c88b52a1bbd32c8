"""Bin packing of pieces into training sequences by minimum bin slack (Gupta and Ho, 1999).

The packing plan is computed from the histogram of piece lengths, which has at most ``capacity``
entries regardless of corpus size. Each piece is then assigned a slot by its rank among the pieces
of the same length.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    rpad,
    shiftright,
    struct,
    when,
)

from shelfstat import settings
from shelfstat.functions.columns import row_hash
from shelfstat.llm.frames import named, checkpoint_and_cleanup, unwrap_rows, wrap_rows
from shelfstat.llm.tokenizing import ID_TYPE
from shelfstat.scaling.joins import join_lookup
from shelfstat.scaling.ordering import sum_preceding

MAX_PHASES = 64

_SLOT_FIELDS = (
    "phase length first_rank end_rank first_sequence per_sequence first_offset".split()
)
_SLICE_KEY = ["phase", "length", "slice"]


def pack_pieces(
    pieces: DataFrame, capacity: int, phase_col: str | None = None
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in it.

    Input columns with those two names are replaced; all others are preserved. If ``phase_col`` is
    set, each sequence holds pieces of a single phase and sequences are numbered in phase order, so
    packing preserves the curriculum. Phases range from 0 to :data:`MAX_PHASES` (exclusive), and a
    null phase is treated as 0.

    Pieces of equal length are ranked by row hash, so the result is deterministic. Duplicate rows
    each get a slot. Rows whose length is null or outside 1 to ``capacity`` get nulls in both
    columns. Empty input returns no rows.
    """
    phase = coalesce(named(phase_col), lit(0)) if phase_col else lit(0)
    slice_bits = settings.shuffle_partitions(pieces.sparkSession).bit_length()
    length = coalesce(col("length").cast("long"), lit(0))
    wrapped = wrap_rows(
        pieces, phase=phase.cast("long"), length=length, draw=row_hash(pieces)
    )
    wrapped = checkpoint_and_cleanup(wrapped).frame.withColumn(
        "slice", shiftright("draw", 64 - slice_bits)
    )

    counts = checkpoint_and_cleanup(wrapped.groupBy(*_SLICE_KEY).count()).frame
    rank_offset = sum_preceding(
        "count", Window.partitionBy("phase", "length").orderBy("slice")
    )
    with_rank_offset = join_lookup(
        wrapped, counts.select(*_SLICE_KEY, rank_offset.alias("earlier")), _SLICE_KEY
    )
    rank_in_slice = (
        row_number().over(Window.partitionBy(*_SLICE_KEY).orderBy("draw")) - 1
    )
    ranked = with_rank_offset.withColumn("rank", col("earlier") + rank_in_slice).alias(
        "piece"
    )

    join_condition = expr("""piece.phase = slot.phase AND piece.length = slot.length
        AND rank >= first_rank AND rank < end_rank""")
    joined = ranked.join(
        broadcast(_build_slots(counts, capacity).alias("slot")), join_condition, "left"
    )
    output_columns = {
        "sequence_id": expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        "offset": expr(
            "first_offset + (rank - first_rank) % per_sequence * piece.length"
        ),
    }
    return unwrap_rows(joined, output_columns)


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into ``sequence_id, n_tokens, lengths, ids``.

    ``lengths`` lists the piece lengths in order, for building attention masks. ``ids`` is padded
    to ``capacity`` unless the token count is a power of two.
    """
    pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.length").alias("lengths"),
        padded.alias("ids"),
    )


def plan_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns that cover ``counts``, each with the number of sequences it fills.

    A pattern is a multiset of lengths. It starts with the longest remaining piece, which is the
    hardest to place, and is filled as close to ``capacity`` as the remaining pieces allow.
    """
    remaining, lengths = dict(counts), sorted(counts)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = solve_subset_sum(lengths, remaining, capacity - longest) + Counter(
            [longest]
        )
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, repeats


def solve_subset_sum(
    lengths: Sequence[int], counts: Mapping[int, int], capacity: int
) -> Counter:
    """Return the multiset of ``lengths`` (sorted ascending) with the largest sum up to ``capacity``.

    Bit ``s`` of ``reachable`` is set if some subset sums to ``s``. Long pieces are tried first, so
    an exact fit saves the short ones, which are needed to fill gaps in later sequences.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        history.append((length, reachable))
        available = min(counts[length], capacity // length)
        batch_size = 1
        while available > 0:
            reachable |= (
                reachable << min(batch_size, available) * length & capacity_mask
            )
            available = available - batch_size
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _build_slots(counts: DataFrame, capacity: int) -> DataFrame:
    """Build one row per pattern and length. Row count scales with ``capacity``, not corpus size."""
    valid_counts = counts.filter(col("length").between(1, capacity))
    totals = (
        valid_counts.groupBy("phase", "length")
        .sum("count")
        .limit(MAX_PHASES * capacity + 1)
    )
    histograms = defaultdict(dict)
    for phase, length, count in totals.collect():
        if not 0 <= phase < MAX_PHASES:
            raise ValueError(f"Phases must be from 0 to {MAX_PHASES - 1}, not {phase}.")
        histograms[phase][length] = count

    slots, sequence_id = [], 0
    for phase in sorted(histograms):
        ranks = Counter()
        for pattern, repeats in plan_patterns(histograms[phase], capacity):
            offset = 0
            for length, count in sorted(pattern.items(), reverse=True):
                end_rank = ranks[length] + count * repeats
                slots.append(
                    (phase, length, ranks[length], end_rank, sequence_id, count, offset)
                )
                ranks[length], offset = end_rank, offset + count * length
            sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
    return counts.sparkSession.createDataFrame(pa.table(list(columns), _SLOT_FIELDS))
