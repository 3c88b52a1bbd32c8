"""Blocking signatures: similar long titles always share one, and unrelated titles rarely do.

N-grams are hashed into ``p`` gram partitions. Of any ``2 * p + 1`` shared n-grams, three fall into
the same partition, and the first ``2 * p + 1`` lie in a prefix of both titles' sorted n-grams. The
signatures are therefore the same-partition triples in a title's prefix (Wang et al., SIGMOD 2016).
``p`` grows with the probing title, which keeps the signature count proportional to its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    shiftright,
    when,
)

_EPSILON = 1e-9


def min_overlap(size: Column, similarity: Column | float) -> Column:
    """Return how many n-grams a title of this size must share to reach ``similarity``."""
    return ceil(size * similarity - _EPSILON).cast("int")


def num_gram_partitions(size: Column, threshold: float) -> Column:
    """Return a probing title's gram partition count: a power of two, or null if it is too short."""
    max_partitions = shiftright(min_overlap(size, threshold) - 1, 1)
    return when(
        max_partitions > 0, F.pow(2, length(F.bin(max_partitions)) - 1).cast("int")
    )


def generate_signatures(
    gram_sets: DataFrame, num_partitions: Column, overlap: Column
) -> DataFrame:
    """Return one row per gram set and ``signature``, assuming matches share ``overlap`` n-grams."""
    prefix_length = greatest(F.size("grams") - overlap + 2 * num_partitions + 1, lit(0))
    prefixes = gram_sets.withColumns(
        {"parts": num_partitions, "grams": F.slice("grams", 1, prefix_length)}
    )
    partition_grams = expr("filter(grams, gram -> pmod(hash(gram), parts) = class)")
    triple_hashes = expr(
        """flatten(transform(grams, (third, k) -> flatten(transform(slice(grams, 1, k),
            (second, j) -> transform(slice(grams, 1, j),
                first -> xxhash64(parts, first, second, third))))))"""
    )
    gram_partitions = prefixes.withColumn(
        "class", explode(sequence(lit(0), col("parts") - 1))
    )
    signatures = gram_partitions.withColumn("grams", partition_grams).withColumn(
        "signature", explode(triple_hashes)
    )
    return signatures.drop("grams", "parts", "class")
