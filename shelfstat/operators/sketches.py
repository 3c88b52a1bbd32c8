"""Approximate aggregations with mergeable sketches, for catalogs where exact ones are too costly.

Each task builds its own sketches. They are merged in two stages, first in groups of a thousand
tasks, so that no single task has to merge all of them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_distinct,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfstat.functions.books import book_key, known_author
from shelfstat.operators.dedup import with_book_key
from shelfstat.scaling.ordering import QUARTILES
from shelfstat.schemas import NUMERIC_COLUMNS

# Gives a rank error of about 0.2% in at most 40 KB.
_KLL_SIZE = 1600
# 2**15 registers give a standard error of about 0.6% in at most 32 KB.
_HLL_PRECISION = 15
# Blocked Bloom filter: a key sets one bit in each 64-bit word of a single block.
_BLOCK_WORDS = tuple(f"word_{index}" for index in range(8))
_MERGE_FAN_IN = 1000


def approx_profile_quartiles(
    books: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Estimate each column's quartiles per tag and ``overall`` in one scan, using KLL sketches."""
    sketches = books.groupBy("tag", _merge_group()).agg(
        *(
            kll_sketch_agg_double(col(c).cast("double"), _KLL_SIZE).alias(c)
            for c in columns
        ),
        *(count(name).alias(f"{name}_count") for name in columns),
    )
    merge_aggs = [
        kll_merge_agg_double(name, _KLL_SIZE).alias(name) for name in columns
    ] + [zeroifnull(F.sum(f"{name}_count")).alias(f"{name}_count") for name in columns]
    per_tag = sketches.groupBy("tag").agg(*merge_aggs).withColumn("overall", lit(False))
    overall = per_tag.agg(*merge_aggs).withColumn("overall", lit(True))

    def estimate_quartiles(name: str) -> Column:
        quartiles = kll_sketch_get_quantile_double(name, lit(list(QUARTILES.values())))
        quartiles_or_null = when(kll_sketch_get_n_double(name) > 0, quartiles)
        return struct(
            lit(name).alias("column_name"),
            col(f"{name}_count").alias("cnt"),
            *(
                quartiles_or_null[index].alias(label)
                for index, label in enumerate(QUARTILES)
            ),
        )

    combined = per_tag.unionByName(overall, allowMissingColumns=True)
    return combined.select(
        "overall", "tag", inline(array(*map(estimate_quartiles, columns)))
    )


def build_distinct_sketches(records: DataFrame) -> DataFrame:
    """Return the raw record count and HyperLogLog sketches of books and authors for each tag."""
    sketches = records.groupBy("tag", _merge_group()).agg(
        count("*").alias("record_count"),
        # Hash the key first, because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64(book_key()), _HLL_PRECISION).alias("books"),
        hll_sketch_agg(known_author(), _HLL_PRECISION).alias("authors"),
    )
    return sketches.groupBy("tag").agg(
        F.sum("record_count").alias("record_count"),
        hll_union_agg("books").alias("books"),
        hll_union_agg("authors").alias("authors"),
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct books and authors per tag and overall (null tag)."""
    estimates = [
        zeroifnull(F.sum("record_count")).alias("record_count"),
        hll_sketch_estimate(hll_union_agg("books")).alias("approx_books"),
        hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors"),
    ]
    per_tag = sketches.groupBy("tag").agg(*estimates)
    return per_tag.unionByName(sketches.agg(*estimates), allowMissingColumns=True)


def approx_frequent_authors(books: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all authors with at least ``min_share`` of the books that have a known author.

    Authors below half that share are never returned. Author rows are not shuffled: each task builds
    a fixed-size frequent-items sketch, whose error is less than a quarter of ``min_share``.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        books.select(known_author().alias("author"))
        .filter(isnotnull("author"))
        .groupBy(_merge_group())
        .agg(
            expr(f"approx_top_k_accumulate(author, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("books"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot merge zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("books").alias("known_books"),
    )
    top_authors = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    estimates = merged.select(
        top_authors.alias("author", "approx_books"), "known_books"
    )
    return estimates.filter(
        col("approx_books") >= 0.75 * min_share * col("known_books")
    )


def key_filter(records: DataFrame, bits_per_record: int = 24) -> DataFrame:
    """Build a Bloom filter of the records' book keys, as a table with one row per 512-bit block.

    The table is built and probed with shuffles, so it never has to fit on one machine. The default
    uses three bytes per record and has a false positive rate of about 1 in 10,000.
    """
    num_blocks = max(
        1, math.ceil(records.count() * bits_per_record / (64 * len(_BLOCK_WORDS)))
    )
    word_aggs = [bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()]
    bloom_filter = (
        with_book_key(records)
        .groupBy(_bloom_block_index(num_blocks).alias("block_no"))
        .agg(*word_aggs)
    )
    return bloom_filter.withColumn("blocks", lit(num_blocks).cast("bigint"))


def filter_new_books(batch: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the books definitely not in ``bloom_filter``, with first seq and occurrence count."""
    size_row = bloom_filter.select("blocks").first()
    books = (
        with_book_key(batch)
        .groupBy("book_key")
        .agg(F.min("seq").alias("first_seq"), count_distinct("seq").alias("sightings"))
    )
    unset_bit_checks = [
        zeroifnull(word).bitwiseAND(mask) == 0
        for word, mask in _bloom_bit_masks().items()
    ]
    return (
        books.withColumn(
            "block_no", _bloom_block_index(size_row.blocks if size_row else 1)
        )
        .join(bloom_filter, "block_no", "left")
        .filter(greatest(*unset_bit_checks))
        .select(*books.columns)
    )


def _merge_group() -> Column:
    return floor(spark_partition_id() / _MERGE_FAN_IN).alias("merge_group")


def _bloom_block_index(num_blocks: int) -> Column:
    return pmod(xxhash64("book_key"), lit(num_blocks))


def _bloom_bit_masks() -> dict[str, Column]:
    """Return the key's one-bit mask per block word, each derived from six bits of a second hash."""
    return {
        word: expr(
            f"shiftleft(1L, int(shiftright(xxhash64(1, book_key), {6 * index}) & 63))"
        )
        for index, word in enumerate(_BLOCK_WORDS)
    }
