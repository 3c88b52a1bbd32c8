"""Data quality audits of raw data: duplicate conflicts, tag overlap, bad values and type drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from shelfstat.functions.numbers import (
    INTEGER_PATTERN,
    coerce_number,
    extract_price,
    extract_year,
)
from shelfstat.functions.text import stripped_or_null
from shelfstat.operators.cleaning import DEFAULT_RULES, CleaningRules
from shelfstat.operators.dedup import filter_keyed_records
from shelfstat.scaling.grouping import group_by_key
from shelfstat.schemas import CLEAN_COLUMNS, RAW_FIELDS

DESCRIPTIVE_FIELDS = tuple(name for name in RAW_FIELDS if name not in ("tag", "url"))

# Cell types from narrowest to widest, and the declared types of the numeric columns.
CELL_TYPES = ("empty", "integer", "double", "string")
DECLARED_TYPES = {
    "pub_year": "integer",
    "price": "double",
    "rating": "double",
    "rating_people": "integer",
}


def duplicate_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return books whose duplicate records conflict, listing the fields in ``conflict_fields``.

    A field conflicts when its min and max differ. This keeps only two values per book and field
    instead of collecting all distinct values. Blank values are ignored.
    """
    stripped_df = filter_keyed_records(raw_df).withColumns(
        {f: stripped_or_null(f) for f in DESCRIPTIVE_FIELDS}
    )
    conflicts = [when(F.min(name) != F.max(name), name) for name in DESCRIPTIVE_FIELDS]
    books_df = group_by_key(stripped_df, ["book_key"]).agg(
        count("*").alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        concat_ws(",", *conflicts).alias("conflict_fields"),
    )
    return books_df.filter(col("conflict_fields") != "").drop("key_hash")


def category_overlap(raw_df: DataFrame) -> DataFrame:
    """Return the shared book count, tag sizes and Jaccard index for each overlapping pair of tags.

    Books are pre-aggregated by distinct tag set. Only those sets are exploded into tag pairs, so
    the exploded row count depends on the distinct tag sets rather than on the number of books.
    """
    tag_sets_df = _tags_per_book(raw_df).groupBy("tags").count()
    tags_from_index = F.slice("tags", col("index") + 1, size("tags"))
    pair_counts_df = (
        tag_sets_df.select("*", posexplode("tags").alias("index", "tag_a"))
        .select("tag_a", "count", explode(tags_from_index).alias("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("count").alias("shared_books"))
    )
    # A tag's largest overlap is with itself, so the window max is its total book count.
    tag_sizes = {
        "books_a": F.max("shared_books").over(Window.partitionBy("tag_a")),
        "books_b": F.max("shared_books").over(Window.partitionBy("tag_b")),
    }
    union_size = col("books_a") + col("books_b") - col("shared_books")
    return (
        pair_counts_df.withColumns(tag_sizes)
        .filter(col("tag_a") != col("tag_b"))
        .withColumn("jaccard", col("shared_books") / union_size)
    )


def category_attribution(raw_df: DataFrame) -> DataFrame:
    """Count books per tag under all-tags, first-tag, exclusive and fractional attribution."""
    book_tags_df = _tags_per_book(raw_df).select(
        "first_tag", size("tags").alias("tag_count"), explode("tags").alias("tag")
    )
    return book_tags_df.groupBy("tag").agg(
        count("*").alias("listed_books"),
        count_if(col("tag") == col("first_tag")).alias("credited_books"),
        count_if(col("tag_count") == 1).alias("exclusive_books"),
        F.sum(1 / col("tag_count")).alias("fair_share"),
    )


def field_quality_by_category(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the ``missing``, ``unusable`` and ``usable`` values per tag and raw field.

    All fields are counted in a single aggregation, and only the aggregated result is unpivoted.
    """
    presence_checks = {
        name: stripped_or_null(name).isNotNull()
        for name in (*DESCRIPTIVE_FIELDS, "url")
    }
    validity_checks = presence_checks | {
        "pub_date": extract_year("pub_date").isNotNull(),
        "price": extract_price("price").isNotNull(),
        "rating": coerce_number("rating").between(rules.min_rating, rules.max_rating),
        "rating_people": coerce_number("rating_people").isNotNull(),
    }
    flags_df = raw_df.select(
        "tag",
        *(flag.alias(f"{name}_present") for name, flag in presence_checks.items()),
        *(flag.alias(f"{name}_usable") for name, flag in validity_checks.items()),
    )
    total = count("*")

    def build_quality_metrics(name: str) -> Column:
        present_count = count_if(f"{name}_present")
        usable_count = count_if(f"{name}_usable")
        return struct(
            lit(name).alias("field_name"),
            total.alias("total"),
            (total - present_count).alias("missing"),
            (present_count - usable_count).alias("unusable"),
            usable_count.alias("usable"),
        )

    field_metrics = array(*map(build_quality_metrics, presence_checks)).alias("fields")
    return flags_df.groupBy("tag").agg(field_metrics).select("tag", inline("fields"))


def infer_csv_types(csv_df: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in each cleaned CSV export, and flag type drift.

    A column drifts when its inferred type is wider than declared, as with years like '2012.0'.
    """

    def get_type_rank(cell: Column) -> Column:
        return (
            when(cell.isNull(), CELL_TYPES.index("empty"))
            .when(cell.rlike(INTEGER_PATTERN), CELL_TYPES.index("integer"))
            .when(coerce_number(cell).isNotNull(), CELL_TYPES.index("double"))
            .otherwise(CELL_TYPES.index("string"))
        )

    def profile_column(name: str) -> Column:
        max_type_rank = F.max(get_type_rank(col(name)))
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("filled"),
            get(lit(list(CELL_TYPES)), max_type_rank).alias("inferred_type"),
            (
                max_type_rank > CELL_TYPES.index(DECLARED_TYPES.get(name, "string"))
            ).alias("drift"),
        )

    column_profiles = array(*map(profile_column, CLEAN_COLUMNS)).alias("columns")
    file_cols = ["source_file", "file_id"]
    return (
        csv_df.groupBy(*file_cols)
        .agg(column_profiles)
        .select(*file_cols, inline("columns"))
    )


def _tags_per_book(raw_df: DataFrame) -> DataFrame:
    """Return each book's sorted distinct ``tags`` and its ``first_tag``.

    The size of the collected set is bounded by the number of categories.
    """
    return group_by_key(filter_keyed_records(raw_df), ["book_key"]).agg(
        sort_array(collect_set("tag")).alias("tags"),
        min_by("tag", "seq").alias("first_tag"),
    )
