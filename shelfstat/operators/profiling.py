"""Data profiling for a catalog: row previews, column statistics and price outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from shelfstat.scaling.joins import join_lookup
from shelfstat.scaling.ordering import QUARTILES, exact_quantiles
from shelfstat.schemas import NUMERIC_COLUMNS, TEXT_COLUMNS


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows ordered by ``seq``."""
    return df.orderBy("seq").limit(n)


def profile_numeric(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""
    numeric = df.select(*(col(name).cast("double") for name in columns))

    def summarize(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("cnt"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("std"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )

    summary = numeric.agg(array(*map(summarize, columns)).alias("all")).select(
        inline("all")
    )
    values = numeric.unpivot([], list(columns), "column_name", "value")
    quartiles = exact_quantiles(values, ["column_name"], "value")
    return summary.join(quartiles, "column_name", "left").select(
        "column_name", "cnt", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def profile_text(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Compute the non-null count, distinct count and mode (smallest value on ties) per column."""
    values = df.unpivot([], list(columns), "column_name", "value").filter(
        isnotnull("value")
    )
    names = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    value_counts = values.groupBy("column_name", "value").count()
    sort_key = when(isnotnull("value"), struct(-col("count"), "value"))
    return (
        value_counts.unionByName(names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum("count")).alias("cnt"),
            count("value").alias("distinct_values"),
            min_by("value", sort_key).alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )


def price_outliers(books: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return books priced more than ``iqr_multiplier`` IQRs outside their category's quartiles."""
    priced = books.select("seq", "tag", "price").filter(isnotnull("price"))
    price = col("price")
    p25 = col("p25")
    p75 = col("p75")
    margin = iqr_multiplier * (p75 - p25)
    side = when(price < p25 - margin, "low").when(price > p75 + margin, "high")
    quartiles = exact_quantiles(priced, ["tag"], "price").drop("p50")
    return (
        join_lookup(priced, quartiles, ["tag"])
        .withColumn("side", side)
        .filter(isnotnull("side"))
    )
