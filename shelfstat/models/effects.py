"""Estimate the additive effects of categorical factors on a target using ridge regression.

A factor such as the author has a cardinality that grows with the catalog. MLlib would hold all its
coefficients in one vector on every node, so the normal equations are built and solved as tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfstat.functions.books import known_author
from shelfstat.functions.text import stripped_or_null
from shelfstat.scaling.hot_keys import HotKeys
from shelfstat.scaling.joins import join_lookup
from shelfstat.scaling.linear import solve
from shelfstat.sources.scratch import Measured, checkpoint


@dataclass(frozen=True)
class EffectsModel:
    """A global ``mean`` and one ``factor, member, book_count, effect`` row per factor level."""

    mean: float
    factors: Sequence[str]
    effects: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with one column per factor. Unseen levels contribute zero."""
        levels = _checkpoint_members(self.effects, self.factors)
        joined_df = _join_members(df, levels, self.factors, "effect")
        effects = (zeroifnull(f"{factor}_effect") for factor in self.factors)
        return joined_df.select(
            *df.columns, sum(effects, lit(self.mean)).alias("prediction")
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        self.effects.write.parquet(f"{path}/effects", mode="overwrite")
        header_df = self.effects.sparkSession.range(0, 1, numPartitions=1).select(
            lit(self.mean).alias("mean"), lit(list(self.factors)).alias("factors")
        )
        header_df.write.parquet(f"{path}/header", mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EffectsModel":
        """Load a saved model from ``path``."""
        mean, factors = spark.read.parquet(f"{path}/header").first()
        return cls(mean, factors, spark.read.parquet(f"{path}/effects"))


def catalog_factors() -> dict[str, Column]:
    """Map each factor to an expression for a book's level, which is null if missing."""
    return {
        "tag": stripped_or_null("tag"),
        "publisher": stripped_or_null("publisher"),
        "author": known_author(),
    }


def adjusted_rating_effects(
    books: DataFrame, penalty: float = 10, tolerance: float = 0.0005
) -> DataFrame:
    """Estimate each tag, author and publisher effect on ratings, controlling for the other two."""
    factors = catalog_factors()
    model = fit_effects(
        books.withColumns(factors), list(factors), "rating", penalty, tolerance
    )
    return model.effects


def fit_effects(
    df: DataFrame,
    factors: Sequence[str],
    target_col: str,
    penalty: float,
    tolerance: float,
) -> EffectsModel:
    """Minimise the squared residuals plus ``penalty`` times the squared effects.

    Requires at least two factors. Converges when every effect is within ``tolerance`` of its
    optimum with all other effects held fixed.
    """
    group_stats = checkpoint(
        df.groupBy(*factors).agg(
            count(target_col).alias("books"), F.sum(target_col).alias("total")
        ),
        mean=try_divide(F.sum("total"), F.sum("books")),
    )
    mean = group_stats.metrics["mean"] or 0.0
    equations_df = (
        group_stats.frame.unpivot(["books", "total"], list(factors), "factor", "member")
        .filter(isnotnull("member"))
        .groupBy("factor", "member")
        .agg(
            F.sum("books").alias("book_count"),
            (F.sum("books") + float(penalty)).alias("diagonal"),
            (F.sum("total") - mean * F.sum("books")).alias("target"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    levels = _checkpoint_members(equations_df, factors)

    id_pairs = [f"{left}_id, {right}_id" for left, right in combinations(factors, 2)]
    cooccurrence_df = (
        _join_members(group_stats.frame, levels, factors, "id")
        .selectExpr(
            f"stack({len(id_pairs)}, {', '.join(id_pairs)}) AS (id, other)", "books"
        )
        .dropna()
        .groupBy("id", "other")
        .agg(F.sum("books").alias("value"))
    )
    solution_df = solve(levels, checkpoint(cooccurrence_df).frame, tolerance)
    effects_df = levels.frame.join(solution_df, "id").select(
        "factor", "member", "book_count", col("solution").alias("effect")
    )
    return EffectsModel(mean, factors, effects_df)


def _checkpoint_members(levels_df: DataFrame, factors: Sequence[str]) -> Measured:
    """Checkpoint the factor levels, recording the row count and bytes of each factor's lookup."""

    def build_size_metrics(factor: str) -> Column:
        row_bytes = when(col("factor") == factor, octet_length("member") + 16)
        return struct(count(row_bytes), zeroifnull(F.sum(row_bytes)))

    return checkpoint(
        levels_df, **{factor: build_size_metrics(factor) for factor in factors}
    )


def _join_members(
    df: DataFrame, levels: Measured, factors: Sequence[str], column: str
) -> DataFrame:
    """Add ``<factor>_<column>`` with one join per factor, so small factors avoid a shuffle."""
    joined_df = df
    for factor in factors:
        factor_df = levels.frame.filter(col("factor") == factor)
        lookup_df = factor_df.selectExpr(
            f"member AS {factor}", f"{column} AS {factor}_{column}"
        )
        measured_lookup = Measured(lookup_df, *levels.metrics[factor], metrics={})
        joined_df = join_lookup(
            joined_df, measured_lookup, [factor], hot=HotKeys(df, [factor])
        )
    return joined_df
