"""Predict a book's category from its title, author and publisher using a decision list.

Each feature (an author, a publisher or a character bigram of the title) maps to its most frequent
tag, and a book's highest-confidence feature determines the prediction (Yarowsky, ACL 1994). The
model is a table with one row per feature, so it scales with the catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from shelfstat.functions.books import known_author
from shelfstat.functions.text import stripped_or_null, title_grams
from shelfstat.models.holdout import is_held_out
from shelfstat.scaling.joins import join_lookup


def fit_category_model(books: DataFrame) -> DataFrame:
    """Fit the decision list ``clue, guess, reliability`` on tagged books outside the holdout set.

    ``clue`` is the feature and ``guess`` its most frequent tag. ``reliability`` is that tag's share
    of the feature's books, smoothed by adding one to the denominator. This favours features with
    both high precision and high support.
    """
    counts_df = (
        books.filter(_dataset_split() == "train")
        .select("tag", explode(_category_features()).alias("clue"))
        .groupBy("clue", "tag")
        .count()
    )
    return counts_df.groupBy("clue").agg(
        max_by("tag", struct("count", "tag")).alias("guess"),
        (F.max("count") / (F.sum("count") + 1)).alias("reliability"),
    )


def predict_categories(books: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``seq, subset, tag, predicted_tag``. Predictions are null only for an empty model."""
    features_df = books.select(
        "seq", "tag", explode(_category_features()).alias("clue")
    )
    return (
        join_lookup(features_df, model, ["clue"])
        .groupBy("seq", "tag")
        .agg(max_by("guess", struct("reliability", "guess")).alias("predicted_tag"))
        .select("seq", _dataset_split().alias("subset"), "tag", "predicted_tag")
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute classification accuracy on the holdout set."""
    is_correct = col("predicted_tag").eqNullSafe(col("tag"))
    return predictions.filter(col("subset") == "held_out").agg(
        count("*").alias("held_out_books"),
        avg(is_correct.cast("int")).alias("accuracy"),
    )


def _dataset_split() -> Column:
    return (
        when(isnull("tag"), "untagged")
        .when(is_held_out(), "held_out")
        .otherwise("train")
    )


def _category_features() -> Column:
    """Return a book's features, including a constant one as a majority-class fallback."""
    base_features = array(
        lit("any book"),
        concat(known_author(), lit(" as author")),
        concat(stripped_or_null("publisher"), lit(" as publisher")),
    )
    return concat(array_compact(base_features), title_grams(coalesce("title", lit(""))))
