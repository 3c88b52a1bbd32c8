"""Predict a book's rating from its tag, popularity, age, publisher and author."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    sqrt,
    stddev_pop,
)

from shelfstat.models.effects import EffectsModel, catalog_factors, fit_effects
from shelfstat.models.holdout import is_held_out

TOLERANCE = 0.05


def fit_rating_model(
    books: DataFrame, penalty: float = 3, tolerance: float = TOLERANCE
) -> EffectsModel:
    """Fit an additive effects model on the books outside the holdout set.

    Converges when no effect would change by ``tolerance`` times the ratings' standard deviation.
    """
    factors = _factors()
    train_df = books.filter(~is_held_out()).withColumns(factors)
    stddev = train_df.agg(stddev_pop("rating")).first()[0] or 1.0
    return fit_effects(train_df, list(factors), "rating", penalty, tolerance * stddev)


def predict_ratings(books: DataFrame, model: EffectsModel) -> DataFrame:
    """Return ``seq, held_out, rating, predicted_rating``, with predictions clipped to [0, 10]."""
    clipped_prediction = least(greatest("prediction", lit(0.0)), lit(10.0))
    return model.predict(books.withColumns(_factors())).select(
        "seq",
        is_held_out().alias("held_out"),
        "rating",
        clipped_prediction.alias("predicted_rating"),
    )


def held_out_error(predictions: DataFrame, training_mean: float) -> DataFrame:
    """Compute holdout RMSE for the model and for a baseline that predicts the training mean."""

    def rmse(prediction: Column | float) -> Column:
        return sqrt(avg((col("rating") - prediction) ** 2))

    return predictions.filter("held_out").agg(
        count("*").alias("held_out_books"),
        rmse(col("predicted_rating")).alias("rmse"),
        rmse(training_mean).alias("baseline_rmse"),
    )


def _factors() -> dict[str, Column]:
    """Return the catalog factors plus log2 vote-count bins and five-year publication bins."""
    bins = {
        "vote_band": floor(log2("rating_people")).cast("string"),
        "year_band": floor(col("pub_year") / 5).cast("string"),
    }
    return bins | catalog_factors()
