"""Jobs that train a model on the catalog, save it and apply it."""

from pyspark.sql import SparkSession

from shelfstat import schemas
from shelfstat.models import category, rating, segments
from shelfstat.models.effects import EffectsModel
from shelfstat.plans.result import JobResult, finish_job, collect_report_rows
from shelfstat.sources.tables import read_table, replace_table, overwrite_tables


def predict_rating(
    spark: SparkSession, catalog: str, output: str, tolerance: float = rating.TOLERANCE
) -> JobResult:
    """Write a rating ``model`` and its ``predictions``; report its error on held-out books."""
    books = read_table(spark, catalog, schemas.BOOKS)
    rating.fit_rating_model(books, tolerance=tolerance).save(f"{output}/model")
    model = EffectsModel.load(spark, f"{output}/model")
    predictions = replace_table(
        rating.predict_ratings(books, model), f"{output}/predictions"
    )
    [metrics] = collect_report_rows(rating.held_out_error(predictions, model.mean))
    return finish_job("predict-rating", predictions, **metrics)


def predict_category(spark: SparkSession, catalog: str, output: str) -> JobResult:
    """Write a category ``model`` and its ``predictions``; report its accuracy on held-out books."""
    books = read_table(spark, catalog, schemas.BOOKS)
    model = replace_table(category.fit_category_model(books), f"{output}/model")
    predictions = replace_table(
        category.predict_categories(books, model), f"{output}/predictions"
    )
    [metrics] = collect_report_rows(category.held_out_accuracy(predictions))
    return finish_job("predict-category", predictions, **metrics)


def segment_books(spark: SparkSession, catalog: str, output: str) -> JobResult:
    """Write each book's segment to ``members``, and segment sizes and centroids to ``segments``."""
    segmentation = segments.segment_books(read_table(spark, catalog, schemas.BOOKS))
    tables = overwrite_tables(
        {"members": segmentation.members, "segments": segmentation.segments}, output
    )
    return finish_job(
        "segment", tables["members"], segments=collect_report_rows(tables["segments"])
    )
