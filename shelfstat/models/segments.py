"""Segment books by rating, popularity, age and price using k-means clustering."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    log,
    log1p,
    max_by,
    sqrt,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from shelfstat.sources.scratch import checkpoint

FEATURE_COLUMNS = ("rating", "log_votes", "pub_year", "log_price")

_CONVERGENCE_RATIO = 0.98
_MAX_REFINEMENT_STEPS = 200


@dataclass(frozen=True)
class Segmentation:
    """Cluster assignments and per-cluster summaries.

    ``members`` holds ``seq, segment, distance``; ``segments`` holds each one's size and centroid.
    """

    members: DataFrame
    segments: DataFrame


def standardized_points(books: DataFrame) -> DataFrame:
    """Return ``seq`` and the four features as z-scores. Nulls and constant features become 0."""
    price = col("price")
    features_df = books.select(
        "seq",
        "rating",
        log("rating_people").alias("log_votes"),
        col("pub_year").cast("double"),
        when((price >= 0) & (price < float("inf")), log1p(price)).alias("log_price"),
    )
    stats = features_df.agg(
        *(
            struct(avg(c), when(F.min(c) < F.max(c), stddev_samp(c)))
            for c in FEATURE_COLUMNS
        )
    ).first()
    z_scores = {
        feature: zeroifnull((col(feature) - mean) / stddev) if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(FEATURE_COLUMNS, stats, strict=True)
    }
    return features_df.withColumns(z_scores)


def segment_books(books: DataFrame, k: int = 8, seed: int = 1) -> Segmentation:
    """Cluster the books into ``k`` segments, capped at the number of distinct points.

    A book's ``distance`` is the Euclidean distance to the actual mean of its segment's members.
    """
    checkpointed = checkpoint(standardized_points(books))
    points_df = checkpointed.frame
    if checkpointed.rows:
        features_df = points_df.select(
            array_to_vector(array(*FEATURE_COLUMNS)).alias("features")
        )
        # The block solver fails if there are fewer than k distinct points.
        model = KMeans(k=k, seed=seed, tol=0.02, solver="row").fit(features_df)
        centres, means = _refine_centres(points_df, np.array(model.clusterCenters()), k)
    else:
        centres = means = np.zeros((1, len(FEATURE_COLUMNS)))

    assigned_df = points_df.withColumn("segment", _nearest_centre_index(centres))
    distance = sqrt(_squared_distances(means)[col("segment")])
    return Segmentation(
        members=assigned_df.select("seq", "segment", distance.alias("distance")),
        segments=assigned_df.groupBy("segment").agg(
            count("*").alias("books"), *(avg(c).alias(c) for c in FEATURE_COLUMNS)
        ),
    )


def _refine_centres(
    points_df: DataFrame, centres: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the refined cluster centres and the mean of the points assigned to each.

    With many duplicate points, MLlib may return too few or empty clusters. These are reseeded with
    the points farthest from any centre, then Lloyd iterations run until few assignments change.
    """
    for _ in range(_MAX_REFINEMENT_STEPS):
        means_df = points_df.groupBy(
            _nearest_centre_index(centres).alias("segment")
        ).avg(*FEATURE_COLUMNS)
        nonempty_clusters = np.array(sorted(means_df.collect()))
        centres = centres[nonempty_clusters[:, 0].astype(int)]
        means = nonempty_clusters[:, 1:]
        min_sq_dist = array_min(_squared_distances(centres))
        unchanged_ratio, farthest = points_df.agg(
            avg(
                (_nearest_centre_index(centres) == _nearest_centre_index(means)).cast(
                    "int"
                )
            ),
            struct(
                F.max(min_sq_dist), *(max_by(c, min_sq_dist) for c in FEATURE_COLUMNS)
            ),
        ).first()
        if len(centres) < k and farthest[0] > 1e-24:
            centres = np.vstack([centres, farthest[1:]])
        elif unchanged_ratio < _CONVERGENCE_RATIO:
            centres = means
        else:
            return centres, means
    raise RuntimeError(f"The segments did not settle in {_MAX_REFINEMENT_STEPS} steps.")


def _squared_distances(centres: np.ndarray) -> Column:
    def build_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"pow({c} - ({coord!r}D), 2)"
            for c, coord in zip(FEATURE_COLUMNS, centre, strict=True)
        )

    return array(*(expr(build_distance_sql(centre)) for centre in centres.tolist()))


def _nearest_centre_index(centres: np.ndarray) -> Column:
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
