"""Cluster users by their session, page view, cart addition and purchase counts."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import join_dimension
from footfall.operators.star import COUNT_NAMES, Star
from footfall.reports.audience import user_activity
from footfall.runtime import checkpointed, run_concurrently
from footfall.sinks.results import publish

COUNT_COLUMNS = ["session_keys", *COUNT_NAMES.values()]

# K-means converges to a local optimum, so try several seeds and keep the lowest-cost model.
_NUM_RESTARTS = 4


def segment_users(star: Star, output_dir: str, num_segments: int = 5) -> DataFrame:
    """Return each user's activity counts and ``segment``.

    Segment sizes and centroids are written under ``output_dir``.

    Counts are scaled as ln(1 + x) so that a few heavy users do not dominate. Many users have
    identical counts, so k-means runs on the distinct points, weighted by number of users.
    """
    users = checkpointed(user_activity(star)).withColumn(
        "counts", F.struct(*COUNT_COLUMNS)
    )
    log_counts = F.array(*[F.log1p(f"counts.{name}") for name in COUNT_COLUMNS]).alias(
        "point"
    )
    points = users.groupBy("counts").agg(F.count("*").alias("users"), log_counts)
    clustered = _assign_clusters(checkpointed(points.orderBy("counts")), num_segments)
    centroid_columns = [
        (F.sum(F.col("point")[i] * F.col("users")) / F.sum("users")).alias(
            f"log_{name}"
        )
        for i, name in enumerate(COUNT_COLUMNS)
    ]
    summary = clustered.groupBy("segment").agg(
        F.sum("users").alias("users"), *centroid_columns
    )
    publish(summary, f"{output_dir}/segments")
    return join_dimension(users, clustered.select("counts", "segment"), "counts").drop(
        "counts"
    )


def _assign_clusters(points: DataFrame, num_segments: int) -> DataFrame:
    if points.count() <= num_segments:
        return points.withColumn(
            "segment", F.row_number().over(Window.orderBy("counts")) - 1
        )
    vectors = points.withColumn("features", array_to_vector("point"))
    params = {
        "k": num_segments,
        "weightCol": "users",
        "maxIter": 100,
        "tol": 1e-3,
        "solver": "row",
    }
    fit_tasks = [
        partial(KMeans(seed=seed, **params).fit, vectors)
        for seed in range(_NUM_RESTARTS)
    ]
    models = run_concurrently(points.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).withColumnRenamed("prediction", "segment")
