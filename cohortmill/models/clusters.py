"""K-means clustering of travelers by searches, bookings, email opens and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.models.features import (
    MEASURES,
    max_value_aggregates,
    filter_identified_profiles,
)
from cohortmill.runtime import create_local_df, materialize


def behaviour_clusters(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each traveler's `cluster` and `distance` to its centroid, using standardized log-scaled measures."""
    clustered = _with_cluster(
        _standardize_measures(profiles).withColumn("point", F.array(*MEASURES)),
        num_clusters,
        seed,
    )
    centroids = clustered.groupBy("cluster").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in MEASURES]
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in MEASURES)
    )
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "traveler_id", "cluster", distance.alias("distance")
    )


def _with_cluster(travelers: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Cluster by `point`. With at most `num_clusters` distinct points, each gets its own cluster.

    Travelers with no activity all share one point. Training on weighted distinct points is cheaper and
    prevents that point from being sampled repeatedly as an initial centroid.
    """
    weighted_points = materialize(travelers.groupBy("point").count())
    sample_points = weighted_points.select("point").take(num_clusters + 1)
    if len(sample_points) <= num_clusters:
        assignments = [
            (point, cluster_id)
            for cluster_id, (point,) in enumerate(sorted(sample_points))
        ]
        cluster_lookup = create_local_df(
            travelers.sparkSession, assignments, "point array<double>, cluster int"
        )
        return travelers.join(F.broadcast(cluster_lookup), "point")
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=30, tol=0.01, initSteps=3, weightCol="count"
    )
    features = array_to_vector(F.col("point"))
    model = kmeans.setPredictionCol("cluster").fit(
        weighted_points.withColumn("features", features)
    )
    return model.transform(travelers.withColumn("features", features))


def _standardize_measures(profiles: DataFrame) -> DataFrame:
    max_measures = (
        filter_identified_profiles(profiles)
        .groupBy("traveler_id")
        .agg(*max_value_aggregates(MEASURES))
    )
    log_measures = materialize(
        max_measures.withColumns({name: F.log1p(name) for name in MEASURES})
    )
    stats = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in MEASURES
    ]
    return log_measures.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                MEASURES, log_measures.agg(*stats).first(), strict=True
            )
        }
    )
