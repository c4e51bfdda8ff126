"""Cluster economies into peer groups with k-means.

Initial centroids are sampled by hashing ids instead of with a random generator, so unlike MLlib's k-means
the result does not depend on how the rows are partitioned. Each iteration is one small aggregation.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    expr,
    lit,
    log,
    nullifzero,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from cyclewatch.indicators import INFLATION, POLICY_RATE, SENTIMENT, UNEMPLOYMENT
from cyclewatch.models.convergence import ConvergenceError
from cyclewatch.sources.scratch import materialize

FEATURES = {
    "mean_unemployment": UNEMPLOYMENT,
    "mean_inflation": INFLATION,
    "mean_rate": POLICY_RATE,
    "mean_sentiment": SENTIMENT,
}
DEFAULT_NUM_CLUSTERS = 4

# K-means has converged when at most this fraction of the economies would be reassigned.
UNSETTLED_SHARE = 0.005
MAX_STEPS = 1000

_SCALED_FEATURE_COLUMNS = [f"scaled_{feature}" for feature in FEATURES]

Centroid = Sequence[float]


def _standardise_features(profiles: DataFrame) -> DataFrame:
    stats = (
        array(avg(feature), when(F.min(feature) < F.max(feature), F.stddev(feature)))
        for feature in FEATURES
    )
    scaled = {
        column: (col(feature) - mean) / stddev if stddev else lit(0.0)
        for column, feature, (mean, stddev) in zip(
            _SCALED_FEATURE_COLUMNS, FEATURES, profiles.agg(*stats).first()
        )
    }
    return profiles.withColumns(scaled)


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    # Pass the centroids as one array literal so every iteration reuses the same generated code.
    terms = " + ".join(
        f"pow({column} - centre[{index}], 2)"
        for index, column in enumerate(_SCALED_FEATURE_COLUMNS)
    )
    return expr(
        f"transform(from_json('{json.dumps(centroids)}', 'array<array<double>>'), centre -> {terms})"
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _seed_centroids(
    points: DataFrame, centroids: list[Centroid], count: int
) -> list[Centroid]:
    """Add centroids by k-means++ sampling until there are `count` or every point is a centroid."""
    while len(centroids) < count:
        weight = array_min(_squared_distances(centroids)) if centroids else lit(1.0)
        uniform = (
            pmod(xxhash64("economy_id", lit(len(centroids))), lit(2**32)) + 0.5
        ) / 2**32
        sampled_point = (
            points.filter(weight > 0)
            .orderBy(weight / log(uniform), "economy_id")
            .first()
        )
        if sampled_point is None:
            break
        centroids = [
            *centroids,
            [sampled_point[column] for column in _SCALED_FEATURE_COLUMNS],
        ]
    return centroids


def _compute_cluster_stats(
    points: DataFrame, centroids: list[Centroid], previous_centroids: list[Centroid]
) -> list[Row]:
    """Return each non-empty cluster's `mean`, `size`, `first_id` and count of newly assigned points (`moved`)."""
    by_cluster = points.withColumn("nearest", _nearest_centroid(centroids)).groupBy(
        "nearest"
    )
    stats = by_cluster.agg(
        array(*map(avg, _SCALED_FEATURE_COLUMNS)).alias("mean"),
        F.count("*").alias("size"),
        F.min("economy_id").alias("first_id"),
        count_if(col("nearest") != _nearest_centroid(previous_centroids)).alias(
            "moved"
        ),
    )
    return sorted(stats.collect())


def _run_kmeans(
    points: DataFrame, centroids: list[Centroid]
) -> tuple[list[Centroid], list[Row]]:
    """Run Lloyd's algorithm. Returns the centroids used for the final assignment, and per-cluster stats."""
    clusters = _compute_cluster_stats(points, centroids, centroids)
    for _ in range(MAX_STEPS):
        next_centroids = _seed_centroids(
            points, [cluster.mean for cluster in clusters], len(centroids)
        )
        next_clusters = _compute_cluster_stats(points, next_centroids, centroids)
        n_reassigned, n_points = (
            sum(cluster[field] for cluster in next_clusters)
            for field in ("moved", "size")
        )
        if (
            len(clusters) == len(centroids)
            and n_reassigned <= UNSETTLED_SHARE * n_points
        ):
            return centroids, clusters
        centroids, clusters = next_centroids, next_clusters
    raise ConvergenceError("clustering", MAX_STEPS)


def cluster_economies(
    dashboard: DataFrame, count: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Return each economy's feature means, its `cluster` and its `distance` from the cluster centroid.

    Features are standardised across the economies that have all four. Clusters are numbered from 1,
    ordered by their minimum economy id.
    """
    means = (
        (F.sum(measure.name) / nullifzero(F.count(measure.name)))
        .cast("double")
        .alias(feature)
        for feature, measure in FEATURES.items()
    )
    profiles = materialize(
        dashboard.groupBy("economy_id").agg(*means).dropna(), "profiles"
    )
    points = _standardise_features(profiles)
    cluster_id = distance = lit(None)
    if initial_centroids := _seed_centroids(points, [], count):
        centroids, clusters = _run_kmeans(points, initial_centroids)
        clusters.sort(key=lambda cluster: cluster.first_id)
        cluster_id = array_position(
            lit([cluster.nearest for cluster in clusters]), _nearest_centroid(centroids)
        )
        distance = sqrt(
            _squared_distances([cluster.mean for cluster in clusters])[cluster_id - 1]
        )
    return points.select(
        *profiles.columns,
        cluster_id.cast("int").alias("cluster"),
        distance.cast("double").alias("distance"),
    )
