"""Weighted 2D k-means with caller-supplied initial centroids.

MLlib's ``KMeans`` chooses its own initial centroids, so its cluster ids are not stable
across runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Point = tuple[float, float]


def weighted_kmeans(
    points: DataFrame, initial_centroids: Sequence[Point], max_iterations: int
) -> DataFrame:
    """Add ``cluster`` (1-based), ``centre_x`` and ``centre_y`` to points with ``x``, ``y`` and ``weight``.

    Each iteration assigns points to the nearest centroid, breaking ties by lowest cluster id, and moves
    each non-empty cluster's centroid to its weighted mean. Every iteration scans ``points`` in one
    aggregation that returns a row per cluster, so ``points`` should be checkpointed.
    """
    centroids = prev_centroids = list(initial_centroids)
    for _ in range(max_iterations):
        means = points.groupBy(_nearest_cluster(centroids)).agg(
            expr("sum(x * weight) / sum(weight)"), expr("sum(y * weight) / sum(weight)")
        )
        updates = {cluster: (x, y) for cluster, x, y in means.collect()}
        prev_centroids, centroids = centroids, [
            updates.get(cluster, centroid)
            for cluster, centroid in enumerate(centroids, 1)
        ]
        if centroids == prev_centroids:
            break
    return points.withColumn("cluster", _nearest_cluster(prev_centroids)).selectExpr(
        "*",
        *(
            f"element_at({_centres_array_sql(centroids)}, cluster).{axis} AS centre_{axis}"
            for axis in "xy"
        ),
    )


def _centres_array_sql(centroids: Sequence[Point]) -> str:
    elements_sql = ", ".join(f"('{x!r}', '{y!r}')" for x, y in centroids)
    return f"CAST(array({elements_sql}) AS array<struct<x: double, y: double>>)"


def _nearest_cluster(centroids: Sequence[Point]) -> Column:
    distances_sql = f"transform({_centres_array_sql(centroids)}, (c, i) -> (pow(x - c.x, 2) + pow(y - c.y, 2) AS gap, i + 1 AS number))"
    return expr(f"array_min({distances_sql}).number")
