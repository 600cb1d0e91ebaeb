"""Geospatial analytics: zip code centres and delivery region clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, desc, expr

from starmart.functions.geo import all_finite
from starmart.operators.combining import broadcast_if_small, join_for_grouping
from starmart.operators.geometric_median import compute_geometric_medians
from starmart.operators.kmeans import weighted_kmeans
from starmart.runtime import checkpoint
from starmart.sources.export import Sources
from starmart.sources.schemas import ZIP
from starmart.warehouse.cleaning import average_coordinates_by_zip


def robust_zip_centres(
    spark: SparkSession, source_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Compute each zip code's centre as the outlier-robust geometric median of its valid GPS points.

    Distances are in degrees. ``tolerance`` bounds the relative error of a centre's mean distance
    compared with the optimum.
    """
    points = (
        Sources(spark, source_dir)
        .geolocation.selectExpr(ZIP, "geolocation_lat AS x", "geolocation_lng AS y")
        .filter(
            f"{ZIP} IS NOT NULL AND x BETWEEN -90 AND 90 AND y BETWEEN -180 AND 180"
        )
    )
    centres = broadcast_if_small(compute_geometric_medians(points, ZIP, tolerance))
    return (
        join_for_grouping(points, centres, ZIP)
        .groupBy(ZIP)
        .agg(
            count("*").alias("point_count"),
            any_value("centre_x").alias("centre_lat"),
            any_value("centre_y").alias("centre_lng"),
            expr("avg(hypot(x - centre_x, y - centre_y)) AS mean_distance"),
        )
    )


def cluster_delivery_regions(
    spark: SparkSession, source_dir: str, num_regions: int = 8, max_iterations: int = 20
) -> DataFrame:
    """Cluster customer zip codes into delivery regions using k-means weighted by order count.

    Centroids are seeded from the zip codes with the most orders, with the top one seeding region 1.
    """
    sources = Sources(spark, source_dir)
    orders_by_zip = (
        sources.orders.select("order_id", "customer_id")
        .distinct()
        .groupBy("customer_id")
        .count()
        .join(sources.customers, "customer_id")
        .groupBy(col("customer_zip_code_prefix").alias(ZIP))
        .agg(F.sum("count").alias("weight"))
    )
    coordinates = average_coordinates_by_zip(sources.geolocation).selectExpr(
        ZIP, "geolocation_lat AS x", "geolocation_lng AS y"
    )
    weighted_zips = checkpoint(
        orders_by_zip.join(coordinates.filter(all_finite("x", "y")), ZIP)
    )
    initial_centroids = [
        (row.x, row.y)
        for row in weighted_zips.orderBy(desc("weight"), ZIP).take(num_regions)
    ]
    return weighted_kmeans(weighted_zips, initial_centroids, max_iterations).selectExpr(
        f"{ZIP} AS zip_code_prefix",
        "weight AS order_count",
        "cluster AS region_no",
        "centre_x AS centre_lat",
        "centre_y AS centre_lng",
    )
