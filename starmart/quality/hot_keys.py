"""Detect hot keys in the raw tables that would cause join skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.combining import union_all
from starmart.operators.frequent import find_frequent_values
from starmart.sources.export import Sources
from starmart.sources.schemas import ZIP

JOIN_KEYS = {
    "raw_geolocation": [ZIP],
    "raw_order_items": ["seller_id", "product_id"],
    "raw_orders": ["customer_id"],
}


def find_approx_hot_keys(
    spark: SparkSession, source_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return the zip, seller, product and customer keys estimated to cover at least ``min_share`` of a table's rows."""
    sources = Sources(spark, source_dir)
    hot_keys = union_all(
        find_frequent_values(sources[name], columns, min_share)
        for name, columns in JOIN_KEYS.items()
    )
    return hot_keys.withColumnRenamed("key_rows", "approx_rows")
