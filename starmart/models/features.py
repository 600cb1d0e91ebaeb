"""Order features available at purchase time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, percentile_approx, struct

from starmart.functions.amounts import sum_columns
from starmart.functions.geo import haversine_km
from starmart.operators.combining import prepare_lookup_table
from starmart.sources.export import Sources
from starmart.sources.schemas import MILESTONES, ZIP
from starmart.warehouse.cleaning import filter_within_calendar
from starmart.warehouse.dimensions import get_first_payments
from starmart.warehouse.facts import deduplicate_items


def get_recorded_orders(sources: Sources) -> DataFrame:
    """Return distinct orders within the calendar range, with milestone columns aliased to their role names."""
    milestones = [f"{column} AS {role}" for role, column in MILESTONES.items()]
    return (
        filter_within_calendar(sources.orders)
        .selectExpr("order_id", "customer_id", *milestones)
        .distinct()
    )


def zip_positions(geolocation: DataFrame) -> DataFrame:
    """Return the median latitude and longitude per zip code. Unlike means, medians are robust to outliers."""
    medians = [
        percentile_approx(f"geolocation_{axis}", 0.5, 100).alias(axis)
        for axis in ("lat", "lng")
    ]
    return geolocation.filter(isnotnull(ZIP)).groupBy(ZIP).agg(*medians)


def with_shipment_features(orders: DataFrame, sources: Sources) -> DataFrame:
    """Add route, shipment size, amount and payment features to each order. Missing source values are null.

    An order is delivered when its last parcel arrives, so route features use the farthest seller.
    """
    zip_coordinates = prepare_lookup_table(zip_positions(sources.geolocation))

    def with_coordinates(df: DataFrame, entity: str) -> DataFrame:
        zip_column = f"{entity}_zip_code_prefix"
        return df.join(
            zip_coordinates.toDF(zip_column, f"{entity}_lat", f"{entity}_lng"),
            zip_column,
            "left",
        )

    items = (
        deduplicate_items(sources.items)
        .join(with_coordinates(sources.sellers, "seller"), "seller_id", "left")
        .join(sources.products, "product_id", "left")
    )
    order_lines = (
        orders.join(
            with_coordinates(sources.customers, "customer"), "customer_id", "left"
        )
        .join(items, "order_id", "left")
        .withColumn(
            "km",
            haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
        )
    )
    shipments = order_lines.groupBy(*orders.columns, "customer_state").agg(
        F.max(struct("km", "seller_id", "seller_state")).alias("farthest"),
        count("order_item_id").alias("item_count"),
        F.sum("product_weight_g").alias("grams"),
        *sum_columns("price", "freight_value"),
    )
    payments = get_first_payments(
        sources.payments, "payment_type", "payment_installments"
    )
    return (
        shipments.select("*", "farthest.*")
        .drop("farthest")
        .join(payments, "order_id", "left")
    )
