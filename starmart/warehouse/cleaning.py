"""Data cleaning rules. Each only fills missing values, so it is idempotent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from starmart.functions.amounts import safe_divide, sum_columns
from starmart.functions.dates import (
    SENTINEL_TIMESTAMP,
    all_in_calendar_or_null,
    timestamp_ntz_literal,
)
from starmart.functions.labels import UNKNOWN
from starmart.operators.constraints import find_missing_keys
from starmart.runtime import checkpoint
from starmart.sources.export import Sources
from starmart.sources.schemas import COORDINATES, MILESTONES, PRODUCT_MEASUREMENTS, ZIP

# Orders with these statuses were never shipped, so their later milestones are not imputed.
UNSHIPPED_STATUSES = ("canceled", "created")

# Default values for null review comments.
COMMENT_DEFAULTS = {
    "review_comment_title": "no_title",
    "review_comment_message": "no_message",
}

# The ``origin`` of a location derived from GPS points, as opposed to a placeholder.
ORIGIN_POINTS = "points"


def drop_customer_unique_id(customers: DataFrame) -> DataFrame:
    """Drop ``customer_unique_id``, keeping only the account ID that orders reference."""
    return customers.drop("customer_unique_id")


def fill_product_nulls(products: DataFrame) -> DataFrame:
    """Fill null categories with 'unknown' and null measurements with 0."""
    return products.fillna(
        {"product_category_name": UNKNOWN, **dict.fromkeys(PRODUCT_MEASUREMENTS, 0)}
    )


def fill_review_comments(reviews: DataFrame) -> DataFrame:
    """Fill null review titles and messages with their defaults."""
    return reviews.fillna(COMMENT_DEFAULTS)


def may_have_shipped() -> Column:
    """Return a predicate for orders whose status is null or not in ``UNSHIPPED_STATUSES``."""
    return isnull("order_status") | ~col("order_status").isin(*UNSHIPPED_STATUSES)


def fill_milestones(orders: DataFrame) -> DataFrame:
    """Fill the null milestones that an order's status implies; the others stay null.

    For delivered orders, approval defaults to the purchase time. For any order that may have shipped,
    carrier handover defaults to the purchase time and delivery to the estimated delivery date.
    """
    purchase, approved, carrier, delivered, estimated = MILESTONES.values()
    is_shipped = may_have_shipped()
    return orders.withColumns(
        {
            approved: coalesce(
                approved, when(col("order_status") == "delivered", col(purchase))
            ),
            carrier: coalesce(carrier, when(is_shipped, col(purchase))),
            delivered: coalesce(delivered, when(is_shipped, col(estimated))),
        }
    )


def impute_milestones(
    orders: DataFrame, sentinel: datetime = SENTINEL_TIMESTAMP
) -> DataFrame:
    """Apply ``fill_milestones``, then fill remaining null approval, handover and delivery times with ``sentinel``."""
    columns = [MILESTONES[role] for role in ("approved", "carrier", "delivered")]
    return fill_milestones(orders).withColumns(
        {name: coalesce(name, timestamp_ntz_literal(sentinel)) for name in columns}
    )


def filter_within_calendar(orders: DataFrame) -> DataFrame:
    """Filter out orders with any milestone outside the calendar range. Null milestones are allowed."""
    return orders.filter(all_in_calendar_or_null(*MILESTONES.values()))


def average_coordinates_by_zip(points: DataFrame) -> DataFrame:
    """Return the mean coordinates per zip code, the only location data the dimensions need."""
    avg_exprs = [avg(coord).alias(coord) for coord in COORDINATES]
    return (
        points.filter(isnotnull(ZIP))
        .groupBy(ZIP)
        .agg(*avg_exprs, lit(ORIGIN_POINTS).alias("origin"))
    )


def aggregate_locations_by_zip(points: DataFrame) -> DataFrame:
    """Return one location per zip code, with mean coordinates and the lexicographic max of city and of state.

    ``max`` on strings forces a sort-based aggregate, so points are pre-aggregated by zip, city and state.
    """
    label_cols = ("geolocation_city", "geolocation_state")
    count_exprs = [count(coord).alias(f"{coord}_count") for coord in COORDINATES]
    return (
        points.filter(isnotnull(ZIP))
        .groupBy(ZIP, *label_cols)
        .agg(*sum_columns(*COORDINATES), *count_exprs)
        .groupBy(ZIP)
        .agg(
            *(
                safe_divide(F.sum(coord), F.sum(f"{coord}_count")).alias(coord)
                for coord in COORDINATES
            ),
            *(F.max(name).alias(name) for name in label_cols),
            lit(ORIGIN_POINTS).alias("origin"),
        )
    )


def build_placeholder_zips(
    locations: DataFrame, entity_df: DataFrame, entity_type: str
) -> DataFrame:
    """Build a placeholder location for each unmatched zip code of ``entity_type`` ('seller' or 'customer')."""
    zip_col = f"{entity_type}_zip_code_prefix"
    return find_missing_keys(entity_df, zip_col, locations, ZIP).select(
        col(zip_col).alias(ZIP),
        lit(0.0).alias("geolocation_lat"),
        lit(0.0).alias("geolocation_lng"),
        lit(UNKNOWN).alias("geolocation_city"),
        lit(UNKNOWN).alias("geolocation_state"),
        lit(entity_type).alias("origin"),
    )


def build_placeholder_categories(
    translations: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a placeholder translation for each untranslated category in the cleaned products."""
    category_col = "product_category_name"
    return find_missing_keys(
        fill_product_nulls(products), category_col, translations, category_col
    ).select(
        category_col,
        lit(UNKNOWN).alias("product_category_name_english"),
        lit(True).alias("is_placeholder"),
    )


def mark_source_translations(translations: DataFrame) -> DataFrame:
    """Set ``is_placeholder`` to false on the source translations."""
    return translations.withColumn("is_placeholder", lit(False))


def clean_sources(sources: Sources) -> Sources:
    """Clean the nine source tables: deduplicate, fill nulls, and add missing zip code and category lookup rows."""
    locations = checkpoint(aggregate_locations_by_zip(sources.geolocation))
    for entity_type, entity_df in (
        ("seller", sources.sellers),
        ("customer", sources.customers),
    ):
        locations = locations.unionByName(
            build_placeholder_zips(locations, entity_df, entity_type)
        )
    translations = mark_source_translations(sources.translations)
    return sources.replacing(
        raw_customers=drop_customer_unique_id(sources.customers),
        raw_products=fill_product_nulls(sources.products),
        raw_category_translation=translations.unionByName(
            build_placeholder_categories(translations, sources.products)
        ),
        raw_geolocation=locations,
        raw_orders=sources.orders.distinct(),
        raw_order_items=sources.items.distinct(),
        raw_order_payments=sources.payments.distinct(),
        raw_order_reviews=fill_review_comments(sources.reviews.distinct()),
    )
