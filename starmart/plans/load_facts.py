"""Full loads of the orders and reviews fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime import run_concurrently
from starmart.sources.export import Sources
from starmart.sources.schemas import ITEM_KEY
from starmart.warehouse.dimensions import (
    load_date_and_time_dimensions,
    load_customers,
    load_entity_dimensions,
)
from starmart.warehouse.facts import (
    DimensionLookups,
    replace_orders_fact,
    replace_reviews_fact,
    stage_items,
)
from starmart.warehouse.schema import ORDER_ROLES
from starmart.warehouse.star import StoredStar
from starmart.warehouse.storage import Warehouse


def get_lines_with_business_keys(
    warehouse: Warehouse, roles: tuple[str, ...], *columns: str
) -> DataFrame:
    """Return the stored order lines with their dimension business keys and the date and time keys for ``roles``."""
    business_keys = ("customer_id", "seller_id", "product_id", "payment_sequential")
    role_keys = [f"{role}_{part}_fk" for role in roles for part in ("date", "time")]
    lines = StoredStar(warehouse).lines("order_item_sk", *business_keys)
    return lines.select(
        "order_item_sk", *ITEM_KEY, *business_keys, *role_keys, *columns
    )


def get_reviews_with_business_keys(warehouse: Warehouse) -> DataFrame:
    """Return the stored reviews with the customer foreign key resolved to ``customer_id``."""
    columns = (
        "review_sk",
        "review_id",
        "order_id",
        "customer_id",
        "review_date_fk",
        "review_time_fk",
        "review_score",
    )
    return StoredStar(warehouse).reviews(*columns).select(*columns)


def load_fact_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the entity dimensions, then rebuild the orders fact and its rejects from all source items."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    load_entity_dimensions(warehouse, sources)
    replace_orders_fact(warehouse, sources)
    return get_lines_with_business_keys(
        warehouse, ORDER_ROLES, "price", "freight_value", "order_status"
    )


def load_fact_reviews(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the customer, date and time dimensions, then rebuild the reviews fact from all source reviews."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    run_concurrently(
        spark,
        lambda: load_customers(warehouse, sources),
        lambda: load_date_and_time_dimensions(warehouse),
    )
    replace_reviews_fact(warehouse, sources)
    return get_reviews_with_business_keys(warehouse)


def quarantine_order_lines(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine the items that a load would reject, recording the first failed lookup as the reason.

    This does not require a loaded warehouse, so it can validate an export before the first load.
    """
    sources = Sources(spark, source_dir)
    staged = stage_items(
        sources.items, sources.orders, DimensionLookups.of_sources(sources)
    )
    rejects = staged.filter("reason IS NOT NULL").select(
        *sources.items.columns, "reason"
    )
    quarantine = (
        Warehouse(spark, target_dir).table("quarantined_items").replace(rejects)
    )
    return quarantine.read().select(*ITEM_KEY, "reason", "price")
