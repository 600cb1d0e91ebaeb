"""Table schemas, keys and foreign key relationships of the marketplace export."""

from __future__ import annotations

from typing import NamedTuple

# The five order milestone timestamps, keyed by their date role in the star schema.
MILESTONES = {
    "purchase": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "carrier": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
    "estimated": "order_estimated_delivery_date",
}

PRODUCT_MEASUREMENTS = (
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

ZIP = "geolocation_zip_code_prefix"
COORDINATES = ("geolocation_lat", "geolocation_lng")

CUSTOMER_COLUMNS = {
    "customer_id": "string",
    "customer_unique_id": "string",
    "customer_zip_code_prefix": "bigint",
    "customer_city": "string",
    "customer_state": "string",
}

ORDER_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    **dict.fromkeys(MILESTONES.values(), "timestamp_ntz"),
}


class SourceTable(NamedTuple):
    """A source table definition: its column types, in file order, and its key columns."""

    columns: dict[str, str]
    key: list[str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


RAW_TABLES = {
    "raw_customers": SourceTable(CUSTOMER_COLUMNS, key=["customer_id"]),
    "raw_sellers": SourceTable(
        {
            "seller_id": "string",
            "seller_zip_code_prefix": "bigint",
            "seller_city": "string",
            "seller_state": "string",
        },
        key=["seller_id"],
    ),
    "raw_products": SourceTable(
        {
            "product_id": "string",
            "product_category_name": "string",
            **dict.fromkeys(PRODUCT_MEASUREMENTS, "int"),
        },
        key=["product_id"],
    ),
    "raw_category_translation": SourceTable(
        {"product_category_name": "string", "product_category_name_english": "string"},
        key=["product_category_name"],
    ),
    "raw_geolocation": SourceTable(
        {
            ZIP: "bigint",
            "geolocation_lat": "double",
            "geolocation_lng": "double",
            "geolocation_city": "string",
            "geolocation_state": "string",
        },
        key=[ZIP],
    ),
    "raw_orders": SourceTable(
        {**ORDER_COLUMNS, "arrived_at": "timestamp_ntz"}, key=["order_id"]
    ),
    "raw_order_items": SourceTable(
        {
            "order_id": "string",
            "order_item_id": "smallint",
            "product_id": "string",
            "seller_id": "string",
            "price": "decimal(18,2)",
            "freight_value": "decimal(18,2)",
        },
        key=["order_id", "order_item_id"],
    ),
    "raw_order_payments": SourceTable(
        {
            "order_id": "string",
            "payment_sequential": "smallint",
            "payment_type": "string",
            "payment_installments": "smallint",
            "payment_value": "decimal(18,2)",
        },
        key=["order_id", "payment_sequential"],
    ),
    "raw_order_reviews": SourceTable(
        {
            "review_id": "string",
            "order_id": "string",
            "review_score": "smallint",
            "review_comment_title": "string",
            "review_comment_message": "string",
            "review_created_at": "timestamp_ntz",
        },
        key=["order_id", "review_id"],
    ),
}

# Full-row updates to customers, sellers and products from later extracts.
DIMENSION_FEEDS = {
    f"{entity}_updates": SourceTable(
        {
            "update_id": "bigint",
            **RAW_TABLES[f"raw_{entity}s"].columns,
            "extracted_at": "timestamp_ntz",
        },
        key=["update_id"],
    )
    for entity in ("customer", "seller", "product")
}

# Incremental feeds that follow the export: dimension and order updates, new CSV records and row arrival times.
FEEDS = {
    **DIMENSION_FEEDS,
    "order_updates": SourceTable(
        {"update_id": "bigint", **ORDER_COLUMNS, "updated_at": "timestamp_ntz"},
        key=["update_id"],
    ),
    "landing_records": SourceTable(
        {
            "record_id": "bigint",
            "source_name": "string",
            "file_name": "string",
            "record_text": "string",
        },
        key=["record_id"],
    ),
    "arrival_log": SourceTable(
        {
            "order_id": "string",
            "source_name": "string",
            "order_item_id": "smallint",
            "payment_sequential": "smallint",
            "review_id": "string",
            "arrived_at": "timestamp_ntz",
        },
        key=[],
    ),
}

# The timestamp column compared with a run's cutoff, for the tables that have one.
ARRIVAL_TIME_COLUMNS = {
    "raw_orders": "arrived_at",
    "raw_order_reviews": "review_created_at",
    "order_updates": "updated_at",
    "arrival_log": "arrived_at",
    **dict.fromkeys(DIMENSION_FEEDS, "extracted_at"),
}

# Sort columns that determine the latest update for each order.
UPDATE_SORT_COLUMNS = ("updated_at", "update_id")

SOURCE_TABLES = RAW_TABLES | FEEDS

ITEM_KEY = RAW_TABLES["raw_order_items"].key
PAYMENT_KEY = RAW_TABLES["raw_order_payments"].key
REVIEW_KEY = RAW_TABLES["raw_order_reviews"].key


class ForeignKey(NamedTuple):
    """A child table column that references the key of a parent table."""

    child: str
    column: str
    parent: str

    @property
    def parent_column(self) -> str:
        """The referenced key column in the parent table."""
        return RAW_TABLES[self.parent].key[0]


FOREIGN_KEYS = (
    ForeignKey("raw_customers", "customer_zip_code_prefix", "raw_geolocation"),
    ForeignKey("raw_sellers", "seller_zip_code_prefix", "raw_geolocation"),
    ForeignKey("raw_products", "product_category_name", "raw_category_translation"),
    ForeignKey("raw_orders", "customer_id", "raw_customers"),
    ForeignKey("raw_order_items", "order_id", "raw_orders"),
    ForeignKey("raw_order_items", "product_id", "raw_products"),
    ForeignKey("raw_order_items", "seller_id", "raw_sellers"),
    ForeignKey("raw_order_payments", "order_id", "raw_orders"),
    ForeignKey("raw_order_reviews", "order_id", "raw_orders"),
)
