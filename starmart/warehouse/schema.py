"""Table definitions and relationships of the star schema.

A ``_sk`` column is a table's surrogate key, and a ``_fk`` column is a foreign key that references one.
"""

from __future__ import annotations

from typing import NamedTuple

from starmart.sources.schemas import (
    ITEM_KEY,
    MILESTONES,
    ORDER_COLUMNS,
    PAYMENT_KEY,
    REVIEW_KEY,
)

ORDER_ROLES = tuple(MILESTONES)
REVIEW_ROLE = "review"


class StarTable(NamedTuple):
    """A table definition: its column types (surrogate key first) and its business key."""

    columns: dict[str, str]
    business_key: list[str]

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return next(iter(self.columns))

    @property
    def attributes(self) -> list[str]:
        """All column names except the surrogate key."""
        return list(self.columns)[1:]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _build_party_columns(entity: str) -> dict[str, str]:
    return {
        f"{entity}_sk": "bigint NOT NULL",
        f"{entity}_id": "string NOT NULL",
        f"{entity}_zip_code_prefix": "bigint",
        f"{entity}_city": "string",
        f"{entity}_state": "string",
        f"{entity}_geolocation_lat": "double",
        f"{entity}_geolocation_lng": "double",
        # Distinguishes the (0, 0) placeholder for a zip without GPS points from measured coordinates.
        f"{entity}_zip_is_placeholder": "boolean NOT NULL",
    }


def _role_relationships(*roles: str) -> dict[str, str]:
    return {
        f"{role}_{part}": f"dim_{part}" for role in roles for part in ("date", "time")
    }


# Maps each fact table's relationships to their dimensions. The foreign key column is ``<relationship>_fk``.
RELATIONSHIPS = {
    "fact_orders": {
        "customer": "dim_customer",
        "seller": "dim_seller",
        "product": "dim_product",
        "payment": "dim_order_payments",
        **_role_relationships(*ORDER_ROLES),
    },
    "fact_reviews": {"customer": "dim_customer", **_role_relationships(REVIEW_ROLE)},
}

SCD2_COLUMNS = {
    "start_date": "timestamp_ntz NOT NULL",
    "end_date": "timestamp_ntz",
    "is_current": "boolean NOT NULL",
}

# Audit columns of an overwritten member: the last update applied and the table version that committed it.
SCD1_COLUMNS = {
    "extracted_at": "timestamp_ntz",
    "update_id": "bigint",
    "revised_in": "int",
}

STAR_TABLES = {
    "dim_date": StarTable(
        {
            "date_sk": "int NOT NULL",
            "date": "date NOT NULL",
            "day": "string NOT NULL",
            "day_suffix": "string NOT NULL",
            "weekday": "string NOT NULL",
            "weekday_in_month": "smallint NOT NULL",
            "day_of_year": "int NOT NULL",
            "week_of_year": "smallint NOT NULL",
            "week_of_month": "smallint NOT NULL",
            "month": "string NOT NULL",
            "month_name": "string NOT NULL",
            "quarter": "smallint NOT NULL",
            "quarter_name": "string NOT NULL",
            "year": "string NOT NULL",
            "standard_date": "string",
            "holiday_name": "string",
        },
        business_key=["date"],
    ),
    "dim_time": StarTable(
        {
            "time_sk": "int NOT NULL",
            **dict.fromkeys(
                ("time", "hour", "military_hour", "minute", "second", "am_pm"),
                "string NOT NULL",
            ),
            "standard_time": "string",
        },
        business_key=["time"],
    ),
    "dim_product": StarTable(
        {
            "product_sk": "bigint NOT NULL",
            "product_id": "string NOT NULL",
            "product_category_name": "string",
            "product_category_name_english": "string",
            # The label used in reports: the English name, or 'unknown'.
            "category": "string NOT NULL",
            "load_no": "int NOT NULL",
            **SCD1_COLUMNS,
        },
        business_key=["product_id"],
    ),
    "dim_seller": StarTable(
        {**_build_party_columns("seller"), "load_no": "int NOT NULL", **SCD1_COLUMNS},
        business_key=["seller_id"],
    ),
    "dim_customer": StarTable(
        {**_build_party_columns("customer"), **SCD2_COLUMNS},
        business_key=["customer_id"],
    ),
    "dim_order_payments": StarTable(
        {
            "payment_sk": "bigint NOT NULL",
            "order_id": "string",
            "payment_sequential": "smallint",
            "payment_type": "string",
            "payment_installments": "smallint",
            "load_no": "int NOT NULL",
        },
        business_key=PAYMENT_KEY,
    ),
    "fact_orders": StarTable(
        {
            "order_item_sk": "bigint NOT NULL",
            "order_id": "string NOT NULL",
            "order_item_id": "smallint NOT NULL",
            **dict.fromkeys(
                ("customer_fk", "seller_fk", "product_fk", "payment_fk"),
                "bigint NOT NULL",
            ),
            **{
                f"{relationship}_fk": "int NOT NULL"
                for relationship in _role_relationships(*ORDER_ROLES)
            },
            "price": "decimal(18,2)",
            "freight_value": "decimal(18,2)",
            "order_status": "string",
            # Raw purchase and delivery timestamps. The date and time keys are truncated to seconds, and
            # the delivery keys may fall back to the estimated delivery.
            "purchased_at": "timestamp_ntz",
            "delivered_at": "timestamp_ntz",
            "run_no": "int NOT NULL",
        },
        business_key=ITEM_KEY,
    ),
    "fact_reviews": StarTable(
        {
            "review_sk": "bigint NOT NULL",
            "review_id": "string",
            "order_id": "string",
            "customer_fk": "bigint",
            "review_date_fk": "int",
            "review_time_fk": "int",
            "review_score": "smallint",
            "review_created_at": "timestamp_ntz",
        },
        business_key=REVIEW_KEY,
    ),
}

# Items rejected by a run. An item removed from the fact table keeps its original surrogate key.
REJECTED_ITEMS_SCHEMA = """order_id string, order_item_id smallint, product_id string, seller_id string,
    price decimal(18,2), freight_value decimal(18,2), reason string NOT NULL, order_item_sk bigint,
    run_no int NOT NULL"""

LOCATIONS_SCHEMA = """geolocation_zip_code_prefix bigint NOT NULL, geolocation_lat double, geolocation_lng double,
    origin string NOT NULL"""

# Staged data per order id: the source order record, if it has arrived, and the keys of its payments.
STAGED_ORDERS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ORDER_COLUMNS.items()
) + (
    ", has_order boolean NOT NULL, payments array<struct<payment_sequential: smallint, payment_fk: bigint>>"
)

PENDING_REVIEWS_SCHEMA = f"{STAR_TABLES['fact_reviews'].ddl}, customer_id string"

# Rows from a full extract have a null ``update_id``. ``entry`` is the merge sequence number. ``start_day``
# exists because Spark can skip row groups when filtering on a date, but not on a timestamp_ntz.
CUSTOMER_STATES_SCHEMA = """customer_id string NOT NULL, start_date timestamp_ntz NOT NULL, update_id bigint,
    customer_zip_code_prefix bigint, customer_city string, customer_state string, entry int NOT NULL, start_day date"""

WATERMARK_SCHEMA = "run_no int NOT NULL, high_water timestamp_ntz"

RUN_LOG_SCHEMA = """run_no int NOT NULL, watermark_before timestamp_ntz, watermark_after timestamp_ntz,
    lines_added bigint, revenue_added decimal(28,2), fact_lines bigint, lines_missed bigint"""
