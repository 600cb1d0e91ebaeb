"""Build, insert and upsert the members of the entity dimensions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, min_by, struct

from starmart.functions.dates import timestamp_ntz_literal
from starmart.functions.labels import UNKNOWN, label
from starmart.operators.combining import semi_join, anti_join
from starmart.operators.history import get_latest_records
from starmart.operators.ordering import assign_keys
from starmart.runtime import run_concurrently, materialize
from starmart.sources.export import Sources
from starmart.sources.schemas import PAYMENT_KEY, ZIP
from starmart.warehouse.calendars import calendar_days, clock_seconds
from starmart.warehouse.cleaning import ORIGIN_POINTS, average_coordinates_by_zip
from starmart.warehouse.schema import SCD1_COLUMNS, STAR_TABLES
from starmart.warehouse.storage import Warehouse

ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")

# Default start date for versions loaded from the initial customer extract.
HISTORY_START = datetime(2015, 1, 1)

# Sort columns that determine the latest update of a seller or product.
_UPDATE_SORT_COLUMNS = ("extracted_at", "update_id")


def build_product_members(
    products: DataFrame, translations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each product with its original and English category names and the ``category`` used in reports."""
    english_col = "product_category_name_english"
    has_category = isnotnull("product_category_name").alias("has_category")
    labeled = products.select(
        "product_id", label("product_category_name"), has_category, *extra_columns
    )
    return labeled.join(
        translations.withColumn("is_listed", lit(True)), "product_category_name", "left"
    ).selectExpr(
        "product_id",
        "product_category_name",
        f"IF(is_listed, {english_col}, '{UNKNOWN}') AS {english_col}",
        f"IF(has_category AND {english_col} IS NOT NULL, {english_col}, '{UNKNOWN}') AS category",
        *extra_columns,
    )


def build_payment_members(payments: DataFrame) -> DataFrame:
    """Return distinct payments without their amounts."""
    return payments.select(
        *PAYMENT_KEY, "payment_type", "payment_installments"
    ).distinct()


def get_first_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each order's lowest-numbered payment, which its order lines reference."""
    aggregations = [min_by(name, "payment_sequential").alias(name) for name in columns]
    return payments.groupBy("order_id").agg(
        F.min("payment_sequential").alias("payment_sequential"), *aggregations
    )


def with_coordinates(df: DataFrame, entity: str, locations: DataFrame) -> DataFrame:
    """Add zip coordinates to sellers or customers: (0, 0) if the zip has no GPS points, null if the zip is null."""
    zip_col = f"{entity}_zip_code_prefix"
    coordinates = locations.select(
        col(ZIP).alias(zip_col), "geolocation_lat", "geolocation_lng", "origin"
    )
    is_placeholder = f"{zip_col} IS NOT NULL AND NOT origin <=> '{ORIGIN_POINTS}'"
    geo_columns = {
        f"{entity}_geolocation_lat": expr(f"IF({is_placeholder}, 0, geolocation_lat)"),
        f"{entity}_geolocation_lng": expr(f"IF({is_placeholder}, 0, geolocation_lng)"),
        f"{entity}_zip_is_placeholder": expr(is_placeholder),
    }
    output_columns = dict.fromkeys([*df.columns, *geo_columns])
    return (
        df.join(coordinates, zip_col, "left")
        .withColumns(geo_columns)
        .select(*output_columns)
    )


def build_initial_versions(customers: DataFrame, start: datetime) -> DataFrame:
    """Build a current version, effective from ``start``, for each customer in the initial extract."""
    return customers.select("customer_id", *ADDRESS).withColumns(
        {
            "start_date": timestamp_ntz_literal(start),
            "end_date": timestamp_ntz_literal(None),
            "is_current": lit(True),
        }
    )


def extend_dimension(
    warehouse: Warehouse,
    table_name: str,
    members: DataFrame,
    load_no: int = 1,
    existing_keys: DataFrame | None = None,
) -> None:
    """Append the ``members`` missing from a dimension, continuing its surrogate key sequence.

    Existing members keep their keys because facts reference them. New keys are assigned in business key
    order, so rebuilding from the same loads is deterministic. A caller that knows which members already
    exist can pass their business keys as ``existing_keys`` to avoid reading the dimension.
    """
    table = warehouse[table_name]
    table_spec = STAR_TABLES[table_name]
    if table.is_loaded():
        members = anti_join(
            members,
            (table.read() if existing_keys is None else existing_keys).select(
                *table_spec.business_key
            ),
        )
    previous_last_key = table.mark("last_key")
    keyed, last_key = assign_keys(
        members, table_spec.key, table_spec.business_key, previous_last_key
    )
    if last_key > previous_last_key or not table.is_loaded():
        new_rows = keyed.withColumns(
            {"load_no": lit(load_no), **dict.fromkeys(SCD1_COLUMNS, lit(None))}
        )
        table.draft(new_rows, clustered=True).append(last_key=last_key)


def overwrite_sellers(
    warehouse: Warehouse, updates: DataFrame, load_no: int = 1
) -> None:
    """Upsert sellers with the address from their latest update (SCD Type 1)."""
    latest = get_latest_records(updates, ["seller_id"], _UPDATE_SORT_COLUMNS)
    _apply_type_1_updates(
        warehouse,
        "dim_seller",
        with_coordinates(latest, "seller", warehouse.locations.read()),
        load_no,
    )


def overwrite_products(
    warehouse: Warehouse, updates: DataFrame, translations: DataFrame, load_no: int = 1
) -> None:
    """Upsert products with the category from their latest update (SCD Type 1)."""
    latest = get_latest_records(updates, ["product_id"], _UPDATE_SORT_COLUMNS)
    _apply_type_1_updates(
        warehouse,
        "dim_product",
        build_product_members(latest, translations, *_UPDATE_SORT_COLUMNS),
        load_no,
    )


def _apply_type_1_updates(
    warehouse: Warehouse, table_name: str, members: DataFrame, load_no: int
) -> None:
    """Upsert members, recording the update applied to each so that stale and replayed updates are ignored."""
    table = warehouse[table_name]
    table_spec = STAR_TABLES[table_name]
    incoming = materialize(members)
    update_order = struct(*_UPDATE_SORT_COLUMNS)
    existing = semi_join(table.read(), incoming.select(*table_spec.business_key))
    last_applied = existing.select(
        table_spec.key, *table_spec.business_key, update_order.alias("held")
    )
    upserts = incoming.join(last_applied, table_spec.business_key, "left").filter(
        isnull("held") | (update_order > col("held"))
    )
    keyed, last_key = assign_keys(
        upserts,
        table_spec.key,
        table_spec.business_key,
        table.mark("last_key"),
        where=isnull(table_spec.key),
    )
    if not keyed.isEmpty():
        version = table.version().number + 1
        revised_rows = keyed.withColumns(
            {"load_no": lit(load_no), "revised_in": lit(version)}
        )
        table.revise(revised_rows, last_key=last_key, revised_in=version)


def load_date_and_time_dimensions(warehouse: Warehouse) -> None:
    """Generate the date and time dimensions if they are not already loaded."""
    for table, build_members in (
        (warehouse.dim_date, calendar_days),
        (warehouse.dim_time, clock_seconds),
    ):
        if not table.is_loaded():
            table.replace(
                build_members(warehouse.spark), generated_in=table.version().number + 1
            )


def extend_locations(warehouse: Warehouse, points: DataFrame) -> None:
    """Store coordinates for zips that have GPS points for the first time, keeping at most one row per zip."""
    measured = warehouse.locations.read(col("origin") == ORIGIN_POINTS)
    warehouse.locations.replace(
        measured.unionByName(
            anti_join(average_coordinates_by_zip(points), measured.select(ZIP))
        )
    )


def upsert_translations(warehouse: Warehouse, translations: DataFrame) -> None:
    """Upsert translations by category name."""
    unchanged = anti_join(
        warehouse.translations.read(), translations.select("product_category_name")
    )
    warehouse.translations.replace(
        unchanged.unionByName(translations.select(*unchanged.columns))
    )


def load_locations(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Return the stored coordinates of each zip, reading the GPS points only if the table is not yet loaded."""
    if not warehouse.locations.is_loaded():
        warehouse.locations.replace(average_coordinates_by_zip(sources.geolocation))
    return warehouse.locations.read()


def load_products(warehouse: Warehouse, sources: Sources, load_no: int = 1) -> None:
    """Insert new products into the product dimension."""
    extend_dimension(
        warehouse,
        "dim_product",
        build_product_members(sources.products, sources.translations),
        load_no,
    )


def load_payments(warehouse: Warehouse, sources: Sources, load_no: int = 1) -> None:
    """Insert new payments into the payment dimension."""
    extend_dimension(
        warehouse,
        "dim_order_payments",
        build_payment_members(sources.payments),
        load_no,
    )


def load_sellers(warehouse: Warehouse, sources: Sources, load_no: int = 1) -> None:
    """Insert new sellers into the seller dimension."""
    sellers = with_coordinates(
        sources.sellers, "seller", load_locations(warehouse, sources)
    )
    extend_dimension(warehouse, "dim_seller", sellers, load_no)


def load_customers(
    warehouse: Warehouse, sources: Sources, start: datetime = HISTORY_START
) -> None:
    """Insert an initial version, effective from ``start``, for each new customer in the extract."""
    locations = load_locations(warehouse, sources)
    versions = with_coordinates(
        build_initial_versions(sources.customers, start), "customer", locations
    )
    extend_dimension(warehouse, "dim_customer", versions)


def load_entity_dimensions(
    warehouse: Warehouse, sources: Sources, load_no: int = 1
) -> None:
    """Insert new members into all four entity dimensions and ensure the date and time dimensions are loaded."""

    def load_sellers_and_customers() -> None:
        load_locations(warehouse, sources)
        run_concurrently(
            warehouse.spark,
            lambda: load_sellers(warehouse, sources, load_no),
            lambda: load_customers(warehouse, sources),
        )

    run_concurrently(
        warehouse.spark,
        load_sellers_and_customers,
        lambda: load_products(warehouse, sources, load_no),
        lambda: load_payments(warehouse, sources, load_no),
        lambda: load_date_and_time_dimensions(warehouse),
    )
