"""Load jobs for individual dimensions. Each returns the dimension's contents after the load."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from starmart.functions.dates import in_time_range
from starmart.operators.combining import semi_join, union_all
from starmart.operators.constraints import require_unique
from starmart.operators.history import get_latest_records
from starmart.plans.cutoffs import CUTOFFS, Cutoff, filter_sources_by_cutoff, deliveries
from starmart.runtime import run_concurrently, materialize
from starmart.sources.export import Sources
from starmart.warehouse import customers, dimensions
from starmart.warehouse.customers import CUSTOMER_HISTORY
from starmart.warehouse.dimensions import ADDRESS, HISTORY_START
from starmart.warehouse.schema import SCD1_COLUMNS
from starmart.warehouse.storage import Warehouse

EXTRACT_DATES = (*CUTOFFS[:-1], datetime(2024, 7, 2))

# For each SCD Type 1 entity: the attributes supplied by updates, and those derived from them.
_TYPE_1_ATTRIBUTES = {
    "seller": (
        ["seller_zip_code_prefix", "seller_city", "seller_state"],
        ["seller_geolocation_lat", "seller_geolocation_lng"],
    ),
    "product": (["product_category_name"], ["product_category_name_english"]),
}


def load_dim_product(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the product dimension with surrogate keys and category names in both languages."""
    warehouse = Warehouse(spark, target_dir)
    dimensions.load_products(warehouse, Sources(spark, source_dir))
    return warehouse.dim_product.read().drop("category", "load_no", *SCD1_COLUMNS)


def load_dim_seller(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the seller dimension with surrogate keys and zip code coordinates."""
    warehouse = Warehouse(spark, target_dir)
    dimensions.load_sellers(warehouse, Sources(spark, source_dir))
    return warehouse.dim_seller.read().drop(
        "seller_zip_is_placeholder", "load_no", *SCD1_COLUMNS
    )


def load_dim_payment(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the payment dimension with one row and surrogate key per order payment."""
    warehouse = Warehouse(spark, target_dir)
    dimensions.load_payments(warehouse, Sources(spark, source_dir))
    return warehouse.dim_order_payments.read().drop("load_no")


def load_dim_customer(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    history_start: datetime = HISTORY_START,
) -> DataFrame:
    """Load each customer's initial version, valid from ``history_start``, with surrogate keys and coordinates."""
    warehouse = Warehouse(spark, target_dir)
    dimensions.load_customers(warehouse, Sources(spark, source_dir), history_start)
    return warehouse.dim_customer.read().drop("customer_zip_is_placeholder")


def extend_dim_payment(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[Cutoff] = CUTOFFS[1:],
) -> DataFrame:
    """Load the payment dimension incrementally, keeping surrogate keys contiguous.

    Each load processes the payments of the orders that arrived before its cutoff.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    for load_no, cutoff in enumerate(cutoffs, 1):
        members = dimensions.build_payment_members(sources.payments)
        if cutoff:
            members = semi_join(
                members,
                filter_sources_by_cutoff(sources, cutoff)
                .orders.select("order_id")
                .distinct(),
            )
        dimensions.extend_dimension(warehouse, "dim_order_payments", members, load_no)
    return warehouse.dim_order_payments.read()


def merge_customer_history(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[Cutoff] = (CUTOFFS[1], None),
    history_start: datetime = HISTORY_START,
) -> DataFrame:
    """Load the customers, then merge their later extracts as SCD Type 2 history, one run per cutoff."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    dimensions.load_customers(warehouse, sources, history_start)
    for previous_cutoff, cutoff in pairwise([None, *cutoffs]):
        extracts = sources.customer_updates.filter(
            in_time_range("extracted_at", previous_cutoff, cutoff)
        )
        customers.merge_customer_updates(warehouse, extracts, history_start)
    return _get_validated_history(warehouse)


def get_customers_as_of(sources: Sources, cutoff: datetime | None) -> DataFrame:
    """Return a full customer snapshot with the updates before ``cutoff`` applied, or all updates if ``None``."""
    records = union_all(
        [
            sources.customers,
            sources.customer_updates.filter(
                in_time_range("extracted_at", None, cutoff)
            ),
        ]
    )
    return get_latest_records(
        records, ["customer_id"], ["extracted_at", "update_id"]
    ).select(*sources.customers.columns)


def merge_full_customer_extracts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    extract_dates: Sequence[datetime] = EXTRACT_DATES,
) -> DataFrame:
    """Build SCD Type 2 history from a full extract at each date. The last extract includes all updates."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    dimensions.load_customers(warehouse, sources)
    for extract_date, cutoff in zip(extract_dates, [*extract_dates[:-1], None]):
        customers.merge_customer_extract(
            warehouse, materialize(get_customers_as_of(sources, cutoff)), extract_date
        )
    return _get_validated_history(warehouse)


def _get_validated_history(warehouse: Warehouse) -> DataFrame:
    history = warehouse.customer_history()
    customers.validate_customer_history(history)
    return history.drop("customer_zip_is_placeholder")


def update_seller_and_product_attributes(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Load sellers and products, apply their SCD Type 1 updates in arrival order, and report what changed."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)

    def update_dimension(
        entity: str, load_fn: Callable[..., None], upsert_fn: Callable[..., None]
    ) -> DataFrame:
        table = warehouse[f"dim_{entity}"]
        business_key = f"{entity}_id"
        surrogate_key = f"{entity}_sk"
        source_cols, derived_cols = _TYPE_1_ATTRIBUTES[entity]
        load_fn(warehouse, sources)
        before_df = table.read().select(
            business_key,
            col(surrogate_key).alias("sk_before"),
            struct(*source_cols).alias("before"),
        )
        for load_no, updates in enumerate(
            deliveries(sources[f"{entity}_updates"], col("update_id"), runs), 2
        ):
            upsert_fn(warehouse, updates, load_no=load_no)
        require_unique(table.read(), [surrogate_key], [business_key])
        is_unchanged = struct(*source_cols).eqNullSafe(col("before"))
        merge_action = (
            when(isnull("sk_before"), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
        )
        return (
            table.read()
            .join(before_df, business_key, "left")
            .select(
                lit(f"dim_{entity}").alias("dimension_name"),
                col(business_key).alias("member_id"),
                col(surrogate_key).alias("member_sk"),
                "sk_before",
                merge_action.alias("merge_action"),
                *source_cols,
                *derived_cols,
            )
        )

    overwrite_products = partial(
        dimensions.overwrite_products, translations=sources.translations
    )
    return union_all(
        run_concurrently(
            spark,
            lambda: update_dimension(
                "seller", dimensions.load_sellers, dimensions.overwrite_sellers
            ),
            lambda: update_dimension(
                "product", dimensions.load_products, overwrite_products
            ),
        )
    )


def classify_customer_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each customer update as new, changed, unchanged or superseded, and flag the changed fields.

    An update is superseded by a later row in the same extract. Every other update is compared with
    the customer's previous update, or with the initial extract if there is none.
    """
    sources = Sources(spark, source_dir)
    updates = sources.customer_updates
    customer_records = union_all(
        [
            customers.deduplicate_customer_updates(updates),
            sources.customers.select("customer_id", *ADDRESS),
        ]
    )
    classified = CUSTOMER_HISTORY.classify(customer_records).drop("customer_id")
    change_flags = zip(("zip_changed", "city_changed", "state_changed"), ADDRESS)
    received_updates = updates.select(
        "update_id", "customer_id", "extracted_at"
    ).distinct()
    return received_updates.join(classified, "update_id", "left").select(
        *received_updates.columns,
        coalesce("route", lit("superseded")).alias("route"),
        *(
            expr(f"route <=> 'changed' AND NOT {name} <=> previous.{name}").alias(flag)
            for flag, name in change_flags
        ),
    )
