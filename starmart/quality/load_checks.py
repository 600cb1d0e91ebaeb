"""Post-load checks for completeness and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starmart.functions.amounts import zero_if_null, total
from starmart.functions.dates import year_month
from starmart.operators.combining import union_all
from starmart.operators.constraints import require_no_violations
from starmart.runtime import checkpoint, run_concurrently
from starmart.sources.export import Sources
from starmart.sources.schemas import ITEM_KEY, MILESTONES
from starmart.warehouse.dimensions import load_entity_dimensions
from starmart.warehouse.facts import (
    get_unresolved_rejects,
    replace_orders_fact,
    replace_reviews_fact,
)
from starmart.warehouse.schema import RELATIONSHIPS
from starmart.warehouse.storage import Warehouse
from starmart.warehouse.validation import find_foreign_key_violations

UNKNOWN_MONTH = -1


def find_lookup_misses(fact_name: str, staged: DataFrame) -> DataFrame:
    """Count the staged rows with a failed dimension lookup for each relationship of a fact."""
    counts = ", ".join(
        f"struct('{name}', count_if({name}_fk IS NULL))"
        for name in RELATIONSHIPS[fact_name]
    )
    return staged.selectExpr(
        f"'{fact_name}' AS fact_name",
        f"inline(array({counts})) AS (relationship, staged_misses)",
    )


def check_star_foreign_keys(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the star schema, then count lookup misses and stored foreign key violations per relationship."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    load_entity_dimensions(warehouse, sources)
    batch, _ = run_concurrently(
        spark,
        lambda: replace_orders_fact(warehouse, sources),
        lambda: replace_reviews_fact(warehouse, sources),
    )
    check_results = [
        find_lookup_misses("fact_orders", batch.staged.filter("has_order")),
        find_lookup_misses("fact_reviews", warehouse.fact_reviews.read()),
        find_foreign_key_violations(warehouse),
    ]
    return (
        union_all(check_results)
        .groupBy("fact_name", "relationship")
        .agg(
            F.sum("staged_misses").alias("staged_misses"),
            zero_if_null(F.sum("violations")).alias("written_violations"),
        )
    )


def reconcile_monthly_totals(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Return row counts and revenue per purchase month for source, duplicate, rejected and loaded items.

    Raises unless source = repeated + rejected + loaded in every month.
    """
    item_counts = sources.items.groupBy(*ITEM_KEY, "price").agg(
        count("*").alias("copies")
    )
    source_totals = item_counts.selectExpr(
        "order_id",
        "copies AS source_rows",
        "price * copies AS source_revenue",
        "copies - 1 AS repeated_rows",
        "price * (copies - 1) AS repeated_revenue",
    )
    rejected = get_unresolved_rejects(warehouse).selectExpr(
        "order_id", "1L AS rejected_rows", "price AS rejected_revenue"
    )
    order_months = sources.orders.groupBy("order_id").agg(
        F.min(year_month(MILESTONES["purchase"])).alias("purchase_month")
    )
    items_with_month = (
        union_all([source_totals, rejected])
        .join(order_months, "order_id", "left")
        .fillna({"purchase_month": UNKNOWN_MONTH})
    )
    loaded = warehouse.fact_orders.read().selectExpr(
        "int(purchase_date_fk div 100) AS purchase_month",
        "1L AS loaded_rows",
        "price AS loaded_revenue",
    )
    categories = ("source", "repeated", "rejected", "loaded")
    monthly_totals = checkpoint(
        union_all([items_with_month, loaded])
        .groupBy("purchase_month")
        .agg(
            *(
                zero_if_null(F.sum(f"{category}_rows")).alias(f"{category}_rows")
                for category in categories
            ),
            *(
                total(f"{category}_revenue").alias(f"{category}_revenue")
                for category in categories
            ),
        )
    )
    is_mismatch = " OR ".join(
        f"source_{metric} != repeated_{metric} + rejected_{metric} + loaded_{metric}"
        for metric in ("rows", "revenue")
    )
    require_no_violations(
        monthly_totals.filter(is_mismatch),
        "Months of the orders fact do not balance with the source",
    )
    return monthly_totals


def reconcile_fact_with_source(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reconcile the orders fact with the source by month, loading the fact first if needed."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    if not warehouse.fact_orders.is_loaded():
        load_entity_dimensions(warehouse, sources)
        replace_orders_fact(warehouse, sources)
    return reconcile_monthly_totals(sources, warehouse)
