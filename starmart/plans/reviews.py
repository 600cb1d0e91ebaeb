"""Incremental load of the reviews fact that preserves surrogate keys and minimizes rewrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, when

from starmart.operators.combining import bloom_prefilter, bloom_semi_join, union_all
from starmart.plans.arrivals import Run, get_pending_star_intake
from starmart.plans.cutoffs import CUTOFFS, Cutoff, filter_sources_by_cutoff
from starmart.plans.load_facts import get_reviews_with_business_keys
from starmart.runtime import run_concurrently, materialize
from starmart.sources.export import Sources
from starmart.sources.intake import SourceBatch, IncrementalFileReader
from starmart.sources.merging import replace_rows_by_key, filter_new_rows
from starmart.sources.schemas import MILESTONES, REVIEW_KEY
from starmart.sources.tables import Table
from starmart.warehouse.facts import (
    get_dimension_keys,
    assign_review_keys,
    build_review_rows,
)
from starmart.warehouse.storage import Warehouse
from starmart.warehouse.validation import validate_fact_keys

# Most reviews are written within this many months of the purchase. Older orders are read only on a lookup miss.
REVIEW_LOOKBACK_MONTHS = 3


def create_review_reader(
    warehouse: Warehouse, sources: Sources, cutoff: Cutoff = None
) -> IncrementalFileReader:
    """Create a reader for the reviews and orders that the reviews load has not yet processed."""
    return IncrementalFileReader(
        warehouse.taken_files,
        "reviews",
        sources,
        ("raw_order_reviews", "raw_orders"),
        cutoff,
    )


def refresh_reviews(
    warehouse: Warehouse, sources: Sources, cutoff: Cutoff = None
) -> None:
    """Load new customers and the reviews created before ``cutoff``. Nothing is written if there is no new data."""
    dimension_reader, review_reader = run_concurrently(
        warehouse.spark,
        lambda: get_pending_star_intake(
            warehouse, sources, ("raw_customers", "raw_geolocation")
        ),
        lambda: create_review_reader(warehouse, sources, cutoff),
    )
    Run(warehouse, dimension_reader.delivery, warehouse.next_run_no()).load_members()
    dimension_reader.commit()
    if review_reader.delivery or warehouse.fact_reviews.mark(
        "customers"
    ) < warehouse.dim_customer.mark("last_key"):
        load_reviews(
            warehouse,
            review_reader.delivery,
            filter_sources_by_cutoff(sources.replacing(), cutoff).orders,
        )
        review_reader.commit()


def load_reviews(warehouse: Warehouse, batch: SourceBatch, orders: DataFrame) -> None:
    """Append the batch's new reviews to the fact, and resolve late-arriving customers for pending reviews.

    New reviews are matched against all ``orders``, and pending reviews only against the orders in ``batch``.
    """
    fact = warehouse.fact_reviews
    pending_table = warehouse.waiting_reviews
    fact_last_key = fact.mark("last_key")
    pending_last_key = pending_table.mark("last_key")
    pending = pending_table.read()
    # Pick up reviews without a customer that a full load or an interrupted run has not recorded as pending.
    needs_lookup = fact.read(
        expr(
            f"{fact_last_key} > {pending_last_key} AND review_sk > {pending_last_key} AND customer_fk IS NULL"
        )
    )
    if "raw_order_reviews" in batch:
        new_reviews = filter_new_rows(
            fact, build_review_rows(batch["raw_order_reviews"]), REVIEW_KEY
        )
        needs_lookup = materialize(union_all([needs_lookup, new_reviews]))
    reviews = union_all([needs_lookup, pending]).drop("customer_id", "customer_fk")
    known_orders = [pending]
    if "raw_orders" in batch:
        known_orders.append(
            bloom_prefilter(batch["raw_orders"], reviews.select("order_id"))
        )
    order_customers = _lookup_order_customers(
        warehouse.order_log, orders, needs_lookup, known_orders
    )
    customer_keys = bloom_prefilter(
        get_dimension_keys(warehouse, "customer"), order_customers.select("customer_id")
    )
    # Only reviews that remain pending still need their customer_id.
    pending_customer_id = when(isnull("customer_fk"), col("customer_id"))
    customer_lookup = order_customers.join(
        customer_keys, "customer_id", "left"
    ).withColumn("customer_id", pending_customer_id)
    enriched_reviews = reviews.join(customer_lookup, "order_id", "left")
    keyed_reviews, last_key = assign_review_keys(enriched_reviews, fact_last_key)

    updates = keyed_reviews.filter(
        f"review_sk <= {fact_last_key} AND customer_fk IS NOT NULL"
    )
    affected_partitions, _ = run_concurrently(
        warehouse.spark,
        lambda: fact.partitions_of(updates),
        lambda: validate_fact_keys(warehouse, "fact_reviews", keyed_reviews),
    )
    if affected_partitions:
        replace_rows_by_key(
            fact, affected_partitions, updates.select("review_sk"), updates
        )
    staged_inserts = fact.draft(
        keyed_reviews.filter(col("review_sk") > fact_last_key), clustered=True
    )
    staged_inserts.append(
        last_key=last_key, customers=warehouse.dim_customer.mark("last_key")
    )
    pending_table.replace(
        keyed_reviews.filter("customer_fk IS NULL"), last_key=last_key
    )


def _lookup_order_customers(
    order_log: Table,
    orders: DataFrame,
    reviews: DataFrame,
    known_orders: list[DataFrame],
) -> DataFrame:
    """Return the ``customer_id`` of each order in ``known_orders`` or referenced by ``reviews``.

    Reviewed orders are looked up in the order log partitions within the lookback window, falling back to all ``orders``.
    """
    months = explode(
        expr(
            f"transform(sequence(0, {REVIEW_LOOKBACK_MONTHS}), n -> add_months(review_created_at, -n))"
        )
    )
    recent_orders = order_log.read(
        order_log.in_partitions(
            order_log.partitions_of(
                reviews.select(months.alias(MILESTONES["purchase"]))
            )
        )
    )
    reviewed_order_ids = reviews.select("order_id")
    candidates = [
        *(
            df.selectExpr("order_id", "customer_id", "true AS is_found")
            for df in known_orders
        ),
        bloom_prefilter(recent_orders, reviewed_order_ids).selectExpr(
            "order_id", "customer_id AS logged_id", "true AS is_logged"
        ),
        reviewed_order_ids.selectExpr("order_id", "true AS is_wanted"),
    ]
    customer_id = expr(
        "greatest(max(customer_id), IF(any(is_wanted), max(logged_id), NULL)) AS customer_id"
    )
    is_missing = expr("count(is_found) + count(is_logged) = 0 AS is_missing")
    lookup = materialize(
        union_all(candidates).groupBy("order_id").agg(customer_id, is_missing)
    )
    matched = lookup.filter("customer_id IS NOT NULL").drop("is_missing")
    unmatched = lookup.filter("is_missing")
    if unmatched.isEmpty():
        return matched
    fallback_orders = bloom_semi_join(orders, unmatched.select("order_id")).groupBy(
        "order_id"
    )
    return matched.unionByName(
        materialize(fallback_orders.agg(F.max("customer_id").alias("customer_id")))
    )


def refresh_fact_reviews(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[Cutoff] = CUTOFFS[2:],
) -> DataFrame:
    """Load the reviews fact with one incremental run per cutoff. Matches a full load except for surrogate keys."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    for cutoff in cutoffs:
        refresh_reviews(warehouse, sources, cutoff)
    return get_reviews_with_business_keys(warehouse)
