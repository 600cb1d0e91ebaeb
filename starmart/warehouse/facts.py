"""Stage order lines and reviews, look up their dimension keys, and write the fact tables.

An order item is loaded as a fact *line* if its order, customer, seller and product exist and
its order has a payment and no milestone outside the calendar range. Any other item is rejected with
the first matching reason. Reviews are never rejected; a failed lookup leaves a null foreign key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when

from starmart.functions.dates import date_key, time_key
from starmart.operators.combining import union_all
from starmart.operators.constraints import DataQualityError
from starmart.operators.history import get_latest_records
from starmart.operators.ordering import KeyAssignment, assign_keys
from starmart.runtime import run_concurrently
from starmart.sources.export import Sources
from starmart.sources.schemas import ITEM_KEY, MILESTONES, REVIEW_KEY
from starmart.sources.tables import PendingWrite
from starmart.warehouse.cleaning import fill_milestones
from starmart.warehouse.dimensions import get_first_payments
from starmart.warehouse.schema import REVIEW_ROLE
from starmart.warehouse.storage import Warehouse

# Reject reasons and their SQL conditions, in order of precedence.
REJECT_REASONS = {
    "no_order": "has_order IS NULL",
    "no_customer": "customer_fk IS NULL",
    "no_seller": "seller_fk IS NULL",
    "no_product": "product_fk IS NULL",
    "no_payment": "payment_fk IS NULL",
    "date_outside_calendar": " OR ".join(
        f"{role}_date_fk IS NULL" for role in MILESTONES
    ),
}


def build_role_keys(role: str, timestamp_col: str) -> list[Column]:
    """Derive the date and time foreign keys for a dimension role from a timestamp column."""
    return [
        date_key(timestamp_col).alias(f"{role}_date_fk"),
        time_key(timestamp_col).alias(f"{role}_time_fk"),
    ]


def build_order_headers(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the order-level columns: customer, status, and the date and time keys of the filled milestones."""
    raw_timestamps = {
        "purchased_at": col(MILESTONES["purchase"]),
        "delivered_at": col(MILESTONES["delivered"]),
    }
    role_keys = [
        key
        for role, timestamp_col in MILESTONES.items()
        for key in build_role_keys(role, timestamp_col)
    ]
    filled = fill_milestones(orders.withColumns(raw_timestamps))
    return filled.select(
        "order_id",
        "customer_id",
        "order_status",
        *raw_timestamps,
        *role_keys,
        *extra_columns,
    )


def deduplicate_items(items: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate items with their ``keys``. Grouping by all string columns keeps a hash aggregate with prunable amounts."""
    return items.dropDuplicates([*ITEM_KEY, "product_id", "seller_id", *keys])


def build_review_rows(reviews: DataFrame) -> DataFrame:
    """Deduplicate each order's reviews, dropping the comments and adding date and time keys."""
    deduplicated = reviews.select(
        *REVIEW_KEY, "review_score", "review_created_at"
    ).distinct()
    return deduplicated.select("*", *build_role_keys(REVIEW_ROLE, "review_created_at"))


def join_order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join distinct orders to their customers. Used to look up the customer of a review."""
    return (
        orders.select("order_id", "customer_id")
        .distinct()
        .join(customers, "customer_id")
    )


def get_dimension_keys(warehouse: Warehouse, entity: str) -> DataFrame:
    """Map each customer, seller or product id to the ``_fk`` value to use in new fact rows."""
    members = (
        warehouse.current_customers()
        if entity == "customer"
        else warehouse[f"dim_{entity}"].read()
    )
    return members.selectExpr(f"{entity}_id", f"{entity}_sk AS {entity}_fk")


class DimensionLookups(NamedTuple):
    """Lookup tables that map each entity's business key to the ``_fk`` stored on an order line."""

    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    payments: DataFrame

    @classmethod
    def of_warehouse(cls, warehouse: Warehouse) -> DimensionLookups:
        """Build lookups from the stored dimensions' surrogate keys, using current versions for customers."""
        payments = warehouse.dim_order_payments.read()
        return cls(
            *(
                get_dimension_keys(warehouse, entity)
                for entity in ("customer", "seller", "product")
            ),
            payments.selectExpr(
                "order_id", "payment_sequential", "payment_sk AS payment_fk"
            ),
        )

    @classmethod
    def of_sources(cls, sources: Sources) -> DimensionLookups:
        """Build lookups that map business keys to themselves, to preview rejects without running a load."""
        return cls(
            sources.customers.selectExpr("customer_id", "customer_id AS customer_fk"),
            sources.sellers.selectExpr("seller_id", "seller_id AS seller_fk"),
            sources.products.selectExpr("product_id", "product_id AS product_fk"),
            sources.payments.selectExpr(
                "order_id", "payment_sequential", "payment_sequential AS payment_fk"
            ),
        )


def stage_items(
    items: DataFrame, orders: DataFrame, lookups: DimensionLookups
) -> DataFrame:
    """Return deduplicated items with their 14 dimension keys and a reject ``reason`` that is null for valid items.

    Deduplication shares a shuffle with the join to orders. Customer, seller and product keys can be skewed,
    so each of those joins gets its own shuffle, whose skewed partitions adaptive query execution can split.
    """
    keyed_orders = (
        orders.dropDuplicates(["order_id"])
        .join(lookups.customers, "customer_id", "left")
        .join(get_first_payments(lookups.payments, "payment_fk"), "order_id", "left")
        .withColumn("has_order", lit(True))
    )
    headers = build_order_headers(
        keyed_orders, "customer_fk", "payment_fk", "has_order"
    ).drop("customer_id")
    keyed_items = with_seller_and_product_keys(
        items, lookups.sellers, lookups.products
    ).repartition("order_id")
    return join_order_headers(
        deduplicate_items(keyed_items, "seller_fk", "product_fk"), headers
    )


def with_seller_and_product_keys(
    items: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add seller and product foreign keys to items, leaving null where a lookup has no match."""
    return items.join(sellers, "seller_id", "left").join(products, "product_id", "left")


def join_order_headers(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Join deduplicated items to ``headers`` and add the reject ``reason``. Both must already have their keys."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECT_REASONS.items()
    )
    return items.join(headers, "order_id", "left").withColumn(
        "reason", expr(f"CASE {when_clauses} END")
    )


@dataclass(frozen=True)
class LineBatch:
    """The materialized staged items of one run, with surrogate keys assigned to the valid ones."""

    warehouse: Warehouse
    staged: DataFrame
    run_no: int
    last_key: int

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        staged: DataFrame,
        run_no: int,
        after: int | None = None,
    ) -> LineBatch:
        """Assign surrogate keys to valid items that lack one, by default continuing from the fact table's last key.

        Keys are assigned in purchase date order, so the same shuffle clusters the fact table by date.
        """
        if "order_item_sk" not in staged.columns:
            staged = staged.withColumn("order_item_sk", lit(None).cast("long"))
        # Fact rows store foreign keys instead of these ids, so only rejects carry them through the shuffle.
        reject_id_columns = {
            name: when(isnotnull("reason"), col(name))
            for name in ("product_id", "seller_id")
        }
        keyed, last_key = assign_keys(
            staged.withColumns(reject_id_columns),
            "order_item_sk",
            ["purchase_date_fk", *ITEM_KEY],
            after=warehouse.fact_orders.mark("last_key") if after is None else after,
            where=expr("reason IS NULL AND order_item_sk IS NULL"),
        )
        return cls(warehouse, keyed.withColumn("run_no", lit(run_no)), run_no, last_key)

    def with_rejects(self, items: DataFrame, reason: str) -> LineBatch:
        """Return a copy of the batch that also includes materialized ``items`` rejected without a lookup."""
        rejects = items.withColumns({"reason": lit(reason), "run_no": lit(self.run_no)})
        return replace(self, staged=union_all([self.staged, rejects]))

    @property
    def lines(self) -> DataFrame:
        """The valid rows to load into the fact table."""
        return self.staged.filter("reason IS NULL")

    @property
    def rejects(self) -> DataFrame:
        """The items that cannot be loaded."""
        return self.staged.filter("reason IS NOT NULL")

    @property
    def marks(self) -> dict[str, int]:
        """The metadata recorded on the fact table when this batch is committed."""
        return {"run_no": self.run_no, "last_key": self.last_key}

    def draft(self) -> PendingWrite:
        """Write the order lines without committing them."""
        return self.warehouse.fact_orders.draft(self.lines, clustered=True)


def get_unresolved_rejects(warehouse: Warehouse) -> DataFrame:
    """Return the latest reject record for each item that has not been loaded since."""
    latest = get_latest_records(warehouse.rejected_items.read(), ITEM_KEY, ["run_no"])
    lines = warehouse.fact_orders.read()
    is_loaded_later = [
        *(latest[name] == lines[name] for name in ITEM_KEY),
        latest["run_no"] <= lines["run_no"],
    ]
    return latest.join(lines, is_loaded_later, "left_anti")


def reset_incremental_state(warehouse: Warehouse) -> None:
    """Make the next incremental load reprocess every file, because a full load reflects only one export."""
    warehouse.clear(
        "taken_files", "waiting_orders", "waiting_items", "order_log", "order_changes"
    )


def replace_orders_fact(warehouse: Warehouse, sources: Sources) -> LineBatch:
    """Load every item into either the orders fact table or the rejects table, overwriting both."""
    staged = stage_items(
        sources.items, sources.orders, DimensionLookups.of_warehouse(warehouse)
    )
    batch = LineBatch.of(warehouse, staged, warehouse.next_run_no(), after=0)
    lines_write, rejects_write = run_concurrently(
        warehouse.spark,
        batch.draft,
        lambda: warehouse.rejected_items.draft(batch.rejects),
    )
    _validate_row_counts(sources.items.select(*ITEM_KEY), lines_write, rejects_write)
    reset_incremental_state(warehouse)
    rejects_write.replace(run_no=batch.run_no)
    lines_write.replace(**batch.marks, full_load=batch.run_no, merged_entry=0)
    return batch


def with_customer_key(
    warehouse: Warehouse, reviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add the current customer version's key to each review via its order, or null if there is no match."""
    customer_keys = orders.join(
        get_dimension_keys(warehouse, "customer"), "customer_id"
    ).select("order_id", "customer_fk")
    return reviews.join(
        customer_keys.repartition("order_id").distinct(), "order_id", "left"
    )


def assign_review_keys(reviews: DataFrame, after: int = 0) -> KeyAssignment:
    """Assign surrogate keys to reviews that lack one, in date order, which also clusters them for the fact table."""
    is_missing_key = isnull("review_sk") if "review_sk" in reviews.columns else None
    return assign_keys(
        reviews, "review_sk", ["review_date_fk", *REVIEW_KEY], after, is_missing_key
    )


def replace_reviews_fact(warehouse: Warehouse, sources: Sources) -> None:
    """Overwrite the reviews fact table with all source reviews."""
    # Repartition by order so that deduplication and the customer lookup share one shuffle.
    reviews = build_review_rows(sources.reviews.repartition("order_id"))
    keyed, last_key = assign_review_keys(
        with_customer_key(warehouse, reviews, sources.orders)
    )
    pending_write = warehouse.fact_reviews.draft(keyed, clustered=True)
    _validate_row_counts(sources.reviews.select(*REVIEW_KEY), pending_write)
    warehouse.clear("waiting_reviews")
    pending_write.replace(
        last_key=last_key, customers=warehouse.dim_customer.mark("last_key")
    )


def _validate_row_counts(source_keys: DataFrame, *writes: PendingWrite) -> None:
    """Raise unless the total row count of the pending writes equals the number of distinct source keys."""
    row_markers = [
        source_keys.distinct().selectExpr("1 AS offered"),
        *(w.rows.selectExpr("1 AS written") for w in writes),
    ]
    source_count, written_count = (
        union_all(row_markers).agg(count("offered"), count("written")).first()
    )
    if source_count != written_count:
        raise DataQualityError(
            f"The lookups turned {source_count} distinct source rows into {written_count}."
        )
