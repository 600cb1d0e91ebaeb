"""Streaming jobs for orders and order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from starmart.functions.dates import epoch_seconds
from starmart.operators.combining import anti_join
from starmart.plans.arrivals import load_arrivals
from starmart.plans.cutoffs import deliveries
from starmart.plans.load_facts import get_lines_with_business_keys
from starmart.sources.export import Sources
from starmart.sources.merging import MergeOnReadTable
from starmart.sources.schemas import (
    FEEDS,
    MILESTONES,
    ORDER_COLUMNS,
    UPDATE_SORT_COLUMNS,
)
from starmart.streaming.jobs import DEFAULT_NUM_BATCHES, StreamJob, replay
from starmart.warehouse.storage import Warehouse

UPDATES = FEEDS["order_updates"]


class FactLoader(StreamJob):
    """Appends the lines of incoming orders to the orders fact table exactly once.

    Each micro-batch reads the other tables from the new files in ``source_dir``. An order and its
    related records may arrive in any order; early arrivals are buffered in the warehouse.
    """

    def __init__(self, warehouse: Warehouse, source_dir: str) -> None:
        super().__init__(warehouse)
        self.source_dir = source_dir

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        load_arrivals(
            self.warehouse,
            Sources(self.warehouse.spark, self.source_dir, raw_orders=batch_df),
        )


class OrderStates(StreamJob):
    """Maintains the latest state of each order, even when updates arrive out of order.

    Each batch is deduplicated against a change log, reading only the batch's ID range, and new
    updates are committed as one log entry. That entry is then appended to the merge-on-read state
    table, which merges each order's rows on read or compaction, so a batch need not read or rewrite it.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        path = f"{warehouse.path}/order_states"
        schema = f"{UPDATES.ddl}, update_count bigint"
        self.states = MergeOnReadTable(
            warehouse.spark, path, schema, "order_id", _get_latest_states
        )
        self.received = warehouse.table("received_order_updates", UPDATES.ddl)

    def seed(self, orders: DataFrame) -> None:
        """Initialize the state table from the exported orders, unless it is already loaded."""
        if not self.states.is_loaded():
            update_defaults = (
                "bigint(NULL) AS update_id",
                "NULL::timestamp_ntz AS updated_at",
                "0L AS update_count",
            )
            self.states.replace(
                orders.select(*ORDER_COLUMNS)
                .distinct()
                .selectExpr("*", *update_defaults)
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._apply_last_entry()
        min_id, max_id = batch_df.agg(F.min("update_id"), F.max("update_id")).first()
        seen_ids = self.received.read(col("update_id").between(min_id, max_id)).select(
            "update_id"
        )
        self.received.append(
            anti_join(batch_df.distinct(), seen_ids),
            last_entry=self.received.version().number + 1,
        )
        self._apply_last_entry()

    def _apply_last_entry(self) -> None:
        log_version = self.received.mark("last_entry")
        if self.states.mark("last_entry") < log_version:
            updates = self.received.read_change(log_version).withColumn(
                "update_count", lit(1)
            )
            self.states.revise(_get_latest_states(updates), last_entry=log_version)


def _get_latest_states(rows: DataFrame) -> DataFrame:
    latest = max_by(struct(*UPDATES.columns), struct(*UPDATE_SORT_COLUMNS)).alias(
        "latest"
    )
    aggregated_df = rows.groupBy("order_id").agg(
        latest, F.sum("update_count").alias("update_count")
    )
    return aggregated_df.select("latest.*", "update_count")


def stream_fact_orders(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the orders into the orders fact table in arrival order and return its lines."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    order_batches = deliveries(sources.orders, epoch_seconds("arrived_at"), batches)
    replay(FactLoader(warehouse, source_dir), {"raw_orders": order_batches})
    return get_lines_with_business_keys(warehouse, ("purchase", "delivered"), "price")


def stream_order_status(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Apply the stream of updates to the exported orders and return each order's current state."""
    sources = Sources(spark, source_dir)
    job = OrderStates(Warehouse(spark, target_dir))
    job.seed(sources.orders)
    replay(
        job,
        {"order_updates": deliveries(sources.order_updates, col("update_id"), batches)},
    )
    return job.states.read().selectExpr(
        "order_id",
        "order_status",
        *(MILESTONES[role] for role in ("purchase", "delivered", "estimated")),
        "update_id AS last_update_id",
        "updated_at",
        "update_count",
    )
