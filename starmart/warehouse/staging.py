"""Staging area that matches orders with their items and payments, regardless of arrival order.

Each run processes its source batch and the pending rows from earlier runs. History is queried only
for orders that are not pending: the order log is pruned to the incoming orders' purchase months, or
fully scanned if an item or payment arrives without its order. The orders fact is pruned to the months
of orders that receive more items, and the payment dimension is read only past the last processed key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from starmart.functions.dates import timestamp_ntz_literal
from starmart.operators.combining import (
    bloom_prefilter,
    bloom_semi_join,
    semi_join,
    anti_join,
    split_by_bloom_filter,
    union_all,
)
from starmart.operators.history import get_latest_records
from starmart.runtime import run_concurrently, materialize
from starmart.sources.intake import SourceBatch
from starmart.sources.schemas import (
    ITEM_KEY,
    MILESTONES,
    ORDER_COLUMNS,
    UPDATE_SORT_COLUMNS,
)
from starmart.sources.tables import UNDATED_PARTITION, PendingWrite
from starmart.warehouse.dimensions import extend_dimension, build_payment_members
from starmart.warehouse.facts import (
    LineBatch,
    with_seller_and_product_keys,
    get_dimension_keys,
    build_order_headers,
    join_order_headers,
)
from starmart.warehouse.storage import Warehouse
from starmart.warehouse.validation import validate_fact_keys

PURCHASE = MILESTONES["purchase"]
BEHIND_WATERMARK = "behind_watermark"
_ORDER_ATTRIBUTES = [name for name in ORDER_COLUMNS if name != "order_id"]

# Tables that other jobs or an interrupted run may have appended to: (increasing column, name of its high-water mark).
_COUNTERS = {
    "dim_order_payments": ("payment_sk", "last_key"),
    "fact_orders": ("order_item_sk", "last_key"),
    "rejected_items": ("run_no", "run_no"),
}
# Pending items only need a retry when one of these tables has changed.
_TRACKED_TABLES = (
    "dim_customer",
    "dim_seller",
    "dim_product",
    "order_changes",
    *_COUNTERS,
)


class StagingArea:
    """Staging state from the last completed run, and the load steps for the next one.

    The steps operate on *order states*: one row per order id with the ``waiting_orders`` columns,
    plus flags for the records seen in the current run.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.marks = defaultdict(int, warehouse.waiting_orders.version().marks)

    def is_settled(self) -> bool:
        """Return whether a run without new source data would be a no-op."""
        return (
            0 < self.marks["changes"] == self.warehouse.change_count(*_TRACKED_TABLES)
        )

    def gather(
        self, source_batch: SourceBatch, load_no: int, duplicates_match: bool = True
    ) -> DataFrame:
        """Add new payments to the dimension and return the states of all incoming and pending orders.

        The first row received for an order is kept. If ``duplicates_match`` is false, a duplicate may have
        a different purchase month, so even new orders are looked up in the entire order log.
        """
        order_dfs = [
            df.selectExpr(*ORDER_COLUMNS, "true AS has_order")
            for df in _get_batch_dfs(source_batch, "raw_orders")
        ]
        payment_dfs = _get_batch_dfs(source_batch, "raw_order_payments")
        item_dfs = self._new_items(source_batch)
        lookup_key_dfs = [
            df.select("order_id")
            for df in (*item_dfs, *payment_dfs, *self._new_payment_keys())
        ]
        lookup_key_dfs += [df.select("order_id", PURCHASE) for df in order_dfs]
        existing_dfs = [
            self.warehouse.waiting_orders.read().withColumn("is_waiting", lit(True))
        ]
        if lookup_key_dfs:
            existing_dfs += self._recall(
                union_all(lookup_key_dfs), is_dated_surely=duplicates_match
            )
        for df in payment_dfs:
            existing_payments = union_all(
                [*existing_dfs, *self._new_payment_keys()]
            ).select("order_id", inline("payments"))
            extend_dimension(
                self.warehouse,
                "dim_order_payments",
                build_payment_members(df),
                load_no,
                existing_payments,
            )
        return _aggregate_by_order(
            *existing_dfs,
            *order_dfs,
            *self._new_payment_keys(),
            *(df.selectExpr("order_id", "true AS is_new_item") for df in item_dfs),
            self.warehouse.waiting_items.read().selectExpr(
                "order_id", "false AS is_new_item"
            ),
        )

    def dossiers_of(self, orders: DataFrame) -> DataFrame:
        """Return the states of the given changed orders as of the last run. Unknown ids get an empty state."""
        order_ids = orders.select("order_id")
        logged_dfs = self._recall(orders, is_dated_surely=False)
        pending_orders = semi_join(
            self.warehouse.waiting_orders.read(), order_ids
        ).withColumn("is_waiting", lit(True))
        return _aggregate_by_order(
            pending_orders, *logged_dfs, order_ids.withColumn("is_new_item", lit(False))
        )

    def unloaded_items(self, source_batch: SourceBatch) -> DataFrame:
        """Return deduplicated pending and incoming items, with the ``last_reason`` and ``run_no`` of any rejection."""
        return _deduplicate_unloaded_items(self._offered_items(source_batch))

    def stage(
        self,
        order_states: DataFrame,
        source_batch: SourceBatch,
        run_no: int,
        watermark: datetime | None,
    ) -> LineBatch:
        """Resolve and assign keys for items missing from the fact, deferring any not purchased after ``watermark``.

        Items whose order has definitely not arrived are split off first, to avoid shuffling the backlog on every run.
        """
        order_states = self._with_changes(order_states)
        has_new_items = bool(self._new_items(source_batch))
        items = self._offered_items(source_batch)
        fact_dfs = self._lines_loaded_before(order_states, has_new_items)
        loaded_key_dfs = [
            bloom_prefilter(lines.select(*ITEM_KEY), items.select(*ITEM_KEY))
            for lines in fact_dfs
        ]
        candidate_items, unmatched_items = split_by_bloom_filter(
            items, order_states.filter("has_order").select("order_id")
        )
        staged = self.look_up(candidate_items, order_states, loaded_key_dfs).drop(
            "customer_id"
        )
        if watermark:
            is_behind_watermark = ~coalesce(
                col("purchased_at") > timestamp_ntz_literal(watermark), lit(False)
            )
            staged = staged.withColumn(
                "reason",
                coalesce("reason", when(is_behind_watermark, BEHIND_WATERMARK)),
            )
        batch, orphan_items = run_concurrently(
            self.warehouse.spark,
            lambda: LineBatch.of(self.warehouse, staged, run_no),
            # Pending items are already distinct and absent from the fact, unless items have since arrived or been loaded.
            lambda: (
                materialize(
                    _deduplicate_unloaded_items(unmatched_items, loaded_key_dfs)
                )
                if has_new_items or loaded_key_dfs
                else unmatched_items
            ),
        )
        return batch.with_rejects(orphan_items, "no_order")

    def look_up(
        self,
        items: DataFrame,
        order_states: DataFrame,
        loaded_key_dfs: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Return deduplicated items with their dimension keys and rejection ``reason``, if any.

        Duplicates and items in ``loaded_key_dfs`` are dropped in the same shuffle that joins items to orders.
        """
        orders = order_states.filter("has_order").withColumn(
            "payment_fk", array_min("payments")["payment_fk"]
        )
        customer_keys = bloom_prefilter(
            get_dimension_keys(self.warehouse, "customer"), orders.select("customer_id")
        )
        headers = build_order_headers(
            orders.join(customer_keys, "customer_id", "left"),
            "has_order",
            "payment_fk",
            "customer_fk",
        )
        keyed_items = with_seller_and_product_keys(
            items,
            get_dimension_keys(self.warehouse, "seller"),
            get_dimension_keys(self.warehouse, "product"),
        )
        return join_order_headers(
            _deduplicate_unloaded_items(keyed_items, loaded_key_dfs).drop("run_no"),
            headers,
        )

    def publish(
        self,
        order_states: DataFrame,
        batch: LineBatch,
        is_final: bool = True,
        **marks: int,
    ) -> None:
        """Validate the batch's keys, append it to the fact and save the staging state.

        All files are written before any are committed. If the run fails between commits, the next run
        detects the committed rows above its high-water marks and does not reload them.
        """
        warehouse = self.warehouse
        rejects_write, fact_write, staging_writes, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.rejected_items.draft(
                batch.rejects.filter("NOT reason <=> last_reason")
            ),
            batch.draft,
            lambda: self.draft_leftovers(order_states, batch),
            lambda: validate_fact_keys(
                warehouse,
                "fact_orders",
                batch.lines,
                warehouse.fact_orders.mark("last_key"),
            ),
        )
        rejects_write.append(run_no=batch.run_no)
        fact_write.append(**batch.marks, **marks)
        self.keep(staging_writes, is_final, **marks)

    def draft_leftovers(
        self, order_states: DataFrame, batch: LineBatch
    ) -> list[PendingWrite]:
        """Write the new order log rows, pending items and pending orders without committing them."""
        blocked_order_ids = batch.rejects.filter("reason != 'no_order'").select(
            "order_id"
        )
        is_complete = F.expr("has_order AND had_items")
        pending_orders = order_states.filter(~is_complete).unionByName(
            bloom_semi_join(order_states.filter(is_complete), blocked_order_ids)
        )
        tables = {
            "order_log": order_states.filter("has_news"),
            "waiting_items": batch.rejects,
            "waiting_orders": pending_orders,
        }
        write_tasks = [
            partial(self.warehouse[name].draft, df) for name, df in tables.items()
        ]
        return run_concurrently(self.warehouse.spark, *write_tasks)

    def keep(
        self, staging_writes: list[PendingWrite], is_final: bool = True, **marks: int
    ) -> None:
        """Commit a loaded batch's staging writes. If ``is_final`` is false, some pending items may already be loadable."""
        log_write, items_write, orders_write = staging_writes
        log_write.append()
        items_write.replace()
        high_water_marks = {
            name: self.warehouse[name].mark(mark)
            for name, (_, mark) in _COUNTERS.items()
        }
        orders_write.replace(
            **high_water_marks,
            changes=self.warehouse.change_count(*_TRACKED_TABLES) if is_final else 0,
            **marks,
        )

    def _added(self, name: str) -> list[DataFrame]:
        """Return the rows appended to a table since the last completed run, if any."""
        table, (column, mark) = self.warehouse[name], _COUNTERS[name]
        return (
            [table.read(col(column) > self.marks[name])]
            if table.mark(mark) > self.marks[name]
            else []
        )

    def _new_items(self, source_batch: SourceBatch) -> list[DataFrame]:
        return _get_batch_dfs(source_batch, "raw_order_items") + self._added(
            "rejected_items"
        )

    def _offered_items(self, source_batch: SourceBatch) -> DataFrame:
        items = union_all(
            [self.warehouse.waiting_items.read(), *self._new_items(source_batch)]
        )
        return items.drop("order_item_sk").withColumnRenamed("reason", "last_reason")

    def _new_payment_keys(self) -> list[DataFrame]:
        payments_expr = (
            "array(struct(payment_sequential, payment_sk AS payment_fk)) AS payments"
        )
        return [
            df.selectExpr("order_id", payments_expr)
            for df in self._added("dim_order_payments")
        ]

    def _recall(self, wanted: DataFrame, is_dated_surely: bool) -> list[DataFrame]:
        """Return the order log rows for the ``wanted`` orders that are not pending.

        The orders' purchase month partitions are searched first. The rest are scanned only if an order
        is still missing and its purchase time is null or unreliable (``is_dated_surely`` is false).
        """
        order_log = self.warehouse.order_log
        pending_orders = self.warehouse.waiting_orders.read()
        if not order_log.is_loaded():
            return []
        lookup_keys = materialize(
            union_all(
                [
                    wanted,
                    pending_orders.selectExpr(
                        "order_id", PURCHASE, "true AS is_waiting"
                    ),
                ]
            )
            .groupBy("order_id")
            .agg(
                F.max(PURCHASE).alias(PURCHASE), F.max("is_waiting").alias("is_waiting")
            )
            .filter("is_waiting IS NULL")
        )
        if not (months := order_log.partitions_of(lookup_keys)):
            return []
        matched_dfs = [
            materialize(
                bloom_semi_join(
                    order_log.read(order_log.in_partitions(months)),
                    lookup_keys.select("order_id"),
                )
            )
        ]
        fallback_keys = (
            lookup_keys.filter(isnull(PURCHASE)) if is_dated_surely else lookup_keys
        )
        missing_ids = anti_join(
            fallback_keys.select("order_id"), matched_dfs[0].select("order_id")
        )
        if (
            UNDATED_PARTITION in months or not is_dated_surely
        ) and not missing_ids.isEmpty():
            matched_dfs.append(
                materialize(
                    bloom_semi_join(
                        order_log.read(~order_log.in_partitions(months)), missing_ids
                    )
                )
            )
        return [df.withColumn("is_waiting", lit(False)) for df in matched_dfs]

    def _with_changes(self, order_states: DataFrame) -> DataFrame:
        """Override each order's source attributes with its latest merged update, if any."""
        if not self.warehouse.order_changes.is_loaded():
            return order_states
        changes = semi_join(
            self.warehouse.merged_order_updates(), order_states.select("order_id")
        )
        latest = get_latest_records(changes, ["order_id"], UPDATE_SORT_COLUMNS)
        joined = order_states.join(
            latest.select("order_id", struct(*_ORDER_ATTRIBUTES).alias("merged")),
            "order_id",
            "left",
        )
        column_exprs = {
            name: f"IF(merged IS NULL, {name}, merged.{name})"
            for name in _ORDER_ATTRIBUTES
        }
        column_exprs |= {
            flag: f"{flag} OR merged IS NOT NULL" for flag in ("has_order", "was_known")
        }
        return materialize(
            joined.withColumns(
                {name: F.expr(expr) for name, expr in column_exprs.items()}
            ).drop("merged")
        )

    def _lines_loaded_before(
        self, order_states: DataFrame, has_new_items: bool
    ) -> list[DataFrame]:
        """Return the subsets of the fact that may already contain this run's items."""
        fact = self.warehouse.fact_orders
        fact_dfs = self._added("fact_orders")
        # A full load that did not populate the order log may have loaded any order.
        is_log_complete = fact.mark("full_load") == self.marks["full_load"]
        if self.marks["fact_orders"] and (has_new_items or not is_log_complete):
            recheck_condition = (
                "was_known AND has_new_items"
                if is_log_complete
                else "NOT was_known OR has_new_items"
            )
            orders = order_states.filter(
                f"has_order AND ({recheck_condition})"
            ).withColumnRenamed(PURCHASE, "purchased_at")
            if months := fact.partitions_of(orders):
                fact_dfs.append(fact.read(fact.in_partitions(months)))
        return fact_dfs


def _get_batch_dfs(source_batch: SourceBatch, name: str) -> list[DataFrame]:
    return [source_batch[name]] if name in source_batch else []


def _deduplicate_unloaded_items(
    items: DataFrame, loaded_key_dfs: Sequence[DataFrame] = ()
) -> DataFrame:
    """Keep one row per item, preferring its latest rejection, and drop items whose key is in ``loaded_key_dfs``."""
    flagged_key_dfs = [
        keys.withColumn("is_loaded", lit(True)) for keys in loaded_key_dfs
    ]
    combined = union_all(
        [items.withColumn("is_loaded", lit(False)), *flagged_key_dfs]
    ).repartition("order_id")
    return (
        get_latest_records(combined, ITEM_KEY, ["is_loaded", "run_no"])
        .filter("NOT is_loaded")
        .drop("is_loaded")
    )


def _aggregate_by_order(*dfs: DataFrame) -> DataFrame:
    """Aggregate the inputs into one state row per order id.

    Rows from earlier runs have a non-null ``is_waiting``, and item rows a non-null ``is_new_item``.
    An order has at most 65,536 payments, and its duplicate rows are aggregated before the shuffle.
    """
    flags = {
        "has_order": "has_order",
        "was_known": "has_order AND is_waiting IS NOT NULL",
        "has_new_payments": "payments IS NOT NULL AND is_waiting IS NULL",
        "has_new_items": "is_new_item",
        "had_items": "is_new_item IS NOT NULL OR NOT is_waiting",
    }
    order_states = (
        union_all(dfs)
        .groupBy("order_id")
        .agg(
            F.expr(
                f"max_by(struct({', '.join(_ORDER_ATTRIBUTES)}), IF(has_order, is_waiting IS NOT NULL, NULL)) AS content"
            ),
            F.expr("array_distinct(flatten(collect_list(payments))) AS payments"),
            *(
                F.expr(f"count_if({condition}) > 0 AS {name}")
                for name, condition in flags.items()
            ),
        )
    )
    needs_logging_expr = "has_order AND (has_new_payments OR NOT was_known) AS has_news"
    return materialize(
        order_states.selectExpr(
            "order_id", "content.*", "payments", *flags, needs_logging_expr
        )
    )
