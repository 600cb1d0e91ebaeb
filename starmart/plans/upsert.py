"""Upsert later order changes, which an append-only load would miss, into the orders fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from starmart.operators.combining import semi_join, anti_join, union_all
from starmart.plans.arrivals import load_arrivals, get_pending_star_intake
from starmart.plans.cutoffs import Cutoff
from starmart.runtime import run_concurrently, materialize
from starmart.sources.export import Sources
from starmart.sources.merging import replace_rows_by_key
from starmart.sources.schemas import ITEM_KEY, ORDER_COLUMNS
from starmart.warehouse.facts import LineBatch
from starmart.warehouse.staging import PURCHASE, StagingArea
from starmart.warehouse.star import StoredStar
from starmart.warehouse.storage import Warehouse
from starmart.warehouse.validation import validate_fact_keys


def get_latest_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, if it is newer than the order's ``existing`` rows.

    ``is_change`` flags updates that differ from the latest existing row, and ``purchased_at`` comes from that row.
    """
    combined = union_all(
        [
            existing.withColumn("is_known", lit(True)),
            updates.withColumn("is_known", lit(False)),
        ]
    )
    payload = f"struct({', '.join(ORDER_COLUMNS)})"
    # Rows from the export have no update time and sort first. On a tie, an existing update outranks its duplicate.
    sort_key = "struct(updated_at, update_id, is_known)"
    latest = combined.groupBy("order_id").agg(
        expr(f"max({sort_key}) AS age"),
        expr(f"max_by({payload}, {sort_key}) AS new"),
        expr(f"max_by({payload}, {sort_key}) FILTER (WHERE is_known) AS old"),
    )
    return latest.filter("NOT age.is_known").selectExpr(
        "new.*",
        "age.update_id",
        "age.updated_at",
        "NOT new <=> old AS is_change",
        f"old.{PURCHASE} AS purchased_at",
    )


def merge_order_updates(
    warehouse: Warehouse, sources: Sources, updates: DataFrame, cutoff: Cutoff = None
) -> LineBatch:
    """Load new data from ``sources``, then rebuild the lines of every order that ``updates`` changes or adds.

    Retained lines keep their surrogate key and, unless the order's customer changed, their customer
    version. Lines that are no longer valid move to the rejects. Only the affected purchase month
    partitions are read and rewritten, in a single commit. The updates are written first but count as
    merged only once the fact records their entry number, so an interrupted merge is retried and a
    completed one is not reapplied.
    """
    load_arrivals(warehouse, sources, cutoff)
    fact = warehouse.fact_orders
    staging = StagingArea(warehouse)
    order_details = staging.dossiers_of(
        materialize(updates.groupBy("order_id").agg(F.min(PURCHASE).alias(PURCHASE)))
    )
    merged_updates = semi_join(
        warehouse.merged_order_updates(), order_details.select("order_id")
    )
    existing = union_all(
        [order_details.filter("has_order").select(*ORDER_COLUMNS), merged_updates]
    )
    latest_updates = materialize(
        get_latest_updates(existing, updates).join(
            order_details.select("order_id", "payments"), "order_id"
        )
    )
    changed_orders = latest_updates.filter("is_change")
    changed_ids = changed_orders.select("order_id")
    stale_lines = materialize(
        semi_join(
            fact.read(fact.in_partitions(fact.partitions_of(changed_orders))),
            changed_ids,
        )
    )
    batch = LineBatch.of(
        warehouse,
        _restage_order_lines(staging, changed_orders, stale_lines),
        warehouse.next_run_no(),
    )
    affected_partitions, staged_rejects, entry_no, _ = run_concurrently(
        warehouse.spark,
        lambda: fact.partitions_of(union_all([stale_lines, batch.lines])),
        lambda: warehouse.rejected_items.draft(
            batch.rejects.filter("NOT reason <=> last_reason")
        ),
        lambda: _store_updates(warehouse, latest_updates),
        lambda: validate_fact_keys(warehouse, "fact_orders", batch.lines),
    )
    staged_rejects.append(run_no=batch.run_no)
    replace_rows_by_key(
        fact,
        affected_partitions,
        changed_ids,
        batch.lines,
        **batch.marks,
        merged_entry=entry_no,
    )
    return batch


def merge_new_order_updates(
    warehouse: Warehouse, sources: Sources, cutoff: Cutoff = None
) -> None:
    """Run ``merge_order_updates`` on the order update files that have not been processed yet."""
    reader = get_pending_star_intake(warehouse, sources, ["order_updates"], cutoff)
    if reader.delivery:
        merge_order_updates(
            warehouse, sources, reader.delivery["order_updates"], cutoff
        )
        reader.commit()


def _store_updates(warehouse: Warehouse, updates: DataFrame) -> int:
    """Write updates as a new change log entry and return its number, discarding any left by an interrupted merge."""
    change_log = warehouse.order_changes
    if change_log.mark("entry") > warehouse.fact_orders.mark("merged_entry"):
        change_log.replace(warehouse.merged_order_updates())
    entry_no = change_log.version().number + 1
    change_log.append(updates.withColumn("entry", lit(entry_no)), entry=entry_no)
    return entry_no


def _restage_order_lines(
    staging: StagingArea, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Rerun the dimension lookups for the stored ``lines`` and pending items of the updated ``orders``."""
    loaded_items = lines
    for entity in ("seller", "product", "customer"):
        dimension_keys = (
            staging.warehouse[f"dim_{entity}"]
            .read()
            .selectExpr(f"{entity}_sk AS {entity}_fk", f"{entity}_id")
        )
        referenced_keys = materialize(
            semi_join(dimension_keys, lines.select(f"{entity}_fk").distinct())
        )
        loaded_items = loaded_items.join(referenced_keys, f"{entity}_fk", "left")
    previous_customer = struct("customer_id", "customer_fk").alias("buyer")
    loaded_items = loaded_items.select(
        "order_item_sk",
        *ITEM_KEY,
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        previous_customer,
    )
    pending_items = anti_join(
        semi_join(staging.unloaded_items({}), orders.select("order_id")),
        lines.select(*ITEM_KEY),
    )
    staged = staging.look_up(
        union_all([loaded_items, pending_items]),
        orders.withColumn("has_order", lit(True)),
    )
    customer_fk = expr(
        "IF(buyer.customer_id = customer_id, buyer.customer_fk, customer_fk)"
    )
    return staged.withColumn("customer_fk", customer_fk).drop("buyer")


def upsert_fact_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge the order updates into the fact, loading it first if needed, and return each line's merge action."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    load_arrivals(warehouse, sources)
    last_key = warehouse.fact_orders.mark("last_key")
    batch = merge_order_updates(warehouse, sources, sources.order_updates)

    action = (
        when(col("order_item_sk") > last_key, "inserted")
        .when(col("run_no") == batch.run_no, "updated")
        .otherwise("unchanged")
    )
    lines = StoredStar(warehouse).lines("order_item_sk", "run_no", "customer_id")
    current_lines = lines.select(
        *ITEM_KEY,
        action.alias("merge_action"),
        "customer_id",
        "order_status",
        "purchase_date_fk",
        "delivered_date_fk",
    )
    deleted_lines = batch.rejects.filter("order_item_sk IS NOT NULL").selectExpr(
        *ITEM_KEY, "'deleted' AS merge_action"
    )
    return union_all([current_lines, deleted_lines])
