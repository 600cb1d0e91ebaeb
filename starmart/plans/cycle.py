"""The audited load cycle: loads all eight star schema tables and logs per-table metrics after each run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, xxhash64

from starmart.functions.amounts import zero_if_null, total
from starmart.functions.labels import key_text
from starmart.operators.combining import (
    bloom_prefilter,
    bloom_semi_join,
    anti_join,
    union_all,
)
from starmart.plans.arrivals import get_pending_star_intake
from starmart.plans.cutoffs import CUTOFFS, Cutoff
from starmart.plans.refresh import refresh
from starmart.plans.reviews import refresh_reviews
from starmart.runtime import run_concurrently, materialize
from starmart.sources.export import Sources
from starmart.sources.schemas import RAW_TABLES
from starmart.sources.tables import Table
from starmart.warehouse.cleaning import COMMENT_DEFAULTS
from starmart.warehouse.schema import STAR_TABLES
from starmart.warehouse.staging import StagingArea
from starmart.warehouse.storage import Warehouse
from starmart.warehouse.validation import find_foreign_key_violations

ORDER_PARTS = ("raw_order_items", "raw_order_payments", "raw_order_reviews")
# The target tables for items and payments, and the source columns that no target table stores.
_TARGET_TABLES = {
    "raw_order_items": "fact_orders",
    "raw_order_payments": "dim_order_payments",
}
_EXCLUDED_COLUMNS = (*COMMENT_DEFAULTS, "payment_value")
CYCLE_LOG_SCHEMA = """run_no int NOT NULL, table_name string NOT NULL, member_count bigint, held_items bigint,
    revenue decimal(28,2), broken_references bigint"""


def cycle_log(warehouse: Warehouse) -> Table:
    """Return the audit log table, which has one row of metrics per run and star schema table."""
    return warehouse.table("cycle_log", CYCLE_LOG_SCHEMA)


def run_load_cycle(
    warehouse: Warehouse, sources: Sources, cutoff: Cutoff = None
) -> None:
    """Load the dimensions and both facts with the data that arrived before ``cutoff``, and log the result.

    With a cutoff, the arrival time of an item, payment or review is its first entry in the arrival
    log. New rows are validated before they are published. The logged metrics come from a full scan
    of the stored tables, as an independent audit. A run with no new data writes nothing.
    """
    arrival_reader = get_pending_star_intake(
        warehouse, sources, ["arrival_log"], cutoff
    )
    if cutoff:
        entries = arrival_reader.delivery.get(
            "arrival_log", sources["arrival_log"].limit(0)
        )
        arrived_dfs = run_concurrently(
            warehouse.spark,
            *(
                partial(_get_logged_rows, sources, entries, name)
                for name in ORDER_PARTS
            ),
        )
        sources = sources.replacing(**dict(zip(ORDER_PARTS, arrived_dfs)))
    # Without a cutoff the files are read in full. Drop previously loaded rows, which would reopen their orders.
    full_reader = get_pending_star_intake(
        warehouse,
        sources,
        _TARGET_TABLES if not cutoff and StagingArea(warehouse).is_settled() else (),
    )
    new_dfs = run_concurrently(
        warehouse.spark,
        *(
            partial(_get_new_rows, warehouse, *source)
            for source in full_reader.delivery.items()
        ),
    )
    refresh(
        warehouse,
        sources.replacing(**dict(zip(full_reader.delivery, new_dfs))),
        cutoff,
        history_start=datetime.min,
    )
    full_reader.commit()
    refresh_reviews(warehouse, sources, cutoff)
    arrival_reader.commit()
    log = cycle_log(warehouse)
    change_count = warehouse.change_count("taken_files", *STAR_TABLES)
    if log.mark("changes") < change_count:
        run_no = log.mark("run_no") + 1
        log.append(
            _audit_warehouse(warehouse).withColumn("run_no", lit(run_no)),
            run_no=run_no,
            changes=change_count,
        )


def _get_logged_rows(sources: Sources, entries: DataFrame, name: str) -> DataFrame:
    keys = entries.filter(col("source_name") == name).select(*RAW_TABLES[name].key)
    return materialize(bloom_semi_join(sources[name].drop(*_EXCLUDED_COLUMNS), keys))


def _get_new_rows(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    key_cols = RAW_TABLES[name].key
    existing_keys = bloom_prefilter(
        warehouse[_TARGET_TABLES[name]].read().select(*key_cols), rows.select(*key_cols)
    )
    return materialize(anti_join(rows.drop(*_EXCLUDED_COLUMNS), existing_keys))


def _count_business_keys(warehouse: Warehouse) -> DataFrame:
    """Return the exact number of distinct business keys in each table.

    Distinct hashes imply distinct keys, so the full keys are shuffled only for customers, which
    have multiple versions, and for tables with a duplicate hash.
    """

    def count_distinct_keys(
        table_names: Sequence[str], key_expr: Callable[[Sequence[str]], Column]
    ) -> DataFrame:
        keys = union_all(
            warehouse[name]
            .read()
            .select(
                lit(name).alias("table_name"),
                key_expr(STAR_TABLES[name].business_key).alias("member"),
            )
            for name in table_names
        )
        key_counts = keys.groupBy("table_name", "member").count()
        return key_counts.groupBy("table_name").agg(
            count("*").alias("members"), F.max("count").alias("copies")
        )

    hash_counts = materialize(
        count_distinct_keys(
            [name for name in STAR_TABLES if name != "dim_customer"],
            lambda key_cols: xxhash64(*key_cols),
        )
    )
    tables_to_recount = [
        row.table_name for row in hash_counts.filter("copies > 1").collect()
    ]
    return hash_counts.filter("copies = 1").unionByName(
        count_distinct_keys(["dim_customer", *tables_to_recount], key_text)
    )


def _audit_warehouse(warehouse: Warehouse) -> DataFrame:
    key_counts, fk_violations = run_concurrently(
        warehouse.spark,
        lambda: _count_business_keys(warehouse),
        lambda: find_foreign_key_violations(warehouse),
    )
    prices = warehouse.fact_orders.read().selectExpr(
        "'fact_orders' AS table_name", "price"
    )
    pending_items = warehouse.waiting_items.read().selectExpr(
        "'fact_orders' AS table_name", "reason"
    )
    violations = fk_violations.selectExpr("fact_name AS table_name", "violations")
    table_names = warehouse.spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(STAR_TABLES))).alias("table_name")
    )
    return (
        union_all([key_counts, prices, pending_items, violations, table_names])
        .groupBy("table_name")
        .agg(
            zero_if_null(F.sum("members")).alias("member_count"),
            count("reason").alias("held_items"),
            total("price").alias("revenue"),
            zero_if_null(F.sum("violations")).alias("broken_references"),
        )
    )


def run_validated_load_cycle(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[Cutoff] = CUTOFFS,
) -> DataFrame:
    """Load the star schema once per cutoff, handling out-of-order arrivals, and return the audit log."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    for cutoff in cutoffs:
        run_load_cycle(warehouse, sources, cutoff)
    return cycle_log(warehouse).read()
