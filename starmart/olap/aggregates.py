"""Materialized aggregates of the fact tables, refreshed incrementally."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from starmart.functions.amounts import to_money, zero_if_null, total
from starmart.functions.dates import month_from_key
from starmart.functions.labels import label
from starmart.operators.combining import semi_join, union_all
from starmart.plans.arrivals import load_arrivals
from starmart.plans.cutoffs import CUTOFFS, Cutoff
from starmart.plans.upsert import merge_new_order_updates
from starmart.runtime import materialize
from starmart.sources.export import Sources
from starmart.sources.merging import get_changed_partitions
from starmart.sources.tables import Table
from starmart.warehouse.star import Star, StoredStar
from starmart.warehouse.storage import Warehouse

SALES_GRAIN = ["purchase_month", "seller_state", "category"]


@dataclass(frozen=True)
class AggregateTable:
    """An aggregate ``table`` that ``summarise`` computes from one ``fact`` table, with the same monthly partitions.

    The table stores version watermarks for the fact table and the dimensions of the ``overwritable`` entities,
    so a refresh detects changes on its own, regardless of the type or number of loads since the last one.
    """

    warehouse: Warehouse
    fact: str
    table: Table
    summarise: Callable[[Star], DataFrame]
    overwritable: Sequence[str] = ()

    def refresh(self) -> Table:
        """Recompute monthly partitions whose facts or dimension members changed. Others are not rewritten."""
        source_tables = [self.fact, *(f"dim_{entity}" for entity in self.overwritable)]
        versions = {
            name: self.warehouse[name].version().number for name in source_tables
        }
        if not self.table.is_loaded() or any(
            self.table.mark(name) < version for name, version in versions.items()
        ):
            months = self._stale_months()
            aggregated = self.summarise(StoredStar(self.warehouse, months))
            self.table.draft(aggregated).replace_partitions(months, **versions)
        return self.table

    def _stale_months(self) -> set[str]:
        fact = self.warehouse[self.fact]
        months = get_changed_partitions(fact, since=self.table.mark(self.fact))
        for entity in self.overwritable:
            dimension = self.warehouse[f"dim_{entity}"]
            watermark = self.table.mark(f"dim_{entity}")
            if 0 < watermark < dimension.mark("revised_in"):
                changed_keys = dimension.read(col("revised_in") > watermark).selectExpr(
                    f"{entity}_sk AS {entity}_fk"
                )
                months.update(
                    fact.partitions_of(
                        semi_join(fact.read(), materialize(changed_keys))
                    )
                )
        return months


def _get_month_partitioned_table(warehouse: Warehouse, name: str) -> Table:
    partitioning = {
        "year": expr("int(nvl(purchase_month, 0) div 100)"),
        "month": expr("nvl(purchase_month, 0) % 100"),
    }
    return warehouse.table(name, partitioning=partitioning)


def monthly_aggregate(warehouse: Warehouse) -> AggregateTable:
    """Define the aggregate of lines, distinct customers, revenue and load run range by purchase month and category."""

    def summarise(star: Star) -> DataFrame:
        lines = star.lines("category", "customer_id", "run_no")
        return lines.groupBy(
            month_from_key("purchase_date_fk").alias("purchase_month"), "category"
        ).agg(
            count("*").alias("line_count"),
            count_distinct("customer_id").alias("customer_count"),
            total("price").alias("revenue"),
            F.min("run_no").alias("first_run"),
            F.max("run_no").alias("last_run"),
        )

    table = _get_month_partitioned_table(warehouse, "monthly_aggregate")
    return AggregateTable(warehouse, "fact_orders", table, summarise, ["product"])


def sales_cells(warehouse: Warehouse) -> AggregateTable:
    """Define the aggregate of line count and revenue by purchase month, seller state and category."""

    def summarise(star: Star) -> DataFrame:
        month = month_from_key("purchase_date_fk").alias("purchase_month")
        grouped = star.lines("seller_state", "category").groupBy(
            month, label("seller_state"), "category"
        )
        return grouped.agg(
            count("*").alias("line_count"), total("price").alias("revenue")
        )

    table = _get_month_partitioned_table(warehouse, "sales_cells")
    return AggregateTable(
        warehouse, "fact_orders", table, summarise, ["seller", "product"]
    )


def refresh_orders_aggregate(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[Cutoff] = CUTOFFS,
) -> DataFrame:
    """For each cutoff, load new order lines and refresh the affected partitions of the monthly aggregate."""
    sources = Sources(spark, source_dir)
    aggregate = monthly_aggregate(Warehouse(spark, target_dir))
    for cutoff in cutoffs:
        load_arrivals(aggregate.warehouse, sources, cutoff)
        aggregate.refresh()
    return aggregate.table.read()


def restate_orders_cube(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply order, seller and product updates to the sales aggregate and return each cell's before and after values."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    aggregate = sales_cells(warehouse)
    load_arrivals(warehouse, sources)
    before = (
        aggregate.refresh().read().toDF(*SALES_GRAIN, "lines_before", "revenue_before")
    )
    load_arrivals(warehouse, sources, feeds=["seller_updates", "product_updates"])
    merge_new_order_updates(warehouse, sources)
    after = (
        aggregate.refresh().read().toDF(*SALES_GRAIN, "lines_after", "revenue_after")
    )

    line_counts = [
        zero_if_null(F.max(name)).alias(name)
        for name in ("lines_before", "lines_after")
    ]
    revenues = [
        to_money(F.max(name)).alias(name)
        for name in ("revenue_before", "revenue_after")
    ]
    comparison = (
        union_all([before, after]).groupBy(*SALES_GRAIN).agg(*line_counts, *revenues)
    )
    action_sql = """CASE WHEN lines_before = 0 THEN 'inserted' WHEN lines_after = 0 THEN 'deleted'
        WHEN lines_before != lines_after OR revenue_before != revenue_after THEN 'updated' ELSE 'unchanged' END"""
    return comparison.selectExpr(
        *SALES_GRAIN,
        f"{action_sql} AS cell_action",
        *comparison.columns[len(SALES_GRAIN) :],
    )
