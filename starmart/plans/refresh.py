"""Incremental refresh: load dimensions and customer history first, then new and pending order lines."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.arrivals import load_arrivals
from starmart.plans.cutoffs import CUTOFFS, Cutoff
from starmart.sources.export import Sources
from starmart.sources.schemas import ITEM_KEY, DIMENSION_FEEDS
from starmart.warehouse.dimensions import ADDRESS, HISTORY_START
from starmart.warehouse.star import StoredStar
from starmart.warehouse.storage import LoadState, Warehouse


def refresh(
    warehouse: Warehouse,
    sources: Sources,
    cutoff: Cutoff = None,
    feeds: Collection[str] = tuple(DIMENSION_FEEDS),
    history_start: datetime = HISTORY_START,
    extracted_at: datetime | None = None,
) -> None:
    """Incrementally load new source files, limited to rows that arrived before ``cutoff``.

    Rows may arrive out of order: those with a missing dependency stay pending and are retried in later runs.
    A new customers file is treated as a snapshot as of ``extracted_at``. Nothing is written if there is no new data.
    """
    load_arrivals(warehouse, sources, cutoff, feeds, history_start, extracted_at)
    advance_watermark(warehouse)


def advance_watermark(warehouse: Warehouse) -> None:
    """Advance the watermark to the last load of the orders fact."""
    run_no = warehouse.fact_orders.mark("run_no")
    if warehouse.watermark.mark("run_no") < run_no:
        warehouse.store_load_state(
            LoadState(run_no, warehouse.latest_purchase(warehouse.load_state()))
        )


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[Cutoff] = CUTOFFS,
) -> DataFrame:
    """Backfill a warehouse with one refresh per cutoff, and return each line with its run and customer version.

    The first customer snapshot is assumed to precede all updates.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    for cutoff in cutoffs:
        refresh(
            warehouse,
            sources,
            cutoff,
            feeds=["customer_updates"],
            history_start=datetime.min,
        )
    columns = (*ITEM_KEY, "run_no", "customer_id", *ADDRESS, "price")
    return StoredStar(warehouse).lines(*columns).select(*columns)
