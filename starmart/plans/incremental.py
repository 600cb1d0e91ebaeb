"""Incremental loads of the orders fact, driven by a watermark on the purchase timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from starmart.functions.amounts import total
from starmart.functions.dates import timestamp_ntz_literal
from starmart.operators.combining import union_all
from starmart.operators.constraints import require_unique
from starmart.plans.arrivals import LINE_SOURCES, Run, get_pending_star_intake
from starmart.plans.cutoffs import CUTOFFS, Cutoff
from starmart.runtime import run_concurrently
from starmart.sources.export import Sources
from starmart.sources.schemas import ITEM_KEY
from starmart.warehouse.facts import LineBatch
from starmart.warehouse.staging import BEHIND_WATERMARK
from starmart.warehouse.storage import Warehouse

NO_LOOKBACK = timedelta(0)


class IncrementalRun:
    """Starts the next incremental run, or resumes the previous one if it did not finish.

    A run reads the new source files, limited to orders that arrived before ``cutoff``, and loads the
    items purchased strictly after the watermark. An order that arrives after a later purchase was loaded
    stays pending as ``behind_watermark``; a run picks up those within ``lookback``, and a refresh loads all.

    The fact table and the run log commit the run number together with their rows, and the control
    table is written last. A restart therefore needs only the warehouse state, and skips exactly the
    steps that were completed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Sources,
        lookback: timedelta = NO_LOOKBACK,
        cutoff: Cutoff = None,
    ) -> None:
        self.warehouse = warehouse
        self.before, self.intake = run_concurrently(
            warehouse.spark,
            warehouse.load_state,
            lambda: get_pending_star_intake(warehouse, sources, LINE_SOURCES, cutoff),
        )
        self.bought_after = self.before.high_water and self.before.high_water - lookback
        last_appended_run = warehouse.fact_orders.mark("incremental_run")
        is_unfinished = (
            self.before.run_no
            < last_appended_run
            == warehouse.fact_orders.mark("run_no")
        )
        self.run_no = last_appended_run if is_unfinished else warehouse.next_run_no()
        self._run = Run(warehouse, self.intake.delivery, self.run_no)

    def stage(self) -> LineBatch:
        """Look up dimension keys and assign surrogate keys for this run's items."""
        _, batch = self._run.stage(self.bought_after)
        return batch

    def append(self) -> None:
        """Append this run's lines and rejected items, unless they are already committed."""
        if self.warehouse.waiting_orders.mark("incremental_run") < self.run_no:
            self._run.load(self.bought_after, incremental_run=self.run_no)
            self.intake.commit()

    def complete(self, audit: bool = False) -> None:
        """Finish the remaining steps. With ``audit``, also log the run, which scans the whole fact table."""
        self.append()
        watermark = self.warehouse.latest_purchase(self.before)
        if audit and self.warehouse.run_log.mark("run_no") < self.run_no:
            self.warehouse.run_log.append(
                self._log_entry(watermark), run_no=self.run_no
            )
        self.warehouse.store_load_state(
            self.before._replace(run_no=self.run_no, high_water=watermark)
        )

    def _log_entry(self, watermark: datetime | None) -> DataFrame:
        fact = self.warehouse.fact_orders.read()
        # The run has looked up every item missing from the fact, and only lines that passed all checks get this reason.
        missed_lines = self.warehouse.waiting_items.read(
            col("reason") == BEHIND_WATERMARK
        ).selectExpr("true AS is_missed")
        is_added = col("run_no") == self.run_no
        metrics = union_all([fact.select("run_no", "price"), missed_lines]).agg(
            count_if(is_added).alias("lines_added"),
            total(when(is_added, col("price"))).alias("revenue_added"),
            count("run_no").alias("fact_lines"),
            count("is_missed").alias("lines_missed"),
        )
        return metrics.withColumns(
            {
                "run_no": lit(self.run_no),
                "watermark_before": timestamp_ntz_literal(self.before.high_water),
                "watermark_after": timestamp_ntz_literal(watermark),
            }
        )


def load_fact_orders_incremental(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[Cutoff] = CUTOFFS,
    lookback: timedelta = NO_LOOKBACK,
) -> DataFrame:
    """Append orders purchased after the watermark, one run per cutoff; return each line with its run number."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    for cutoff in cutoffs:
        IncrementalRun(warehouse, sources, lookback, cutoff).complete()
    return warehouse.fact_orders.read().select(
        "order_item_sk",
        *ITEM_KEY,
        "run_no",
        "purchase_date_fk",
        "purchase_time_fk",
        "price",
    )


def load_fact_orders_lookback(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[Cutoff] = CUTOFFS,
    lookback_days: int = 30,
) -> DataFrame:
    """Load incrementally with a lookback window to recover late-arriving orders and ties with the watermark."""
    return load_fact_orders_incremental(
        spark, source_dir, target_dir, cutoffs, timedelta(days=lookback_days)
    )


def resume_incremental_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[Cutoff] = (*CUTOFFS, None),
) -> DataFrame:
    """Simulate failure recovery: interrupt two incremental runs, restart them, and return the run log.

    The second run stops after its append and before its watermark is stored. The third stops
    with its files written but not published. The log must match that of an uninterrupted load.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    for position, cutoff in enumerate(cutoffs, 1):
        if position == 2:
            IncrementalRun(warehouse, sources, cutoff=cutoff).append()
        elif position == 3:
            IncrementalRun(warehouse, sources, cutoff=cutoff).stage().draft()
        IncrementalRun(
            Warehouse(spark, warehouse.path), sources, cutoff=cutoff
        ).complete(audit=True)
    require_unique(warehouse.fact_orders.read(), ["order_item_sk"], ITEM_KEY)
    return warehouse.run_log.read()
