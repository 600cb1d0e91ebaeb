"""Warehouse storage: the star schema tables and the load control tables."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from starmart.functions.dates import timestamp_ntz_literal
from starmart.runtime import resolve_output_dir
from starmart.sources.intake import FILE_LEDGER_SCHEMA
from starmart.sources.merging import MergeOnReadTable
from starmart.sources.schemas import FEEDS, RAW_TABLES
from starmart.sources.tables import Partitioning, Table, partition_by_month
from starmart.warehouse import schema


class LoadState(NamedTuple):
    """Run number and watermark of the last completed orders load."""

    run_no: int = 0
    # The latest purchase timestamp in the orders fact.
    high_water: datetime | None = None


class Warehouse:
    """The tables in a warehouse directory. A new directory is used if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = resolve_output_dir(spark, path)

    def __getitem__(self, name: str) -> Table:
        return getattr(self, name)

    def table(
        self,
        name: str,
        ddl: str | None = None,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Return a handle to any table in the warehouse directory, such as a cube or a report page."""
        return Table(self.spark, f"{self.path}/{name}", ddl, partitioning)

    def _star_table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        return self.table(name, schema.STAR_TABLES[name].ddl, partitioning)

    def _revised_dimension(self, name: str) -> MergeOnReadTable:
        table_spec = schema.STAR_TABLES[name]
        return MergeOnReadTable(
            self.spark, f"{self.path}/{name}", table_spec.ddl, table_spec.key
        )

    @cached_property
    def dim_date(self) -> Table:
        """One row per day, plus the sentinel row."""
        return self._star_table("dim_date")

    @cached_property
    def dim_time(self) -> Table:
        """One row per second of the day."""
        return self._star_table("dim_time")

    @cached_property
    def dim_product(self) -> MergeOnReadTable:
        """One row per product."""
        return self._revised_dimension("dim_product")

    @cached_property
    def dim_seller(self) -> MergeOnReadTable:
        """One row per seller."""
        return self._revised_dimension("dim_seller")

    @cached_property
    def dim_customer(self) -> MergeOnReadTable:
        """One row per customer version that was ever assigned a surrogate key."""
        return self._revised_dimension("dim_customer")

    @cached_property
    def dim_order_payments(self) -> Table:
        """One row per order payment."""
        return self._star_table("dim_order_payments")

    @cached_property
    def fact_orders(self) -> Table:
        """One row per order line, partitioned by purchase year and month."""
        return self._star_table("fact_orders", partition_by_month("purchased_at"))

    @cached_property
    def fact_reviews(self) -> Table:
        """One row per order review, partitioned by review year and month."""
        return self._star_table("fact_reviews", partition_by_month("review_created_at"))

    @cached_property
    def locations(self) -> Table:
        """Coordinates per zip code, stored so that later loads need not read the raw GPS points."""
        return self.table("locations", schema.LOCATIONS_SCHEMA)

    @cached_property
    def translations(self) -> Table:
        """Category translations, stored for products that arrive without them."""
        return self.table("translations", RAW_TABLES["raw_category_translation"].ddl)

    @cached_property
    def customer_states(self) -> Table:
        """All address updates since the initial extract, including those that were no-ops on arrival."""
        return self.table("customer_states", schema.CUSTOMER_STATES_SCHEMA)

    @cached_property
    def taken_files(self) -> Table:
        """Ledger of the source files ingested by recurring loads."""
        return self.table("taken_files", FILE_LEDGER_SCHEMA)

    @cached_property
    def rejected_items(self) -> Table:
        """Log of rejected items and their rejection reasons."""
        return self.table("rejected_items", schema.REJECTED_ITEMS_SCHEMA)

    @cached_property
    def waiting_orders(self) -> Table:
        """Orders with no items yet or with a pending item, and payments whose order has not arrived."""
        return self.table("waiting_orders", schema.STAGED_ORDERS_SCHEMA)

    @cached_property
    def waiting_items(self) -> Table:
        """Pending items to retry in the next run, with their rejection reasons."""
        return self.table("waiting_items", schema.REJECTED_ITEMS_SCHEMA)

    @cached_property
    def waiting_reviews(self) -> Table:
        """Stored reviews whose customer is still unresolved."""
        return self.table("waiting_reviews", schema.PENDING_REVIEWS_SCHEMA)

    @cached_property
    def order_log(self) -> Table:
        """All ingested orders, partitioned by purchase month, for matching late-arriving records and duplicates."""
        return self.table(
            "order_log",
            schema.STAGED_ORDERS_SCHEMA,
            partition_by_month("order_purchase_timestamp"),
        )

    @cached_property
    def order_changes(self) -> Table:
        """Log of the order updates written by each merge, identified by ``entry``."""
        return self.table(
            "order_changes", f"{FEEDS['order_updates'].ddl}, entry int NOT NULL"
        )

    @cached_property
    def watermark(self) -> Table:
        """Single-row control table that backs ``load_state``."""
        return self.table("watermark", schema.WATERMARK_SCHEMA)

    @cached_property
    def run_log(self) -> Table:
        """One row per audited incremental run."""
        return self.table("run_log", schema.RUN_LOG_SCHEMA)

    def create_views(self) -> None:
        """Register the current snapshot of each of the eight star schema tables as a temp view of the same name."""
        for name in schema.STAR_TABLES:
            self[name].read().createOrReplaceTempView(name)

    def current_customers(self) -> DataFrame:
        """Return the current version of each customer."""
        return self.dim_customer.read(col("is_current"))

    def customer_history(self) -> DataFrame:
        """Return all customer versions except those invalidated by a late-arriving correction."""
        return self.dim_customer.read(expr("NOT end_date <=> start_date"))

    def merged_order_updates(self) -> DataFrame:
        """Return the order updates already merged into the fact."""
        return self.order_changes.read(
            col("entry") <= self.fact_orders.mark("merged_entry")
        )

    def latest_purchase(self, previous_state: LoadState) -> datetime | None:
        """Return the latest purchase timestamp ever loaded, reading only lines from runs after ``previous_state``."""
        new_lines = self.fact_orders.read(col("run_no") > previous_state.run_no)
        return new_lines.agg(
            greatest(
                F.max("purchased_at"), timestamp_ntz_literal(previous_state.high_water)
            )
        ).first()[0]

    def clear(self, *table_names: str) -> None:
        """Truncate the given tables, skipping any that have not been written to."""
        for name in table_names:
            if self[name].is_loaded():
                self[name].truncate()

    def change_count(self, *table_names: str) -> int:
        """Return the sum of the tables' version numbers, which increases whenever one of them changes."""
        return sum(self[name].version().number for name in table_names)

    def next_run_no(self) -> int:
        """Return a run number greater than that of any previous orders fact load, regardless of load type."""
        return max(self.fact_orders.mark("run_no"), self.watermark.mark("run_no")) + 1

    def load_state(self) -> LoadState:
        """Return the stored watermark, or an empty state before the first run."""
        return (
            LoadState(*self.watermark.read().first())
            if self.watermark.is_loaded()
            else LoadState()
        )

    def store_load_state(self, state: LoadState) -> None:
        """Store the watermark. This is the last step of a run and marks it as completed."""
        self.watermark.replace(
            self.spark.range(0, 1, numPartitions=1).select(
                lit(state.run_no).alias("run_no"),
                timestamp_ntz_literal(state.high_water).alias("high_water"),
            ),
            run_no=state.run_no,
        )
