"""A single run of the recurring order line load, shared by the refresh, incremental and streaming jobs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from starmart.plans.cutoffs import Cutoff
from starmart.runtime import run_concurrently
from starmart.sources.export import Sources
from starmart.sources.intake import SourceBatch, IncrementalFileReader
from starmart.sources.schemas import RAW_TABLES
from starmart.warehouse import dimensions
from starmart.warehouse.customers import merge_customer_extract, merge_customer_updates
from starmart.warehouse.dimensions import (
    HISTORY_START,
    extend_dimension,
    with_coordinates,
)
from starmart.warehouse.facts import LineBatch
from starmart.warehouse.staging import StagingArea
from starmart.warehouse.storage import Warehouse

LINE_SOURCES = tuple(name for name in RAW_TABLES if name != "raw_order_reviews")


def get_pending_star_intake(
    warehouse: Warehouse,
    sources: Sources,
    table_names: Collection[str],
    cutoff: Cutoff = None,
) -> IncrementalFileReader:
    """Return a reader for data in the given tables not yet processed for the dimensions and the orders fact."""
    return IncrementalFileReader(
        warehouse.taken_files, "star", sources, table_names, cutoff
    )


@dataclass(frozen=True)
class Run:
    """Loads a source batch: the dimensions first, then its items and any pending from earlier runs.

    A line keeps the customer version that was current at load time. The initial batch of customers
    is valid from ``history_start``, and later batches are treated as an extract taken at
    ``extracted_at`` (default: now). Every step skips rows already stored, so a run is idempotent.
    """

    warehouse: Warehouse
    delivery: SourceBatch
    run_no: int
    history_start: datetime = HISTORY_START
    extracted_at: datetime | None = None
    # Whether a redelivered order can be assumed to have the same purchase timestamp.
    repeats_agree: bool = True

    def load_members(self) -> None:
        """Update every dimension except the payment dimension."""

        def load_customers_and_sellers() -> None:
            if "raw_geolocation" in self.delivery:
                dimensions.extend_locations(
                    self.warehouse, self.delivery["raw_geolocation"]
                )
            run_concurrently(
                self.warehouse.spark, self._load_customers, self._load_sellers
            )

        run_concurrently(
            self.warehouse.spark,
            load_customers_and_sellers,
            self._load_products,
            lambda: dimensions.load_date_and_time_dimensions(self.warehouse),
        )

    def stage(
        self, purchased_after: datetime | None = None
    ) -> tuple[DataFrame, LineBatch]:
        """Load all dimensions, and return the staged orders and the items with surrogate keys assigned."""
        staging = StagingArea(self.warehouse)
        staged_orders, _ = run_concurrently(
            self.warehouse.spark,
            lambda: staging.gather(self.delivery, self.run_no, self.repeats_agree),
            self.load_members,
        )
        return staged_orders, staging.stage(
            staged_orders, self.delivery, self.run_no, purchased_after
        )

    def load(
        self, purchased_after: datetime | None = None, **commit_metadata: int
    ) -> None:
        """Stage and publish the batch. Items purchased at or before ``purchased_after`` stay pending."""
        StagingArea(self.warehouse).publish(
            *self.stage(purchased_after),
            is_final=purchased_after is None,
            **commit_metadata,
        )

    def _load_customers(self) -> None:
        warehouse = self.warehouse
        customers = self.delivery.get("raw_customers")
        if customers is not None and warehouse.dim_customer.mark("last_key"):
            merge_customer_extract(
                warehouse,
                customers,
                self.extracted_at or datetime.now(),
                may_be_stale=True,
            )
        elif customers is not None:
            versions = dimensions.build_initial_versions(customers, self.history_start)
            geocoded = with_coordinates(
                versions, "customer", warehouse.locations.read()
            )
            extend_dimension(warehouse, "dim_customer", geocoded)
        if "customer_updates" in self.delivery:
            merge_customer_updates(
                warehouse, self.delivery["customer_updates"], self.history_start
            )

    def _load_sellers(self) -> None:
        if "raw_sellers" in self.delivery:
            sellers = with_coordinates(
                self.delivery["raw_sellers"], "seller", self.warehouse.locations.read()
            )
            extend_dimension(self.warehouse, "dim_seller", sellers, self.run_no)
        if "seller_updates" in self.delivery:
            dimensions.overwrite_sellers(
                self.warehouse, self.delivery["seller_updates"], self.run_no
            )

    def _load_products(self) -> None:
        warehouse = self.warehouse
        translations = self.warehouse.translations
        if "raw_category_translation" in self.delivery:
            dimensions.upsert_translations(
                warehouse, self.delivery["raw_category_translation"]
            )
        if "raw_products" in self.delivery:
            products = dimensions.build_product_members(
                self.delivery["raw_products"], translations.read()
            )
            extend_dimension(warehouse, "dim_product", products, self.run_no)
        if "product_updates" in self.delivery:
            dimensions.overwrite_products(
                warehouse,
                self.delivery["product_updates"],
                translations.read(),
                self.run_no,
            )


def load_arrivals(
    warehouse: Warehouse,
    sources: Sources,
    cutoff: Cutoff = None,
    feeds: Collection[str] = (),
    history_start: datetime = HISTORY_START,
    extracted_at: datetime | None = None,
) -> None:
    """Execute a ``Run`` on new data in the raw tables and the update ``feeds``, unless no work is pending."""
    reader = get_pending_star_intake(
        warehouse, sources, (*LINE_SOURCES, *feeds), cutoff
    )
    if reader.delivery or not StagingArea(warehouse).is_settled():
        Run(
            warehouse,
            reader.delivery,
            warehouse.next_run_no(),
            history_start,
            extracted_at,
        ).load()
        reader.commit()
