"""SCD Type 2 customer history maintained from a stream of possibly out-of-order updates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.plans.cutoffs import deliveries
from starmart.sources.export import Sources
from starmart.streaming.jobs import DEFAULT_NUM_BATCHES, StreamJob, replay
from starmart.warehouse.customers import merge_customer_updates
from starmart.warehouse.dimensions import ADDRESS, HISTORY_START, load_customers
from starmart.warehouse.schema import SCD2_COLUMNS
from starmart.warehouse.storage import Warehouse


class CustomerHistory(StreamJob):
    """Merges each micro-batch of updates into the customer dimension, exactly as a batch load would."""

    def __init__(self, warehouse: Warehouse, start: datetime = HISTORY_START) -> None:
        super().__init__(warehouse)
        self.start_date = start

    def seed(self, sources: Sources) -> None:
        """Load the initial extract, unless the dimension is already loaded."""
        if not self.warehouse.dim_customer.is_loaded():
            load_customers(self.warehouse, sources, self.start_date)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_customer_updates(self.warehouse, batch_df, self.start_date)


def stream_customer_history(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Load the initial extract, stream the customer updates in arrival order, and return the history."""
    sources = Sources(spark, source_dir)
    job = CustomerHistory(Warehouse(spark, target_dir))
    job.seed(sources)
    replay(
        job,
        {
            "customer_updates": deliveries(
                sources.customer_updates, col("update_id"), batches
            )
        },
    )
    return job.warehouse.customer_history().select(
        "customer_id", *SCD2_COLUMNS, *ADDRESS
    )
