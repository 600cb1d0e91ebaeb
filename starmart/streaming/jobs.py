"""Base class for streaming jobs, and helpers to replay stored tables through them.

Late rows must never be dropped, so a watermark cannot be used to evict from a state store. The
jobs keep their state in tables instead. Spark may redeliver a micro-batch after a failure;
every job is idempotent, regardless of where the first attempt failed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.combining import union_all
from starmart.sources.schemas import SOURCE_TABLES
from starmart.warehouse.storage import Warehouse

DEFAULT_NUM_BATCHES = 3


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch of a stream to warehouse tables."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.folder = f"{warehouse.path}/streams/{type(self).__name__}"

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` (e.g. '1 minute') or else with ``availableNow``."""
        writer = stream_df.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()


def read_file_stream(
    spark: SparkSession, input_dir: str, *table_names: str
) -> DataFrame:
    """Union the Parquet file streams in ``<input_dir>/<name>`` for the given source tables."""
    return union_all(
        spark.readStream.schema(SOURCE_TABLES[name].ddl).parquet(f"{input_dir}/{name}")
        for name in table_names
    )


def row_position() -> Column:
    """Return the row's index in its file, used as arrival order for tables with no ordering column."""
    return col("_metadata.row_index")


def replay(job: StreamJob, batches_by_table: Mapping[str, list[DataFrame]]) -> None:
    """Backfill through a job by writing each table's batches to the input directory in sequence.

    The job stops after each batch and restarts from its checkpoint for the next.
    """
    spark = job.warehouse.spark
    input_dir = f"{job.folder}/inbox"
    for batch_dfs in zip(*batches_by_table.values()):
        for table_name, batch_df in zip(batches_by_table, batch_dfs):
            batch_df.write.mode("append").parquet(f"{input_dir}/{table_name}")
        job.catch_up(read_file_stream(spark, input_dir, *batches_by_table))
