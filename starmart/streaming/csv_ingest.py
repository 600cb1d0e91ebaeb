"""Streaming ingestion of order CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_extract, sha2

from starmart.functions.amounts import sum_columns
from starmart.operators.combining import anti_join
from starmart.plans.cutoffs import deliveries
from starmart.runtime import checkpoint, run_concurrently
from starmart.sources.csv_files import (
    get_valid_records,
    get_quarantined_records,
    read_records,
    write_records,
)
from starmart.sources.export import Sources
from starmart.sources.schemas import MILESTONES, RAW_TABLES
from starmart.streaming.jobs import DEFAULT_NUM_BATCHES, StreamJob
from starmart.warehouse.storage import Warehouse

ORDERS = RAW_TABLES["raw_orders"]

LEDGER_SCHEMA = """file_path string, loaded_records bigint, quarantined_records bigint,
    first_purchase timestamp_ntz, last_purchase timestamp_ntz"""


def read_order_csv_stream(
    spark: SparkSession, input_dir: str, multi_line: bool = False
) -> DataFrame:
    """Stream records from the order CSV files in ``input_dir`` and its subdirectories."""
    return read_records(
        spark.readStream.option("recursiveFileLookup", True),
        input_dir,
        ORDERS,
        multi_line,
    )


class OrderCsvIngest(StreamJob):
    """Appends valid orders, quarantines invalid records and writes a ledger row for each input file.

    Duplicate records are all loaded, so a replayed batch cannot be detected from its rows. For
    idempotency, each table instead stores the last batch ID it committed from this stream.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.orders = warehouse.table("raw_orders", ORDERS.ddl)
        self.quarantine = warehouse.table(
            "order_quarantine", "file_path string, record_text string, reason string"
        )
        self.ledger = warehouse.table("order_file_ledger", LEDGER_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.ledger.mark("batch_id"):
            raise RuntimeError(
                f"The checkpoint in {self.folder} is older than the tables it has written."
            )
        records = checkpoint(batch_df)
        valid_purchase_expr = f"IF(reason IS NULL, {MILESTONES['purchase']}, NULL)"
        file_stats = records.groupBy("file_path").agg(
            expr("count_if(reason IS NULL) AS loaded_records"),
            expr("count(reason) AS quarantined_records"),
            expr(f"min({valid_purchase_expr}) AS first_purchase"),
            expr(f"max({valid_purchase_expr}) AS last_purchase"),
        )
        writes = {
            self.orders: get_valid_records(records),
            self.quarantine: get_quarantined_records(records),
            self.ledger: file_stats,
        }
        pending_tables = [
            table for table in writes if table.mark("batch_id", -1) < batch_id
        ]
        run_concurrently(
            batch_df.sparkSession,
            *(
                partial(table.append, writes[table], batch_id=batch_id)
                for table in pending_tables
            ),
        )


def stream_order_csv(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Write the landed order records as CSV files, ingest them as a stream, and return the ledger.

    Each landed file becomes a folder, so that a very large one can be written and read in parts.
    The folder is named by a hash of the file name, which may not itself be a safe path.
    """
    job = OrderCsvIngest(Warehouse(spark, target_dir))
    input_dir = f"{job.folder}/inbox"
    landed_orders = Sources(spark, source_dir).landing_records.filter(
        "source_name = 'raw_orders'"
    )
    records = landed_orders.withColumn("digest", sha2("file_name", 256))
    digest = regexp_extract("file_path", "digest=([^/]+)/[^/]+$", 1).alias("digest")
    pending_records = anti_join(records, job.ledger.read().select(digest))
    for batch_df in deliveries(pending_records, F.hash("file_name"), batches):
        write_records(batch_df.hint("rebalance", "digest"), input_dir, "digest")
        job.catch_up(read_order_csv_stream(spark, input_dir, multi_line=True))
    file_stats = (
        job.ledger.read()
        .groupBy(digest)
        .agg(
            *sum_columns("loaded_records", "quarantined_records"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )
    return (
        records.select("file_name", "digest")
        .distinct()
        .join(file_stats, "digest")
        .drop("digest")
    )
