"""End-to-end load of a CSV file drop into the warehouse."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, monotonically_increasing_id, struct

from starmart.operators.combining import anti_join, union_all
from starmart.plans.arrivals import Run
from starmart.plans.build import build_warehouse
from starmart.plans.ingest import find_csv_paths, write_csv_drop, get_quarantine_table
from starmart.plans.load_facts import get_lines_with_business_keys
from starmart.plans.refresh import advance_watermark
from starmart.plans.reviews import load_reviews
from starmart.runtime import run_concurrently, materialize
from starmart.sources.csv_files import get_quarantined_records, read_records
from starmart.sources.export import Sources
from starmart.sources.schemas import RAW_TABLES
from starmart.warehouse.storage import Warehouse


def load_csv_drop(
    warehouse: Warehouse,
    drop_dir: str,
    extracted_at: datetime | None = None,
    multi_line: Collection[str] = ("raw_order_reviews",),
    line_end: str = "\n",
) -> None:
    """Parse the files found by ``find_csv_paths``, extend the dimensions, and append to both facts.

    Malformed records and those without a key are quarantined, and items with missing related records
    stay pending for a later load. Deduplication keeps the first record per key, and existing warehouse
    rows take precedence over the drop, except that a customer's new address opens a version at
    ``extracted_at``. Reloading the same drop is idempotent.
    """
    spark = warehouse.spark
    paths = find_csv_paths(warehouse.spark, drop_dir)

    def read_source(name: str) -> DataFrame:
        records = read_records(
            spark.read,
            paths[name],
            RAW_TABLES[name],
            name in multi_line,
            line_end,
            needs_key=True,
        )
        position = struct(
            "file_path", "split_start", monotonically_increasing_id().alias("row")
        )
        return materialize(records.withColumn("place", position))

    records_by_source = dict(
        zip(
            paths,
            run_concurrently(spark, *(partial(read_source, name) for name in paths)),
        )
    )
    if not records_by_source:
        return
    quarantine = get_quarantine_table(spark, warehouse.path)
    bad_records = union_all(
        get_quarantined_records(df).withColumn("source_name", lit(name))
        for name, df in records_by_source.items()
    )
    quarantine.append(
        anti_join(
            bad_records,
            quarantine.read().select("source_name", "record_text").distinct(),
        )
    )

    batch = {
        name: _deduplicate_records(name, df) for name, df in records_by_source.items()
    }
    Run(
        warehouse,
        batch,
        warehouse.next_run_no(),
        extracted_at=extracted_at,
        repeats_agree=False,
    ).load()
    load_reviews(warehouse, batch, warehouse.order_log.read())
    advance_watermark(warehouse)


def _deduplicate_records(table_name: str, records: DataFrame) -> DataFrame:
    table = RAW_TABLES[table_name]
    valid_records = records.filter("reason IS NULL")
    if table_name == "raw_geolocation":
        return valid_records.select(*table.columns)
    return (
        valid_records.groupBy(*table.key)
        .agg(min_by(struct(*table.columns), "place").alias("first"))
        .select("first.*")
    )


def load_csv_drop_into_warehouse(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the landed CSV records into the warehouse built from the raw tables; return the new order lines."""
    warehouse = Warehouse(spark, target_dir)
    if not warehouse.watermark.is_loaded():
        build_warehouse(spark, source_dir, warehouse.path)
    last_key = warehouse.fact_orders.mark("last_key")
    drop_dir, multi_line = write_csv_drop(
        Sources(spark, source_dir).landing_records, RAW_TABLES, in_order=True
    )
    load_csv_drop(warehouse, drop_dir, multi_line=multi_line)
    lines = get_lines_with_business_keys(warehouse, (), "purchase_date_fk", "price")
    return lines.filter(col("order_item_sk") > last_key)
