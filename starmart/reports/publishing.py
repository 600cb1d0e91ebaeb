"""Rebuild all cubes and report pages from the stored warehouse after each load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmart.olap.cubes import build_orders_cube, build_reviews_cube
from starmart.operators.combining import union_all
from starmart.plans.build import build_warehouse
from starmart.reports import pages
from starmart.runtime import run_concurrently
from starmart.warehouse.storage import Warehouse

DASHBOARD_BUILDERS = {
    "orders_cube": build_orders_cube,
    "reviews_cube": build_reviews_cube,
    "sales_overview": pages.sales_overview_page,
    "customer_analysis": pages.customer_analysis_page,
    "delivery_performance": pages.delivery_performance_page,
    "seller_performance": pages.seller_performance_page,
    "review_satisfaction": pages.review_satisfaction_page,
}


def publish_dashboards(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write both cubes and all five pages to the warehouse, building it first if needed, and return row counts."""
    warehouse = Warehouse(spark, target_dir)
    if not warehouse.watermark.is_loaded():
        build_warehouse(spark, source_dir, warehouse.path)
    tasks = [
        partial(job, spark, warehouse.path, target_dir=warehouse.path)
        for job in DASHBOARD_BUILDERS.values()
    ]
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in zip(DASHBOARD_BUILDERS, run_concurrently(spark, *tasks))
    )
