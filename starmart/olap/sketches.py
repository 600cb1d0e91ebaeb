"""Approximate distinct counts for any cube slice, using persisted HyperLogLog (HLL) sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from starmart.olap.cubes import axis_member
from starmart.operators.cubes import cube
from starmart.warehouse.star import Star, open_star
from starmart.warehouse.storage import Warehouse

SKETCH_AXES = ("customer_state", "purchase_year", "purchase_month")
DISTINCT_COUNT_COLUMNS = {
    "customers": "customer_id",
    "orders": "order_id",
    "sellers": "seller_id",
}

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_cell_sketches(star: Star, axes: Sequence[str]) -> DataFrame:
    """Compute the line count and HLL sketches of customers, orders and sellers for each base cell."""
    sketches = [
        hll_sketch_agg(id_col, HLL_LG_CONFIG_K).alias(name)
        for name, id_col in DISTINCT_COUNT_COLUMNS.items()
    ]
    order_lines = star.lines(*axes, *DISTINCT_COUNT_COLUMNS.values())
    return order_lines.groupBy(*map(axis_member, axes)).agg(
        count("*").alias("line_count"), *sketches
    )


def estimate_distinct_counts() -> list[Column]:
    """Return aggregates that sum line counts and estimate distinct counts from the union of the cells' sketches."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in DISTINCT_COUNT_COLUMNS
    ]
    return [F.sum("line_count").alias("line_count"), *estimates]


def approx_distinct_cube(
    spark: SparkSession,
    folder: str,
    target_dir: str | None = None,
    axes: Sequence[str] = SKETCH_AXES,
) -> DataFrame:
    """Persist the sketches and use them to estimate distinct customers, orders and sellers at every cube level."""
    sketch_table = Warehouse(spark, target_dir).table("distinct_sketches")
    sketch_table.replace(build_cell_sketches(open_star(spark, folder), axes))
    return cube(sketch_table.read(), axes, *estimate_distinct_counts())
