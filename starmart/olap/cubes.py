"""Build the orders and reviews cubes over arbitrary dimension attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from starmart.functions.amounts import to_money, zero_if_null, safe_divide, sum_columns
from starmart.functions.labels import UNKNOWN, label
from starmart.operators.cubes import cube, cube_with_distinct
from starmart.warehouse.schema import ORDER_ROLES, REVIEW_ROLE
from starmart.warehouse.star import (
    ALL_TIME,
    LINE_COLUMNS,
    REVIEW_COLUMNS,
    Period,
    Star,
    open_star,
)
from starmart.warehouse.storage import Warehouse

ORDER_AXES = (
    "purchase_year",
    "customer_state",
    "seller_state",
    "category",
    "payment_type",
)
REVIEW_AXES = ("customer_state", "review_year", "review_month", "review_military_hour")


def axis_member(attribute: str) -> Column:
    """Return an attribute as a cube axis column. If a role's date is missing, all its attributes are 'unknown'."""
    role = attribute.partition("_")[0]
    if (
        role not in (*ORDER_ROLES, REVIEW_ROLE)
        or attribute in LINE_COLUMNS + REVIEW_COLUMNS
    ):
        return label(attribute)
    return (
        when(col(f"{role}_date_fk") > 0, label(attribute))
        .otherwise(UNKNOWN)
        .alias(attribute)
    )


def orders_cube(
    star: Star, axes: Sequence[str], period: Period = ALL_TIME
) -> DataFrame:
    """Compute line count, distinct order count, revenue and freight for every grouping set of ``axes``."""
    lines = star.lines(*axes, period=period).select(
        "order_id", "price", "freight_value", *map(axis_member, axes)
    )
    cells = cube_with_distinct(
        # Co-locate each order's lines before they are expanded for every grouping set.
        lines.repartition("order_id"),
        axes,
        additive={
            "line_count": lit(1),
            "revenue": col("price"),
            "freight": col("freight_value"),
        },
        member="order_id",
        count_as="order_count",
        fixed_axes=[axis for axis in axes if not star.varies_within_order(axis)],
    )
    amounts = [to_money(name).alias(name) for name in ("revenue", "freight")]
    return cells.select("totalled_mask", *axes, "line_count", "order_count", *amounts)


def reviews_cube(
    star: Star, axes: Sequence[str], period: Period = ALL_TIME
) -> DataFrame:
    """Compute review counts and scores for every grouping set of ``axes``."""
    base_cells = (
        star.reviews(*axes, period=period)
        .groupBy(*map(axis_member, axes))
        .agg(
            count("*").alias("review_count"),
            count("review_score").alias("scored_count"),
            zero_if_null(F.sum("review_score")).alias("score_sum"),
        )
    )
    totals = cube(
        base_cells, axes, *sum_columns("review_count", "scored_count", "score_sum")
    )
    return totals.withColumn(
        "avg_review_score", safe_divide("score_sum", "scored_count")
    )


def build_orders_cube(
    spark: SparkSession,
    folder: str,
    target_dir: str | None = None,
    axes: Sequence[str] = ORDER_AXES,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Compute the orders cube and write it to the warehouse."""
    cells = orders_cube(open_star(spark, folder), axes, period)
    return Warehouse(spark, target_dir).table("orders_cube").replace(cells).read()


def build_reviews_cube(
    spark: SparkSession,
    folder: str,
    target_dir: str | None = None,
    axes: Sequence[str] = REVIEW_AXES,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Compute the reviews cube and write it to the warehouse.

    The 24-hour axis is renamed to ``review_hour`` unless the 12-hour axis is also requested.
    """
    cells = reviews_cube(open_star(spark, folder), axes, period)
    if "review_hour" not in axes:
        cells = cells.withColumnRenamed("review_military_hour", "review_hour")
    return Warehouse(spark, target_dir).table("reviews_cube").replace(cells).read()
