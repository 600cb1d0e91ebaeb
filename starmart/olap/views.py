"""Denormalized views of the star schema for tools that do not support joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from starmart.functions.amounts import total
from starmart.functions.dates import MISSING_DATE_KEY, month_from_key
from starmart.functions.labels import label
from starmart.operators.combining import union_all
from starmart.sources.schemas import ITEM_KEY
from starmart.warehouse.schema import ORDER_ROLES
from starmart.warehouse.star import open_star

WIDE_ATTRIBUTES = (
    "customer_city",
    "customer_state",
    "seller_city",
    "seller_state",
    "category",
    "payment_type",
    *(f"{role}_date" for role in ORDER_ROLES),
    "purchase_weekday",
    "delivered_weekday",
    "purchase_standard_time",
)


def orders_star_view(
    spark: SparkSession, folder: str, attributes: Sequence[str] = WIDE_ATTRIBUTES
) -> DataFrame:
    """Return the order lines as a wide table with the requested attributes from any dimension or role."""
    return (
        open_star(spark, folder)
        .lines(*attributes)
        .select(*ITEM_KEY, *attributes, "price")
    )


def drill_across_facts(
    spark: SparkSession, folder: str, group_cols: Sequence[str] = ("customer_state",)
) -> DataFrame:
    """Aggregate order and review measures by month and by attributes of the conformed customer dimension.

    The fact tables are unioned because a row-level join would fan out, weighting each review by its order's line count.
    """
    star = open_star(spark, folder)
    order_lines = star.lines(*group_cols).withColumn(
        "year_month", month_from_key("purchase_date_fk")
    )
    reviews = star.reviews(*group_cols).withColumn(
        "year_month", month_from_key("review_date_fk")
    )
    return (
        union_all([order_lines, reviews])
        .fillna({"year_month": MISSING_DATE_KEY})
        .groupBy(*map(label, group_cols), "year_month")
        .agg(
            count("order_item_id").alias("line_count"),
            total("price").alias("revenue"),
            count("review_id").alias("review_count"),
            avg("review_score").alias("avg_review_score"),
        )
    )
