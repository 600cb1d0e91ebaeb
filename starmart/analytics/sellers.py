"""Seller analytics: performance scorecards and rolling revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, to_date, unix_date

from starmart.functions.amounts import to_money, zero_if_null, safe_divide, total
from starmart.operators.combining import union_all
from starmart.operators.ordering import with_rank
from starmart.warehouse.star import open_star


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute line and order counts, revenue, revenue rank, late orders and review score per seller.

    Both fact tables are pre-aggregated by order to avoid join fan-out, so a review counts once per
    seller in its order, regardless of that seller's line count.
    """
    star = open_star(spark, folder)
    sales = (
        star.lines("seller_id")
        .groupBy("order_id", "seller_id")
        .agg(
            count("*").alias("lines"),
            F.sum("price").alias("revenue"),
            F.max("is_late").alias("is_late"),
        )
        .join(star.order_scores(), "order_id", "left")
    )
    scorecards = (
        union_all([sales, star.seller_ids()])
        .groupBy("seller_id")
        .agg(
            zero_if_null(F.sum("lines")).alias("line_count"),
            count("order_id").alias("order_count"),
            total("revenue").alias("revenue"),
            count_if("is_late").alias("late_orders"),
            zero_if_null(F.sum("scores")).alias("review_count"),
            safe_divide(F.sum("points"), F.sum("scores")).alias("avg_review_score"),
        )
    )
    volume_cols = ("line_count", "order_count", "revenue", "revenue_rank")
    service_cols = ("late_orders", "review_count", "avg_review_score")
    return with_rank(scorecards, "revenue", "revenue_rank").select(
        "seller_id", *volume_cols, *service_cols
    )


def seller_rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily, trailing 30-calendar-day and cumulative revenue per seller for each day with sales.

    Lines are pre-aggregated by day, so even the largest seller's window partition is bounded by the calendar length.
    """
    daily_sales = (
        open_star(spark, folder)
        .lines("seller_id")
        .groupBy("seller_id", to_date("purchased_at").alias("purchase_date"))
        .agg(count("*").alias("line_count"), total("price").alias("revenue"))
    )
    seller_window = Window.partitionBy("seller_id").orderBy(unix_date("purchase_date"))
    cumulative_revenue = F.sum("revenue").over(seller_window)
    cumulative_30d_ago = F.sum("revenue").over(
        seller_window.rangeBetween(Window.unboundedPreceding, -30)
    )
    return daily_sales.withColumns(
        {
            "revenue_30d": to_money(
                to_money(cumulative_revenue) - to_money(cumulative_30d_ago)
            ),
            "revenue_to_date": to_money(cumulative_revenue),
        }
    )
