"""Seasonality analytics: holiday revenue lift and purchases by weekday and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hour,
    isnotnull,
    lit,
    lpad,
    sequence,
    to_date,
)

from starmart.functions.amounts import zero_if_null, percent, safe_divide, total
from starmart.functions.dates import MISSING_DATE_KEY
from starmart.operators.combining import union_all
from starmart.runtime import checkpoint
from starmart.warehouse.star import open_star


def holiday_revenue_lift(
    spark: SparkSession, folder: str, days_around: int = 3, baseline_weeks: int = 4
) -> DataFrame:
    """Compare revenue on and around each holiday with the mean for the same weekday in preceding weeks."""
    star = open_star(spark, folder)
    lines = star.lines().withColumn("day", to_date("purchased_at"))
    daily_revenue = checkpoint(lines.groupBy("day").agg(F.sum("price").alias("sold")))
    first_day = daily_revenue.agg(F.min("day")).scalar()
    last_day = daily_revenue.agg(F.max("day")).scalar()
    holiday_revenue = (
        star.calendar()
        .filter(isnotnull("holiday_name") & col("date").between(first_day, last_day))
        .select(col("date").alias("holiday_date"), "holiday_name")
        .withColumn(
            "day_offset", explode(sequence(lit(-days_around), lit(days_around)))
        )
        .withColumn("weeks_back", explode(sequence(lit(0), lit(baseline_weeks))))
        .withColumn("day", expr("holiday_date + (day_offset - 7 * weeks_back)"))
        .join(daily_revenue, "day", "left")
        .groupBy("holiday_date", "day_offset", "holiday_name")
        .agg(
            total(expr("IF(weeks_back = 0, sold, 0)")).alias("revenue"),
            safe_divide(
                total(expr("IF(weeks_back > 0, sold, 0)")), lit(baseline_weeks)
            ).alias("baseline_revenue"),
        )
    )
    return holiday_revenue.withColumn(
        "lift", safe_divide("revenue", "baseline_revenue")
    )


def purchases_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate lines, orders and revenue for all 168 hours of the week, including hours without sales."""
    star = open_star(spark, folder)
    orders = (
        star.lines("purchase_weekday")
        .groupBy(
            "order_id",
            col("purchase_weekday").alias("weekday_name"),
            hour("purchased_at").alias("hour"),
        )
        .agg(count("*").alias("lines"), F.sum("price").alias("revenue"))
    )
    weekdays = (
        star.calendar()
        .filter(col("date_sk") != MISSING_DATE_KEY)
        .select("weekday")
        .distinct()
    )
    hour_spine = weekdays.selectExpr(
        "weekday AS weekday_name", "explode(sequence(0, 23)) AS hour"
    )
    hourly_sales = (
        union_all([orders, hour_spine])
        .withColumn("military_hour", lpad("hour", 2, "0"))
        .groupBy("weekday_name", "military_hour")
        .agg(
            zero_if_null(F.sum("lines")).alias("line_count"),
            count("order_id").alias("order_count"),
            total("revenue").alias("revenue"),
        )
    )
    # An unpartitioned window is safe because it covers only the 168 result rows.
    total_orders = F.sum("order_count").over(Window.partitionBy())
    return hourly_sales.withColumn(
        "order_percent", percent("order_count", total_orders)
    )
