"""Forecast daily orders per customer state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    to_date,
    try_divide,
)

from starmart.functions.amounts import sum_columns
from starmart.functions.labels import label
from starmart.operators.combining import union_all
from starmart.runtime import checkpoint
from starmart.sources.export import Sources
from starmart.sources.schemas import MILESTONES
from starmart.warehouse.cleaning import filter_within_calendar

# Half-life of the exponential decay weights applied to the full history.
HALF_LIFE_DAYS = 364
# Slopes fitted to short histories are noisy, so they are shrunk towards zero: by half at this history length.
SHRINKAGE_DAYS = 8 * 7


def forecast(
    daily_orders: DataFrame, series_column: str, start: date, days: int
) -> DataFrame:
    """Return ``predicted_orders`` per series and ``day`` from ``start``, given ``orders`` per series and day.

    Most series are too sparse to estimate their own trend or weekly seasonality. Both are therefore
    fitted to the total, as a linear trend times a weekday factor, and allocated top-down by each
    series' share. All days before ``start`` are used, with recent days weighted more heavily.
    """
    history = daily_orders.withColumn("t", datediff("day", lit(start))).filter("t < 0")
    weighted_orders = F.expr(f"orders * pow(2, t / {HALF_LIFE_DAYS})")
    # The horizon is a fixed number of days, so the total forecast can be attached to each series as a small array.
    total_forecast = (
        _forecast_total(history, days)
        .agg(collect_list(struct("t", "expected")))
        .scalar()
    )
    return (
        history.groupBy(series_column)
        .agg(F.sum(weighted_orders).alias("weight"))
        .withColumns(
            {
                "share": col("weight") / history.agg(F.sum(weighted_orders)).scalar(),
                "outlook": total_forecast,
            }
        )
        .select(series_column, "share", inline("outlook"))
        .select(
            series_column,
            date_add(lit(start), "t").alias("day"),
            F.expr("share * expected AS predicted_orders"),
        )
    )


def _forecast_total(history: DataFrame, days: int) -> DataFrame:
    """Forecast the ``expected`` total for each day ``t`` of the horizon. The windows hold only one row per day."""
    date_spine = history.selectExpr(f"explode(sequence(min(t), {days - 1})) AS t")
    filler_rows = date_spine.selectExpr("t", "IF(t < 0, 0L, NULL) AS orders")
    totals = union_all([history, filler_rows]).groupBy("t").agg(*sum_columns("orders"))
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(pmod("t", lit(7)))

    def weighted_sum(expr: str, window: WindowSpec = global_window) -> Column:
        return F.sum(
            F.expr(f"IF(t < 0, pow(2, t / {HALF_LIFE_DAYS}) * {expr}, 0)")
        ).over(window)

    mean_t = weighted_sum("t") / weighted_sum("1")
    mean_orders = weighted_sum("orders") / weighted_sum("1")
    # The ridge penalty approximates the sum of squared deviations of SHRINKAGE_DAYS consecutive days.
    penalized_sum_squares = (
        weighted_sum("t * t") - mean_t * weighted_sum("t") + SHRINKAGE_DAYS**3 / 12
    )
    slope = (
        weighted_sum("t * orders") - mean_t * weighted_sum("orders")
    ) / penalized_sum_squares
    linear_trend = mean_orders + slope * (col("t") - mean_t)
    seasonality = try_divide(
        weighted_sum("orders", weekday_window), weighted_sum("trend", weekday_window)
    )
    return (
        totals.withColumn("trend", greatest(linear_trend, lit(0)))
        .withColumn("expected", col("trend") * coalesce(seasonality, lit(1)))
        .filter("t >= 0")
    )


def forecast_daily_orders(
    spark: SparkSession, source_dir: str, start: date = date(2024, 4, 1), days: int = 91
) -> DataFrame:
    """Forecast each state's daily orders from ``start`` and return predicted and actual counts."""
    sources = Sources(spark, source_dir)
    daily_orders = checkpoint(
        filter_within_calendar(sources.orders)
        .select("order_id", "customer_id", to_date(MILESTONES["purchase"]).alias("day"))
        .distinct()
        .join(sources.customers, "customer_id", "left")
        .groupBy(label("customer_state"), "day")
        .agg(count("*").alias("orders"))
    )
    return (
        forecast(daily_orders, "customer_state", start, days)
        .join(daily_orders, ["customer_state", "day"], "left")
        .selectExpr(
            "customer_state",
            "day AS purchase_date",
            "nvl(orders, 0) AS actual_orders",
            "predicted_orders",
        )
    )
