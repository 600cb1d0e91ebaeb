"""Product analytics: category revenue growth, ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    sequence,
    sort_array,
    when,
)

from starmart.functions.amounts import to_money, percent, safe_divide, total
from starmart.functions.dates import month_index, month_from_index
from starmart.functions.labels import UNKNOWN
from starmart.operators.combining import union_all
from starmart.operators.ordering import with_running_totals
from starmart.runtime import checkpoint
from starmart.warehouse.star import open_star


def category_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue per category with prior-month, prior-year and year-to-date values."""
    lines = (
        open_star(spark, folder)
        .lines("category")
        .withColumn("month", month_index("purchased_at"))
    )
    sales = checkpoint(
        lines.groupBy("category", "month").agg(F.sum("price").alias("revenue"))
    )
    all_months = sales.agg(sequence(F.min("month"), F.max("month"))).scalar()
    categories = sales.select("category").distinct().withColumn("months", all_months)
    month_spine = categories.select("category", explode("months").alias("month"))
    monthly_revenue = (
        union_all([sales, month_spine])
        .groupBy("category", "month")
        .agg(total("revenue").alias("revenue"))
    )
    category_window = Window.partitionBy("category").orderBy("month")
    ytd_window = Window.partitionBy("category", expr("month div 12")).orderBy("month")
    growth = monthly_revenue.select(
        "category",
        month_from_index("month").alias("purchase_month"),
        "revenue",
        lag("revenue", 1).over(category_window).alias("previous_month_revenue"),
        lag("revenue", 12).over(category_window).alias("previous_year_revenue"),
        to_money(F.sum("revenue").over(ytd_window)).alias("year_to_date_revenue"),
    )
    return growth.withColumn(
        "year_ratio", safe_divide("revenue", "previous_year_revenue")
    )


def product_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sold products by descending revenue, with their cumulative share and ABC class.

    Class A covers the first 80% of revenue, class B the next 15% and class C the rest. A
    product that crosses a threshold is assigned to the higher class.
    """
    products = (
        open_star(spark, folder)
        .lines("product_id")
        .groupBy("product_id")
        .agg(total("price").alias("revenue"))
    )
    sort_order = [desc("revenue"), "product_id"]
    ranked = with_running_totals(
        products, sort_order, {"place": lit(1), "revenue": col("revenue")}
    )
    cumulative_revenue = to_money("running_revenue")
    total_revenue = to_money("total_revenue")
    preceding_revenue_x100 = (cumulative_revenue - col("revenue")) * 100
    return ranked.select(
        "product_id",
        col("running_place").alias("place"),
        "revenue",
        cumulative_revenue.alias("cumulative_revenue"),
        percent(cumulative_revenue, total_revenue).alias("cumulative_percent"),
        when(preceding_revenue_x100 < total_revenue * 80, "A")
        .when(preceding_revenue_x100 < total_revenue * 95, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def categories_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Compute order co-occurrence counts and lift for pairs of known categories.

    Avoids a self-join on lines. Each order is reduced to its set of categories, whose size is bounded
    by the translation table, and identical sets are aggregated before pairs are generated.
    """
    lines = (
        open_star(spark, folder).lines("category").filter(col("category") != UNKNOWN)
    )
    orders = lines.groupBy("order_id").agg(
        sort_array(collect_set("category")).alias("basket")
    )
    baskets = checkpoint(orders.groupBy("basket").agg(count("*").alias("orders")))
    basket_items = baskets.selectExpr(
        "basket", "orders", "posexplode(basket) AS (place, category_a)"
    )
    category_counts = basket_items.groupBy("category_a").agg(
        F.sum("orders").alias("orders_a")
    )
    pair_counts = (
        basket_items.selectExpr(
            "category_a",
            "explode(slice(basket, place + 2, size(basket))) AS category_b",
            "orders",
        )
        .groupBy("category_a", "category_b")
        .agg(F.sum("orders").alias("pair_orders"))
    )
    basket_count = baskets.agg(F.sum("orders")).scalar()
    lift = expr("pair_orders / orders_a / orders_b") * basket_count
    pair_stats = pair_counts.join(category_counts, "category_a").join(
        category_counts.toDF("category_b", "orders_b"), "category_b"
    )
    return pair_stats.select(
        "category_a",
        "category_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )
