"""On-demand reports for a given year and month filter."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from starmart.functions.amounts import TOTAL_TYPE, percent, safe_divide, total
from starmart.operators.ordering import top_n_per_group
from starmart.reports import measures, pages
from starmart.reports.widgets import compute_kpis, compute_chart_series
from starmart.runtime import checkpoint
from starmart.warehouse.schema import ORDER_ROLES
from starmart.warehouse.star import ALL_TIME, Period, open_star

HEADLINE_MEASURES = (
    measures.TOTAL_ORDERS,
    measures.DISTINCT_ORDERS,
    measures.TOTAL_REVENUE,
    measures.TOTAL_CUSTOMERS,
    measures.AVG_REVIEW_SCORE,
    measures.ORDERS_PER_CUSTOMER,
    measures.AVG_DELIVERY_DAYS,
    measures.LATE_DELIVERIES,
    measures.TOTAL_SELLERS,
)


def top_categories_by_revenue(
    spark: SparkSession, path: str, period: Period = ALL_TIME, top_n: int = 10
) -> DataFrame:
    """Return the top categories by revenue, with their line counts and share of total revenue."""
    lines_df = open_star(spark, path).lines("category", period=period)
    categories_df = checkpoint(
        lines_df.groupBy("category").agg(
            total("price").alias("revenue"), count("*").alias("line_count")
        )
    )
    revenue_percent = percent(
        "revenue", categories_df.agg(F.sum("revenue")).scalar()
    ).alias("revenue_percent")
    top_df = top_n_per_group(categories_df, [], [desc("revenue"), "category"], top_n)
    return top_df.select("category", "place", "revenue", "line_count", revenue_percent)


def kpis_for_selection(
    spark: SparkSession,
    path: str,
    years: Collection[int] = (2022, 2023),
    months: Collection[int] = (1, 11, 12),
    roles: Sequence[str] = ORDER_ROLES,
) -> DataFrame:
    """Return the order KPIs for the given years and months, applying the filter to each date role.

    Each order, customer and seller is aggregated to one row with a flag per role that marks
    whether it matches the filter, so all roles share one scan and one shuffle.
    """
    id_columns = ("order_id", "customer_id", "seller_id")
    period = Period(years, months)
    flagged_df = (
        open_star(spark, path)
        .lines(*id_columns)
        .withColumns({role: period.selects(role) for role in roles})
        .filter(" OR ".join(roles))
        .groupingSets([[column] for column in id_columns], *id_columns)
        .agg(
            count("*").alias("lines"),
            F.sum("price").alias("revenue"),
            *(F.max(role).alias(role) for role in roles),
        )
    )
    role_structs_sql = ", ".join(
        f"""struct('{role}' AS date_role,
                   nvl(sum(lines) FILTER (WHERE {role} AND order_id IS NOT NULL), 0) AS line_count,
                   count(order_id) FILTER (WHERE {role}) AS order_count,
                   count(customer_id) FILTER (WHERE {role}) AS customer_count,
                   count(seller_id) FILTER (WHERE {role}) AS seller_count,
                   nvl(sum(revenue) FILTER (WHERE {role} AND order_id IS NOT NULL), 0)::{TOTAL_TYPE} AS revenue)"""
        for role in roles
    )
    kpis_df = flagged_df.selectExpr(f"inline(array({role_structs_sql}))")
    return kpis_df.withColumn(
        "lines_per_customer", safe_divide("line_count", "customer_count")
    )


def headline_kpis(
    spark: SparkSession, path: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the KPIs of all five pages and the distinct order count as a single row."""
    return compute_kpis(open_star(spark, path), HEADLINE_MEASURES, period)


def revenue_by_month(
    spark: SparkSession, path: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return revenue by purchase month, aggregated across years."""
    return compute_chart_series(open_star(spark, path), pages.REVENUE_BY_MONTH, period)


def top_cities_by_orders(
    spark: SparkSession, path: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the top ten customer cities by order line count."""
    return compute_chart_series(open_star(spark, path), pages.TOP_CITIES, period)


def top_states_by_orders(
    spark: SparkSession, path: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the top ten customer states by order line count."""
    return compute_chart_series(open_star(spark, path), pages.TOP_STATES, period)


def delivery_days_by_month(
    spark: SparkSession, path: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return average delivery days by purchase month, aggregated across years."""
    return compute_chart_series(
        open_star(spark, path), pages.DELIVERY_DAYS_BY_MONTH, period
    )


def orders_by_status(
    spark: SparkSession, path: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the count and percentage of order lines for each status."""
    return compute_chart_series(open_star(spark, path), pages.STATUS_PERCENT, period)


def top_sellers_by_revenue(
    spark: SparkSession, path: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the top ten sellers by revenue."""
    return compute_chart_series(open_star(spark, path), pages.TOP_SELLERS, period)


def top_seller_cities_by_revenue(
    spark: SparkSession, path: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the top ten seller cities by revenue."""
    return compute_chart_series(open_star(spark, path), pages.TOP_SELLER_CITIES, period)


def score_distribution(
    spark: SparkSession, path: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the review count for each score."""
    return compute_chart_series(
        open_star(spark, path), pages.SCORE_DISTRIBUTION, period
    )


def review_score_by_month(
    spark: SparkSession, path: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the average review score by review month, aggregated across years."""
    return compute_chart_series(open_star(spark, path), pages.SCORE_BY_MONTH, period)
