"""The five report pages. Each job writes its page's metrics for every Year and Month filter selection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.reports.measures import (
    AVG_DELIVERY_DAYS,
    AVG_REVIEW_SCORE,
    LATE_DELIVERIES,
    ORDERS_PER_CUSTOMER,
    REVIEW_COUNT,
    TOTAL_CUSTOMERS,
    TOTAL_ORDERS,
    TOTAL_REVENUE,
    TOTAL_SELLERS,
    Measure,
)
from starmart.reports.widgets import MONTH, Chart, page
from starmart.warehouse.star import open_star
from starmart.warehouse.storage import Warehouse

REVENUE_BY_MONTH = Chart("revenue_by_month", TOTAL_REVENUE, MONTH)
TOP_CATEGORIES = Chart("top_categories", TOTAL_REVENUE, "category", top=10)
TOP_CITIES = Chart("top_cities", TOTAL_ORDERS, "customer_city", top=10)
TOP_STATES = Chart("top_states", TOTAL_ORDERS, "customer_state", top=10)
DELIVERY_DAYS_BY_MONTH = Chart("delivery_days_by_month", AVG_DELIVERY_DAYS, MONTH)
ORDERS_BY_STATUS = Chart("orders_by_status", TOTAL_ORDERS, "order_status")
STATUS_PERCENT = Chart("status_percent", TOTAL_ORDERS, "order_status", as_percent=True)
TOP_SELLERS = Chart("top_sellers", TOTAL_REVENUE, "seller_id", top=10)
TOP_SELLER_CITIES = Chart("top_seller_cities", TOTAL_REVENUE, "seller_city", top=10)
SCORE_DISTRIBUTION = Chart("score_distribution", REVIEW_COUNT, "review_score")
SCORE_BY_MONTH = Chart("score_by_month", AVG_REVIEW_SCORE, MONTH)


class Page(NamedTuple):
    """A report page's table name, KPIs and charts."""

    name: str
    figures: tuple[Measure, ...]
    charts: tuple[Chart, ...]

    def publish(
        self, spark: SparkSession, folder: str, target_dir: str | None
    ) -> DataFrame:
        """Compute the page from the star schema in ``folder``, write it, and return the written rows."""
        page_df = page(open_star(spark, folder), self.figures, self.charts)
        return Warehouse(spark, target_dir).table(self.name).replace(page_df).read()


def sales_overview_page(
    spark: SparkSession, folder: str, target_dir: str | None = None
) -> DataFrame:
    """Publish orders, revenue, customers and review score, with revenue by month and the top ten categories."""
    kpis = (TOTAL_ORDERS, TOTAL_REVENUE, TOTAL_CUSTOMERS, AVG_REVIEW_SCORE)
    return Page("sales_overview", kpis, (REVENUE_BY_MONTH, TOP_CATEGORIES)).publish(
        spark, folder, target_dir
    )


def customer_analysis_page(
    spark: SparkSession, folder: str, target_dir: str | None = None
) -> DataFrame:
    """Publish orders, customers and orders per customer, with the top ten cities and states."""
    kpis = (TOTAL_ORDERS, TOTAL_CUSTOMERS, ORDERS_PER_CUSTOMER)
    return Page("customer_analysis", kpis, (TOP_CITIES, TOP_STATES)).publish(
        spark, folder, target_dir
    )


def delivery_performance_page(
    spark: SparkSession, folder: str, target_dir: str | None = None
) -> DataFrame:
    """Publish delivery days, late deliveries and orders, with delivery days by month and a status breakdown."""
    kpis = (AVG_DELIVERY_DAYS, LATE_DELIVERIES, TOTAL_ORDERS)
    charts = (DELIVERY_DAYS_BY_MONTH, ORDERS_BY_STATUS, STATUS_PERCENT)
    return Page("delivery_performance", kpis, charts).publish(spark, folder, target_dir)


def seller_performance_page(
    spark: SparkSession, folder: str, target_dir: str | None = None
) -> DataFrame:
    """Publish seller count and revenue, with the top ten sellers and seller cities."""
    charts = (TOP_SELLERS, TOP_SELLER_CITIES)
    return Page("seller_performance", (TOTAL_SELLERS, TOTAL_REVENUE), charts).publish(
        spark, folder, target_dir
    )


def review_satisfaction_page(
    spark: SparkSession, folder: str, target_dir: str | None = None
) -> DataFrame:
    """Publish review score and orders, with the score distribution and the mean score by month."""
    charts = (SCORE_DISTRIBUTION, SCORE_BY_MONTH)
    return Page(
        "review_satisfaction", (AVG_REVIEW_SCORE, TOTAL_ORDERS), charts
    ).publish(spark, folder, target_dir)
