"""Measure definitions for the reports.

Each measure is defined over additive components (``parts``), such as a sum and a count instead of a
mean. It therefore gives the correct result on both fact rows and pre-aggregated data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starmart.warehouse.star import Period, Star


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact's reporting definition: the ``Star`` method that reads it, its date key and its additive components."""

    rows: str
    date_key: str
    parts: dict[str, str]

    def read(self, star: Star, attributes: Sequence[str], period: Period) -> DataFrame:
        """Return the period's rows with the attributes, additive components, ``year`` and ``month`` (null if undated)."""
        df = getattr(star, self.rows)(*attributes, period=period)
        return df.selectExpr(
            *dict.fromkeys(attributes),
            f"IF({self.date_key} > 0, int({self.date_key} div 10000), NULL) AS year",
            f"IF({self.date_key} > 0, int({self.date_key} div 100 % 100), NULL) AS month",
            *(f"{expression} AS {name}" for name, expression in self.parts.items()),
        )


ORDERS = Fact(
    "lines",
    "purchase_date_fk",
    parts={
        "lines": "1",
        "revenue": "price",
        "deliveries": "int(delivery_days IS NOT NULL)",
        "days_to_deliver": "delivery_days",
        "late_lines": "int(is_late)",
    },
)
REVIEWS = Fact(
    "reviews",
    "review_date_fk",
    parts={
        "reviews": "1",
        "scores": "int(review_score IS NOT NULL)",
        "score_points": "review_score",
    },
)


@dataclass(frozen=True)
class Measure:
    """An aggregate over a fact's additive components. For distinct counts, ``member`` names the counted attribute."""

    name: str
    fact: Fact
    formula: str
    member: str | None = None

    @property
    def column(self) -> Column:
        """The aggregate expression, aliased to the measure's name."""
        return expr(f"{self.formula} AS {self.name}")


# "Orders" on the report pages are order lines; DISTINCT_ORDERS counts the orders themselves.
TOTAL_ORDERS = Measure("total_orders", ORDERS, "nvl(sum(lines), 0)")
DISTINCT_ORDERS = Measure(
    "distinct_orders", ORDERS, "count(DISTINCT order_id)", "order_id"
)
TOTAL_REVENUE = Measure(
    "total_revenue", ORDERS, "CAST(nvl(sum(revenue), 0) AS decimal(28,2))"
)
TOTAL_CUSTOMERS = Measure(
    "total_customers", ORDERS, "count(DISTINCT customer_id)", "customer_id"
)
TOTAL_SELLERS = Measure(
    "total_sellers", ORDERS, "count(DISTINCT seller_id)", "seller_id"
)
ORDERS_PER_CUSTOMER = Measure(
    "orders_per_customer",
    ORDERS,
    "try_divide(sum(lines), count(DISTINCT customer_id))",
    "customer_id",
)
AVG_DELIVERY_DAYS = Measure(
    "avg_delivery_days", ORDERS, "try_divide(sum(days_to_deliver), sum(deliveries))"
)
LATE_DELIVERIES = Measure("late_deliveries", ORDERS, "nvl(sum(late_lines), 0)")
REVIEW_COUNT = Measure("review_count", REVIEWS, "nvl(sum(reviews), 0)")
AVG_REVIEW_SCORE = Measure(
    "avg_review_score", REVIEWS, "try_divide(sum(score_points), sum(scores))"
)
