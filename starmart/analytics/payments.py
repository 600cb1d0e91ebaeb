"""Payment analytics that avoid double-counting revenue for orders with multiple payments.

The payment sequence number within an order is a 16-bit integer, which bounds every window partition here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, try_divide

from starmart.functions.amounts import total
from starmart.functions.labels import label
from starmart.sources.export import Sources
from starmart.sources.schemas import ITEM_KEY
from starmart.warehouse.dimensions import build_payment_members
from starmart.warehouse.star import SourceStar

INSTALLMENT_BAND = """CASE WHEN payment_installments = 1 THEN 'single'
                           WHEN payment_installments BETWEEN 2 AND 6 THEN 'short'
                           WHEN payment_installments BETWEEN 7 AND 255 THEN 'long'
                           ELSE 'unknown' END"""


def order_lines_per_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a bridge table from each line to its order's payments. ``weight`` sums to 1 per line."""
    sources = Sources(spark, source_dir)
    payments = build_payment_members(sources.payments)
    order_window = Window.partitionBy("order_id")
    weighted_payments = payments.withColumns(
        {
            "is_first": col("payment_sequential")
            == F.min("payment_sequential").over(order_window),
            "weight": 1 / count("*").over(order_window),
        }
    )
    bridge = SourceStar(sources).lines().join(weighted_payments, "order_id")
    return bridge.select(
        *ITEM_KEY, *payments.columns[1:], "price", "is_first", "weight"
    )


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate payments, orders and revenue by payment type and installment band.

    An order's revenue is allocated to its payments in proportion to their positive amounts, or
    equally if no amount is positive.
    """
    sources = Sources(spark, source_dir)
    method_cols = ["payment_type", "installment_band"]
    payments_by_method = (
        sources.payments.distinct()
        .groupBy(
            "order_id",
            label("payment_type"),
            expr(INSTALLMENT_BAND).alias("installment_band"),
        )
        .agg(
            count("*").alias("payments"),
            F.sum("payment_value").alias("paid"),
            expr("double(sum(greatest(payment_value, 0))) AS stake"),
        )
    )
    order_window = Window.partitionBy("order_id")
    share_exprs = [
        try_divide(column, F.sum(column).over(order_window))
        for column in ("stake", "payments")
    ]
    order_revenue = (
        SourceStar(sources)
        .lines()
        .groupBy("order_id")
        .agg(total("price").alias("revenue"))
    )
    return (
        payments_by_method.withColumn("share", coalesce(*share_exprs))
        .join(order_revenue, "order_id")
        .groupBy(*method_cols)
        .agg(
            F.sum("payments").alias("payment_count"),
            count("*").alias("order_count"),
            total("paid").alias("paid"),
            expr("sum(revenue * share) AS allocated_revenue"),
        )
    )
