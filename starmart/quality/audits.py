"""Audits for source data issues that violate no key constraint but would distort the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from starmart.functions.amounts import to_money, total
from starmart.functions.dates import all_in_calendar_or_null, epoch_seconds
from starmart.operators.combining import union_all
from starmart.sources.export import Sources
from starmart.sources.schemas import ITEM_KEY, MILESTONES, PAYMENT_KEY, ZIP

# Pairs of milestones that should happen in this order.
MILESTONE_ORDER = (
    ("purchase", "approved"),
    ("approved", "carrier"),
    ("carrier", "delivered"),
    ("purchase", "delivered"),
)


def audit_order_timelines(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orders whose recorded milestones are out of order, missing or outside the calendar."""
    null_gap = lit(None).cast("long")
    checks = {
        f"{second}_before_{first}": (
            col(MILESTONES[second]) < col(MILESTONES[first]),
            epoch_seconds(MILESTONES[first]) - epoch_seconds(MILESTONES[second]),
        )
        for first, second in MILESTONE_ORDER
    }
    is_delivered = col("order_status") == "delivered"
    checks["delivered_without_date"] = (
        is_delivered & isnull(MILESTONES["delivered"]),
        null_gap,
    )
    checks["outside_calendar"] = (
        ~all_in_calendar_or_null(*MILESTONES.values()),
        null_gap,
    )
    findings = [
        when(condition, struct(lit(finding).alias("finding"), gap.alias("gap_seconds")))
        for finding, (condition, gap) in checks.items()
    ]
    orders = Sources(spark, source_dir).orders
    return (
        orders.select("order_id", inline(array(*findings)))
        .filter("finding IS NOT NULL")
        .distinct()
    )


def audit_zip_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """List zip codes with conflicting city or state labels, along with the most frequent and maximum values.

    Cleaning takes the max city and max state of each zip code independently; ``greatest_points``
    counts the points that actually have that pair, which may be few or none.
    """
    sources = Sources(spark, source_dir)
    points = sources.geolocation.selectExpr(
        ZIP, "geolocation_city AS city", "geolocation_state AS state"
    )
    label_counts = (
        points.dropna().groupBy(ZIP, "city", "state").agg(count("*").alias("points"))
    )
    zip_stats = label_counts.groupBy(ZIP).agg(
        F.sum("points").alias("point_count"),
        count("*").alias("label_count"),
        expr("min(struct(-points AS rarity, city, state, points))").alias("usual"),
        expr("max(struct(city, state, points))").alias("last"),
        F.max("state").alias("greatest_state"),
    )
    # If the max city and max state occur together, that pair is the label that sorts last.
    return zip_stats.filter("label_count > 1").selectExpr(
        ZIP,
        "point_count",
        "label_count",
        "usual.city AS usual_city",
        "usual.state AS usual_state",
        "usual.points AS usual_points",
        "last.city AS greatest_city",
        "greatest_state",
        "IF(last.state = greatest_state, last.points, 0) AS greatest_points",
    )


def reconcile_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orders missing a header, items or payments, or whose payments differ from price plus freight by over a cent.

    The three tables are unioned and aggregated per order to avoid join fan-out between items and payments.
    """
    sources = Sources(spark, source_dir)
    inputs = [
        sources.orders.selectExpr("order_id", "true AS is_listed"),
        sources.items.select(*ITEM_KEY, "price", "freight_value").distinct(),
        sources.payments.select(*PAYMENT_KEY, "payment_value").distinct(),
    ]
    order_totals = (
        union_all(inputs)
        .groupBy("order_id")
        .agg(
            count("is_listed").alias("listings"),
            count("order_item_id").alias("items"),
            count("payment_sequential").alias("payments"),
            to_money(total("price") + total("freight_value")).alias("billed"),
            total("payment_value").alias("paid"),
        )
    )
    finding = expr("""CASE WHEN listings = 0 THEN 'no_order'
                WHEN items = 0 THEN 'no_items'
                WHEN payments = 0 THEN 'no_payment'
                WHEN paid - billed > 0.01 THEN 'overpaid'
                WHEN paid - billed < -0.01 THEN 'underpaid' END""")
    difference = to_money(expr("paid - billed")).alias("difference")
    return order_totals.select(
        "order_id", finding.alias("finding"), "billed", "paid", difference
    ).dropna(subset="finding")
