"""Delivery analytics: durations, late deliveries by route and the effect of delays on review scores."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lead,
    percentile_approx,
    when,
)

from starmart.functions.amounts import percent, safe_divide, sum_columns
from starmart.functions.dates import epoch_seconds, year_month
from starmart.functions.geo import haversine_km
from starmart.functions.labels import TOTAL_LABEL, label
from starmart.operators.quantiles import exact_quantiles
from starmart.sources.export import Sources
from starmart.sources.schemas import MILESTONES, REVIEW_KEY
from starmart.warehouse.cleaning import may_have_shipped, filter_within_calendar
from starmart.warehouse.star import open_star

# Maps each order stage to its start and end milestones.
STAGES = {
    "approval": ("purchase", "approved"),
    "handover": ("approved", "carrier"),
    "transit": ("carrier", "delivered"),
    "total": ("purchase", "delivered"),
}

UNKNOWN_DISTANCE = -1


def delivery_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean, exact median and p90 duration of each stage in seconds, by purchase month.

    Uses recorded timestamps only and excludes negative durations.
    """
    orders = filter_within_calendar(Sources(spark, source_dir).orders).select(
        "order_id",
        year_month(MILESTONES["purchase"]).alias("purchase_month"),
        *(
            (epoch_seconds(MILESTONES[end]) - epoch_seconds(MILESTONES[start])).alias(
                stage
            )
            for stage, (start, end) in STAGES.items()
        ),
    )
    durations = (
        orders.distinct()
        .unpivot("purchase_month", list(STAGES), "stage", "seconds")
        .filter("seconds >= 0")
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    return exact_quantiles(
        durations, ["purchase_month", "stage"], "seconds", quantiles
    ).withColumnsRenamed({"row_count": "order_count", "mean": "mean_seconds"})


def approx_delivery_percentiles(
    spark: SparkSession, folder: str, accuracy: int = 1000
) -> DataFrame:
    """Approximate the p50, p90 and p99 recorded delivery time in seconds, per customer state and overall.

    The relative rank error of each estimate is at most ``1 / accuracy``.
    """
    seconds = epoch_seconds("delivered_at") - epoch_seconds("purchased_at")
    lines = (
        open_star(spark, folder)
        .lines("customer_state")
        .filter("delivered_at >= purchased_at")
    )
    durations = lines.select(label("customer_state"), seconds.alias("seconds"))
    state_percentiles = durations.rollup("customer_state").agg(
        count("*").alias("line_count"),
        percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias("quantiles"),
    )
    return state_percentiles.selectExpr(
        "customer_state IS NULL AS is_total",
        f"nvl(customer_state, '{TOTAL_LABEL}') AS customer_state",
        "line_count",
        *(
            f"quantiles[{index}] AS p{percentile}_seconds"
            for index, percentile in enumerate((50, 90, 99))
        ),
    )


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count purchased, delivered, open and overdue orders for each day.

    To avoid exploding orders into one row per open day, each order emits a few deltas, which
    are aggregated by day and then accumulated into running totals.
    """
    purchase, delivered, estimated = (
        f"date({MILESTONES[role]})" for role in ("purchase", "delivered", "estimated")
    )
    orders = (
        filter_within_calendar(Sources(spark, source_dir).orders)
        .filter(may_have_shipped())
        .selectExpr(
            "order_id",
            f"{purchase} AS opens",
            f"IF({delivered} IS NULL, NULL, greatest({delivered}, {purchase})) AS closes",
            f"IF({estimated} IS NULL, NULL, greatest({estimated} + 1, {purchase})) AS lapses",
        )
        .distinct()
        .withColumn(
            "gets_overdue",
            expr("int(lapses IS NOT NULL AND (closes IS NULL OR lapses < closes))"),
        )
    )
    deltas = orders.selectExpr(
        """stack(3, opens, 1, 0, 0, closes, 0, 1, -gets_overdue, lapses, 0, 0, gets_overdue)
           AS (day, opened, closed, overdue)"""
    )
    daily_deltas = (
        deltas.filter("day IS NOT NULL")
        .groupBy("day")
        .agg(*sum_columns("opened", "closed", "overdue"))
    )

    # At most one row per calendar day remains, so a single-partition window is safe.
    running_window = Window.orderBy("day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    backlog = daily_deltas.withColumns(
        {
            "open_orders": F.sum(expr("opened - closed")).over(running_window),
            "overdue_orders": F.sum("overdue").over(running_window),
            "next_day": lead("day").over(running_window),
            "last_day": F.max(expr("IF(opened + closed > 0, day, NULL)")).over(
                full_window
            ),
        }
    )
    return (
        backlog.filter("day <= last_day")
        .withColumn(
            "calendar_date",
            expr("explode(sequence(day, least(next_day - 1, last_day)))"),
        )
        .selectExpr(
            "calendar_date",
            "IF(calendar_date = day, opened, 0) AS opened_orders",
            "IF(calendar_date = day, closed, 0) AS closed_orders",
            "open_orders",
            "overdue_orders",
        )
    )


def late_deliveries_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average delivery days and late delivery rate by seller state and customer state.

    ``imputed_lines`` counts lines whose delivery date is imputed from the estimate; these are never late.
    """
    route_cols = ("seller_state", "customer_state")
    delivered_lines = (
        open_star(spark, folder).lines(*route_cols).filter("delivery_days IS NOT NULL")
    )
    return delivered_lines.groupBy(*map(label, route_cols)).agg(
        count("*").alias("delivered_lines"),
        count_if(isnull("delivered_at")).alias("imputed_lines"),
        count_if("is_late").alias("late_lines"),
        percent(count_if("is_late"), count("*")).alias("late_percent"),
        avg("delivery_days").alias("avg_delivery_days"),
    )


def freight_by_distance(
    spark: SparkSession, folder: str, band_km: int = 250
) -> DataFrame:
    """Compute mean freight and recorded delivery days by seller-to-customer distance band (-1 if unknown)."""
    parties = ("seller", "customer")
    coordinate_cols = [
        f"{party}_geolocation_{axis}" for party in parties for axis in ("lat", "lng")
    ]
    placeholder_flags = [f"{party}_zip_is_placeholder" for party in parties]
    lines = open_star(spark, folder).lines(*coordinate_cols, *placeholder_flags)
    lines_with_distance = lines.withColumn(
        "km",
        when(~expr(" OR ".join(placeholder_flags)), haversine_km(*coordinate_cols)),
    )
    band = expr(f"nvl(int(floor(km / {band_km}) * {band_km}), {UNKNOWN_DISTANCE})")
    return lines_with_distance.groupBy(band.alias("band_km")).agg(
        count("*").alias("line_count"),
        avg("km").alias("avg_km"),
        safe_divide(F.sum("freight_value"), count("freight_value")).alias(
            "avg_freight"
        ),
        avg(datediff("delivered_at", "purchased_at")).alias("avg_delivery_days"),
    )


def review_score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate review scores by the delay between the estimated and recorded delivery dates."""
    sources = Sources(spark, source_dir)
    delivered = MILESTONES["delivered"]
    estimated = MILESTONES["estimated"]
    delay = f"datediff({delivered}, {estimated})"
    delay_bands = filter_within_calendar(sources.orders).selectExpr(
        "order_id",
        f"""CASE WHEN {delivered} IS NULL THEN 'not_delivered'
                 WHEN {estimated} IS NULL THEN 'no_estimate'
                 WHEN {delay} < 0 THEN 'early'
                 WHEN {delay} = 0 THEN 'on_the_day'
                 WHEN {delay} <= 3 THEN 'late_1_3'
                 WHEN {delay} <= 7 THEN 'late_4_7'
                 ELSE 'late_8_plus' END AS delay_band""",
    )
    valid_reviews = (
        sources.reviews.filter("review_score BETWEEN 1 AND 5")
        .select(*REVIEW_KEY, "review_score")
        .distinct()
    )
    order_scores = valid_reviews.groupBy("order_id").agg(
        count("*").alias("reviews"),
        F.sum("review_score").alias("points"),
        count_if(col("review_score") <= 2).alias("low"),
    )
    return (
        order_scores.join(delay_bands.dropDuplicates(["order_id"]), "order_id")
        .groupBy("delay_band")
        .agg(
            F.sum("reviews").alias("review_count"),
            count("*").alias("order_count"),
            safe_divide(F.sum("points"), F.sum("reviews")).alias("avg_review_score"),
            percent(F.sum("low"), F.sum("reviews")).alias("low_score_percent"),
        )
    )
