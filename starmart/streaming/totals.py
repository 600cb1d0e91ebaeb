"""Streaming aggregates of revenue and review scores.

Each micro-batch is loaded into its fact table, deduplicating rows and buffering those whose order
has not arrived. Aggregates for the affected months are then recomputed from the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_sub, explode, expr, sequence, to_date

from starmart.functions.amounts import safe_divide, sum_columns, total
from starmart.functions.dates import date_from_key
from starmart.functions.labels import label
from starmart.olap.aggregates import AggregateTable
from starmart.plans.arrivals import load_arrivals
from starmart.plans.cutoffs import deliveries
from starmart.plans.reviews import refresh_reviews
from starmart.sources.export import Sources
from starmart.sources.tables import partition_by_month
from starmart.streaming.jobs import DEFAULT_NUM_BATCHES, StreamJob, replay, row_position
from starmart.warehouse.star import Star
from starmart.warehouse.storage import Warehouse


class DailyRevenue(StreamJob):
    """Aggregates a stream of order items into line count, revenue and freight by purchase date and category.

    Each micro-batch reads the other tables from the new files in ``sources``.
    """

    def __init__(self, warehouse: Warehouse, sources: Sources) -> None:
        super().__init__(warehouse)
        self.sources = sources
        self.totals = warehouse.table(
            "daily_revenue", partitioning=partition_by_month("purchase_date")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        load_arrivals(self.warehouse, self.sources.replacing(raw_order_items=batch_df))
        AggregateTable(
            self.warehouse,
            "fact_orders",
            self.totals,
            _aggregate_daily_revenue,
            ["product"],
        ).refresh()


class ReviewWindows(StreamJob):
    """Aggregates review counts and scores by customer state over sliding windows with a one-day slide.

    A review that arrives before its order is counted under 'unknown' until a later batch finds that order.
    """

    def __init__(
        self, warehouse: Warehouse, sources: Sources, window_days: int = 7
    ) -> None:
        super().__init__(warehouse)
        self.sources = sources
        self.window_days = window_days
        self.days = warehouse.table(
            "daily_review_scores", partitioning=partition_by_month("day")
        )
        self.totals = warehouse.table("review_windows")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        refresh_reviews(
            self.warehouse, self.sources.replacing(raw_order_reviews=batch_df)
        )
        daily_scores = (
            AggregateTable(
                self.warehouse, "fact_reviews", self.days, _aggregate_daily_scores
            )
            .refresh()
            .read()
        )
        window_starts = explode(sequence(date_sub("day", self.window_days - 1), "day"))
        windows = daily_scores.withColumn("window_start", window_starts).groupBy(
            "window_start", "customer_state"
        )
        self.totals.replace(
            windows.agg(*sum_columns("review_count", "low_score_count", "score_sum"))
        )


def _aggregate_daily_revenue(star: Star) -> DataFrame:
    grouped_lines = star.lines("category").groupBy(
        to_date("purchased_at").alias("purchase_date"), "category"
    )
    return grouped_lines.agg(
        count("*").alias("line_count"),
        total("price").alias("revenue"),
        total("freight_value").alias("freight"),
    )


def _aggregate_daily_scores(star: Star) -> DataFrame:
    scored_reviews = star.reviews("customer_state").filter(
        "review_score IS NOT NULL AND review_date_fk > 0"
    )
    return scored_reviews.groupBy(
        date_from_key("review_date_fk").alias("day"), label("customer_state")
    ).agg(
        count("*").alias("review_count"),
        expr("count_if(review_score <= 2) AS low_score_count"),
        F.sum("review_score").alias("score_sum"),
    )


def stream_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the order items and return the daily totals by category."""
    sources = Sources(spark, source_dir)
    job = DailyRevenue(Warehouse(spark, target_dir), sources)
    replay(job, {"raw_order_items": deliveries(sources.items, row_position(), batches)})
    return job.totals.read()


def stream_review_scores(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the reviews and return score metrics by customer state over sliding seven-day windows."""
    sources = Sources(spark, source_dir)
    job = ReviewWindows(Warehouse(spark, target_dir), sources)
    replay(
        job, {"raw_order_reviews": deliveries(sources.reviews, row_position(), batches)}
    )
    return (
        job.totals.read()
        .withColumn("avg_review_score", safe_divide("score_sum", "review_count"))
        .drop("score_sum")
    )
