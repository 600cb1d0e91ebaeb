"""A stream-stream join of orders and reviews that accepts arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, date_sub, datediff, explode, sequence

from starmart.functions.dates import epoch_seconds
from starmart.operators.combining import semi_join, build_key_set
from starmart.plans.cutoffs import deliveries
from starmart.runtime import checkpoint, run_concurrently
from starmart.sources.export import Sources
from starmart.sources.merging import filter_new_rows
from starmart.sources.schemas import MILESTONES, REVIEW_KEY
from starmart.sources.tables import partition_by_month
from starmart.streaming.jobs import DEFAULT_NUM_BATCHES, StreamJob, replay, row_position
from starmart.warehouse.cleaning import filter_within_calendar
from starmart.warehouse.storage import Warehouse


class ReviewMatcher(StreamJob):
    """Joins each review to its order if it was created at most ``within_days`` days after the purchase.

    The input is the union of both streams. Events go to a log partitioned by month, and each batch
    is matched against the partitions that overlap its join window, so either side may arrive first.
    """

    def __init__(self, warehouse: Warehouse, within_days: int = 60) -> None:
        super().__init__(warehouse)
        self.within_days = within_days
        self.log = warehouse.table(
            "order_and_review_log", partitioning=partition_by_month("happened_at")
        )
        self.matches = warehouse.table(
            "matched_reviews", partitioning=partition_by_month("purchased_at")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time_expr = (
            f"nvl({MILESTONES['purchase']}, review_created_at) AS happened_at"
        )
        events = filter_within_calendar(batch_df).selectExpr(
            *REVIEW_KEY, "customer_id", "review_score", event_time_expr
        )
        events = checkpoint(events.filter("happened_at IS NOT NULL").distinct())
        event_dates = events.selectExpr("date(happened_at) AS day").distinct()
        join_window = sequence(
            date_sub("day", self.within_days), date_add("day", self.within_days)
        )
        window_dates = event_dates.select(explode(join_window).alias("happened_at"))
        _, partitions, order_ids = run_concurrently(
            batch_df.sparkSession,
            lambda: self.log.append(events),
            lambda: self.log.partitions_of(window_dates),
            lambda: build_key_set(events, "order_id"),
        )
        matches = self._match(
            semi_join(self.log.read(self.log.in_partitions(partitions)), order_ids)
        )
        self.matches.append(filter_new_rows(self.matches, matches, REVIEW_KEY))

    def _match(self, events: DataFrame) -> DataFrame:
        orders = events.filter("review_id IS NULL").selectExpr(
            "order_id", "customer_id", "happened_at AS purchased_at"
        )
        reviews = events.filter("review_id IS NOT NULL").drop("customer_id")
        return (
            reviews.distinct()
            .join(orders.distinct(), "order_id")
            .filter(
                f"happened_at BETWEEN purchased_at AND purchased_at + INTERVAL {self.within_days} DAYS"
            )
            .withColumn("days_to_review", datediff("happened_at", "purchased_at"))
            .select(
                "review_id",
                "order_id",
                "customer_id",
                "review_score",
                "days_to_review",
                "purchased_at",
            )
        )


def stream_order_review_join(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Join the order and review streams and return each matched review with its customer."""
    sources = Sources(spark, source_dir)
    job = ReviewMatcher(Warehouse(spark, target_dir))
    order_batches = deliveries(sources.orders, epoch_seconds("arrived_at"), batches)
    replay(
        job,
        {
            "raw_orders": order_batches,
            "raw_order_reviews": deliveries(sources.reviews, row_position(), batches),
        },
    )
    return job.matches.read().drop("purchased_at")
