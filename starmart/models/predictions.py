"""Predict delivery times, late deliveries and low review scores.

Each job is a backtest: it trains only on data available before ``split``, saves its model, and
scores later records, so the results show how the model would have performed in production.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import in_calendar
from starmart.models.features import get_recorded_orders, with_shipment_features
from starmart.models.learning import LinearModel
from starmart.operators.combining import prepare_lookup_table
from starmart.runtime import resolve_output_dir
from starmart.sources.export import Sources
from starmart.sources.schemas import REVIEW_KEY

SPLIT = datetime(2024, 1, 1)

AT_PURCHASE_NUMBERS = {
    "distance": "sqrt(km / 100)",
    "promised_days": "log1p(datediff(estimated, purchase)) * 4",
    "season_sine": "sin(dayofyear(purchase) * 2 * pi() / 365.25)",
    "season_cosine": "cos(dayofyear(purchase) * 2 * pi() / 365.25)",
    "load": "log1p(grams / 1000)",
    "items": "log1p(item_count)",
}
AT_PURCHASE_CATEGORIES = {
    "destination": "customer_state",
    "seller": "seller_id",
    "leaves_state": "customer_state != seller_state",
    "payment": "payment_type",
}

# Delays are multiplicative, so the label is log-transformed. The model then predicts the median, not the mean.
DELIVERY_DAYS_MODEL = LinearModel(
    "log1p(greatest(actual_days, 0))", AT_PURCHASE_NUMBERS, AT_PURCHASE_CATEGORIES
)

LATE_DELIVERY_MODEL = LinearModel(
    "is_late", AT_PURCHASE_NUMBERS, AT_PURCHASE_CATEGORIES, is_binary=True
)

# End the wait at the earlier of delivery and review to avoid data leakage from deliveries after the review.
_WAIT_END_SQL = "least(delivered, review_created_at)"
LOW_REVIEW_MODEL = LinearModel(
    "is_low",
    numbers={
        "days_waited": f"log1p(greatest(datediff({_WAIT_END_SQL}, purchase), 0))",
        "days_overdue": f"log1p(greatest(datediff({_WAIT_END_SQL}, estimated), 0))",
        "value": "log1p(greatest(price, 0) / 100)",
        "freight": "log1p(greatest(freight_value, 0) / 20)",
        "installments": "log1p(greatest(payment_installments, 0)) / 2",
        **{name: AT_PURCHASE_NUMBERS[name] for name in ("distance", "load", "items")},
    },
    categories={
        "experience": f"struct({_WAIT_END_SQL} <=> delivered, date({_WAIT_END_SQL}) > date(estimated))",
        "shipped": "nvl(carrier <= review_created_at, false)",
        **AT_PURCHASE_CATEGORIES,
    },
    is_binary=True,
)


def _new_model_path(spark: SparkSession, target_dir: str | None, name: str) -> str:
    return f"{resolve_output_dir(spark, target_dir)}/{name}/{datetime.now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


def _backtest_at_purchase(
    model: LinearModel, orders: DataFrame, sources: Sources, split: datetime, path: str
) -> DataFrame:
    split_literal = f"TIMESTAMP_NTZ '{split}'"
    train_filter = f"purchase < {split_literal} AND delivered < {split_literal}"
    return model.backtest(
        with_shipment_features(orders, sources),
        train_filter,
        f"purchase >= {split_literal}",
        path,
    )


def predict_delivery_days(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    split: datetime = SPLIT,
) -> DataFrame:
    """Return predicted and actual delivery days for each order, using purchase-time features."""
    sources = Sources(spark, source_dir)
    orders = get_recorded_orders(sources).selectExpr(
        "*", "datediff(delivered, purchase) AS actual_days"
    )
    path = _new_model_path(spark, target_dir, "delivery_days_model")
    scored = _backtest_at_purchase(
        DELIVERY_DAYS_MODEL,
        orders.filter("actual_days IS NOT NULL"),
        sources,
        split,
        path,
    )
    return scored.selectExpr(
        "order_id", "actual_days", "greatest(expm1(score), 0) AS predicted_days"
    )


def predict_late_delivery(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    split: datetime = SPLIT,
) -> DataFrame:
    """Return each order's purchase-time probability of missing its estimated date, with the actual outcome."""
    sources = Sources(spark, source_dir)
    orders = get_recorded_orders(sources).selectExpr(
        "*", "date(delivered) > date(estimated) AS is_late"
    )
    path = _new_model_path(spark, target_dir, "late_delivery_model")
    scored = _backtest_at_purchase(
        LATE_DELIVERY_MODEL, orders.filter("is_late IS NOT NULL"), sources, split, path
    )
    return scored.selectExpr("order_id", "is_late", "score AS late_probability")


def predict_low_review(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    split: datetime = SPLIT,
) -> DataFrame:
    """Return each review's probability of scoring 1 or 2, with the actual outcome.

    Features describe the order and its delivery status as of the review.
    """
    sources = Sources(spark, source_dir)
    reviews = (
        sources.reviews.filter(in_calendar("review_created_at"))
        .filter("review_score BETWEEN 1 AND 5")
        .selectExpr(*REVIEW_KEY, "review_created_at", "review_score <= 2 AS is_low")
        .distinct()
    )
    train_filter = f"review_created_at < TIMESTAMP_NTZ '{split}'"
    path = _new_model_path(spark, target_dir, "low_review_model")
    orders = prepare_lookup_table(
        with_shipment_features(get_recorded_orders(sources), sources)
    )
    scored = LOW_REVIEW_MODEL.backtest(
        reviews.join(orders, "order_id"), train_filter, f"NOT {train_filter}", path
    )
    return scored.selectExpr(
        "review_id", "order_id", "is_low", "score AS low_probability"
    )
