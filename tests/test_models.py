"""Evaluate the models on held-out data."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from starmart.models.forecast import forecast, forecast_daily_orders
from starmart.models.predictions import (
    SPLIT,
    predict_delivery_days,
    predict_late_delivery,
    predict_low_review,
)
from starmart.sources.schemas import MILESTONES, SOURCE_TABLES
from starmart.statements import load_statement
from tests.comparison import assert_same_rows, connect
from tests.exports import order, write_export

ORDERS_SUBQUERY = f"({load_statement('calendar_orders')})"
LABEL_QUERIES = {
    predict_delivery_days: f"""SELECT order_id, delivered::DATE - purchase::DATE AS outcome FROM {ORDERS_SUBQUERY}
                               WHERE purchase >= '2024-01-01' AND outcome IS NOT NULL""",
    predict_late_delivery: f"""SELECT order_id, delivered::DATE > estimated::DATE AS outcome FROM {ORDERS_SUBQUERY}
                               WHERE purchase >= '2024-01-01' AND outcome IS NOT NULL""",
    predict_low_review: f"""SELECT DISTINCT review_id, order_id, review_score <= 2
                            FROM raw_order_reviews JOIN {ORDERS_SUBQUERY} USING (order_id)
                            WHERE year(review_created_at) = 2024 AND review_score BETWEEN 1 AND 5""",
}


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_delivery_days_model_beats_training_mean_baseline(spark, sample_dir, tmp_path):
    scored = predict_delivery_days(spark, sample_dir, str(tmp_path)).toPandas()
    baseline_query = f"""SELECT avg(delivered::DATE - purchase::DATE) FROM {ORDERS_SUBQUERY}
               WHERE greatest(purchase, delivered) < '2024-01-01'"""
    [(mean,)] = connect(sample_dir).sql(baseline_query).fetchall()
    assert (scored.actual_days - scored.predicted_days).abs().mean() <= 0.8 * (
        scored.actual_days - mean
    ).abs().mean()
    (model_path,) = tmp_path.glob("delivery_days_model/*")
    assert PipelineModel.load(str(model_path)).stages


@pytest.mark.parametrize(
    ("job", "least_area"), [(predict_late_delivery, 0.75), (predict_low_review, 0.7)]
)
def test_classifiers_meet_minimum_roc_auc(spark, sample_dir, job, least_area):
    scored = job(spark, sample_dir).toPandas()
    assert compute_roc_auc(scored.iloc[:, -2], scored.iloc[:, -1]) >= least_area


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", LABEL_QUERIES)
def test_all_holdout_rows_are_scored_despite_missing_features(
    spark, request, job, data
):
    source_dir = request.getfixturevalue(data)
    scored = job(spark, source_dir).collect()
    assert_same_rows(
        [row[:-1] for row in scored],
        connect(source_dir).sql(LABEL_QUERIES[job]).fetchall(),
    )
    assert all(
        0 <= row[-1] <= (3653 if job is predict_delivery_days else 1) for row in scored
    )


@pytest.mark.parametrize("job", LABEL_QUERIES)
def test_holdout_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path, job):
    tables = {
        name: pq.read_table(Path(sample_dir, f"{name}.parquet")).to_pylist()
        for name in SOURCE_TABLES
    }
    delivered_col = MILESTONES["delivered"]
    for row in tables["raw_orders"]:
        row["order_status"] = "canceled"
        if (
            job is not predict_low_review
            and row[delivered_col]
            and row[delivered_col].year == SPLIT.year
        ):
            row[delivered_col] = datetime(2024, 12, 1)
    for row in tables["raw_order_reviews"]:
        if row["review_score"] and (row["review_created_at"] or datetime.min) >= SPLIT:
            row["review_score"] = 1
    source_dirs = (sample_dir, write_export(tmp_path, **tables))
    original, altered = (
        {row[:-2]: row[-1] for row in job(spark, path).collect()}
        for path in source_dirs
    )
    assert altered == pytest.approx(original, abs=1e-4)


def test_forecast_beats_trailing_year_mean_baseline(spark, sample_dir):
    daily_query = f"""SELECT coalesce(customer_state, 'unknown'), purchase::DATE, count(*)
                FROM {ORDERS_SUBQUERY} LEFT JOIN raw_customers USING (customer_id) GROUP BY ALL"""
    counts = {
        (state, day): orders
        for state, day, orders in connect(sample_dir).sql(daily_query).fetchall()
    }
    start = date(2024, 4, 1)
    states = {state for state, day in counts if day < start}
    means = {
        state: sum(counts.get((state, start - timedelta(n + 1)), 0) for n in range(364))
        / 364
        for state in states
    }
    forecast_keys = [
        (state, start + timedelta(offset)) for state in states for offset in range(91)
    ]

    rows = forecast_daily_orders(spark, sample_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, counts.get(key, 0)) for key in forecast_keys]
    )
    squared_error = sum((row.actual_orders - row.predicted_orders) ** 2 for row in rows)
    assert squared_error < sum(
        (row.actual_orders - means[row.customer_state]) ** 2 for row in rows
    )


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    start = date(2024, 4, 1)

    def order_count(size, offset):
        return size * (1000 + offset) * (2 if offset % 7 == 5 else 1)

    rows = [
        (size, start + timedelta(t), order_count(size, t) if t < 0 else 0)
        for size in (1, 3)
        for t in range(-800, 14)
    ]
    predicted = forecast(
        spark.createDataFrame(rows, "size int, day date, orders long"),
        "size",
        start,
        14,
    ).collect()
    expected = {
        (size, start + timedelta(t)): order_count(size, t)
        for size in (1, 3)
        for t in range(14)
    }
    assert {row[:2]: row[2] for row in predicted} == pytest.approx(expected, rel=0.01)


def test_forecast_uses_oldest_observation_and_is_stable_as_history_grows(spark):
    start = date(2024, 4, 1)

    def forecast_next_day(history):
        rows = [(1, start + timedelta(t), orders) for t, orders in history.items()]
        return forecast(
            spark.createDataFrame(rows, "size int, day date, orders long"),
            "size",
            start,
            1,
        ).first()[2]

    flat_history = dict.fromkeys(range(-1001, 0), 100)
    assert (
        forecast_next_day(flat_history)
        == pytest.approx(100)
        != forecast_next_day({**flat_history, -1001: 5000})
    )
    shorter, longer = (
        forecast_next_day({t: 1000 + 10 * t for t in range(-days, 0)})
        for days in (49, 56)
    )
    assert 750 < shorter < 1000 and longer == pytest.approx(shorter, rel=0.02)
