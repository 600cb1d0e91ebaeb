"""Failure recovery tests for streaming jobs. Spark replays a micro-batch that fails before it is committed."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from starmart.sources.export import Sources
from starmart.streaming.csv_ingest import (
    OrderCsvIngest,
    read_order_csv_stream,
    stream_order_csv,
)
from starmart.streaming.customer_history import CustomerHistory
from starmart.streaming.jobs import read_file_stream
from starmart.streaming.matching import ReviewMatcher
from starmart.streaming.orders import FactLoader, OrderStates, stream_fact_orders
from starmart.streaming.totals import DailyRevenue, ReviewWindows
from tests.comparison import assert_matches_sql
from tests.exports import (
    make_item,
    append_source_files,
    order,
    write_rows,
    write_sample_export,
)


@pytest.fixture
def deliver(spark, tmp_path, fail_once, monkeypatch):
    """Return a function that writes input files and runs a streaming job on them.

    If `stop_at` is set, the first attempt fails on writing that table (or after the batch is
    processed, for 'end') and the job is then restarted.
    """
    input_dir = tmp_path / "inbox"

    def run_job(job, stop_at=None, stream=None, **tables):
        for name, rows in tables.items():
            write_rows(
                input_dir / name / f"{len(list(input_dir.glob('*/*')))}.parquet",
                name,
                rows,
            )
        stream = (
            read_file_stream(spark, str(input_dir), *tables)
            if stream is None
            else stream
        )
        if stop_at:
            original_process = job.process

            def process_and_fail(batch_df, batch_id):
                original_process(batch_df, batch_id)
                raise OSError(
                    "planned outage"
                    if stop_at == "end"
                    else f"{stop_at} was never written"
                )

            if stop_at != "end":
                fail_once(stop_at)
            with monkeypatch.context() as patch:
                patch.setattr(job, "process", process_and_fail)
                with pytest.raises(
                    StreamingQueryException, match="OSError: planned outage"
                ):
                    job.catch_up(stream)
        job.catch_up(stream)

    return run_job


def test_streamed_fact_table_matches_full_load(spark, odd_dir):
    lines_df = stream_fact_orders(spark, odd_dir)
    assert_matches_sql(lines_df.drop("order_item_sk"), odd_dir, "streamed_lines")
    assert sorted(row.order_item_sk for row in lines_df.collect()) == list(
        range(1, lines_df.count() + 1)
    )


@pytest.mark.parametrize("stop_at", ["fact_orders", "end"])
def test_order_lines_are_loaded_exactly_once(
    spark, tmp_path, warehouse, deliver, stop_at
):
    first_order = order("a", "2023-05-01")
    late_order = order("b", "2016-01-01")
    orphan_order = order("c", "2023-05-01", "nobody")
    job = FactLoader(
        warehouse,
        write_sample_export(tmp_path, [first_order, late_order, orphan_order]),
    )
    deliver(job, raw_orders=[first_order, first_order])
    deliver(job, stop_at, raw_orders=[first_order, late_order, orphan_order])
    assert sorted(
        warehouse.fact_orders.read().select("order_item_sk", "order_id").collect()
    ) == [(1, "a"), (2, "b")]
    rejected_df = warehouse.rejected_items.read().select("order_id", "reason")
    assert sorted(rejected_df.collect()) == [
        ("b", "no_order"),
        ("c", "no_customer"),
        ("c", "no_order"),
    ]
    assert warehouse.waiting_items.read().select("order_id", "reason").collect() == [
        ("c", "no_customer")
    ]


def test_fact_loader_picks_up_late_arriving_items_and_payments(
    tmp_path, warehouse, deliver
):
    job = FactLoader(
        warehouse, write_sample_export(tmp_path, [order("a", "2023-05-01")])
    )
    deliver(job, raw_orders=[order("a", "2023-05-01"), order("early", "2023-05-01")])
    assert warehouse.waiting_orders.read().select("order_id").collect() == [("early",)]
    append_source_files(
        tmp_path,
        raw_order_items=[make_item("b"), make_item("early")],
        raw_order_payments=[("b", 1), ("early", 1)],
    )
    deliver(job, raw_orders=[order("b", "2023-05-02")])
    lines_df = warehouse.fact_orders.read().select("order_id", "payment_fk")
    assert sorted(lines_df.collect()) == [("a", 1), ("b", 2), ("early", 3)]


@pytest.mark.parametrize("stop_at", ["order_states", "end"])
def test_stale_update_is_counted_but_does_not_overwrite_state(
    spark, tmp_path, warehouse, deliver, stop_at
):
    def make_order_update(update_id, day, purchase_date, status):
        return {
            **order("a", purchase_date, status=status),
            "update_id": update_id,
            "updated_at": datetime(2024, 7, day),
        }

    job = OrderStates(warehouse)
    job.seed(
        Sources(
            spark,
            write_sample_export(
                tmp_path, [order("a", "2023-01-01"), order("b", "2023-01-01")]
            ),
        ).orders
    )
    deliver(job, order_updates=[make_order_update(1, 9, "2023-02-01", None)])
    deliver(
        job,
        stop_at,
        order_updates=[
            make_order_update(2, 3, "2023-03-01", "shipped"),
            make_order_update(1, 9, "2023-02-01", None),
        ],
    )
    states_df = job.states.read().select(
        "order_id", "order_status", "update_id", "update_count"
    )
    assert sorted(states_df.collect()) == [
        ("a", None, 1, 2),
        ("b", "delivered", None, 0),
    ]


@pytest.mark.parametrize("stop_at", ["dim_customer", "end"])
def test_late_arriving_update_corrects_customer_history(
    spark, tmp_path, warehouse, deliver, stop_at
):
    def make_customer_update(update_id, city, year):
        return update_id, "c", None, 1, city, "AA", datetime(year, 1, 1)

    job = CustomerHistory(warehouse)
    job.seed(Sources(spark, write_sample_export(tmp_path, [])))
    deliver(
        job,
        customer_updates=[
            make_customer_update(1, "alba", 2020),
            make_customer_update(2, "cedro", 2023),
        ],
    )
    deliver(
        job,
        stop_at,
        customer_updates=[
            make_customer_update(3, "brava", 2018),
            make_customer_update(4, "cedro", 2022),
        ],
    )
    history_df = warehouse.customer_history()
    assert sorted(
        history_df.selectExpr(
            "year(start_date)", "year(end_date)", "customer_city"
        ).collect()
    ) == [
        (2015, 2018, "alba"),
        (2018, 2020, "brava"),
        (2020, 2022, "alba"),
        (2022, None, "cedro"),
    ]


@pytest.mark.parametrize("stop_at", ["fact_orders", "daily_revenue", "end"])
def test_daily_revenue_counts_each_item_exactly_once(
    spark, tmp_path, warehouse, deliver, stop_at
):
    job = DailyRevenue(
        warehouse,
        Sources(spark, write_sample_export(tmp_path, [order("a", "2023-05-01")])),
    )
    deliver(job, raw_order_items=[make_item("a", 1, price=10)] * 2)
    assert job.totals.read().collect() == [(date(2023, 5, 1), "books", 1, 10, 1)]
    deliver(
        job,
        stop_at,
        raw_order_items=[make_item("a", 1, price=10), make_item("a", 2, price=5)],
    )
    assert job.totals.read().collect() == [(date(2023, 5, 1), "books", 2, 15, 2)]


def test_early_arriving_item_is_counted_after_its_order_arrives(
    spark, tmp_path, warehouse, deliver
):
    job = DailyRevenue(warehouse, Sources(spark, write_sample_export(tmp_path, [])))
    deliver(job, raw_order_items=[make_item("a", 1)])
    append_source_files(
        tmp_path, raw_orders=[order("a", "2023-05-01")], raw_order_payments=[("a", 1)]
    )
    deliver(job, raw_order_items=[make_item("a", 2)])
    assert job.totals.read().collect() == [(date(2023, 5, 1), "books", 2, 20, 2)]


def test_fact_table_compaction_does_not_change_totals(
    spark, tmp_path, warehouse, deliver
):
    job = DailyRevenue(
        warehouse,
        Sources(spark, write_sample_export(tmp_path, [order("a", "2023-05-01")])),
    )
    for item_id in (1, 2):
        deliver(job, raw_order_items=[make_item("a", item_id)])
        warehouse.fact_orders.compact()
    assert job.totals.read().first().line_count == 2


def test_review_windows_include_reviews_arriving_years_late(
    spark, tmp_path, warehouse, deliver
):
    job = ReviewWindows(
        warehouse,
        Sources(spark, write_sample_export(tmp_path, [order("a", "2016-01-01")])),
        window_days=2,
    )
    recent_review = ("r1", "a", 5, None, None, datetime(2024, 6, 1))
    deliver(job, raw_order_reviews=[recent_review, recent_review])
    deliver(
        job,
        "review_windows",
        raw_order_reviews=[
            recent_review,
            ("r2", "gone", 2, None, None, datetime(2016, 3, 1)),
        ],
    )
    assert sorted(job.totals.read().collect()) == [
        (date(2016, 2, 29), "unknown", 1, 1, 2),
        (date(2016, 3, 1), "unknown", 1, 1, 2),
        (date(2024, 5, 31), "AA", 1, 0, 5),
        (date(2024, 6, 1), "AA", 1, 0, 5),
    ]


@pytest.mark.parametrize("stop_at", ["matched_reviews", "end"])
def test_reviews_match_orders_regardless_of_arrival_order(warehouse, deliver, stop_at):
    def make_review(review_id, order_id, created_at):
        return review_id, order_id, 5, None, None, datetime.fromisoformat(created_at)

    job = ReviewMatcher(warehouse)
    deliver(
        job,
        raw_orders=[order("a", "2023-01-31")],
        raw_order_reviews=[make_review("early", "b", "2019-04-01")],
    )
    reviews = [
        make_review("last moment", "a", "2023-04-01"),
        make_review("too late", "a", "2023-04-01 00:00:00.1"),
    ]
    deliver(
        job,
        stop_at,
        raw_orders=[order("b", "2019-01-31")],
        raw_order_reviews=reviews * 2,
    )
    matches_df = job.matches.read().select("review_id", "days_to_review")
    assert sorted(matches_df.collect()) == [("early", 60), ("last moment", 60)]


@pytest.mark.parametrize("stop_at", ["order_quarantine", "end"])
def test_csv_files_are_ingested_exactly_once(
    spark, tmp_path, warehouse, deliver, stop_at
):
    job = OrderCsvIngest(warehouse)
    input_dir = tmp_path / "csv"
    input_dir.mkdir()
    for filename, failure_point in (("first.csv", None), ("second.csv", stop_at)):
        # Two synthetic orders and one deliberately malformed record.
        (input_dir / filename).write_text(
            "a,c,delivered,2023-01-01 10:00:00,,,,,\n" * 2 + 'broken"\n'
        )
        deliver(job, failure_point, stream=read_order_csv_stream(spark, str(input_dir)))
    assert (job.orders.read().count(), job.quarantine.read().count()) == (4, 2)
    assert job.ledger.read().select(
        "loaded_records", "quarantined_records"
    ).collect() == [(2, 1), (2, 1)]


def test_csv_stream_rerun_does_not_reingest_files(spark, odd_dir, warehouse):
    stream_order_csv(spark, odd_dir, warehouse.path, batches=1)
    assert_matches_sql(
        stream_order_csv(spark, odd_dir, warehouse.path, batches=1),
        odd_dir,
        "stream_order_csv",
    )
