"""Tests for load guarantees: stable surrogate keys, idempotent reruns and failure recovery."""

from __future__ import annotations

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.operators.constraints import DataQualityError
from starmart.plans.build import build_warehouse
from starmart.plans.incremental import IncrementalRun
from starmart.plans.load_dimensions import extend_dim_payment, merge_customer_history
from starmart.plans.load_facts import load_fact_orders
from starmart.plans.prepare import prepare_source_database
from starmart.plans.refresh import refresh
from starmart.plans.reviews import refresh_fact_reviews
from starmart.plans.upsert import merge_order_updates
from starmart.quality.load_checks import reconcile_monthly_totals
from starmart.sources.export import Sources
from starmart.warehouse import cleaning
from starmart.warehouse.customers import merge_customer_updates
from starmart.warehouse.dimensions import load_entity_dimensions
from starmart.warehouse.facts import get_unresolved_rejects
from starmart.warehouse.star import StoredStar
from starmart.warehouse.validation import find_foreign_key_violations
from tests.comparison import assert_same_rows
from tests.exports import (
    make_item,
    make_customer_update,
    order,
    update,
    write_sample_export,
)

JUNE_START = datetime(2023, 6, 1)
# Items rejected by the first run of ``around_the_watermark`` because their orders have not arrived yet.
EARLY_ARRIVING_ITEMS = [
    (name, "no_order") for name in ("after", "bad", "before", "tie")
]


def collect_order_item_keys(warehouse):
    return sorted(
        warehouse.fact_orders.read().select("order_id", "order_item_sk").collect()
    )


def rejects(warehouse):
    return sorted(
        warehouse.rejected_items.read().select("order_id", "reason").collect()
    )


@pytest.fixture
def around_the_watermark(spark, tmp_path, warehouse):
    """Load up to a 10:00:00 watermark and return sources with pending orders just before, at and after it."""
    purchase_times = {"before": "09:59:59", "tie": "10:00:00", "after": "10:00:00.5"}
    late_orders = [
        order(name, f"2023-05-01 {time}", arrived_at="2023-06-02")
        for name, time in purchase_times.items()
    ]
    orders = [
        order("first", "2023-05-01 10:00:00"),
        *late_orders,
        order("bad", "2023-08-01", customer_id="nobody"),
    ]
    sources = Sources(spark, write_sample_export(tmp_path, orders))
    IncrementalRun(warehouse, sources, cutoff=JUNE_START).complete()
    return sources


@pytest.mark.parametrize(
    "table", ["rejected_items", "fact_orders", "run_log", "watermark"]
)
def test_incremental_load_recovers_from_write_failure(
    warehouse, around_the_watermark, fail_once, table
):
    initial_files = set(warehouse.fact_orders.read().inputFiles())
    fail_once(table)
    with pytest.raises(OSError, match="planned outage"):
        IncrementalRun(warehouse, around_the_watermark).complete(audit=True)
    IncrementalRun(warehouse, around_the_watermark).complete(audit=True)

    assert collect_order_item_keys(warehouse) == [("after", 2), ("first", 1)]
    skipped = [("before", "behind_watermark"), ("tie", "behind_watermark")]
    assert rejects(warehouse) == sorted(
        [*EARLY_ARRIVING_ITEMS, ("bad", "no_customer"), *skipped]
    )
    assert initial_files < set(warehouse.fact_orders.read().inputFiles())
    watermark = datetime(2023, 5, 1, 10)
    assert warehouse.run_log.read().collect() == [
        (2, watermark, watermark + timedelta(seconds=0.5), 1, 10, 2, 2)
    ]


def test_lookback_loads_late_orders_exactly_once(warehouse, around_the_watermark):
    for _ in range(2):
        IncrementalRun(warehouse, around_the_watermark, timedelta(days=1)).complete()
        assert collect_order_item_keys(warehouse) == [
            ("after", 2),
            ("before", 3),
            ("first", 1),
            ("tie", 4),
        ]
        assert rejects(warehouse) == sorted(
            [*EARLY_ARRIVING_ITEMS, ("bad", "no_customer")]
        )


@pytest.mark.parametrize(
    "table", ["dim_customer", "fact_orders", "order_log", "waiting_orders", "watermark"]
)
def test_refresh_retries_waiting_orders_and_recovers_from_write_failure(
    spark, tmp_path, warehouse, fail_once, table
):
    orders = [
        order("early", "2023-01-01"),
        order("no items", "2023-01-02"),
        order("new buyer", "2023-01-03", "n"),
    ]
    january_dir = write_sample_export(
        tmp_path / "january",
        orders,
        raw_order_items=[make_item("early"), make_item("new buyer")],
    )
    refresh(warehouse, Sources(spark, january_dir))
    assert collect_order_item_keys(warehouse) == [("early", 1)]

    updates = [
        make_customer_update(1, "c", "brava", "2023-02-01"),
        make_customer_update(2, "n", "cedro", "2023-02-01"),
    ]
    late_order = order("late", "2022-01-01", arrived_at="2023-03-01")
    sources = Sources(
        spark,
        write_sample_export(
            tmp_path / "march", [*orders, late_order], customer_updates=updates
        ),
    )
    fail_once(table)
    with pytest.raises(OSError, match="planned outage"):
        refresh(warehouse, sources)
    refresh(warehouse, sources)

    cities = (
        StoredStar(warehouse)
        .lines("customer_city")
        .select("order_id", "customer_city")
        .collect()
    )
    assert sorted(cities) == [
        ("early", "alba"),
        ("late", "brava"),
        ("new buyer", "cedro"),
        ("no items", "brava"),
    ]
    assert collect_order_item_keys(warehouse) == [
        ("early", 1),
        ("late", 2),
        ("new buyer", 4),
        ("no items", 3),
    ]
    assert warehouse.waiting_orders.read().isEmpty()


@pytest.mark.parametrize("table", ["fact_orders", "order_changes"])
def test_merge_preserves_keys_across_failures_replays_and_stale_updates(
    spark, tmp_path, warehouse, fail_once, table
):
    order_ids = ("dropped", "kept", "moved", "new")
    updates = [
        update(1, 2, order("moved", "2023-04-01")),
        update(2, 2, order("dropped", "2023-01-01", delivered="2031-01-01")),
        update(3, 2, order("new", "2023-01-09")),
        update(4, 1, order("moved", "2023-09-09")),
    ]
    source_dir = write_sample_export(
        tmp_path,
        [
            order(order_id, f"2023-0{month}-01")
            for month, order_id in enumerate(order_ids[:3], 1)
        ],
        raw_order_items=[make_item(order_id) for order_id in order_ids],
        raw_order_payments=[(order_id, 1) for order_id in order_ids],
        order_updates=updates,
    )
    sources = Sources(spark, source_dir)
    load_fact_orders(spark, source_dir, warehouse.path)
    (february_file,) = [
        path
        for path in warehouse.fact_orders.read().inputFiles()
        if "year=2023/month=2" in path
    ]

    fail_once(table)
    with pytest.raises(OSError, match="planned outage"):
        merge_order_updates(
            warehouse, sources, sources.order_updates.filter("update_id < 4")
        )
    assert warehouse.fact_orders.read().count() == 3
    for batch_filter in ("update_id < 4", "update_id > 1"):
        merge_order_updates(
            warehouse, sources, sources.order_updates.filter(batch_filter)
        )
        lines_df = warehouse.fact_orders.read().select(
            "order_id", "order_item_sk", "purchase_date_fk"
        )
        assert sorted(lines_df.collect()) == [
            ("kept", 2, 20230201),
            ("moved", 3, 20230401),
            ("new", 4, 20230109),
        ]
        assert rejects(warehouse) == [
            ("dropped", "date_outside_calendar"),
            ("new", "no_order"),
        ]
        assert get_unresolved_rejects(warehouse).select("order_id").collect() == [
            ("dropped",)
        ]
        assert february_file in lines_df.inputFiles()


def test_refresh_does_not_reinsert_rows_moved_by_merge(spark, tmp_path, warehouse):
    date_update = update(1, 1, order("a", "2023-04-01"))
    sources = Sources(
        spark,
        write_sample_export(
            tmp_path, [order("a", "2023-01-01")], order_updates=[date_update]
        ),
    )
    refresh(warehouse, sources)
    merge_order_updates(warehouse, sources, sources.order_updates)
    refresh(warehouse, sources)
    assert warehouse.fact_orders.read().select(
        "order_item_sk", "purchase_date_fk"
    ).collect() == [(1, 20230401)]


def test_review_customer_is_backfilled_when_late_order_arrives(
    spark, tmp_path, warehouse
):
    orders = [order("late", "2023-05-01", arrived_at="2023-09-01")]
    source_dir = write_sample_export(
        tmp_path,
        orders,
        raw_order_reviews=[("r", "late", 5, None, None, datetime(2023, 5, 9))],
    )
    for cutoff, customer_id in ((JUNE_START, None), (None, "c"), (None, "c")):
        reviews_df = refresh_fact_reviews(spark, source_dir, warehouse.path, [cutoff])
        assert reviews_df.select("review_sk", "customer_id").collect() == [
            (1, customer_id)
        ]


def test_incremental_load_can_follow_full_load(spark, tmp_path, warehouse):
    orders = [order("a", "2023-01-01"), order("b", "2023-02-01")]
    for _ in range(2):
        load_fact_orders(
            spark, write_sample_export(tmp_path / "old", orders[:1]), warehouse.path
        )
    sources = Sources(spark, write_sample_export(tmp_path / "new", orders))
    load_entity_dimensions(warehouse, sources)
    IncrementalRun(warehouse, sources).complete()
    assert collect_order_item_keys(warehouse) == [("a", 1), ("b", 2)]


def test_customer_history_preserves_keys_across_failure_and_replay(
    spark, tmp_path, warehouse, fail_once
):
    customers = [
        (name, None, 1, city, "AA")
        for name, city in {"a": "x", "b": "x", "c": None, "d": "x"}.items()
    ]
    updates = [
        make_customer_update(update_id, name, "x" if name == "a" else "y", "2023-08-01")
        for update_id, name in enumerate("abce")
    ]
    source_dir = write_sample_export(
        tmp_path, [], raw_customers=customers, customer_updates=updates
    )
    initial_rows = merge_customer_history(
        spark, source_dir, warehouse.path, cutoffs=[JUNE_START]
    ).collect()

    fail_once("dim_customer")
    with pytest.raises(OSError, match="planned outage"):
        merge_customer_updates(warehouse, Sources(spark, source_dir).customer_updates)
    assert_same_rows(
        warehouse.dim_customer.read().drop("customer_zip_is_placeholder").collect(),
        initial_rows,
    )

    for _ in range(2):
        history_df = merge_customer_history(spark, source_dir, warehouse.path)
        assert sorted(
            history_df.select(
                "customer_sk", "customer_id", "customer_city", "is_current"
            ).collect()
        ) == [
            (1, "a", "x", True),
            (2, "b", "x", False),
            (3, "c", None, False),
            (4, "d", "x", True),
            (5, "b", "y", True),
            (6, "c", "y", True),
            (7, "e", "y", True),
        ]


def test_dimension_load_is_idempotent(spark, odd_dir, warehouse):
    initial_df = extend_dim_payment(spark, odd_dir, warehouse.path)
    assert sorted(
        extend_dim_payment(spark, odd_dir, warehouse.path).inputFiles()
    ) == sorted(initial_df.inputFiles())


@pytest.mark.parametrize("table", ["dim_seller", "fact_reviews", "watermark"])
def test_failed_build_completes_on_rerun(spark, tmp_path, warehouse, fail_once, table):
    source_dir = write_sample_export(
        tmp_path, [order("a", "2023-01-01")], raw_order_reviews=[("r", "a", 5)]
    )
    fail_once(table)
    with pytest.raises(OSError, match="planned outage"):
        build_warehouse(spark, source_dir, warehouse.path)
    row_counts = dict(
        build_warehouse(spark, source_dir, warehouse.path)
        .select("table_name", "row_count")
        .collect()
    )
    assert row_counts == {
        **dict.fromkeys(row_counts, 1),
        "dim_date": 3654,
        "dim_time": 86_400,
    }
    assert warehouse.load_state().high_water == datetime(2023, 1, 1)


def test_build_rejects_source_schema_mismatch(spark, tmp_path, warehouse):
    source_dir = write_sample_export(tmp_path, [])
    pq.write_table(pa.table({"seller_id": [1]}), tmp_path / "raw_sellers.parquet")
    with pytest.raises(
        DataQualityError,
        match="seller_id should be string but is bigint.*seller_city .* is missing",
    ):
        build_warehouse(spark, source_dir, warehouse.path)


def test_dimension_with_duplicate_key_is_not_published(spark, tmp_path, warehouse):
    source_dir = write_sample_export(
        tmp_path, [], raw_products=[("p", "livros"), ("p", "jogos")]
    )
    with pytest.raises(DataQualityError, match="product_id"):
        load_entity_dimensions(warehouse, Sources(spark, source_dir))
    assert not warehouse.dim_product.is_loaded()


def test_quality_checks_detect_corrupted_warehouse(spark, tmp_path, warehouse):
    source_dir = write_sample_export(
        tmp_path, [order("a", "2023-01-01"), order("b", "2023-01-02")]
    )
    build_warehouse(spark, source_dir, warehouse.path)
    warehouse.dim_seller.truncate()
    warehouse.dim_date.replace(warehouse.dim_date.read().filter("date_sk != 20230102"))
    violations = dict(
        find_foreign_key_violations(warehouse)
        .select("relationship", "violations")
        .collect()
    )
    assert violations == {
        "seller": 2,
        "purchase_date": 1,
        "approved_date": 1,
        "carrier_date": 1,
    }
    with pytest.raises(DataQualityError, match="missing dimension rows"):
        build_warehouse(spark, source_dir, warehouse.path)

    warehouse.fact_orders.append(warehouse.fact_orders.read().filter("order_id = 'a'"))
    with pytest.raises(DataQualityError, match="Primary keys"):
        build_warehouse(spark, source_dir, warehouse.path)
    with pytest.raises(DataQualityError, match="do not balance"):
        reconcile_monthly_totals(Sources(spark, source_dir), warehouse)


def test_prepared_sources_need_no_further_cleaning(spark, odd_dir, warehouse):
    prepare_source_database(spark, odd_dir, warehouse.path)
    prepared = Sources(spark, warehouse.path)
    assert "customer_unique_id" not in prepared.customers.columns
    assert cleaning.build_placeholder_zips(
        prepared.geolocation, prepared.sellers, "seller"
    ).isEmpty()
    assert cleaning.build_placeholder_zips(
        prepared.geolocation, prepared.customers, "customer"
    ).isEmpty()
    assert cleaning.build_placeholder_categories(
        prepared.translations, prepared.products
    ).isEmpty()
    assert (
        cleaning.fill_product_nulls(prepared.products)
        .exceptAll(prepared.products)
        .isEmpty()
    )
    assert (
        cleaning.fill_review_comments(prepared.reviews)
        .exceptAll(prepared.reviews)
        .isEmpty()
    )
    assert warehouse.table("violations").read().select("rule").distinct().collect() == [
        ("foreign_key",)
    ]
