"""Loads that run again and again: what they read, what they leave behind, and that they lose nothing."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from starmart.olap.aggregates import (
    refresh_orders_aggregate,
    restate_orders_cube,
    sales_cells,
)
from starmart.operators.constraints import DataQualityError
from starmart.plans.build import build_warehouse
from starmart.plans.cycle import run_validated_load_cycle
from starmart.plans.drops import load_csv_drop
from starmart.plans.incremental import IncrementalRun
from starmart.plans.ingest import get_quarantine_table
from starmart.plans.load_facts import load_fact_orders
from starmart.plans.refresh import refresh, refresh_warehouse
from starmart.plans.reviews import refresh_reviews
from starmart.plans.upsert import merge_new_order_updates
from starmart.quality.load_checks import reconcile_monthly_totals
from starmart.sources.export import Sources
from starmart.streaming.orders import FactLoader
from starmart.warehouse.star import StoredStar
from starmart.warehouse.storage import Warehouse
from starmart.warehouse.validation import find_foreign_key_violations
from tests.exports import (
    make_item,
    append_source_files,
    make_customer_update,
    order,
    make_order_tables,
    update,
    write_sample_export,
)

LOADS = {
    "refresh": refresh,
    "increment": lambda warehouse, sources: IncrementalRun(
        warehouse, sources
    ).complete(),
    "stream": lambda warehouse, sources: FactLoader(
        warehouse, sources.folder.path
    ).process(sources.orders, 0),
    "upsert": merge_new_order_updates,
}


def list_version_files(folder):
    return sorted(folder.glob("warehouse/*/_versions/*.json"))


def count_input_rows(spark, group, action):
    """The rows that the tasks of ``action`` read from files, by Spark's own task metrics."""
    context = spark.sparkContext
    context.setJobGroup(group, group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def test_a_batch_reads_as_much_on_a_history_ten_times_as_long(spark, tmp_path):
    def reviews(orders):
        return [
            ("r", row["order_id"], 5, None, None, row["arrived_at"]) for row in orders
        ]

    def cost(size):
        history = [
            order(f"old {n}", str(date(2020, 1, 1) + timedelta(n % 90)))
            for n in range(size)
        ]
        shop = write_sample_export(tmp_path / str(size), [])
        append_source_files(
            shop,
            **make_order_tables(history),
            raw_order_reviews=reviews(history),
            order_updates=[],
        )
        warehouse = Warehouse(spark, f"{shop}/warehouse")
        sources = Sources(spark, shop)
        build_warehouse(spark, shop, warehouse.path)
        batch = [order(f"new {n}", "2023-05-01") for n in range(30)]
        canceled = update(1, 1, order("new 1", "2023-05-01", status="canceled"))
        append_source_files(
            shop,
            **make_order_tables(batch),
            raw_order_reviews=reviews(batch),
            order_updates=[canceled],
        )
        costs = [
            count_input_rows(
                spark,
                f"{load.__name__} {size}",
                lambda load=load: load(warehouse, sources),
            )
            for load in (refresh, merge_new_order_updates, refresh_reviews)
        ]
        assert (
            warehouse.fact_orders.read().count()
            == warehouse.fact_reviews.read().count()
            == size + 30
        )
        return costs

    small = cost(2_000)
    assert min(small) > 0 and cost(20_000) == pytest.approx(small, abs=100)


@pytest.mark.parametrize("load", LOADS)
def test_any_load_on_an_empty_folder_leaves_a_valid_star_that_balances(
    spark, tmp_path, warehouse, load
):
    orders = [order("a", "2023-01-01"), order("b", "2023-02-01", "nobody")]
    items = [make_item(name) for name in ("a", "b", "stray")]
    changes = [update(1, 1, order("a", "2023-01-01", status="shipped"))]
    sources = Sources(
        spark,
        write_sample_export(
            tmp_path, orders, raw_order_items=items, order_updates=changes
        ),
    )
    LOADS[load](warehouse, sources)
    assert find_foreign_key_violations(warehouse).isEmpty()
    balance = reconcile_monthly_totals(sources, warehouse).select(
        "purchase_month", "loaded_rows", "rejected_rows"
    )
    assert sorted(balance.collect()) == [(-1, 0, 1), (202301, 1, 0), (202302, 0, 1)]


def test_rows_with_a_dangling_key_are_not_published(spark, tmp_path, warehouse):
    shop = write_sample_export(tmp_path, [order("a", "2023-01-01")])
    refresh(warehouse, Sources(spark, shop))
    warehouse.dim_date.replace(warehouse.dim_date.read().filter("date_sk != 20230102"))
    with pytest.raises(DataQualityError, match="missing dimension rows.*20230102"):
        refresh(
            warehouse,
            Sources(
                spark,
                append_source_files(
                    shop, **make_order_tables([order("b", "2023-01-02")])
                ),
            ),
        )
    assert warehouse.fact_orders.read().select("order_id").collect() == [("a",)]


def test_parts_meet_in_any_order_whatever_their_arrival_times(
    spark, tmp_path, warehouse
):
    future = order("future", "2023-01-01", arrived_at="2099-01-01")
    late = order("late", "2016-01-01")
    shop = append_source_files(
        write_sample_export(tmp_path, []), **make_order_tables([future])
    )
    deliveries = [
        {"raw_order_items": [make_item("late")]},
        {
            "raw_orders": [late],
            "raw_order_items": [make_item("future", 1), make_item("future", 2)],
        },
        {"raw_orders": [future], "raw_order_payments": [("late", 1), ("future", 1)]},
    ]
    for delivery in deliveries:
        lines = refresh_warehouse(
            spark, append_source_files(shop, **delivery), warehouse.path, [None]
        )
    assert sorted(row[:3] for row in lines.collect()) == [
        ("future", 1, 1),
        ("future", 2, 2),
        ("late", 1, 3),
    ]
    assert warehouse.dim_order_payments.read().count() == 2
    assert (
        warehouse.waiting_orders.read().isEmpty()
        and warehouse.waiting_items.read().isEmpty()
    )


def test_an_order_of_a_full_load_is_not_doubled_when_it_is_sent_again(
    spark, tmp_path, warehouse
):
    old = order("old", "2020-01-01")
    load_fact_orders(
        spark, write_sample_export(tmp_path / "export", [old]), warehouse.path
    )
    for folder, row in (("new", order("new", "2023-01-01")), ("again", old)):
        refresh(
            warehouse, Sources(spark, write_sample_export(tmp_path / folder, [row]))
        )
    assert (
        warehouse.fact_orders.read().count()
        == warehouse.dim_order_payments.read().count()
        == 2
    )


def test_a_changed_order_keeps_its_customer_version_unless_the_customer_is_another(
    spark, tmp_path, warehouse
):
    shop = write_sample_export(
        tmp_path, [order("a", "2023-01-01"), order("b", "2023-01-01")]
    )
    refresh(warehouse, Sources(spark, shop))
    changes = [
        update(1, 1, order("a", "2023-01-01", status="canceled")),
        update(2, 1, order("b", "2023-01-01", "n")),
    ]
    moves = [
        make_customer_update(1, "c", "brava", "2024-01-01"),
        make_customer_update(2, "n", "cedro", "2024-01-01"),
    ]
    sources = Sources(
        spark, append_source_files(shop, customer_updates=moves, order_updates=changes)
    )
    refresh(warehouse, sources)
    merge_new_order_updates(warehouse, sources)
    lines = (
        StoredStar(warehouse)
        .lines("customer_city")
        .select("order_id", "order_status", "customer_city")
    )
    assert sorted(lines.collect()) == [
        ("a", "canceled", "alba"),
        ("b", "delivered", "cedro"),
    ]


def test_the_aggregate_takes_each_line_once_and_leaves_other_months_alone(
    spark, tmp_path, warehouse
):
    shop = append_source_files(
        write_sample_export(tmp_path, []),
        **make_order_tables([order("a", "2023-01-01"), order("b", "2023-02-01")]),
    )
    first = refresh_orders_aggregate(spark, shop, warehouse.path, [None, None])
    assert sorted(first.collect()) == [
        (202301, "books", 1, 1, 10, 1, 1),
        (202302, "books", 1, 1, 10, 1, 1),
    ]
    second = refresh_orders_aggregate(
        spark,
        append_source_files(shop, **make_order_tables([order("c", "2023-02-02")])),
        warehouse.path,
        [None],
    )
    assert sorted(second.collect()) == [
        (202301, "books", 1, 1, 10, 1, 1),
        (202302, "books", 2, 1, 20, 1, 2),
    ]
    (kept,) = set(first.inputFiles()) & set(second.inputFiles())
    assert "year=2023/month=1" in kept


def test_restating_moves_past_revenue_once(spark, tmp_path, warehouse):
    shop = write_sample_export(
        tmp_path,
        [order("a", "2023-01-01"), order("b", "2023-02-01")],
        seller_updates=[(1, "s", 1, "brava", "BB", datetime(2024, 1, 1))],
        order_updates=[update(1, 1, order("b", "2023-03-01"))],
    )
    assert sorted(
        row[:4] for row in restate_orders_cube(spark, shop, warehouse.path).collect()
    ) == [
        (202301, "AA", "books", "deleted"),
        (202301, "BB", "books", "inserted"),
        (202302, "AA", "books", "deleted"),
        (202303, "BB", "books", "inserted"),
    ]
    files = set(sales_cells(warehouse).table.read().inputFiles())
    assert [
        row.cell_action
        for row in restate_orders_cube(spark, shop, warehouse.path).collect()
    ] == ["unchanged"] * 2
    assert set(sales_cells(warehouse).table.read().inputFiles()) == files


def test_repeating_a_run_of_the_cycle_writes_nothing(spark, tmp_path, warehouse):
    logged = [("a", "raw_order_items", 1, None, None, datetime(2023, 1, 1))]
    shop = write_sample_export(tmp_path, [order("a", "2023-01-01")], arrival_log=logged)
    for cutoff in (datetime(2023, 6, 1), None):
        run_validated_load_cycle(spark, shop, warehouse.path, [cutoff])
        versions = list_version_files(tmp_path)
        log = run_validated_load_cycle(spark, shop, warehouse.path, [cutoff])
        assert list_version_files(tmp_path) == versions
    figures = log.filter("table_name = 'fact_orders'").select(
        "run_no", "member_count", "held_items"
    )
    assert sorted(figures.collect()) == [(1, 0, 1), (2, 1, 0)]


def test_the_same_drop_loads_once(spark, tmp_path, warehouse):
    refresh(warehouse, Sources(spark, write_sample_export(tmp_path, [])))
    # Made-up records, two of them deliberately broken.
    drop = {
        "raw_customers": "c,u,2,brava,BB\n,u,2,keyless,BB",
        "raw_geolocation": "2,-5.0,-35.0,brava,BB",
        "raw_products": "q,livros,,,,,",
        "raw_orders": "a,c,delivered,2023-01-01 10:00:00,,,,,",
        "raw_order_items": "a,1,q,s,10.00,1.00\na,1,q,s,99.00,1.00\na,2,q,s,ten,1.00",
        "raw_order_payments": "a,1,card,1,11.00",
        "raw_order_reviews": 'r,a,5,,"two\nlines",2023-01-09 10:00:00',
    }
    (tmp_path / "drop").mkdir()
    for name, text in drop.items():
        (tmp_path / "drop" / f"{name}.csv").write_text(text + "\n")
    for _ in range(2):
        load_csv_drop(warehouse, str(tmp_path / "drop"))
    star = StoredStar(warehouse)
    shown = ("customer_city", "customer_geolocation_lat", "category", "price")
    assert star.lines(*shown).select(*shown).collect() == [("brava", -5, "books", 10)]
    assert star.reviews("customer_city").select(
        "review_id", "customer_city"
    ).collect() == [("r", "brava")]
    assert warehouse.customer_history().count() == 2
    reasons = get_quarantine_table(spark, warehouse.path).read().select("reason")
    assert sorted(reasons.collect()) == [
        ("bad_value: price",),
        ("null_key: customer_id",),
    ]
