"""Tests for the shuffle and storage costs of loads when no table is small enough to broadcast."""

from __future__ import annotations

import random
import uuid
from datetime import datetime

import pytest

from starmart.olap.cubes import orders_cube
from starmart.operators import combining
from starmart.plans.arrivals import LINE_SOURCES, Run, load_arrivals
from starmart.plans.cycle import cycle_log, run_validated_load_cycle
from starmart.plans.incremental import IncrementalRun
from starmart.plans.load_facts import load_fact_orders
from starmart.sources.export import Sources
from starmart.sources.merging import MergeOnReadTable
from starmart.warehouse.facts import DimensionLookups, stage_items
from starmart.warehouse.staging import StagingArea
from starmart.warehouse.star import StoredStar
from tests.exports import (
    make_item,
    append_source_files,
    order,
    make_order_tables,
    write_sample_export,
)

NUM_ORDERS = 200
# Synthetic ids long enough to dominate shuffle size, so the bytes written show how many times they were shuffled.
ID_LENGTH = 4000
LONG_IDS = [
    random.Random(seed).randbytes(ID_LENGTH // 2).hex() for seed in range(NUM_ORDERS)
]


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )


def get_stage_metrics(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffle_passes(spark, action):
    """Estimate how many times ``action`` shuffles ``LONG_IDS`` from its shuffle write bytes."""
    return sum(
        stage.shuffleWriteBytes() for stage in get_stage_metrics(spark, action)
    ) / (NUM_ORDERS * ID_LENGTH)


@pytest.mark.parametrize(
    "word", ["0", "int(pmod(_hash, 1024))"], ids=["overfull", "roomy"]
)
def test_bloom_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, word
):
    monkeypatch.setattr(combining, "_WORD", f"int({word})")
    df = spark.range(600).selectExpr("id", "nullif(id % 300, 7) AS key")
    keys_df = spark.range(200).selectExpr("int(nullif(id % 100, 7)) AS key")
    matching_ids = [i for i in range(600) if i % 300 < 100 and i % 300 != 7]
    assert (
        sorted(row.id for row in combining.bloom_semi_join(df, keys_df).collect())
        == matching_ids
    )
    assert sorted(
        [
            *matching_ids,
            *(row.id for row in combining.bloom_anti_join(df, keys_df).collect()),
        ]
    ) == [*range(600)]


def test_final_cycle_run_skips_loaded_orders_and_counts_distinct_members(
    spark, tmp_path, warehouse
):
    arrived_at = datetime(2023, 1, 1)
    table_names = ("raw_order_items", "raw_order_payments")
    orders = [
        order(f"o{i}", "2023-01-01", status=text) for i, text in enumerate(LONG_IDS)
    ]
    arrivals = [
        (row["order_id"], table_name, 1, 1, None, arrived_at)
        for row in orders[1:]
        for table_name in table_names
    ]
    source_dir = write_sample_export(tmp_path, orders, arrival_log=arrivals)
    run_validated_load_cycle(spark, source_dir, warehouse.path, [datetime(2023, 6, 1)])
    warehouse.dim_date.append(warehouse.dim_date.read().filter("date_sk = 20200101"))
    baseline_passes = count_shuffle_passes(
        spark,
        lambda: run_validated_load_cycle(
            spark, source_dir, warehouse.path, [datetime(2023, 6, 1)]
        ),
    )
    assert (
        count_shuffle_passes(
            spark,
            lambda: run_validated_load_cycle(spark, source_dir, warehouse.path, [None]),
        )
        - baseline_passes
        < 0.5
    )
    member_counts = dict(
        cycle_log(warehouse)
        .read()
        .filter("run_no = 3")
        .select("table_name", "member_count")
        .collect()
    )
    assert (
        member_counts["dim_date"],
        member_counts["fact_orders"],
        member_counts["dim_order_payments"],
    ) == (3654, NUM_ORDERS, NUM_ORDERS)


def test_run_logging_does_not_shuffle_order_lines(spark, tmp_path, warehouse):
    source_dir = write_sample_export(
        tmp_path, [order(order_id, "2023-01-01") for order_id in LONG_IDS]
    )
    run = IncrementalRun(warehouse, Sources(spark, source_dir))
    run.append()
    assert count_shuffle_passes(spark, lambda: run.complete(audit=True)) < 0.5
    assert warehouse.run_log.read().select("fact_lines", "lines_missed").collect() == [
        (NUM_ORDERS, 0)
    ]


def test_merge_on_read_shuffles_only_updated_rows(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path / "members"), "key int, name string", "key"
    )
    table.append(spark.createDataFrame(enumerate(LONG_IDS), table.schema))
    table.revise(spark.createDataFrame([(0, "renamed")], table.schema))
    assert count_shuffle_passes(spark, table.read().collect) < 0.5
    assert sorted(table.read().collect()) == list(enumerate(["renamed", *LONG_IDS[1:]]))


def test_stored_cube_does_not_shuffle_order_lines_per_grouping_set(
    spark, tmp_path, warehouse
):
    load_fact_orders(
        spark,
        write_sample_export(
            tmp_path, [order(f"o{i}", "2023-01-01") for i in range(NUM_ORDERS)]
        ),
        warehouse.path,
    )
    cube_df = orders_cube(
        StoredStar(warehouse), ["seller_id", "seller_city", "seller_state"]
    )
    assert (
        sum(
            stage.shuffleWriteRecords()
            for stage in get_stage_metrics(spark, cube_df.collect)
        )
        < 3 * NUM_ORDERS
    )
    assert [row.order_count for row in cube_df.collect()] == [NUM_ORDERS] * 8


def test_pending_early_arriving_items_are_not_reshuffled(spark, tmp_path, warehouse):
    early_items = [
        make_item(f"o{i}", product_id=product_id)
        for i, product_id in enumerate(LONG_IDS)
    ]
    sources = Sources(
        spark,
        append_source_files(
            write_sample_export(tmp_path, []),
            raw_order_items=early_items + early_items[:5],
        ),
    )
    load_arrivals(warehouse, sources)
    append_source_files(tmp_path, raw_orders=[order("o0", "2023-01-01")])
    assert count_shuffle_passes(spark, lambda: load_arrivals(warehouse, sources)) < 0.5
    reason_counts_df = warehouse.waiting_items.read().groupBy("reason").count()
    assert dict(reason_counts_df.collect()) == {
        "no_product": 1,
        "no_order": NUM_ORDERS - 1,
    }
    assert warehouse.rejected_items.read().count() == NUM_ORDERS + 1


def test_completed_orders_are_shuffled_only_for_logging(spark, tmp_path, warehouse):
    orders = [
        order("held", "2023-01-01", "nobody"),
        *(order(order_id, "2023-01-01") for order_id in LONG_IDS),
    ]
    sources = Sources(spark, write_sample_export(tmp_path, orders))
    staging_area = StagingArea(warehouse)
    staged_orders, batch = Run(
        warehouse, {name: sources[name] for name in LINE_SOURCES}, 1
    ).stage()
    assert (
        count_shuffle_passes(
            spark,
            lambda: staging_area.keep(
                staging_area.draft_leftovers(staged_orders, batch)
            ),
        )
        < 1.5
    )
    assert warehouse.waiting_orders.read().select("order_id").collect() == [("held",)]


def test_incremental_run_deduplicates_items_without_extra_shuffle(
    spark, tmp_path, warehouse
):
    items = [
        make_item(f"o{i}", product_id=product_id)
        for i, product_id in enumerate(LONG_IDS)
    ]
    source_dir = write_sample_export(
        tmp_path,
        [order(row[0], "2023-01-01") for row in items],
        raw_order_items=items + items[:5],
    )
    source_dfs = {name: Sources(spark, source_dir)[name] for name in LINE_SOURCES}
    staged_orders, batch = Run(warehouse, source_dfs, 1).stage()
    # Expect four shuffles: by seller, by product, by order, and the sort into key order.
    assert (
        count_shuffle_passes(
            spark,
            lambda: StagingArea(warehouse).stage(staged_orders, source_dfs, 1, None),
        )
        < 4.6
    )
    assert batch.rejects.count() == NUM_ORDERS


def test_stored_ids_are_compressed(spark, tmp_path, warehouse):
    table = warehouse.table("ids").replace(
        spark.createDataFrame(enumerate(LONG_IDS), "key int, name string")
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 0.7 * NUM_ORDERS * ID_LENGTH
    )
    assert sorted(table.read().collect()) == list(enumerate(LONG_IDS))


def test_full_load_deduplicates_items_without_extra_shuffle(spark, tmp_path):
    items = [
        make_item(f"o{i}", product_id=product_id)
        for i, product_id in enumerate(LONG_IDS)
    ]
    sources = Sources(
        spark,
        write_sample_export(
            tmp_path, [order("o0", "2023-01-01")], raw_order_items=items + items[:5]
        ),
    )
    staged_df = stage_items(
        sources.items, sources.orders, DimensionLookups.of_sources(sources)
    )
    # Expect three shuffles: by seller, by product and by order.
    assert count_shuffle_passes(spark, staged_df.collect) < 3.6
    assert staged_df.count() == NUM_ORDERS


def test_late_arriving_item_does_not_shuffle_unaffected_orders(
    spark, tmp_path, warehouse
):
    orders = [order(order_id, "2023-01-01") for order_id in ("a", *LONG_IDS)]
    sources = Sources(
        spark,
        append_source_files(
            write_sample_export(tmp_path, []), **make_order_tables(orders)
        ),
    )
    load_arrivals(warehouse, sources)
    append_source_files(
        tmp_path, raw_order_items=[make_item("a", 1), make_item("a", 2)]
    )
    assert count_shuffle_passes(spark, lambda: load_arrivals(warehouse, sources)) < 0.5
    assert warehouse.fact_orders.read().count() == NUM_ORDERS + 2
