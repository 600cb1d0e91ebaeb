"""Scalability tests for query plan structure and partition balance under data skew."""

from __future__ import annotations

import re
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, spark_partition_id

from starmart.olap.cubes import ORDER_AXES, orders_cube
from starmart.operators.combining import (
    join_for_grouping,
    prepare_lookup_table,
    union_all,
)
from starmart.operators.ordering import (
    assign_keys,
    with_running_totals,
    top_n_per_group,
)
from starmart.operators.timelines import as_of_join, with_previous
from starmart.reports.selections import revenue_by_month, top_sellers_by_revenue
from starmart.runtime import resolve_output_dir, get_shared_dir
from starmart.sources.export import Sources
from starmart.warehouse.facts import DimensionLookups, stage_items
from starmart.warehouse.star import Period, SourceStar, open_star

# Disable automatic broadcast joins and lower the AQE size thresholds to simulate cluster-scale data.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
NUM_ROWS = 60_000
SKEWED_KEY_EXPR = "string(IF(id % 3 = 0, 0, id))"


@pytest.fixture(autouse=True)
def like_a_cluster(configure):
    configure(CLUSTER_LIKE_CONF)


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_partition_fraction(df: DataFrame, column: str) -> float:
    partition_sizes = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("size"), F.max(column))
        .collect()
    )
    return max(row.size for row in partition_sizes) / NUM_ROWS


@pytest.fixture
def hot_sources(spark, empty_dir):
    """Return skewed sources where one customer, one seller and one product each account for a third of the rows."""
    empty_sources = Sources(spark, empty_dir)
    order_id_expr = "md5(string(id)) AS order_id"
    exprs_by_table = {
        "raw_customers": ["string(id) AS customer_id"],
        "raw_sellers": ["string(id) AS seller_id"],
        "raw_products": ["string(id) AS product_id"],
        "raw_orders": [
            order_id_expr,
            f"{SKEWED_KEY_EXPR} AS customer_id",
            "TIMESTAMP_NTZ '2023-01-01' AS order_purchase_timestamp",
        ],
        "raw_order_items": [
            order_id_expr,
            "1S AS order_item_id",
            f"{SKEWED_KEY_EXPR} AS seller_id",
            f"{SKEWED_KEY_EXPR} AS product_id",
        ],
        "raw_order_payments": [order_id_expr, "1S AS payment_sequential"],
    }
    ids_df = spark.range(0, NUM_ROWS, numPartitions=8)
    return empty_sources.replacing(
        **{
            name: union_all([ids_df.selectExpr(*exprs), empty_sources[name]])
            for name, exprs in exprs_by_table.items()
        }
    )


def test_customer_seller_and_product_joins_split_skewed_partitions(hot_sources):
    product_counts_df = (
        SourceStar(hot_sources).lines("product_id").groupBy("product_id").count()
    )
    staged_df = stage_items(
        hot_sources.items, hot_sources.orders, DimensionLookups.of_sources(hot_sources)
    )
    for df in (product_counts_df, staged_df.groupBy("reason").count()):
        assert get_final_plan(df).count("skew=true") == 3


def test_skew_join_is_applied_before_grouping_by_join_key(spark):
    skewed_df = spark.range(0, NUM_ROWS, numPartitions=8).selectExpr(
        f"{SKEWED_KEY_EXPR} AS key", "rand(1) AS value"
    )
    means_df = prepare_lookup_table(
        skewed_df.groupBy("key").agg(avg("value").alias("mean"))
    )
    max_deviation_df = (
        join_for_grouping(skewed_df, means_df, "key")
        .groupBy("key")
        .agg(expr("max(value - mean)"))
    )
    assert "skew=true" in get_final_plan(max_deviation_df)


def test_ordered_operators_distribute_skewed_key_across_partitions(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 1 MINUTE AS moment"
    skewed_df = (
        spark.range(NUM_ROWS)
        .selectExpr("id", f"{SKEWED_KEY_EXPR} AS key", timestamp_expr)
        .repartition("key")
    )
    results = [
        with_previous(skewed_df, "key", "moment", col("id"), "found"),
        as_of_join(
            skewed_df,
            skewed_df.withColumnRenamed("id", "found"),
            "key",
            "moment",
            "found",
        ),
        assign_keys(skewed_df, "found", ["key", "id"]).rows,
        with_running_totals(
            skewed_df, ["key", "id"], {"id": col("id")}
        ).withColumnRenamed("running_id", "found"),
    ]
    assert max(get_max_partition_fraction(df, "found") for df in results) < 0.2


def test_orders_cube_adds_only_two_shuffles_to_order_lines_plan(spark, odd_dir):
    star = open_star(spark, odd_dir)
    lines_plan = get_final_plan(star.lines(*ORDER_AXES))
    cube_plan = get_final_plan(orders_cube(star, ORDER_AXES))
    assert (
        cube_plan.count("Exchange hashpartitioning")
        == lines_plan.count("Exchange hashpartitioning") + 2
    )


def test_report_with_period_filter_prunes_partitions_and_columns_without_joins(
    spark, odd_warehouse_dir
):
    plan = get_final_plan(
        revenue_by_month(spark, odd_warehouse_dir, Period([2023], [5]))
    )
    assert re.search(r"PartitionFilters: \[.*year#\d+ = 2023.*month#\d+ = 5", plan)
    assert "ReadSchema: struct<purchase_date_fk:int,price:decimal(18,2)>" in plan
    assert "Join" not in plan


def test_cube_with_period_filter_prunes_partitions(spark, odd_warehouse_dir):
    plan = get_final_plan(
        orders_cube(
            open_star(spark, odd_warehouse_dir), ["category"], Period([2023], [5])
        )
    )
    assert re.search(r"PartitionFilters: \[.*year#\d+ = 2023.*month#\d+ = 5", plan)


def test_top_n_queries_apply_limit_before_shuffle(spark, odd_warehouse_dir):
    assert "TakeOrderedAndProject" in get_final_plan(
        top_sellers_by_revenue(spark, odd_warehouse_dir)
    )
    df = spark.range(1000).selectExpr("id", "id % 2 AS half")
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(top_n_per_group(df, ["half"], [desc("id")], 3)),
    )


def test_default_output_dir_is_under_checkpoint_dir(spark):
    assert resolve_output_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_shared_dir(make_stub_session("local[2]")).startswith(
        tempfile.gettempdir()
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn"))
