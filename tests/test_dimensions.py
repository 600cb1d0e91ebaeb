"""Tests for SCD Type 2 customers (late-arriving updates and full extracts) and SCD Type 1 sellers and products."""

from datetime import datetime

import pytest

from starmart.operators.constraints import DataQualityError
from starmart.plans.load_dimensions import update_seller_and_product_attributes
from starmart.sources.export import Sources
from starmart.sources.schemas import SOURCE_TABLES
from starmart.warehouse.customers import merge_customer_extract, merge_customer_updates
from starmart.warehouse.dimensions import ADDRESS, load_customers
from starmart.warehouse.schema import SCD2_COLUMNS
from tests.comparison import assert_matches_sql
from tests.exports import make_customer_update, write_sample_export


@pytest.fixture
def rows_of(spark):
    return lambda table_name, *rows: spark.createDataFrame(
        list(rows), SOURCE_TABLES[table_name].ddl
    ).coalesce(1)


def versions(warehouse):
    columns = ("customer_sk", "customer_city", "year(start_date)", "year(end_date)")
    return sorted(
        warehouse.dim_customer.read()
        .filter("customer_id = 'c'")
        .selectExpr(*columns)
        .collect()
    )


@pytest.mark.parametrize("part", ["update_id DIV 100", "2 - update_id % 3"])
def test_batched_updates_produce_same_history_as_single_merge(
    spark, odd_dir, warehouse, part
):
    sources, members = Sources(spark, odd_dir), set()
    load_customers(warehouse, sources)
    for batch_id in range(3):
        merge_customer_updates(
            warehouse, sources.customer_updates.filter(f"{part} = {batch_id}")
        )
        previous_members, members = members, set(
            warehouse.dim_customer.read().select("customer_sk", "customer_id").collect()
        )
        assert previous_members < members
    history_df = warehouse.customer_history().select(
        "customer_id", *SCD2_COLUMNS, *ADDRESS
    )
    assert_matches_sql(history_df, odd_dir, "stream_customer_history")
    assert sorted(key for key, _ in members) == list(range(1, len(members) + 1))


def test_late_updates_preserve_surrogate_keys_and_write_only_changed_rows(
    spark, tmp_path, warehouse, rows_of
):
    customers = [
        (customer_id, None, 1, "alba", "AA")
        for customer_id in ("c", *map("other {}".format, range(999)))
    ]
    load_customers(
        warehouse,
        Sources(spark, write_sample_export(tmp_path, [], raw_customers=customers)),
    )
    steps = [
        (
            make_customer_update(1, "c", "brava", "2022-01-01"),
            [(1, "alba", 2015, 2022), (1001, "brava", 2022, None)],
        ),
        (
            make_customer_update(2, "c", "brava", "2020-01-01"),
            [(1, "alba", 2015, 2020), (1001, "brava", 2020, None)],
        ),
        (
            make_customer_update(3, "c", "alba", "2020-01-01"),
            [
                (1, "alba", 2015, 2022),
                (1001, "brava", 2020, 2020),
                (1002, "brava", 2022, None),
            ],
        ),
    ]
    for update, expected in steps:
        merge_customer_updates(warehouse, rows_of("customer_updates", update))
        assert versions(warehouse) == expected
        assert warehouse.dim_customer.read_change(
            warehouse.dim_customer.version().number
        ).count() == len(expected)


def test_only_fresh_extract_overrides_update(spark, tmp_path, warehouse, rows_of):
    sources = Sources(
        spark,
        write_sample_export(
            tmp_path,
            [],
            customer_updates=[make_customer_update(1, "c", "brava", "2020-01-01")],
        ),
    )
    load_customers(warehouse, sources)
    merge_customer_updates(warehouse, sources.customer_updates)
    merge_customer_extract(
        warehouse, sources.customers, datetime(2021, 1, 1), may_be_stale=True
    )
    for _ in range(2):
        merge_customer_extract(warehouse, sources.customers, datetime(2022, 1, 1))
    assert versions(warehouse) == [
        (1, "alba", 2015, 2020),
        (2, "brava", 2020, 2022),
        (3, "alba", 2022, None),
    ]
    conflicting_df = rows_of(
        "raw_customers", ("c", None, 1, "alba", "AA"), ("c", None, 1, "cedro", "AA")
    )
    with pytest.raises(DataQualityError, match="two addresses"):
        merge_customer_extract(warehouse, conflicting_df, datetime(2023, 1, 1))


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_scd1_applies_latest_update_and_preserves_surrogate_key(
    request, spark, warehouse, data
):
    source_dir = request.getfixturevalue(data)
    result_df = update_seller_and_product_attributes(spark, source_dir, warehouse.path)
    assert_matches_sql(result_df.drop("member_sk"), source_dir, "overwritten_members")
    rows = result_df.collect()
    assert all(row.sk_before in (None, row.member_sk) for row in rows)
    for name in ("dim_seller", "dim_product"):
        keys = sorted(row.member_sk for row in rows if row.dimension_name == name)
        assert keys == list(range(1, len(keys) + 1))
    change_count = warehouse.change_count("dim_seller", "dim_product")
    update_seller_and_product_attributes(spark, source_dir, warehouse.path, runs=1)
    assert warehouse.change_count("dim_seller", "dim_product") == change_count
