"""Compare the generic operators with brute-force results on data spread across many partitions."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
)

from starmart.operators import constraints
from starmart.operators.combining import prepare_lookup_table
from starmart.operators.cubes import cube, cube_with_distinct
from starmart.operators.frequent import find_frequent_values
from starmart.operators.history import Scd2History
from starmart.operators.ordering import assign_keys, with_running_totals, with_rank
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.timelines import as_of_join, with_next, with_previous
from tests.comparison import assert_same_rows

fast_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
timestamps = st.integers(0, 40).map(
    lambda step: datetime(2023, 3, 12) + timedelta(minutes=10 * step)
)
change_histories = st.dictionaries(
    st.tuples(st.sampled_from("ab"), timestamps),
    st.sampled_from([None, 1, 2]),
    min_size=15,
)
HISTORY = Scd2History("key", tracked=("value",))


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def states(spark, changes):
    rows = [(*key_and_ts, value) for key_and_ts, value in changes.items()]
    return spark.createDataFrame(
        rows, "key string, start_date timestamp_ntz, value int"
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_assigned_keys_are_consecutive_and_follow_sort_order(spark, partitions):
    df = spark.range(0, 5000, numPartitions=partitions).selectExpr(
        "md5(string(id)) AS name"
    )
    keyed_df, last_key = assign_keys(df, "key", ["name"], after=2**33)
    assert [row.key for row in keyed_df.orderBy("name").collect()] == list(
        range(2**33 + 1, last_key + 1)
    )
    assert last_key == 2**33 + 5000


def test_only_matching_rows_get_new_keys(spark):
    df = spark.range(300).selectExpr("id", "IF(id % 3 = 0, -id, NULL) AS key")
    keyed_df, last_key = assign_keys(
        df, "key", ["id"], after=7, where=expr("id % 3 = 1")
    )
    assert dict(keyed_df.collect()) == {
        row_id: [-row_id, 8 + row_id // 3, None][row_id % 3] for row_id in range(300)
    }
    assert last_key == 107


def test_running_totals_and_ranks_span_range_partitions(spark):
    values = random.Random(1).choices([0, 0, 0, *range(-3, 30)], k=500)
    df = spark.createDataFrame(list(enumerate(values)), "id int, value int")
    totals = (
        with_running_totals(df, ["id"], {"value": col("value")}).orderBy("id").collect()
    )
    assert [(row.running_value, row.total_value) for row in totals] == [
        (n, sum(values)) for n in accumulate(values)
    ]
    ranks = with_rank(df, "value", "rank").orderBy("id").collect()
    assert [row.rank for row in ranks] == [
        1 + sum(other > value for other in values) for value in values
    ]


@fast_settings
@given(changes=change_histories)
def test_previous_and_next_match_lag_and_lead(spark, changes):
    df = states(spark, {**changes, ("a", None): 7})
    lagged_df = with_previous(df, "key", "start_date", col("value"), "before")
    window = "OVER (PARTITION BY key ORDER BY start_date)"
    assert_same_rows(
        with_next(lagged_df, "key", "start_date", col("value"), "after").collect(),
        df.selectExpr("*", f"lag(value) {window}", f"lead(value) {window}").collect(),
    )


@fast_settings
@given(
    changes=change_histories,
    probes=st.lists(st.tuples(st.sampled_from("abc"), timestamps), min_size=15),
)
def test_as_of_join_finds_latest_change(spark, changes, probes):
    def get_value_as_of(key, timestamp):
        candidates = [
            key_and_ts
            for key_and_ts in changes
            if key_and_ts[0] == key and key_and_ts[1] <= timestamp
        ]
        return changes[max(candidates)] if candidates else {"a": 7}.get(key)

    probes_df = spark.createDataFrame(probes, "key string, start_date timestamp_ntz")
    joined_df = as_of_join(
        probes_df,
        states(spark, {**changes, ("a", None): 7}),
        "key",
        "start_date",
        "value",
    )
    assert_same_rows(
        joined_df.collect(), [(*probe, get_value_as_of(*probe)) for probe in probes]
    )


@fast_settings
@given(changes=change_histories, rng=st.randoms(use_true_random=False))
def test_incremental_scd2_merge_matches_full_build(spark, changes, rng):
    first_batch = {
        key_and_ts: value for key_and_ts, value in changes.items() if rng.random() < 0.5
    }
    stored_df = (
        HISTORY.versions(states(spark, first_batch))
        .withColumn("sk", monotonically_increasing_id())
        .checkpoint()
    )
    rebuilt_df = HISTORY.rebuild(
        stored_df, states(spark, changes), "sk", order_by=[]
    ).checkpoint()
    assert_same_rows(
        rebuilt_df.drop("sk").collect(),
        HISTORY.versions(states(spark, changes)).collect(),
    )
    stored_by_sk = {row.sk: (row.key, row.value) for row in stored_df.collect()}
    assert all(
        stored_by_sk.pop(row.sk) == (row.key, row.value)
        for row in rebuilt_df.filter("sk IS NOT NULL").collect()
    )


def test_detects_invalid_scd2_version_chains(spark):
    chains = {
        "sound": [(1, 2, False), (2, None, True)],
        "overlap": [(1, 3, False), (2, None, True)],
        "shared end": [(1, 3, False), (2, 3, False), (3, None, True)],
        "gap": [(1, 2, False), (3, None, True)],
        "two current": [(1, None, True), (2, None, True)],
        "none current": [(1, 2, False)],
        "wrong flag": [(1, None, False)],
        "backwards": [(2, 1, False), (1, None, True)],
    }
    rows = [(key, *version) for key, chain in chains.items() for version in chain]
    versions_df = spark.createDataFrame(
        rows, "key string, start_date int, end_date int, is_current boolean"
    )
    assert {row.key for row in HISTORY.broken_chains(versions_df).collect()} == set(
        chains
    ) - {"sound"}


def test_exact_quantiles_across_bands(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.choice([0, rng.randrange(-90, 900)]) for _ in range(size))
        for size in (1, 2, 10, 701)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [None, *values]
    ]
    quantiles = {
        "low": Fraction(1, 100),
        "median": Fraction(1, 2),
        "high": Fraction(9, 10),
        "top": Fraction(1),
    }
    actual_df = exact_quantiles(
        spark.createDataFrame(rows, "size int, value long"),
        ["size"],
        "value",
        quantiles,
        band_bits=4,
    )
    expected = [
        (
            size,
            size,
            sum(values) / size,
            *(
                values[math.ceil(quantile * size) - 1]
                for quantile in quantiles.values()
            ),
        )
        for size, values in groups.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_finds_frequent_values_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 50 = 0 THEN -1 WHEN id < 900 THEN -2 WHEN id % 199 = 0 THEN -3 WHEN id % 3 > 0 THEN id END"
    df = spark.range(0, 60_000, numPartitions=7).selectExpr(f"{key_expr} AS key")
    counts = Counter(row.key for row in df.dropna().collect())
    expected = [
        ("key", str(hot_key), counts.total(), counts[hot_key]) for hot_key in (-1, -2)
    ]
    assert_same_rows(find_frequent_values(df, ["key"], 0.01).collect(), expected)


def test_cube_with_distinct_matches_standard_cube(spark):
    axes = ("string(id % 7) AS a", "string(id % 3) AS b", "string(id % 2) AS c")
    df = spark.range(500).selectExpr("id % 70 AS member", *axes)
    actual_df = cube_with_distinct(
        df, "abc", {"n": lit(1)}, "member", "members", fixed_axes=["a", "c"]
    )
    assert_same_rows(
        actual_df.collect(),
        cube(df, "abc", count_distinct("member"), count("*")).collect(),
    )


def test_key_checks_detect_duplicate_null_and_missing_keys(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4)], "name string, number int"
    )
    assert_same_rows(
        constraints.find_key_violations(df, ["name"]).collect(),
        [("a", 2), ("<null>", 1)],
    )
    assert constraints.find_missing_keys(
        df, "name", df.filter("number > 2"), "name"
    ).collect() == [("a", 2)]
    constraints.require_unique(df, ["number"])
    with pytest.raises(constraints.DataQualityError, match=r"<null>\|4"):
        constraints.require_unique(df, ["number"], ["name", "number"])


@pytest.mark.parametrize(("width", "is_broadcast"), [(1, True), (500, False)])
def test_lookup_table_is_broadcast_only_below_threshold(
    spark, configure, width, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    lookup_df = prepare_lookup_table(
        spark.range(100).selectExpr("id", f"repeat('x', {width}) AS text")
    )
    assert (
        "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast
