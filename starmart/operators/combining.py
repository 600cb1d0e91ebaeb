"""Union and join helpers that are efficient for both small and large inputs.

A DataFrame is broadcast only after its size has been checked against the session's
``spark.sql.autoBroadcastJoinThreshold``, except for a Bloom filter of at most ``BLOOM_FILTER_WORDS`` rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from starmart.runtime import checkpoint

# Number of 64-bit words in a Bloom filter (4 MB total). Each key sets four bits in a single word.
BLOOM_FILTER_WORDS = 1 << 19
_WORD = f"int(pmod(shiftright(_hash, 24), {BLOOM_FILTER_WORDS}))"
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in range(0, 24, 6)
)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so unions and joins with it can be pruned."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``."""
    return rows.join(keys_df, keys_df.columns, "left_semi").selectExpr(*rows.columns)


def anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``."""
    return rows.join(keys_df, keys_df.columns, "left_anti").selectExpr(*rows.columns)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches for ``keys_df``.

    The first DataFrame includes false positives, increasingly so as the filter saturates, so an exact check
    must follow. An input small enough to broadcast skips the filter, and all its rows are possible matches.
    """
    if int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= get_broadcast_threshold(rows.sparkSession):
        return rows, rows.limit(0)
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in keys_df.columns)
    ).alias("_hash")
    bloom_df = (
        keys_df.select(key_hash)
        .groupBy(expr(_WORD).alias("_word"))
        .agg(expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits"))
    )
    probed_df = rows.select("*", key_hash).join(
        broadcast(bloom_df), expr(f"_word = {_WORD}"), "left"
    )
    may_match = expr(f"(({_BLOOM_MASK_SQL}) & ~nvl(_bits, 0)) = 0")
    return probed_df.filter(may_match).selectExpr(*rows.columns), probed_df.filter(
        ~may_match
    ).selectExpr(*rows.columns)


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, plus false positives, to reduce the shuffle in a later join."""
    return split_by_bloom_filter(rows, keys_df)[0]


def bloom_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join to a materialized ``keys_df`` that few rows match, dropping definite non-matches before the shuffle."""
    return semi_join(bloom_prefilter(rows, keys_df), keys_df)


def bloom_anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join to a materialized ``keys_df`` that few rows match, scanning ``rows`` twice to avoid a full shuffle."""
    candidates, unmatched_df = split_by_bloom_filter(rows, keys_df)
    return anti_join(candidates, keys_df).unionByName(unmatched_df)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure a materialized or checkpointed DataFrame and add a broadcast hint if it is within the threshold."""
    if not all(isinstance(field.dataType, AtomicType) for field in rows.schema):
        return rows
    varlen_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    row_size_sql = " + ".join(
        [
            f"{8 * (len(rows.schema) + 1)}L",
            *(f"nvl(octet_length({name}), 0)" for name in varlen_cols),
        ]
    )
    (size_bytes,) = rows.selectExpr(f"nvl(sum({row_size_sql}), 0)").first()
    return (
        broadcast(rows)
        if size_bytes <= get_broadcast_threshold(rows.sparkSession)
        else rows
    )


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Prepare a computed result, typically an aggregate, to be joined to a much larger table.

    Spark cannot know an aggregate's size in advance, so it would shuffle the large table. It would
    also reuse the aggregate's partitioning for the join, which prevents adaptive query execution
    (AQE) from splitting skewed partitions. Once checkpointed, a small result is broadcast and a
    large one gets its own shuffle, where AQE can handle the skew.
    """
    return broadcast_if_small(checkpoint(rows))


def build_key_set(rows: DataFrame, *key: str) -> DataFrame:
    """Return the distinct keys of ``rows`` as a lookup table for ``semi_join`` and ``anti_join``."""
    return prepare_lookup_table(rows.select(*key).distinct())


def join_for_grouping(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join on ``key`` ahead of an aggregation on the same key.

    Spark skips skew join optimization when the next step can reuse the join's partitioning. Replacing
    the key with a copy hides that partitioning, so the grouping gets its own shuffle with partial aggregation.
    """
    return (
        rows.join(lookup_df.withColumn("_key", col(key)), key)
        .drop(key)
        .withColumnRenamed("_key", key)
    )
