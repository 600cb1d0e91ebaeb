"""Distributed row numbering, ranking and running totals.

An unpartitioned window runs in a single task. These operators instead range-partition the data,
process the partitions in parallel, and add an offset for the preceding partitions. Range bounds
come from sampling, so the partitions are materialized before any offsets are computed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starmart.operators.constraints import require_unique
from starmart.runtime import checkpoint, materialize


class KeyAssignment(NamedTuple):
    """Rows with their assigned keys, and the highest key assigned so far."""

    rows: DataFrame
    last_key: int


def assign_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    after: int = 0,
    where: Column | None = None,
) -> KeyAssignment:
    """Assign consecutive keys to ``key_col``, starting at ``after + 1``.

    ``order_by`` must uniquely identify a row, so that keys do not depend on partitioning or task
    retries. The sort co-locates duplicates, so uniqueness is checked without an extra shuffle.
    If ``where`` is given, only matching rows are assigned keys, and the others keep their existing
    key, if any. The result is materialized as Parquet and is cheap to read more than once.
    """
    sort_cols = order_by if where is None else ["_numbered", *order_by]
    partitioned_df = materialize(
        df.withColumn("_numbered", lit(True) if where is None else where)
        .repartitionByRange(*sort_cols)
        .withColumn(
            "_copy",
            F.row_number().over(Window.partitionBy(*sort_cols).orderBy(sort_cols[-1])),
        )
        .withColumns(
            {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    # Safe to collect: one row per partition regardless of table size.
    partition_stats = (
        partitioned_df.filter("_numbered")
        .groupBy("_range")
        .agg(F.min("_slot"), count("*"), F.max("_copy"))
        .collect()
    )
    offsets, last_key = {}, after
    for partition_id, first_row_id, row_count, max_occurrences in sorted(
        partition_stats
    ):
        if max_occurrences > 1:
            require_unique(
                partitioned_df.filter(f"_numbered AND _range = {partition_id}"),
                order_by,
            )
        offsets[partition_id] = last_key + 1 - first_row_id
        last_key += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    existing_key = key_col if key_col in df.columns else "NULL"
    key_expr = expr(
        f"IF(_numbered, _slot + get(array({offsets_sql}), _range), {existing_key})"
    )
    return KeyAssignment(
        partitioned_df.withColumn(key_col, key_expr).drop(
            "_numbered", "_copy", "_range", "_slot"
        ),
        last_key,
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each of the ``measures``, which must be non-null.

    The running total includes the current row, and the grand total covers all rows.
    ``order_by`` must uniquely identify a row.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_sums = partitioned_df.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    partition_order = Window.orderBy("_range")
    preceding_window = partition_order.rowsBetween(Window.unboundedPreceding, -1)
    full_window = partition_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # One row per partition, which keeps both the unpartitioned window and the broadcast small.
    offsets = partition_sums.coalesce(1).select(
        "_range",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"_{name}")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in measures),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.sum(value).over(running_window) + col(f"_{name}")
        for name, value in measures.items()
    }
    temp_cols = ["_range", *(f"_{name}" for name in measures)]
    return (
        partitioned_df.join(broadcast(offsets), "_range")
        .withColumns(running_totals)
        .drop(*temp_cols)
    )


def with_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Rank rows by the non-null ``value_col`` in descending order. Ties share a rank, as in SQL ``RANK``."""
    df = checkpoint(df)
    value_counts = df.groupBy(value_col).agg(count("*").alias("_ties"))
    cumulative_counts = with_running_totals(
        value_counts, [desc(value_col)], {"rows": col("_ties")}
    )
    ranks = cumulative_counts.selectExpr(
        value_col, f"running_rows - _ties + 1 AS {rank_col}"
    )
    return df.join(ranks, value_col).select(*df.columns, rank_col)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with the row number in ``place``.

    Spark applies the limit in every task before the shuffle, so no task has to receive an entire group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
