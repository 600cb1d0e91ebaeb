"""Skew-resistant lag, lead and as-of join over per-key time series.

A window partitioned by key alone would sort all rows of a hot key in one task. These operators
bucket each key's rows by hour instead. One window runs within each bucket, and a second one
carries values across buckets using only their first and last rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    first,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)


def with_previous(
    df: DataFrame, key_col: str, time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add ``value`` from the key's previous row. Timestamps must be unique per key; nulls sort first."""
    return _with_neighbour(
        _repartition_by_hour(df, key_col, time_col),
        key_col,
        asc(time_col),
        value,
        output_col,
    )


def with_next(
    df: DataFrame, key_col: str, time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add ``value`` from the key's next row. Timestamps must be unique per key; nulls sort first."""
    return _with_neighbour(
        _repartition_by_hour(df, key_col, time_col),
        key_col,
        desc(time_col),
        value,
        output_col,
    )


def as_of_join(
    df: DataFrame, changes: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's latest change at or before each row's timestamp.

    ``changes`` has one row per key and timestamp, and a null timestamp is effective from the start.
    A change to null is applied like any other. Rows and changes are unioned and sorted by time
    rather than joined, so the cost does not grow with the product of their row counts.
    """
    change_events = changes.select(
        key_col, time_col, struct(value_col).alias("_change")
    )
    merged = _repartition_by_hour(
        df.unionByName(change_events, allowMissingColumns=True), key_col, time_col
    )
    within_hour = Window.partitionBy(key_col, "_hour").orderBy(
        time_col, isnull("_change")
    )
    latest_change = last("_change", ignorenulls=True)
    hourly_df = merged.withColumns(
        {
            "_known": latest_change.over(
                within_hour.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_closing": latest_change.over(
                within_hour.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "_first": row_number().over(within_hour) == 1,
        }
    )
    earlier_hours = (
        _cross_hour_window(key_col, col("_first"))
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_value = when(
        col("_first"), last("_closing", ignorenulls=True).over(earlier_hours)
    )
    carried_forward = first("_opening", ignorenulls=True).over(
        Window.partitionBy(key_col, "_hour")
    )
    return (
        hourly_df.withColumn("_opening", opening_value)
        .withColumn(value_col, coalesce("_known", carried_forward)[value_col])
        .filter(isnull("_change"))
        .select(*df.columns, value_col)
    )


def _repartition_by_hour(df: DataFrame, key_col: str, time_col: str) -> DataFrame:
    # Repartition explicitly, or Spark would reuse an existing partitioning by key alone.
    return df.withColumn(
        "_hour", expr(f"unix_date(date({time_col})) * 24L + hour({time_col})")
    ).repartition(key_col, "_hour")


def _cross_hour_window(key_col: str, is_boundary: Column) -> WindowSpec:
    """Return a window with each key's boundary rows in one partition and its other rows partitioned by hour."""
    return Window.partitionBy(key_col, when(~is_boundary, struct("_hour")))


def _with_neighbour(
    df: DataFrame, key_col: str, sort_order: Column, value: Column, output_col: str
) -> DataFrame:
    within_hour = Window.partitionBy(key_col, "_hour").orderBy(sort_order)
    hourly_df = df.withColumns(
        {
            output_col: lag(value).over(within_hour),
            "_first": lag(lit(False), default=True).over(within_hour),
            "_last": lead(lit(False), default=True).over(within_hour),
        }
    )
    cross_hour_value = lag(value).over(
        _cross_hour_window(key_col, expr("_first OR _last")).orderBy(sort_order)
    )
    return hourly_df.withColumn(
        output_col, when(col("_first"), cross_hour_value).otherwise(col(output_col))
    ).drop("_hour", "_first", "_last")
