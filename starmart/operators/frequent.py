"""Frequent value (heavy hitter) detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, when


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return the values whose share of a column's non-null rows is at least ``min_support``, with their row counts.

    The first pass builds a fixed-size Misra-Gries summary containing every frequent value and some
    false positives. The second pass counts only those candidates. Neither shuffles a row per distinct value.
    """
    string_df = df.select(*(col(name).cast("string") for name in columns))
    values = string_df.unpivot(
        [], string_df.columns, "column_name", "key_text"
    ).dropna()
    summary = (
        string_df.freqItems(string_df.columns, min_support / 2)
        .toDF(*columns)
        .unpivot([], string_df.columns, "column_name", "keys")
    )
    candidates = summary.selectExpr(
        "column_name", "explode(keys) AS key_text", "true AS is_candidate"
    )
    # Safe to broadcast: at most 2 / min_support candidates per column. All other values are counted together.
    counts = (
        values.join(broadcast(candidates), ["column_name", "key_text"], "left")
        .groupBy(
            "column_name", when(col("is_candidate"), col("key_text")).alias("key_text")
        )
        .agg(count("*").alias("key_rows"))
    )
    return (
        counts.withColumn(
            "total_rows", F.sum("key_rows").over(Window.partitionBy("column_name"))
        )
        .filter(
            isnotnull("key_text") & (col("key_rows") / col("total_rows") >= min_support)
        )
        .select("column_name", "key_text", "total_rows", "key_rows")
    )
