"""Exact column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr


def compute_column_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``row_count``, ``null_count`` and exact ``distinct_count``."""
    return _count_values(df, df.columns, copies="1").drop("distinct_rows")


def profile_columns(df: DataFrame) -> DataFrame:
    """Like ``compute_column_counts``, but add ``distinct_rows`` and flag candidate keys of the deduplicated table."""
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    is_candidate_key = expr("null_count = 0 AND distinct_count = distinct_rows")
    return _count_values(distinct_df, df.columns, copies="_copies").withColumn(
        "is_candidate_key", is_candidate_key
    )


def _count_values(df: DataFrame, columns: Sequence[str], copies: str) -> DataFrame:
    column_stats_sql = ", ".join(
        f"struct('{name}', nvl(sum(IF({name} IS NULL, {copies}, 0)), 0), count(DISTINCT {name}))"
        for name in columns
    )
    counts = df.selectExpr(
        f"nvl(sum({copies}), 0) AS row_count",
        "count(*) AS distinct_rows",
        f"array({column_stats_sql}) AS columns",
    )
    return counts.selectExpr(
        "*", "inline(columns) AS (column_name, null_count, distinct_count)"
    ).select(
        "column_name", "row_count", "distinct_rows", "null_count", "distinct_count"
    )
