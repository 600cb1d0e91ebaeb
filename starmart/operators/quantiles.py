"""Exact quantiles of large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, shiftright

from starmart.runtime import checkpoint


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    band_bits: int = 14,
) -> DataFrame:
    """Compute ``row_count``, ``mean`` and exact quantiles of the integer column ``value_col`` for each group.

    Quantile q is the value at ascending rank ``ceil(q * n)`` (the nearest-rank method). Null values
    are ignored, and the grouping columns must not be null.

    No group is fully sorted or held in memory. Row counts per band of ``2 ** band_bits`` consecutive
    values locate the band containing the target rank, and only that band's histogram is sorted.
    """
    histogram = checkpoint(
        df.filter(isnotnull(value_col))
        .groupBy(
            *group_cols, shiftright(value_col, band_bits).alias("_band"), value_col
        )
        .agg(count("*").alias("_rows"))
    )
    group_window = Window.partitionBy(*group_cols)
    bands = (
        histogram.groupBy(*group_cols, "_band")
        .agg(
            F.sum("_rows").alias("_size"),
            expr(f"sum(double({value_col}) * _rows)").alias("_sum"),
        )
        .withColumns(
            {
                "_before": F.sum("_size").over(group_window.orderBy("_band"))
                - col("_size"),
                "row_count": F.sum("_size").over(group_window),
                "mean": F.sum("_sum").over(group_window)
                / F.sum("_size").over(group_window),
            }
        )
    )
    ranks_in_band = {
        name: f"(row_count * {quantile.numerator} + {quantile.denominator - 1}) div {quantile.denominator} - _before"
        for name, quantile in quantiles.items()
    }
    target_bands = bands.filter(
        " OR ".join(f"{rank} BETWEEN 1 AND _size" for rank in ranks_in_band.values())
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    )
    quantile_aggs = [
        expr(f"min(IF(_reached >= {rank}, {value_col}, NULL))").alias(name)
        for name, rank in ranks_in_band.items()
    ]
    candidates = histogram.join(target_bands, [*group_cols, "_band"]).withColumn(
        "_reached", cumulative_count
    )
    return candidates.groupBy(*group_cols, "row_count", "mean").agg(*quantile_aggs)
