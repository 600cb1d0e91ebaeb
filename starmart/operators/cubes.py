"""Cube and rollup aggregations.

All operators derive subtotals from base cells (aggregates at the finest grain), so that fact
rows are not replicated for every grouping set. Cube axes must be non-null strings.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, grouping_id, lit

from starmart.functions.amounts import sum_columns
from starmart.functions.labels import TOTAL_LABEL


def cube(base_cells: DataFrame, axes: Sequence[str], *measures: Column) -> DataFrame:
    """Aggregate ``base_cells`` over every combination of ``axes``.

    A rolled-up axis is labelled 'ALL' and sets its bit in ``totalled_mask``; the first axis is the most significant.
    """
    totals = base_cells.cube(*axes).agg(
        grouping_id().cast("int").alias("totalled_mask"), *measures
    )
    other_cols = [name for name in totals.columns if name != "totalled_mask"]
    return totals.fillna(TOTAL_LABEL, list(axes)).select("totalled_mask", *other_cols)


def cube_with_distinct(
    df: DataFrame,
    axes: Sequence[str],
    additive: Mapping[str, Column],
    member: str,
    count_as: str,
    fixed_axes: Collection[str] = (),
) -> DataFrame:
    """Build a cube with sums of the ``additive`` measures and an exact distinct count of ``member``.

    Each member must have a single value on the ``fixed_axes``, so distinct counts are additive along them.
    Only the other axes are rolled up per member. With two varying axes out of five, each row is
    replicated 4 times instead of 32.
    """
    axis_bits = {axis: 1 << position for position, axis in enumerate(reversed(axes))}
    varying_bits = {
        axis: bit for axis, bit in axis_bits.items() if axis not in fixed_axes
    }
    fixed_bits = {axis: bit for axis, bit in axis_bits.items() if axis in fixed_axes}
    group_cols = ["totalled_mask", *axes]
    member_totals = (
        _expand_grouping_sets(df.withColumn("totalled_mask", lit(0)), varying_bits)
        .groupBy(member, *group_cols)
        .agg(*(F.sum(measure).alias(name) for name, measure in additive.items()))
    )
    cells = member_totals.groupBy(*group_cols).agg(
        count(member).alias(count_as), *sum_columns(*additive)
    )
    return (
        _expand_grouping_sets(cells, fixed_bits)
        .groupBy(*group_cols)
        .agg(*sum_columns(count_as, *additive))
    )


def rollup(
    base_cells: DataFrame,
    group_cols: Sequence[str],
    levels: Sequence[str],
    *measures: Column,
) -> DataFrame:
    """Roll up ``base_cells`` along a hierarchy within each group defined by ``group_cols``.

    Rolled-up levels are null.
    """
    grouping_sets = [[*group_cols, *levels[:depth]] for depth in range(len(levels) + 1)]
    return base_cells.groupingSets(grouping_sets, *group_cols, *levels).agg(*measures)


def _expand_grouping_sets(df: DataFrame, axis_bits: Mapping[str, int]) -> DataFrame:
    """Replicate each row for every subset of the axes, marking that subset as rolled up.

    Unlike native grouping sets, ``explode`` preserves the input partitioning, so rows that are
    already partitioned by member are not shuffled again.
    """
    masks = [0]
    for bit in axis_bits.values():
        masks += [mask | bit for mask in masks]
    axis_exprs = {
        axis: expr(f"IF(_mask & {bit} > 0, '{TOTAL_LABEL}', {axis})")
        for axis, bit in axis_bits.items()
    }
    return (
        df.withColumn("_mask", explode(lit(masks)))
        .withColumns({**axis_exprs, "totalled_mask": expr("totalled_mask + _mask")})
        .drop("_mask")
    )
