"""Pivot queries on the orders and reviews cubes, with configurable axes, date role and slice."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.olap.cubes import orders_cube, reviews_cube
from starmart.operators.combining import union_all
from starmart.plans.build import build_warehouse
from starmart.warehouse.schema import REVIEW_ROLE, STAR_TABLES
from starmart.warehouse.star import ALL_TIME, Period, Star, StoredStar, open_star
from starmart.warehouse.storage import Warehouse

CUBES = {"orders": orders_cube, "reviews": reviews_cube}
# The fact row count column and primary measure column of each cube.
_PRIMARY_MEASURES = {
    "orders": ("line_count", "revenue"),
    "reviews": ("review_count", "avg_review_score"),
}
_ROLE_ATTRIBUTES = {
    *STAR_TABLES["dim_date"].attributes,
    *STAR_TABLES["dim_time"].attributes,
}


class PivotRequest(NamedTuple):
    """A request for one cube along two axes."""

    cube: str
    rows: str
    columns: str
    period: Period = ALL_TIME


_TURN_OF_YEAR = Period(years=(2023, 2024), months=(1, 2, 12), role="delivered")
DEFAULT_PIVOTS = (
    PivotRequest("orders", "seller_state", "weekday", _TURN_OF_YEAR),
    PivotRequest("reviews", "customer_state", "am_pm", _TURN_OF_YEAR),
)


def browse(
    star: Star, cube_name: str, axes: Sequence[str], period: Period = ALL_TIME
) -> DataFrame:
    """Return the cells and all subtotals of the "orders" or "reviews" cube for the given axes and period.

    A date or time attribute may have a role prefix, as in ``approved_month``. An unprefixed attribute,
    such as ``weekday``, uses the period's role, or the review role for the reviews cube.
    """
    role = REVIEW_ROLE if cube_name == "reviews" else period.role
    return CUBES[cube_name](
        star,
        [f"{role}_{axis}" if axis in _ROLE_ATTRIBUTES else axis for axis in axes],
        period,
    )


def browse_cubes(
    spark: SparkSession,
    folder: str,
    target_dir: str | None = None,
    pivots: Sequence[PivotRequest] = DEFAULT_PIVOTS,
) -> DataFrame:
    """Run pivot requests against the stored star schema, building it first if ``folder`` contains source tables."""
    star = open_star(spark, folder)
    if not isinstance(star, StoredStar):
        star = StoredStar(Warehouse(spark, target_dir))
        build_warehouse(spark, folder, star.warehouse.path)

    def run_pivot(pivot: PivotRequest) -> DataFrame:
        cells = browse(star, pivot.cube, [pivot.rows, pivot.columns], pivot.period)
        (mask_column, row_axis, column_axis, *_), (count_column, measure) = (
            cells.columns,
            _PRIMARY_MEASURES[pivot.cube],
        )
        return cells.selectExpr(
            f"'{pivot.cube}' AS cube_name",
            mask_column,
            f"{row_axis} AS row_label",
            f"{column_axis} AS column_label",
            f"{count_column} AS fact_rows",
            f"double({measure}) AS measure_value",
        )

    return union_all(map(run_pivot, pivots))
