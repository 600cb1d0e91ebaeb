"""KPIs and charts, computed for one Year and Month slicer selection or for all selections at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, inline, isnotnull, lit, struct

from starmart.functions.amounts import percent, sum_columns
from starmart.functions.labels import UNKNOWN
from starmart.operators.combining import union_all
from starmart.operators.ordering import top_n_per_group
from starmart.reports.measures import Fact, Measure
from starmart.runtime import checkpoint
from starmart.warehouse.star import ALL_TIME, Period, Star

# Chart attribute that groups by the month of the fact's own date ('01' to '12') across years.
MONTH = "month"

SLICER_COLUMNS = ["slice_year", "slice_month"]
TOTAL_AXIS = "all"


@dataclass(frozen=True)
class Chart:
    """A measure grouped by an attribute, optionally limited to the ``top`` labels or shown as a percentage."""

    name: str
    measure: Measure
    by: str
    top: int | None = None
    as_percent: bool = False

    @property
    def axis(self) -> str:
        """Identifier shared by charts that group the same fact by the same attribute."""
        return f"{self.measure.fact.rows} by {self.by}"

    @property
    def label(self) -> str:
        """SQL expression for a row's label. Evaluates to null for undated rows in a monthly chart."""
        return (
            "lpad(month, 2, '0')"
            if self.by == MONTH
            else f"nvl(string({self.by}), '{UNKNOWN}')"
        )


def compute_kpis(
    star: Star, measures: Sequence[Measure], period: Period = ALL_TIME
) -> DataFrame:
    """Return a single row with one column per measure, even if the period has no data."""
    facts = dict.fromkeys(measure.fact for measure in measures)
    facts_df = union_all(
        fact.read(star, _get_distinct_count_columns(fact, measures), period)
        for fact in facts
    )
    return facts_df.agg(*(measure.column for measure in measures))


def compute_chart_series(
    star: Star, chart: Chart, period: Period = ALL_TIME
) -> DataFrame:
    """Return a chart's labels and measure values for one period, in display order."""
    measure = chart.measure
    attributes = [
        *_get_distinct_count_columns(measure.fact, [measure]),
        *([] if chart.by == MONTH else [chart.by]),
    ]
    fact_df = measure.fact.read(star, attributes, period)
    series_df = (
        fact_df.groupBy(expr(chart.label).alias(chart.by))
        .agg(measure.column)
        .filter(isnotnull(chart.by))
    )
    if chart.as_percent:
        series_df = checkpoint(series_df)
        grand_total = series_df.agg(F.sum(measure.name)).scalar()
        series_df = series_df.withColumn(chart.name, percent(measure.name, grand_total))
    if chart.top:
        return series_df.orderBy(desc(measure.name), chart.by).limit(chart.top)
    return series_df.orderBy(chart.by)


def page(star: Star, kpis: Sequence[Measure], charts: Sequence[Chart]) -> DataFrame:
    """Compute a report page for every year and month slicer combination, where 0 means all.

    Returns one row per selection, ``widget`` and ``label``. KPIs are labelled 'all'. For top-N
    charts, ``place`` holds the rank, with ties broken by label.
    """
    cube_df = checkpoint(_aggregate_page_measures(star, kpis, charts))
    totals_df = cube_df.filter(col("axis") == TOTAL_AXIS)
    stack_args = ", ".join(
        f"'{measure.name}', double({measure.name})" for measure in kpis
    )
    widget_dfs = [
        totals_df.selectExpr(
            *SLICER_COLUMNS,
            "label",
            f"stack({len(kpis)}, {stack_args}) AS (widget, measure_value)",
        )
    ]
    widget_dfs += [_build_chart_rows(chart, cube_df, totals_df) for chart in charts]
    rank_columns = ["place"] if any(chart.top for chart in charts) else []
    return union_all(widget_dfs).select(
        *SLICER_COLUMNS, "widget", "label", *rank_columns, "measure_value"
    )


def _get_distinct_count_columns(fact: Fact, measures: Sequence[Measure]) -> list[str]:
    return list(
        dict.fromkeys(
            measure.member
            for measure in measures
            if measure.member and measure.fact is fact
        )
    )


def _aggregate_page_measures(
    star: Star, kpis: Sequence[Measure], charts: Sequence[Chart]
) -> DataFrame:
    """Aggregate all of a page's measures by slicer selection, axis and label, scanning each fact once.

    Rows are pre-aggregated by month, so only the monthly sums are expanded to a month's four selections.
    """
    measures = list(dict.fromkeys([*kpis, *(chart.measure for chart in charts)]))
    facts = dict.fromkeys(measure.fact for measure in measures)
    monthly_df = union_all(
        _aggregate_by_month(star, fact, kpis, charts) for fact in facts
    )
    if distinct_columns := [
        column
        for fact in facts
        for column in _get_distinct_count_columns(fact, measures)
    ]:
        # Co-locate all months of each counted ID, so deduplicating its four selections needs no extra shuffle.
        monthly_df = monthly_df.repartition("axis", "label", *distinct_columns)
    # Undated rows have a null year and month, so they remain only in the unfiltered (0, 0) selection.
    selections_sql = (
        "stack(4, 0, 0, 0, month, year, 0, year, month) AS (slice_year, slice_month)"
    )
    expanded_df = monthly_df.selectExpr("*", selections_sql).dropna(
        subset=SLICER_COLUMNS
    )
    return expanded_df.groupBy(*SLICER_COLUMNS, "axis", "label").agg(
        *(measure.column for measure in measures)
    )


def _aggregate_by_month(
    star: Star, fact: Fact, kpis: Sequence[Measure], charts: Sequence[Chart]
) -> DataFrame:
    """Sum a fact's additive columns by month, axis and label, keeping IDs only where a distinct count needs them."""
    charts = [chart for chart in charts if chart.measure.fact is fact]
    label_exprs = {
        TOTAL_AXIS: f"'{TOTAL_AXIS}'",
        **{chart.axis: chart.label for chart in charts},
    }
    distinct_by_axis = {
        axis: _get_distinct_count_columns(
            fact, [chart.measure for chart in charts if chart.axis == axis]
        )
        for axis in label_exprs
    }
    distinct_by_axis[TOTAL_AXIS] = _get_distinct_count_columns(fact, kpis)
    distinct_columns = _get_distinct_count_columns(
        fact, [*kpis, *(chart.measure for chart in charts)]
    )

    def build_axis_struct(axis: str) -> Column:
        id_fields = [
            col(column) if column in distinct_by_axis[axis] else lit(None).alias(column)
            for column in distinct_columns
        ]
        return struct(
            lit(axis).alias("axis"), expr(label_exprs[axis]).alias("label"), *id_fields
        )

    fact_df = fact.read(
        star,
        [*distinct_columns, *(chart.by for chart in charts if chart.by != MONTH)],
        ALL_TIME,
    )
    return (
        fact_df.select(
            "year",
            "month",
            inline(array(*map(build_axis_struct, label_exprs))),
            *fact.parts,
        )
        .filter("label IS NOT NULL")
        .groupBy("year", "month", "axis", "label", *distinct_columns)
        .agg(*sum_columns(*fact.parts))
    )


def _build_chart_rows(
    chart: Chart, cube_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    measure_name = chart.measure.name
    series_df = cube_df.filter(col("axis") == chart.axis).selectExpr(
        *SLICER_COLUMNS, f"'{chart.name}' AS widget", "label", measure_name
    )
    if chart.top:
        series_df = top_n_per_group(
            series_df, SLICER_COLUMNS, [desc(measure_name), "label"], chart.top
        )
    if chart.as_percent:
        series_df = series_df.join(
            totals_df.selectExpr(*SLICER_COLUMNS, f"{measure_name} AS whole"),
            SLICER_COLUMNS,
        )
    value = (
        percent(measure_name, "whole")
        if chart.as_percent
        else col(measure_name).cast("double")
    )
    return series_df.withColumn("measure_value", value).drop(measure_name, "whole")
