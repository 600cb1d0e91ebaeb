"""Test measures, slicers and cubes against manually calculated results."""

import shutil
from datetime import datetime
from decimal import Decimal

import pytest

from starmart.analytics.payments import order_lines_per_payment
from starmart.olap.cubes import build_reviews_cube, orders_cube
from starmart.olap.hierarchies import rollup_geography
from starmart.olap.views import drill_across_facts, orders_star_view
from starmart.reports import measures, pages, selections
from starmart.reports.publishing import DASHBOARD_BUILDERS, publish_dashboards
from starmart.reports.widgets import MONTH, Chart, page, compute_chart_series
from starmart.warehouse.star import Period, open_star
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.exports import make_item, order, write_sample_export


def test_delivery_time_uses_calendar_days_and_excludes_sentinel_date(spark, tmp_path):
    orders = [
        order(
            "overnight",
            "2023-05-01 23:59",
            delivered="2023-05-02 00:01",
            estimated="2023-05-02",
        ),
        order(
            "late", "2023-05-01", delivered="2023-05-04", estimated="2023-05-03 23:59"
        ),
        order("never sent", "2023-05-01", status="canceled", estimated="2023-05-09"),
    ]
    kpis = selections.headline_kpis(
        spark, write_sample_export(tmp_path, orders)
    ).first()
    assert (kpis.total_orders, kpis.avg_delivery_days, kpis.late_deliveries) == (
        3,
        2.0,
        1,
    )


def test_empty_period_returns_zero_totals_and_null_ratios(spark, odd_dir):
    kpis_df = selections.headline_kpis(spark, odd_dir, Period(years=[2018]))
    assert kpis_df.collect() == [(0, 0, 0, 0, None, None, None, 0, 0)]


def test_review_score_is_not_weighted_by_order_line_count(spark, tmp_path):
    created_at = datetime(2023, 5, 9)
    source_dir = write_sample_export(
        tmp_path,
        [order("large", "2023-05-01"), order("small", "2023-05-01")],
        raw_order_items=[
            make_item("large", 1),
            make_item("large", 2),
            make_item("large", 3),
            make_item("small"),
        ],
        raw_order_reviews=[
            ("r", "large", 5, None, None, created_at),
            ("r", "small", 1, None, None, created_at),
        ],
    )
    assert drill_across_facts(spark, source_dir).collect() == [
        ("AA", 202305, 4, 40, 2, 3.0)
    ]


def test_payment_weights_prevent_double_counting_revenue(spark, tmp_path):
    items = [make_item("a", 1, price=10), make_item("a", 2, price=20)]
    payments = [("a", 2), ("a", 3)]
    source_dir = write_sample_export(
        tmp_path,
        [order("a", "2023-05-01")],
        raw_order_items=items,
        raw_order_payments=payments,
    )
    agg_exprs = (
        "count(*)",
        "sum(price)",
        "sum(price * weight)",
        "sum(price) FILTER (WHERE is_first)",
    )
    assert order_lines_per_payment(spark, source_dir).selectExpr(
        *agg_exprs
    ).first() == (4, Decimal(60), 30.0, Decimal(30))


def test_top_categories_break_ties_by_name(spark, tmp_path):
    names = "kjihgfedcba"
    source_dir = write_sample_export(
        tmp_path,
        [order("o", "2023-05-01")],
        raw_order_items=[
            make_item("o", item_id, product_id=name)
            for item_id, name in enumerate(names)
        ],
        raw_products=[(name, name) for name in names],
        raw_category_translation=[(name, name) for name in names],
    )
    assert [
        row.category
        for row in selections.top_categories_by_revenue(spark, source_dir).collect()
    ] == list("abcdefghij")


@pytest.mark.parametrize(
    "period",
    [Period([2023]), Period(months=[1]), Period([2022, 2023], [1, 12], "delivered")],
)
def test_slicers_select_same_rows_from_sources_and_warehouse(
    spark, odd_dir, odd_warehouse_dir, period
):
    def is_in_period(date_key):
        year, month = divmod((date_key or 0) // 100, 100)
        return (
            year > 0
            and year in (period.years or [year])
            and month in (period.months or [month])
        )

    source_star = open_star(spark, odd_dir)
    expected_lines = [
        row
        for row in source_star.lines().collect()
        if is_in_period(row[f"{period.role}_date_fk"])
    ]
    expected_reviews = [
        row
        for row in source_star.reviews().collect()
        if is_in_period(row.review_date_fk)
    ]
    assert expected_lines and expected_reviews
    for star in (source_star, open_star(spark, odd_warehouse_dir)):
        assert_same_rows(star.lines(period=period).collect(), expected_lines)
        assert_same_rows(star.reviews(period=period).collect(), expected_reviews)


def test_precomputed_page_matches_on_demand_charts(spark, odd_warehouse_dir):
    star = open_star(spark, odd_warehouse_dir)
    charts = [
        pages.TOP_SELLERS,
        pages.SCORE_BY_MONTH,
        Chart("buyers_by_month", measures.TOTAL_CUSTOMERS, MONTH),
    ]
    rows = (
        page(star, [measures.TOTAL_SELLERS], charts)
        .filter("slice_year = 2023 AND slice_month = 0")
        .collect()
    )
    for chart in charts:
        expected = [
            (label, float(value))
            for label, value in compute_chart_series(
                star, chart, Period([2023])
            ).collect()
        ]
        assert_same_rows(
            [
                (row.label, row.measure_value)
                for row in rows
                if row.widget == chart.name
            ],
            expected,
        )


def test_cube_supports_date_roles_and_distinguishes_missing_times_from_midnight(
    spark, tmp_path
):
    orders = [
        order("a", "2023-12-20", delivered="2023-12-25 00:00"),
        order("b", "2023-12-20", status="canceled"),
    ]
    cube_df = orders_cube(
        open_star(spark, write_sample_export(tmp_path, orders)),
        ["delivered_holiday_name", "delivered_am_pm"],
    )
    assert sorted(
        row[1:4] for row in cube_df.filter("totalled_mask IN (0, 3)").collect()
    ) == [
        ("ALL", "ALL", 2),
        ("Christmas Day", "AM", 1),
        ("unknown", "unknown", 1),
    ]


def test_selections_axes_and_attributes_are_configurable(spark, tmp_path):
    orders = [
        order("a", "2019-12-30", delivered="2020-01-02 13:00"),
        order("b", "2020-01-05", delivered="2020-02-01"),
    ]
    source_dir = write_sample_export(
        tmp_path,
        orders,
        raw_order_items=[
            make_item("a", 1, price=10),
            make_item("a", 2, price=20),
            make_item("b", price=5),
        ],
        raw_order_reviews=[
            ("r", order_id, n, None, None, datetime(2020, n, 3))
            for n, order_id in enumerate("ab", 1)
        ],
    )
    january = Period([2020], [1], role="delivered")
    kpis_df = selections.kpis_for_selection(
        spark, source_dir, [2020], [1], ["purchase", "delivered"]
    )
    assert dict(kpis_df.select("date_role", "revenue").collect()) == {
        "purchase": 5,
        "delivered": 30,
    }
    assert {
        row.revenue for row in rollup_geography(spark, source_dir, january).collect()
    } == {30}
    cube_df = build_reviews_cube(
        spark, source_dir, axes=["review_weekday"], period=january
    )
    assert sorted(cube_df.collect()) == [
        (0, "Friday", 1, 1, 1, 1.0),
        (1, "ALL", 1, 1, 1, 1.0),
    ]
    wide_df = orders_star_view(
        spark, source_dir, ["seller_city", "delivered_am_pm", "purchase_day_suffix"]
    )
    assert sorted(wide_df.collect())[1:] == [
        ("a", 2, "alba", "PM", "30th", 20),
        ("b", 1, "alba", "AM", "5th", 5),
    ]


def test_published_dashboard_tables_match_reference_sql(
    spark, odd_dir, odd_warehouse_dir, warehouse
):
    shutil.copytree(odd_warehouse_dir, warehouse.path)
    publish_dashboards(spark, odd_dir, warehouse.path)
    for name, job in DASHBOARD_BUILDERS.items():
        assert_matches_sql(warehouse.table(name).read(), odd_dir, job.__name__)
