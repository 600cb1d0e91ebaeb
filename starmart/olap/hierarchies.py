"""Rollups over the date, time and geography hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr, lit

from starmart.functions.amounts import percent, sum_columns, total
from starmart.functions.dates import MISSING_DATE_KEY
from starmart.functions.labels import TOTAL_LABEL, UNKNOWN
from starmart.operators.cubes import rollup
from starmart.runtime import checkpoint
from starmart.warehouse.schema import ORDER_ROLES
from starmart.warehouse.star import ALL_TIME, Period, open_star

TOTAL_LEVEL = -1


def rollup_calendar_roles(
    spark: SparkSession, folder: str, period: Period = ALL_TIME
) -> DataFrame:
    """Roll up line count, order count, revenue and freight by year, quarter, month and day for each date role.

    An order has one date per role, so the order count is additive along the hierarchy like the other measures.
    """
    star = open_star(spark, folder)
    measures = ("line_count", "order_count", "revenue", "freight")
    orders = (
        star.lines(period=period)
        .groupBy("order_id", *(f"{role}_date_fk" for role in ORDER_ROLES))
        .agg(
            count("*").alias("line_count"),
            lit(1).alias("order_count"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
    )
    stack_args = ", ".join(f"'{role}', {role}_date_fk" for role in ORDER_ROLES)
    daily_totals = (
        orders.selectExpr(
            f"stack({len(ORDER_ROLES)}, {stack_args}) AS (date_role, date_sk)",
            *measures,
        )
        .groupBy("date_role", "date_sk")
        .agg(*sum_columns(*measures))
    )
    levels = {
        f"{level}_number": col(level).cast("int")
        for level in ("year", "quarter", "month", "day")
    }
    # Safe to broadcast: the date dimension has one row per day regardless of data volume.
    base_cells = daily_totals.join(broadcast(star.calendar()), "date_sk").withColumns(
        levels
    )
    amount_aggs = (total("revenue").alias("revenue"), total("freight").alias("freight"))
    subtotals = rollup(
        base_cells,
        ["date_role"],
        list(levels),
        *sum_columns("line_count", "order_count"),
        *amount_aggs,
    )
    return subtotals.fillna(TOTAL_LEVEL, list(levels))


def rollup_clock_roles(
    spark: SparkSession, folder: str, period: Period = ALL_TIME
) -> DataFrame:
    """Roll up line count and revenue by hour, minute and second for each time role.

    Missing times have the same time key as midnight, so they are filtered out by date key.
    """
    stack_args = ", ".join(
        f"'{role}', {role}_date_fk, {role}_time_fk - 1" for role in ORDER_ROLES
    )
    totals_by_second = (
        open_star(spark, folder)
        .lines(period=period)
        .selectExpr(
            f"stack({len(ORDER_ROLES)}, {stack_args}) AS (time_role, date_sk, second_of_day)",
            "price",
        )
        .filter(col("date_sk") != MISSING_DATE_KEY)
        .groupBy("time_role", "second_of_day")
        .agg(count("*").alias("line_count"), F.sum("price").alias("revenue"))
    )
    levels = {
        "hour_number": expr("int(second_of_day div 3600)"),
        "minute_number": expr("int(second_of_day div 60) % 60"),
        "second_number": expr("second_of_day % 60"),
    }
    measures = (*sum_columns("line_count"), total("revenue").alias("revenue"))
    subtotals = rollup(
        totals_by_second.withColumns(levels), ["time_role"], list(levels), *measures
    )
    return subtotals.fillna(TOTAL_LEVEL, list(levels))


def rollup_geography(
    spark: SparkSession, folder: str, period: Period = ALL_TIME
) -> DataFrame:
    """Roll up revenue by state and city for customers and sellers, with each row's percentage of its parent."""
    columns_by_side = {
        side: (f"{side}_id", f"{side}_state", f"{side}_city")
        for side in ("customer", "seller")
    }
    stack_args = ", ".join(
        f"'{side}', {', '.join(columns)}" for side, columns in columns_by_side.items()
    )
    member_totals = (
        open_star(spark, folder)
        .lines(*columns_by_side["customer"], *columns_by_side["seller"], period=period)
        .selectExpr(
            f"stack(2, {stack_args}) AS (side, member, state_name, city_name)", "price"
        )
        .fillna(UNKNOWN, ["state_name", "city_name"])
        .groupBy("side", "member", "state_name", "city_name")
        .agg(count("*").alias("line_count"), F.sum("price").alias("revenue"))
    )
    subtotals = checkpoint(
        rollup(
            member_totals,
            ["side"],
            ["state_name", "city_name"],
            expr(
                "elt(grouping(state_name) + grouping(city_name) + 1, 'city', 'state', 'total') AS geo_level"
            ),
            F.sum("line_count").alias("line_count"),
            count_distinct("member").alias("member_count"),
            total("revenue").alias("revenue"),
        ).fillna(TOTAL_LABEL, ["state_name", "city_name"])
    )
    parents = subtotals.filter("geo_level != 'city'").selectExpr(
        "side",
        "geo_level AS parent_level",
        "state_name AS parent_state",
        "revenue AS parent_revenue",
    )
    children = subtotals.selectExpr(
        "*",
        "CASE geo_level WHEN 'city' THEN 'state' WHEN 'state' THEN 'total' END AS parent_level",
        f"IF(geo_level = 'city', state_name, '{TOTAL_LABEL}') AS parent_state",
    )
    joined_df = children.join(parents, ["side", "parent_level", "parent_state"], "left")
    geo_cols = ("side", "geo_level", "state_name", "city_name")
    percent_of_parent = percent("revenue", "parent_revenue").alias("percent_of_parent")
    return joined_df.select(
        *geo_cols, "line_count", "member_count", "revenue", percent_of_parent
    )
