"""Generated date and time dimensions: one row per day, and one per second of the day."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, when

from starmart.functions.dates import (
    MISSING_DATE_KEY,
    SECONDS_PER_DAY,
    SENTINEL_TIMESTAMP,
    get_calendar_range,
)

# Maps each holiday name to a SQL predicate on the date dimension's attributes.
HOLIDAYS = {
    "New Year's Day": "month = '01' AND day = '01'",
    "Valentine's Day": "month = '02' AND day = '14'",
    "Independence Day": "month = '07' AND day = '04'",
    "Halloween": "month = '10' AND day = '31'",
    "Thanksgiving Day": "month = '11' AND weekday = 'Thursday' AND weekday_in_month = 4",
    "Christmas Day": "month = '12' AND day = '25'",
}

# Attributes of the sentinel member that fact rows reference when their date is missing.
SENTINEL_DAY = {
    "date_sk": MISSING_DATE_KEY,
    "date": SENTINEL_TIMESTAMP.date(),
    "day": "01",
    "day_suffix": "1st",
    "weekday": "N/A",
    "weekday_in_month": 0,
    "day_of_year": 0,
    "week_of_year": 0,
    "week_of_month": 0,
    "month": "01",
    "month_name": "N/A",
    "quarter": 0,
    "quarter_name": "N/A",
    "year": "1900",
    "standard_date": "N/A",
}


def _build_week_number_expr(period: str) -> str:
    """Build SQL for the week of a year or month. Weeks start on Sunday, and week 1 contains the first day."""
    first_day = f"trunc(date, '{period}')"
    return f"smallint((datediff(date, {first_day}) + dayofweek({first_day}) + 6) div 7)"


def calendar_days(
    spark: SparkSession,
    span: tuple[date, date] | None = None,
    holidays: Mapping[str, str] = HOLIDAYS,
) -> DataFrame:
    """Build the date dimension: one row per day in ``[start, end)``, plus the sentinel member."""
    start, end = span or get_calendar_range()
    dates = spark.range(0, (end - start).days, numPartitions=1).selectExpr(
        f"DATE '{start}' + int(id) AS date"
    )
    date_attributes = dates.selectExpr(
        "year(date) * 10000 + month(date) * 100 + day(date) AS date_sk",
        "date",
        "date_format(date, 'dd') AS day",
        """day(date) || CASE WHEN day(date) IN (1, 21, 31) THEN 'st'
                             WHEN day(date) IN (2, 22) THEN 'nd'
                             WHEN day(date) IN (3, 23) THEN 'rd'
                             ELSE 'th' END AS day_suffix""",
        "date_format(date, 'EEEE') AS weekday",
        "smallint((day(date) + 6) div 7) AS weekday_in_month",
        "dayofyear(date) AS day_of_year",
        f"{_build_week_number_expr('year')} AS week_of_year",
        f"{_build_week_number_expr('month')} AS week_of_month",
        "date_format(date, 'MM') AS month",
        "date_format(date, 'MMMM') AS month_name",
        "smallint(quarter(date)) AS quarter",
        "elt(quarter(date), 'First', 'Second', 'Third', 'Fourth') AS quarter_name",
        "date_format(date, 'yyyy') AS year",
        "date_format(date, 'MM/dd/yyyy') AS standard_date",
    )
    holiday_exprs = [
        when(expr(condition), name) for name, condition in holidays.items()
    ]
    sentinel = spark.range(0, 1, numPartitions=1).selectExpr(
        *(
            f"CAST('{SENTINEL_DAY[name]}' AS {dtype}) AS {name}"
            for name, dtype in date_attributes.dtypes
        )
    )
    dim_date = date_attributes.withColumn(
        "holiday_name", coalesce(*holiday_exprs, lit(None).cast("string"))
    )
    return dim_date.unionByName(sentinel, allowMissingColumns=True)


def clock_seconds(spark: SparkSession) -> DataFrame:
    """Build the time dimension: one row per second of the day, with 24-hour and 12-hour labels."""
    time_parts = spark.range(0, SECONDS_PER_DAY, numPartitions=1).selectExpr(
        "int(id + 1) AS time_sk",
        "lpad((id div 3600 + 11) % 12 + 1, 2, '0') AS hour",
        "lpad(id div 3600, 2, '0') AS military_hour",
        "lpad(id div 60 % 60, 2, '0') AS minute",
        "lpad(id % 60, 2, '0') AS second",
        "IF(id < 12 * 3600, 'AM', 'PM') AS am_pm",
    )
    return time_parts.selectExpr(
        "*",
        "concat_ws(':', military_hour, minute, second) AS time",
        "concat_ws(':', hour, minute, second) || ' ' || am_pm AS standard_time",
    )
