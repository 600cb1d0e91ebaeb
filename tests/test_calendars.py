from datetime import date, datetime, timedelta

from starmart.functions import dates
from starmart.reports.selections import headline_kpis
from starmart.warehouse.calendars import calendar_days, clock_seconds
from tests.exports import order, write_sample_export

FIXED_HOLIDAYS = {
    (1, 1): "New Year's Day",
    (2, 14): "Valentine's Day",
    (7, 4): "Independence Day",
    (10, 31): "Halloween",
    (12, 25): "Christmas Day",
}
SENTINEL_ROW = (
    -1,
    date(1900, 1, 1),
    "01",
    "1st",
    "N/A",
    0,
    0,
    0,
    0,
    "01",
    "N/A",
    0,
    "N/A",
    "1900",
    "N/A",
    None,
)


def expected_day(day: date) -> tuple:
    year_to_date = [
        day - timedelta(offset) for offset in range(day.timetuple().tm_yday)
    ]
    month_to_date = year_to_date[: day.day]
    weekday_occurrence = sum(
        other.weekday() == day.weekday() for other in month_to_date
    )
    is_thanksgiving = (day.month, f"{day:%A}", weekday_occurrence) == (
        11,
        "Thursday",
        4,
    )
    quarter = (day.month + 2) // 3
    return (
        int(f"{day:%Y%m%d}"),
        day,
        f"{day:%d}",
        f"{day.day}{'th' if 10 < day.day < 14 else {1: 'st', 2: 'nd', 3: 'rd'}.get(day.day % 10, 'th')}",
        f"{day:%A}",
        weekday_occurrence,
        len(year_to_date),
        1 + sum(other.isoweekday() == 7 for other in year_to_date[:-1]),
        1 + sum(other.isoweekday() == 7 for other in month_to_date[:-1]),
        f"{day:%m}",
        f"{day:%B}",
        quarter,
        ["First", "Second", "Third", "Fourth"][quarter - 1],
        f"{day:%Y}",
        f"{day:%m/%d/%Y}",
        (
            "Thanksgiving Day"
            if is_thanksgiving
            else FIXED_HOLIDAYS.get((day.month, day.day))
        ),
    )


def test_date_dimension_matches_standard_library(spark):
    sentinel, *days = map(tuple, calendar_days(spark).orderBy("date_sk").collect())
    assert days == [
        expected_day(date(2015, 1, 1) + timedelta(offset)) for offset in range(3653)
    ]
    assert sentinel == SENTINEL_ROW


def test_date_range_and_holidays_are_configurable(spark):
    calendar_df = calendar_days(
        spark,
        (date(2030, 9, 6), date(2030, 9, 8)),
        {"Founding Day": "month = '09' AND day = '07'"},
    )
    holidays = dict(calendar_df.select("date_sk", "holiday_name").collect())
    assert holidays == {-1: None, 20300906: None, 20300907: "Founding Day"}


def test_time_dimension_matches_standard_library(spark):
    formats = {
        "time": "%H:%M:%S",
        "hour": "%I",
        "military_hour": "%H",
        "minute": "%M",
        "second": "%S",
        "am_pm": "%p",
        "standard_time": "%I:%M:%S %p",
    }
    timestamps = (datetime.min + timedelta(seconds=second) for second in range(86_400))
    expected = [
        (key, *map(timestamp.strftime, formats.values()))
        for key, timestamp in enumerate(timestamps, 1)
    ]
    assert clock_seconds(spark).select("time_sk", *formats).collect() == expected


def test_date_and_time_keys_at_boundaries(spark):
    expected = {
        None: (-1, 1),
        "2014-12-31 23:59:59.999999": (None, 86_400),
        "2015-01-01 00:00:00": (20150101, 1),
        "2023-03-12 02:30:00.9": (20230312, 9001),
        "2024-12-31 23:59:59.999999": (20241231, 86_400),
        "2025-01-01 00:00:00": (None, 1),
        "1969-12-31 23:59:59.5": (None, 86_400),
        "1500-02-28 13:05:09": (None, 47_110),
    }
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    timestamps_df = input_df.selectExpr("*", "text::timestamp_ntz AS t")
    keys = timestamps_df.select(
        "text", dates.date_key("t"), dates.time_key("t")
    ).collect()
    assert {text: (date_key, time_key) for text, date_key, time_key in keys} == expected


def test_extended_calendar_includes_later_orders(spark, tmp_path, configure):
    source_dir = write_sample_export(
        tmp_path, [order("a", "2024-12-31"), order("b", "2026-05-01")]
    )
    assert headline_kpis(spark, source_dir).first().total_orders == 1
    configure({"spark.starmart.calendar.end": "2030-01-01"})
    assert headline_kpis(spark, source_dir).first().total_orders == 2
