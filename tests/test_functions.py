"""Edge-case tests for keys, money, dates and contact details, using hand-computed expected values."""

from __future__ import annotations

import calendar
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from salesmart.functions.days import (
    parse_utc_timestamp,
    to_utc_date,
    utc_midnight,
    whole_hours_between,
)
from salesmart.functions.keys import NULL_PLACEHOLDER, surrogate_key
from salesmart.functions.values import to_money, parse_iso_date, valid_qty_or_null
from salesmart.plans.core_tables import DIM_DATE
from salesmart.plans.dates import build_date_dimension
from salesmart.storage.drift import find_drift
from salesmart.storage.scratch import create_local_dataframe
from tests.comparing import md5, collect_dicts


def assert_maps(spark, column_fn, data_type, cases):
    input_df = create_local_dataframe(
        spark, [(value,) for value, _ in cases], f"given {data_type}"
    )
    actual = [
        row["result"]
        for row in collect_dicts(input_df.select(column_fn("given").alias("result")))
    ]
    assert actual == [expected for _, expected in cases]


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    cases = [
        ("é@x", md5("7-é@x")),
        ("", md5("7-")),
        (None, md5(f"7-{NULL_PLACEHOLDER}")),
    ]
    assert_maps(spark, lambda email: surrogate_key(lit(7), email), "string", cases)


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(spark):
    valid_cases = [
        ("2024-02-29", date(2024, 2, 29)),
        ("0001-01-01", date.min),
        ("9999-12-31", date.max),
    ]
    invalid_inputs = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-05",
        "20240105",
        "2024-01-05 ",
        "2024-01-05\n",
        "２０２４-01-05",
        "",
    ]
    assert_maps(
        spark,
        parse_iso_date,
        "string",
        valid_cases + [(text, None) for text in [*invalid_inputs, None]],
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_quantity_is_null_on_int32_overflow(spark):
    cases = [
        (2**31 - 1, 2**31 - 1),
        (-(2**31), -(2**31)),
        (2**31, None),
        (4006381333931, None),
        (None, None),
    ]
    assert_maps(spark, valid_qty_or_null, "bigint", cases)


@pytest.mark.usefixtures("either_ansi_mode")
def test_to_money_rounds_decimal_ties_away_from_zero(spark):
    rounded = {
        2.0005: "2.001",
        1.0005: "1.001",
        -2.0005: "-2.001",
        4.800000000000001: "4.8",
        0.0004: "0",
    }
    cases = [(amount, Decimal(text)) for amount, text in rounded.items()] + [
        (1e15 - 1, Decimal(10**15 - 1))
    ]
    invalid_inputs = [1e15, -1e15, float("nan"), float("inf"), None]
    assert_maps(
        spark, to_money, "double", cases + [(amount, None) for amount in invalid_inputs]
    )


def test_date_and_hour_functions_use_utc_regardless_of_session_timezone(spark):
    date_cases = [
        (parse_utc_timestamp("2024-03-31T23:59:59"), date(2024, 3, 31)),
        (parse_utc_timestamp("1969-12-31T23:59:59.5"), date(1969, 12, 31)),
    ]
    assert_maps(spark, to_utc_date, "timestamp", date_cases)
    assert_maps(
        spark,
        utc_midnight,
        "date",
        [(date(2024, 4, 7), parse_utc_timestamp("2024-04-07"))],
    )
    hour_cases = [
        (parse_utc_timestamp("2024-04-08"), 48),
        (parse_utc_timestamp("2024-04-06T01:59:59"), 1),
    ]
    assert_maps(
        spark,
        lambda end: whole_hours_between(lit(parse_utc_timestamp("2024-04-06")), end),
        "timestamp",
        hour_cases,
    )


def test_date_dimension_matches_standard_library_for_every_date(spark):
    dim_date_df = build_date_dimension(spark)
    assert find_drift(DIM_DATE.schema, dim_date_df.schema) == []
    rows = collect_dicts(dim_date_df)
    assert [row["date_value"] for row in rows] == [
        date(2015, 1, 1) + timedelta(days) for days in range(5843)
    ]
    for row in rows:
        day = row["date_value"]
        iso_year, iso_week, iso_day = day.isocalendar()
        quarter = (day.month + 2) // 3
        quarter_start = date(day.year, quarter * 3 - 2, 1)
        assert row == {
            "date_key": int(f"{day:%Y%m%d}"),
            "date_value": day,
            "day_of_year": int(f"{day:%j}"),
            "week_key": iso_year * 100 + iso_week,
            "week_of_year": iso_week,
            "day_of_week": iso_day % 7,
            "iso_day_of_week": iso_day,
            "day_name": f"{day:%A}",
            "first_day_of_week": date.fromisocalendar(iso_year, iso_week, 1),
            "last_day_of_week": date.fromisocalendar(iso_year, iso_week, 7),
            "month_key": f"{day:%Y%m}",
            "month_of_year": day.month,
            "day_of_month": day.day,
            "month_name_short": f"{day:%b}",
            "month_name": f"{day:%B}",
            "first_day_of_month": day.replace(day=1),
            "last_day_of_month": day.replace(
                day=calendar.monthrange(day.year, day.month)[1]
            ),
            "quarter_key": day.year * 10 + quarter,
            "quarter_of_year": quarter,
            "day_of_quarter": (day - quarter_start).days + 1,
            "quarter_desc_short": f"Q{quarter}",
            "quarter_desc": f"Quarter {quarter}",
            "first_day_of_quarter": quarter_start,
            "last_day_of_quarter": date(
                day.year, quarter * 3, calendar.monthrange(day.year, quarter * 3)[1]
            ),
            "year_key": day.year,
            "first_day_of_year": date(day.year, 1, 1),
            "last_day_of_year": date(day.year, 12, 31),
            "ordinal_weekday_of_month": (day.day + 6) // 7,
        }
