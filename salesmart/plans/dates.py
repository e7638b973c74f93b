"""The date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    date_add,
    date_format,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    format_string,
    lit,
    month,
    quarter,
    trunc,
    weekday,
    weekofyear,
    year,
)

from salesmart.functions.days import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    date_key,
    quarter_key,
    week_key,
)


def generate_calendar_days(
    spark: SparkSession,
    start_date: date = CALENDAR_START_DATE,
    end_date: date = CALENDAR_END_DATE,
) -> DataFrame:
    """Generate one `date_value` row per day from `start_date` to `end_date`, inclusive."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date_value")
    )


def build_date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START_DATE,
    end_date: date = CALENDAR_END_DATE,
) -> DataFrame:
    """Build the date dimension: one row per day with ISO week, month, quarter and year attributes."""
    return with_date_attributes(generate_calendar_days(spark, start_date, end_date))


def with_date_attributes(dates_df: DataFrame) -> DataFrame:
    """Derive the date dimension's columns for each `date_value`."""
    return dates_df.select(
        *[
            value.alias(name)
            for name, value in _date_attributes(col("date_value")).items()
        ]
    )


def _date_attributes(day: Column) -> dict[str, Column]:
    """Return the dimension's column expressions, derived only from `day`. `day_of_week` starts at 0 for Sunday."""
    week_start, month_start, quarter_start, year_start = (
        trunc(day, unit) for unit in ("week", "month", "quarter", "year")
    )
    return {
        "date_key": date_key(day),
        "date_value": day,
        "day_of_year": dayofyear(day).cast("long"),
        "week_key": week_key(day),
        "week_of_year": weekofyear(day).cast("long"),
        "day_of_week": (dayofweek(day) - 1).cast("long"),
        "iso_day_of_week": (weekday(day) + 1).cast("long"),
        "day_name": date_format(day, "EEEE"),
        "first_day_of_week": week_start,
        "last_day_of_week": date_add(week_start, 6),
        "month_key": date_format(day, "yyyyMM"),
        "month_of_year": month(day).cast("long"),
        "day_of_month": dayofmonth(day).cast("long"),
        "month_name_short": date_format(day, "MMM"),
        "month_name": date_format(day, "MMMM"),
        "first_day_of_month": month_start,
        "last_day_of_month": _last_day(month_start, months=1),
        "quarter_key": quarter_key(day),
        "quarter_of_year": quarter(day).cast("long"),
        "day_of_quarter": datediff(day, quarter_start) + 1,
        "quarter_desc_short": format_string("Q%d", quarter(day)),
        "quarter_desc": format_string("Quarter %d", quarter(day)),
        "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": _last_day(quarter_start, months=3),
        "year_key": year(day),
        "first_day_of_year": year_start,
        "last_day_of_year": _last_day(year_start, months=12),
        "ordinal_weekday_of_month": ceil(dayofmonth(day) / 7),
    }


def _last_day(period_start: Column, months: int) -> Column:
    return date_sub(add_months(period_start, months), 1)
