"""Calendar expressions: date parts, ISO weeks and the school-holiday flag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO week numbers that count as school-holiday weeks in the cinema calendar.
HOLIDAY_WEEKS = (8, 9, 14, 15, 16, 17, 22, 23, 31, 32, 33, 34, 35, 36, 44, 45, 51, 52, 53)

# The calendar runs for this many days from its first day.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_DAYS = 2555

# Ticket types in the calendar, one calendar row per day and type.
TICKET_TYPES = ("Adult", "Child", "Senior")

DEFAULT_AS_OF = dt.date(2025, 3, 1)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def iso_weekday(d: Column) -> Column:
    """ISO day of the week: Monday is 1, Sunday is 7."""
    return (F.weekday(d) + 1).cast("int")


def holiday_flag(d: Column, weeks=HOLIDAY_WEEKS) -> Column:
    return F.when(F.weekofyear(d).isin(*weeks), 1).otherwise(0).cast("int")


def calendar_columns(d: Column, weeks=HOLIDAY_WEEKS) -> list[Column]:
    """The calendar's date parts, in table order, for a date column."""
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.monthname(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        iso_weekday(d).alias("day_of_week"),
        F.dayname(d).alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofyear(d).alias("day_of_year"),
        holiday_flag(d, weeks).alias("is_school_holiday_week"),
    ]


CALENDAR_PART_NAMES = (
    "year", "month", "month_name", "day_of_month", "day_of_week", "day_name",
    "week_of_year", "day_of_year", "is_school_holiday_week")


def ntz_literal(value) -> Column:
    """A timestamp-without-time-zone literal that reads the same in every session time zone."""
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
