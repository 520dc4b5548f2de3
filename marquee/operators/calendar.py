"""Calendar spine and the densified (gap-free) daily sales built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import (
    CALENDAR_DAYS, CALENDAR_START, HOLIDAY_WEEKS, TICKET_TYPES, as_date,
    calendar_columns)


def calendar_bounds(start=CALENDAR_START, days: int = CALENDAR_DAYS) -> tuple[dt.date, dt.date]:
    start = as_date(start)
    return start, start + dt.timedelta(days=days - 1)


def calendar_spine(spark: SparkSession, start=CALENDAR_START, days: int = CALENDAR_DAYS,
                   categories=TICKET_TYPES, holiday_weeks=HOLIDAY_WEEKS) -> DataFrame:
    """One row per day and category with the calendar's date parts.

    Built from ``spark.range`` and a generator over the category list, so it
    needs no join; 2,555 days and three ticket types give 7,665 rows.
    """
    start = as_date(start)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days)
            .select(d.alias("date_value"))
            .select("date_value", *calendar_columns(F.col("date_value"), holiday_weeks),
                    F.explode(F.array(*[F.lit(c) for c in categories])).alias("ticket_type")))


def sales_on_calendar(clean: DataFrame, cinemas: DataFrame, start=CALENDAR_START,
                      days: int = CALENDAR_DAYS, first_day=None, last_day=None,
                      categories=TICKET_TYPES, holiday_weeks=HOLIDAY_WEEKS) -> DataFrame:
    """Daily sums of clean sales on the spine of every cinema.

    One row per cinema of ``cinemas``, calendar day and ticket type; ``qty`` and
    ``total_amount`` are null (not zero) where the cinema sold nothing of that
    type that day. ``first_day``/``last_day`` narrow the calendar to a window so
    the spine is generated only where it is needed.

    Instead of joining a cinemas-by-calendar spine to the sales (two large
    shuffled inputs), each cinema row generates its own spine rows with null
    measures, those are unioned with the sales, and one aggregation by
    (cinema, day, type) adds them up: the sales side is combined map-side
    before the single shuffle, and null sums stay null.
    """
    cal_first, cal_last = calendar_bounds(start, days)
    lo = max(cal_first, as_date(first_day)) if first_day is not None else cal_first
    hi = min(cal_last, as_date(last_day)) if last_day is not None else cal_last
    spine = (cinemas.select("cinema_id")
             .select("cinema_id",
                     F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date_value"))
             .select("cinema_id", "date_value",
                     F.explode(F.array(*[F.lit(c) for c in categories])).alias("ticket_type"),
                     F.lit(None).cast("bigint").alias("qty"),
                     F.lit(None).cast("decimal(10,2)").alias("total_amount")))
    facts = (clean.filter(F.col("ticket_date").between(F.lit(lo), F.lit(hi)))
             .select("cinema_id", F.col("ticket_date").alias("date_value"), "ticket_type",
                     F.col("qty").cast("bigint").alias("qty"), "total_amount"))
    summed = (spine.unionByName(facts)
              .groupBy("cinema_id", "date_value", "ticket_type")
              .agg(F.sum("qty").alias("qty"), F.sum("total_amount").alias("total_amount")))
    return summed.select(
        "cinema_id", "qty", "total_amount", "date_value",
        *calendar_columns(F.col("date_value"), holiday_weeks), "ticket_type")
