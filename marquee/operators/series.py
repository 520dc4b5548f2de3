"""Time-series preparation: single series, training and scoring windows, profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import CALENDAR_PART_NAMES, DEFAULT_AS_OF, as_date
from marquee.operators.common import null_safe_join


def years_before(day: dt.date, years: int) -> dt.date:
    try:
        return day.replace(year=day.year - years)
    except ValueError:  # 29 February in a year without one
        return day.replace(year=day.year - years, day=28)


def training_window(as_of=DEFAULT_AS_OF, years: int = 2, holdout_days: int = 30) -> tuple[dt.date, dt.date]:
    """From ``as_of`` minus ``years`` to ``as_of`` minus ``holdout_days``, both inclusive."""
    as_of = as_date(as_of)
    return years_before(as_of, years), as_of - dt.timedelta(days=holdout_days)


def scoring_window(as_of=DEFAULT_AS_OF, holdout_days: int = 30, ahead_days: int = 30) -> tuple[dt.date, dt.date]:
    """The days after the training window: ``as_of`` minus 29 to ``as_of`` plus 30 by default."""
    as_of = as_date(as_of)
    return as_of - dt.timedelta(days=holdout_days - 1), as_of + dt.timedelta(days=ahead_days)


def to_model_rows(enriched: DataFrame) -> DataFrame:
    """Enriched sales in the layout forecasters take: timestamp, keys, target, calendar features."""
    return enriched.select(
        F.col("date_value").cast("timestamp_ntz").alias("ml_date_point"),
        "cinema_id", "qty", *CALENDAR_PART_NAMES, "ticket_type")


def daily_series(clean: DataFrame, ticket_type: str | None, first_day, last_day) -> DataFrame:
    """One daily series of summed quantity over all cinemas, optionally for one type.

    Days without a sale are absent, not zero.
    """
    rows = clean.filter(F.col("ticket_date").between(F.lit(as_date(first_day)),
                                                     F.lit(as_date(last_day))))
    if ticket_type is not None:
        rows = rows.filter(F.col("ticket_type") == ticket_type)
    return (rows.groupBy("ticket_date")
            .agg(F.sum(F.col("qty").cast("bigint")).alias("qty"))
            .select(F.col("ticket_date").cast("timestamp_ntz").alias("ml_date_point"), "qty"))


def series_gaps(rows: DataFrame, series_cols: list[str], ts_col: str = "ml_date_point",
                target: str = "qty") -> DataFrame:
    """Per series: days, missing days, the longest run of missing days, first and last observed day.

    A run of missing days is keyed by the last observed day before it (a
    running max over the series' days), so one window and one aggregation
    measure every run; a series' rows are bounded by the days in its window.
    """
    day = F.to_date(F.col(ts_col))
    marked = rows.select(*series_cols, day.alias("__day"), F.col(target).alias("__y")) \
        .withColumn("__prev_obs", F.max(F.when(F.col("__y").isNotNull(), F.col("__day"))).over(
            Window.partitionBy(*series_cols).orderBy("__day")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = (marked.filter(F.col("__y").isNull())
            .groupBy(*series_cols, "__prev_obs").agg(F.count(F.lit(1)).alias("__run"))
            .groupBy(*series_cols).agg(F.max("__run").cast("int").alias("longest_gap")))
    profile = (marked.groupBy(*series_cols)
               .agg(F.count(F.lit(1)).alias("n_days"),
                    F.count(F.when(F.col("__y").isNull(), 1)).alias("n_missing"),
                    F.min(F.when(F.col("__y").isNotNull(), F.col("__day"))).alias("first_day"),
                    F.max(F.when(F.col("__y").isNotNull(), F.col("__day"))).alias("last_day")))
    out = null_safe_join(profile, runs, series_cols, "left")
    return out.select(*series_cols, "n_days", "n_missing",
                      F.coalesce("longest_gap", F.lit(0)).cast("int").alias("longest_gap"),
                      "first_day", "last_day")


def infer_step(daily: DataFrame, series_cols: list[str], day_col: str = "ticket_date") -> DataFrame:
    """Most common gap in days between consecutive days of each series (ties to the smaller gap).

    The window runs over one series' distinct days, which the daily grain bounds.
    """
    w = Window.partitionBy(*series_cols).orderBy(day_col)
    gaps = daily.select(*series_cols, day_col).withColumn(
        "__gap", F.datediff(F.col(day_col), F.lag(day_col).over(w)))
    counts = (gaps.filter(F.col("__gap").isNotNull())
              .groupBy(*series_cols, "__gap").agg(F.count(F.lit(1)).alias("__n")))
    best = (counts.groupBy(*series_cols)
            .agg(F.max(F.struct(F.col("__n"), (-F.col("__gap")).alias("__neg"))).alias("__b"))
            .select(*series_cols, (-F.col("__b.__neg")).cast("int").alias("step_days")))
    sizes = daily.groupBy(*series_cols).agg(F.count(F.lit(1)).alias("n_days"))
    return null_safe_join(sizes, best, series_cols, "left").select(
        *series_cols, "step_days", "n_days")


def approx_quantiles(daily: DataFrame, series_cols: list[str], value: str = "qty",
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per series with a mergeable sketch."""
    q = F.percentile_approx(value, [0.5, 0.95], accuracy)
    return (daily.groupBy(*series_cols)
            .agg(F.count(F.lit(1)).alias("n_days"), q.alias("__q"))
            .select(*series_cols, "n_days",
                    F.col("__q")[0].cast("bigint").alias("p50_qty"),
                    F.col("__q")[1].cast("bigint").alias("p95_qty")))
