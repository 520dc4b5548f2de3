"""Sales jobs: ingest and quarantine, merges, daily totals, calendar views and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import DEFAULT_AS_OF, as_date, iso_weekday, ntz_literal
from marquee.operators import sales as S
from marquee.operators.calendar import calendar_bounds, sales_on_calendar
from marquee.operators.common import null_safe_join
from marquee.operators.series import (
    approx_quantiles, daily_series, infer_step, scoring_window, series_gaps,
    to_model_rows, training_window)
from marquee.session import checkpointed, new_run_dir
from marquee.sources.declared import DeclaredTable
from marquee.sources.keyed import KeyedTable
from marquee.sources.tables import SCHEMAS, read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_sales")


def _cinemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cinemas")


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean sales table as a lazy plan over the raw settlements."""
    clean, _ = S.ingest(_raw(spark, data_dir), _cinemas(spark, data_dir))
    return clean


def sales_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """The stored sales, valid and quarantined, which are changed in place by sale_id."""
    return KeyedTable(spark, table_dir, "sale_id")


def store_ingest(spark: SparkSession, raw: DataFrame, cinemas: DataFrame, table_dir: str) -> str:
    """Clean ``raw`` and commit valid and quarantined sales as one version, in one write."""
    checked = S.validate(S.latest_versions(S.settlements(raw), size=raw.count()), cinemas)
    return sales_table(spark, table_dir).replace(S.stored_rows(checked))


def stored_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean sales of the current snapshot."""
    return sales_table(spark, table_dir).read().filter("part = 'clean'").select(*S.RAW_COLUMNS)


def stored_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantined sales of the current snapshot, each with the first check it failed."""
    return (sales_table(spark, table_dir).read().filter("part = 'quarantine'")
            .select("sale_id", "reason", F.col("ticket_type").alias("raw_ticket_type"), "loaded_at"))


def sales_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw till settlements into the clean sales table (latest version per
    sale, validated); rejected sales go to the quarantine part of the same snapshot.

    Rerunning writes a new, identical snapshot; a run stopped before its
    commit leaves the previous snapshot current, so nothing is lost or doubled.
    """
    out_dir = out_dir or new_run_dir(spark, "sales")
    store_ingest(spark, _raw(spark, data_dir), _cinemas(spark, data_dir), out_dir)
    return stored_sales(spark, out_dir)


def sales_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantined sales of an ingest, each with the first check it failed."""
    out_dir = out_dir or new_run_dir(spark, "sales")
    store_ingest(spark, _raw(spark, data_dir), _cinemas(spark, data_dir), out_dir)
    return stored_rejects(spark, out_dir)


def merge_into_store(spark: SparkSession, table_dir: str, batch: DataFrame, cinemas: DataFrame) -> str | None:
    """Upsert a batch of raw settlements into the stored sales.

    Only the parts of the table that hold a sale of the batch are read, and only those with
    a changed one are written. A batch that changes nothing writes nothing and returns None.
    """
    table = sales_table(spark, table_dir)
    return table.merge(S.changed_sales(table.read(table.parts_of(batch)), batch, cinemas))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of tickets and money per cinema and ticket type."""
    return S.daily_totals(clean_sales(spark, data_dir))


def sales_enriched(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Daily sales on the calendar spine of every cinema; empty and future days keep null measures."""
    return sales_on_calendar(clean_sales(spark, data_dir), _cinemas(spark, data_dir),
                             first_day=first_day, last_day=last_day)


def sales_recent(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days_back: int = 60) -> DataFrame:
    """Enriched sales from ``days_back`` days before ``as_of`` to the end of the calendar."""
    first = as_date(as_of) - dt.timedelta(days=days_back)
    return sales_enriched(spark, data_dir, first_day=first)


def senior_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senior sales summed over all cinemas into one daily series (days without sales absent)."""
    lo, hi = calendar_bounds()
    return daily_series(clean_sales(spark, data_dir), "Senior", lo, hi)


def training_rows(raw: DataFrame, cinemas: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The training window of the sales in ``raw``, with calendar features."""
    lo, hi = training_window(as_of)
    return to_model_rows(sales_on_calendar(S.ingest(raw, cinemas)[0], cinemas, first_day=lo, last_day=hi))


def training_set(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Training window: two years up to thirty days before ``as_of``, with calendar features."""
    return training_rows(_raw(spark, data_dir), _cinemas(spark, data_dir), as_of)


def scoring_set(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scoring window right after the training window: ``as_of`` - 29 to ``as_of`` + 30 days."""
    lo, hi = scoring_window(as_of)
    return to_model_rows(sales_enriched(spark, data_dir, first_day=lo, last_day=hi))


def model_windows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF):
    """The training and scoring windows cut from one enriched frame.

    The frame spans both windows and is checkpointed once, so a job that
    fits on one and scores the other cleans the raw settlements a single
    time, and its later steps restart from the stored windows, not from raw.
    Returns (enriched frame over both windows, training rows, scoring rows).
    """
    t_lo, t_hi = training_window(as_of)
    s_lo, s_hi = scoring_window(as_of)
    both = checkpointed(sales_enriched(spark, data_dir, first_day=min(t_lo, s_lo), last_day=max(t_hi, s_hi)))
    train = to_model_rows(both.filter(F.col("date_value").between(F.lit(t_lo), F.lit(t_hi))))
    score = to_model_rows(both.filter(F.col("date_value").between(F.lit(s_lo), F.lit(s_hi))))
    return both, train, score


def latest_training_rows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` most recent training rows (ties by cinema, then ticket type): a top-k preview."""
    return (training_set(spark, data_dir, as_of)
            .orderBy(F.col("ml_date_point").desc(), F.col("cinema_id").asc(),
                     F.col("ticket_type").asc())
            .limit(k))


def sales_as_known_at(spark: SparkSession, data_dir: str,
                      cutoff=dt.datetime(2024, 7, 1)) -> DataFrame:
    """The clean sales table as it stood before ``cutoff`` (a load time)."""
    raw = _raw(spark, data_dir).filter(F.col("loaded_at") < ntz_literal(cutoff))
    clean, _ = S.ingest(raw, _cinemas(spark, data_dir))
    return clean


def _cutoff(day_col: str, days: int = 2):
    return F.date_add(F.col(day_col), days).cast("timestamp_ntz")


def sales_restatement(spark: SparkSession, data_dir: str, settle_days: int = 2) -> DataFrame:
    """Daily totals that changed after first being reported.

    The first figures of a day d count, for each sale, the version that was
    current at d + ``settle_days`` (loaded before the cutoff and not yet
    superseded); the final figures count the latest version. Both come from
    one pass over the distinct loads and one aggregation by day key.
    """
    versions = S.load_versions(_raw(spark, data_dir))
    checked = S.validate(versions, _cinemas(spark, data_dir))
    cut = _cutoff("ticket_date", settle_days)
    valid = F.col("reason").isNull()
    first = valid & (F.col("loaded_at") < cut) & (
        F.col("next_loaded_at").isNull() | (F.col("next_loaded_at") >= cut))
    final = valid & F.col("next_loaded_at").isNull()
    late = final & (F.col("loaded_at") >= cut)
    q = F.col("qty").cast("bigint")
    agg = (checked.filter(first | final)
           .groupBy("cinema_id", F.col("clean_type").alias("ticket_type"), "ticket_date")
           .agg(F.count(F.when(first, 1)).alias("__nf"),
                F.sum(F.when(first, q)).alias("first_qty"),
                F.sum(F.when(first, F.col("total_amount"))).alias("first_amount"),
                F.count(F.when(final, 1)).alias("__nl"),
                F.sum(F.when(final, q)).alias("final_qty"),
                F.sum(F.when(final, F.col("total_amount"))).alias("final_amount"),
                F.count(F.when(late, 1)).alias("late_sales")))
    out = agg.select(
        "cinema_id", "ticket_type", "ticket_date",
        F.when(F.col("__nf") > 0, F.col("first_qty")).alias("first_qty"),
        F.when(F.col("__nl") > 0, F.col("final_qty")).alias("final_qty"),
        F.when(F.col("__nf") > 0, F.col("first_amount")).alias("first_amount"),
        F.when(F.col("__nl") > 0, F.col("final_amount")).alias("final_amount"),
        "late_sales")
    return out.filter(~F.col("first_qty").eqNullSafe(F.col("final_qty"))
                      | ~F.col("first_amount").eqNullSafe(F.col("final_amount")))


def sales_quality_report(spark: SparkSession, data_dir: str, settle_days: int = 2) -> DataFrame:
    """Per raw cinema_id (null included): raw rows, repeats, late rows, sales, corrections, rejects."""
    raw = S.settlements(_raw(spark, data_dir))
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__mult"))
    is_late = F.col("ticket_date").isNotNull() & (F.col("loaded_at") >= _cutoff("ticket_date", settle_days))
    rows = (distinct.groupBy("cinema_id")
            .agg(F.sum("__mult").alias("raw_rows"),
                 F.sum(F.col("__mult") - 1).alias("repeated_rows"),
                 F.sum(F.when(is_late, F.col("__mult")).otherwise(0)).alias("late_rows")))
    per_sale = S.latest_versions(distinct.drop("__mult"), F.count_distinct("loaded_at").alias("__loads"),
                                 size=_raw(spark, data_dir).count())
    checked = S.validate(per_sale, _cinemas(spark, data_dir))
    sales = (checked.groupBy("cinema_id")
             .agg(F.count(F.lit(1)).alias("sales"),
                  F.count(F.when(F.col("__loads") > 1, 1)).alias("corrected_sales"),
                  F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_sales")))
    out = null_safe_join(rows, sales, ["cinema_id"], "left")
    return out.select("cinema_id", "raw_rows", "repeated_rows", "late_rows",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("sales", "corrected_sales", "rejected_sales")])


def holiday_uplift(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekend and school-holiday effects: mean chain-wide daily quantity per ticket type
    and (holiday, weekend) cell, relative to term weekdays."""
    from marquee.functions.dates import holiday_flag
    lo, hi = calendar_bounds()
    hi = min(hi, as_date(as_of) - dt.timedelta(days=1))
    clean = clean_sales(spark, data_dir).filter(F.col("ticket_date").between(F.lit(lo), F.lit(hi)))
    chain = (clean.groupBy("ticket_type", "ticket_date")
             .agg(F.sum(F.col("qty").cast("bigint")).alias("__total")))
    cells = (chain.select("ticket_type", holiday_flag(F.col("ticket_date")).alias("is_school_holiday_week"),
                          iso_weekday(F.col("ticket_date")).isin(6, 7).alias("weekend"), "__total")
             .groupBy("ticket_type", "is_school_holiday_week", "weekend")
             .agg(F.count(F.lit(1)).alias("n_days"), F.avg("__total").alias("mean_qty")))
    base = (cells.filter((F.col("is_school_holiday_week") == 0) & ~F.col("weekend"))
            .select("ticket_type", F.col("mean_qty").alias("__base")))
    out = cells.join(base, "ticket_type", "left")
    return out.select("ticket_type", "is_school_holiday_week", "weekend", "n_days", "mean_qty",
                      F.when(F.col("__base") != 0, F.col("mean_qty") / F.col("__base")).alias("uplift"))


def sales_monthly_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tickets and revenue per region and ticket type.

    Sales are summed to (cinema, month, type) before the join to the cinema
    list, so the join sees one row per cinema and month, not per sale.
    """
    clean = clean_sales(spark, data_dir)
    per_cinema = (clean.groupBy("cinema_id", F.trunc("ticket_date", "month").alias("month"), "ticket_type")
                  .agg(F.sum(F.col("qty").cast("bigint")).alias("qty"),
                       F.sum("total_amount").alias("total_amount")))
    regions = _cinemas(spark, data_dir).select("cinema_id", "region")
    return (per_cinema.join(regions, "cinema_id", "left")
            .groupBy("region", "month", "ticket_type")
            .agg(F.sum("qty").alias("qty"),
                 F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"),
                 F.count(F.lit(1)).alias("n_cinemas")))


def load_declared(table: DeclaredTable, rows: DataFrame, name: str) -> DataFrame:
    """Load ``rows`` into ``table``, and report for each column its nulls and whether the load was stored."""
    nulls, accepted = table.load(rows)
    stored = table.read().count() if table.exists() else 0
    return rows.sparkSession.createDataFrame(
        [(name, column, n, accepted, stored) for column, n in nulls.items()],
        "load_name string, column_name string, null_rows bigint, accepted boolean, stored_rows bigint")


def declared_sales_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load clean, then raw sales into a table whose columns are all required; the raw load is refused whole."""
    table = DeclaredTable(spark, out_dir or new_run_dir(spark, "declared-sales"), SCHEMAS["ticket_sales"])
    return load_declared(table, clean_sales(spark, data_dir), "clean").unionByName(load_declared(table, _raw(spark, data_dir), "raw"))


SERIES = ["cinema_id", "ticket_type"]


def series_gaps_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gaps in each training series: missing days, longest missing run, first and last observed day."""
    return series_gaps(training_set(spark, data_dir, as_of), SERIES)


def forecast_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each series' time step (most common gap in days) from its daily sales."""
    return infer_step(daily_sales(spark, data_dir), SERIES)


def series_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of daily quantity per series."""
    return approx_quantiles(daily_sales(spark, data_dir), SERIES)


def sales_price_per_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per ticket by cinema, ticket type and month, with refund counts.

    A price that moves from month to month, or a month dominated by refunds,
    shows up here before it distorts forecasts of ticket counts.
    """
    clean = clean_sales(spark, data_dir)
    q = F.col("qty").cast("bigint")
    return (clean.groupBy("cinema_id", "ticket_type", F.trunc("ticket_date", "month").alias("month"))
            .agg(F.sum(q).alias("tickets"), F.sum("total_amount").alias("revenue"),
                 F.count(F.when(F.col("qty") < 0, 1)).alias("refunds"))
            .withColumn("price_per_ticket",
                        F.when(F.col("tickets") > 0, F.col("revenue").cast("double") / F.col("tickets"))))
