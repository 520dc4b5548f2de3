"""Forecasting jobs with the seasonal-mean baseline: fit, score, backtest, store, overlay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import DEFAULT_AS_OF, as_date, iso_weekday
from marquee.functions.stats import central_z
from marquee.operators.common import null_safe_join
from marquee.operators.hierarchy import UNIT, reconcile, roll_up
from marquee.operators.model_store import ModelStore
from marquee.operators.seasonal import (
    fit_seasonal_mean, scored_metrics, fit_table, predict_seasonal_mean, with_single_series)
from marquee.operators.series import training_window
from marquee.plans.sales_jobs import (
    SERIES, model_windows, sales_enriched, scoring_set, senior_series, training_set)
from marquee.session import checkpointed, new_run_dir
from marquee.sources.snapshots import read_snapshot, write_snapshot
from marquee.sources.tables import read_table


def seasonal_mean_fit(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekday means, series mean and residual spread per (cinema, ticket type) series."""
    model = fit_seasonal_mean(training_set(spark, data_dir, as_of), SERIES, on_error="skip")
    return fit_table(model)


def forecast_fit_status(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Which series can be trained and why the others are skipped.

    Fits in skip mode and stores the status table with the model, then returns it.
    """
    model = fit_seasonal_mean(training_set(spark, data_dir, as_of), SERIES, on_error="skip")
    store = ModelStore(spark, out_dir or new_run_dir(spark, "models"))
    store.save("ticket_sales_forecast", model)
    return store.load("ticket_sales_forecast").status


def seasonal_mean_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           coverage: float = 0.95) -> DataFrame:
    """Score the scoring window with the seasonal-mean baseline and central intervals."""
    _, train, score = model_windows(spark, data_dir, as_of)
    model = fit_seasonal_mean(train, SERIES, on_error="skip")
    return predict_seasonal_mean(model, score, coverage)


def forecast_exogenous(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       coverage: float = 0.95) -> DataFrame:
    """Seasonal means refined by the school-holiday flag, falling back to weekday and series means."""
    _, train, score = model_windows(spark, data_dir, as_of)
    model = fit_seasonal_mean(train, SERIES, extra_cols=["is_school_holiday_week"], on_error="skip")
    return predict_seasonal_mean(model, score, coverage)


def sales_anomalies(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, coverage: float = 0.99, min_days: int = 30) -> DataFrame:
    """Recent days on which a series sold more or less than its pattern allows.

    The pattern is the seasonal mean refined by the holiday flag. Series with fewer than
    ``min_days`` observations are left out, since their spread says little, and days without known sales too.
    """
    _, train, score = model_windows(spark, data_dir, as_of)
    model = fit_seasonal_mean(train, SERIES, extra_cols=["is_school_holiday_week"], on_error="skip")
    spread = model.series.where(F.col("n_obs") >= min_days).select(*SERIES, "sigma")
    actual = score.where(F.col("qty").isNotNull()).select(*SERIES, F.col("ml_date_point").alias("ts"), F.col("qty").alias("actual"))
    rows = null_safe_join(null_safe_join(predict_seasonal_mean(model, score, coverage), actual, [*SERIES, "ts"]), spread, SERIES)
    direction = F.when(F.col("actual") > F.col("upper_bound"), "high").when(F.col("actual") < F.col("lower_bound"), "low")
    return rows.withColumn("direction", direction).where(F.col("direction").isNotNull()).select(
        *SERIES, F.to_date("ts").alias("date_value"), "actual", "forecast", "lower_bound", "upper_bound", "direction",
        F.when(F.col("sigma") > 0, (F.col("actual") - F.col("forecast")) / F.col("sigma")).alias("deviation"))


def forecast_hierarchy_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, coverage: float = 0.95,
                           out_dir: str | None = None) -> DataFrame:
    """Daily tickets of every cinema, region and the whole chain, forecast so that the levels add up.

    Each unit is forecast by its own mean for the weekday, in and out of school holidays;
    then the levels are reconciled. Bounds come from each unit's own errors and need not
    add up. A past day without sales counts as zero. The predictions are stored, and read back.
    """
    _, train, score = model_windows(spark, data_dir, as_of)
    regions = read_table(spark, data_dir, "cinemas").select("cinema_id", "region")
    calendar = ["ml_date_point", "day_of_week", "is_school_holiday_week"]
    known = F.col("ml_date_point") < F.lit(as_date(as_of)).cast("timestamp_ntz")
    daily = lambda rows: checkpointed(roll_up(
        rows.withColumn("qty", F.when(known, F.coalesce("qty", F.lit(0)))).join(regions, "cinema_id"), calendar, "qty"))
    train, score = daily(train), daily(score)
    season = ["day_of_week", "is_school_holiday_week"]
    cells = train.groupBy(*UNIT, *season).agg(F.avg("qty").alias("forecast"), F.var_pop("qty").alias("spread"), F.count("*").alias("days"))
    mean = lambda column: F.sum(F.col(column) * F.col("days")) / F.sum("days")
    units = cells.groupBy(*UNIT).agg(mean("spread").alias("variance"), mean("forecast").alias("mean"))
    rows = null_safe_join(null_safe_join(score, units, UNIT), cells.select(*UNIT, *season, "forecast"), [*UNIT, *season], "left")
    forecasts = checkpointed(rows.select(*UNIT, "ml_date_point", "qty", "variance", F.coalesce("forecast", "mean").alias("forecast")))
    rows = null_safe_join(reconcile(forecasts, "ml_date_point"), forecasts.drop("forecast"), [*UNIT, "ml_date_point"])
    half = central_z(coverage) * F.sqrt("variance")
    out_dir = out_dir or new_run_dir(spark, "hierarchy-forecasts")
    write_snapshot(spark, out_dir, {"predictions": rows.select(
        *UNIT, F.to_date("ml_date_point").alias("date_value"), F.col("qty").alias("actual"), "forecast",
        (F.col("forecast") - half).alias("lower_bound"), (F.col("forecast") + half).alias("upper_bound"))})
    return read_snapshot(spark, out_dir, "predictions")


def horizon_rows(series: DataFrame, steps: int, ts_col: str = "ml_date_point") -> DataFrame:
    """``steps`` future timestamps, one day apart, after the last timestamp of a series."""
    last = series.agg(F.max(ts_col).alias("__last"))
    return (last.select(F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), "__last")
            .select(F.col("step").cast("int").alias("step"),
                    (F.col("__last") + F.make_interval(days=F.col("step"))).cast("timestamp_ntz").alias(ts_col))
            .withColumn("day_of_week", iso_weekday(F.to_date(ts_col))))


def forecast_horizon(spark: SparkSession, data_dir: str, steps: int = 60,
                     coverage: float = 0.25) -> DataFrame:
    """Forecast the Senior series ``steps`` days past its last observation (seasonal mean)."""
    series = checkpointed(senior_series(spark, data_dir)).withColumn(
        "day_of_week", iso_weekday(F.to_date("ml_date_point")))
    keyed, keys = with_single_series(series, [])
    model = fit_seasonal_mean(keyed, keys, on_error="abort")
    future, _ = with_single_series(horizon_rows(series, steps), [])
    pred = predict_seasonal_mean(model, future, coverage, target=None)
    return (pred.join(future.select("ml_date_point", "step"),
                      pred["ts"] == future["ml_date_point"])
            .select("step", "ts", "forecast", "lower_bound", "upper_bound"))


def overlay(actuals: DataFrame, forecasts: DataFrame, keys: list[str]) -> DataFrame:
    """Stack actual and forecast rows in one labelled long table with null padding."""
    a = actuals.select(F.lit("Actual").alias("kind"), *keys, "date_value",
                       F.col("actual").cast("bigint").alias("actual"),
                       F.lit(None).cast("double").alias("forecast"),
                       F.lit(None).cast("double").alias("lower_bound"),
                       F.lit(None).cast("double").alias("upper_bound"))
    f = forecasts.select(F.lit("Forecast").alias("kind"), *keys,
                         F.to_date("ts").alias("date_value"),
                         F.lit(None).cast("bigint").alias("actual"),
                         "forecast", "lower_bound", "upper_bound")
    return a.unionByName(f)


ACTUALS_FROM = dt.date(2025, 1, 1)


def forecast_overlay(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     actuals_from=ACTUALS_FROM, forecast_days_back: int = 7,
                     coverage: float = 0.95) -> DataFrame:
    """Recent actuals (from ``actuals_from`` to ``as_of``) stacked with seasonal-mean
    forecasts from ``as_of`` minus ``forecast_days_back`` days, for charting."""
    as_of = as_date(as_of)
    both, train, score = model_windows(spark, data_dir, as_of)
    lo, hi = as_date(actuals_from), as_of
    window = both.filter(F.col("date_value").between(F.lit(lo), F.lit(hi)))
    if lo < both.agg(F.min("date_value")).collect()[0][0]:
        window = sales_enriched(spark, data_dir, first_day=lo, last_day=hi)
    actual = window.select(*SERIES, "date_value", F.col("qty").alias("actual"))
    preds = predict_seasonal_mean(fit_seasonal_mean(train, SERIES, on_error="skip"), score, coverage)
    recent = preds.filter(F.col("ts") >= F.lit(as_of - dt.timedelta(days=forecast_days_back)).cast("timestamp_ntz"))
    return overlay(actual, recent, SERIES)


def backtest_folds(as_of=DEFAULT_AS_OF, n_folds: int = 3, test_days: int = 30) -> list[tuple[int, dt.date, dt.date]]:
    """Rolling origins: fold ``n_folds`` tests the last ``test_days`` of the training
    window, each earlier fold the ``test_days`` before that."""
    _, end = training_window(as_of)
    folds = []
    for k in range(n_folds, 0, -1):
        fold_end = end - dt.timedelta(days=test_days * (n_folds - k))
        folds.append((k, fold_end - dt.timedelta(days=test_days - 1), fold_end))
    return sorted(folds)


def explode_folds(rows: DataFrame, folds, ts_col: str = "ml_date_point") -> DataFrame:
    """Copy each row into the folds it belongs to, marked 'train' (before the fold's
    test window) or 'test' (inside it)."""
    spec = F.array(*[F.struct(F.lit(k).alias("fold"), F.lit(lo).alias("test_start"),
                              F.lit(hi).alias("test_end")) for k, lo, hi in folds])
    day = F.to_date(ts_col)
    x = rows.withColumn("__f", F.explode(spec)).select("*", "__f.fold", "__f.test_start", "__f.test_end").drop("__f")
    role = (F.when(day < F.col("test_start"), "train")
            .when(day.between(F.col("test_start"), F.col("test_end")), "test"))
    return x.withColumn("role", role).filter(F.col("role").isNotNull())


def stored_folds(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n_folds: int = 3) -> DataFrame:
    """The rows of all folds; sales are cleaned once, however often a backtest reads them."""
    return explode_folds(checkpointed(training_set(spark, data_dir, as_of)), backtest_folds(as_of, n_folds))


def backtest(rows: DataFrame, series_cols: list[str], fit, predict) -> DataFrame:
    """Forecasts for the test days of each fold by ``predict(fit(train, keys), test)``, with ``actual`` and ``test_start``."""
    keys, test = [*series_cols, "fold"], rows.filter(F.col("role") == "test")
    actual = test.select(*keys, F.col("ml_date_point").alias("ts"), "test_start", F.col("qty").alias("actual"))
    return null_safe_join(predict(fit(rows.filter(F.col("role") == "train"), keys), test), actual, [*keys, "ts"])


def fold_metrics(scored: DataFrame, keys: list[str]) -> DataFrame:
    m = scored_metrics(scored, [*keys, "fold", "test_start"])
    return m.select(*keys, "fold", "test_start", F.col("n").alias("n_test"), "mape", "mae", "rmse", "coverage")


def forecast_evaluate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      coverage: float = 0.95, n_folds: int = 3) -> DataFrame:
    """Rolling-origin backtest of the seasonal mean: MAPE, MAE, RMSE and coverage per series and fold."""
    return seasonal_metrics(stored_folds(spark, data_dir, as_of, n_folds), SERIES, coverage)


def seasonal_metrics(folds: DataFrame, series_cols: list[str], coverage: float = 0.95) -> DataFrame:
    """Error metrics of the seasonal mean per series and fold."""
    return fold_metrics(backtest(folds, series_cols, lambda train, keys: fit_seasonal_mean(train, keys, on_error="skip"),
                                 lambda model, test: predict_seasonal_mean(model, test, coverage)), series_cols)


def forecast_accuracy_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             coverage: float = 0.95) -> DataFrame:
    """Compare stored-style predictions with the actuals that arrived since, per series."""
    _, train, score = model_windows(spark, data_dir, as_of)
    preds = predict_seasonal_mean(fit_seasonal_mean(train, SERIES, on_error="skip"), score, coverage)
    actual = score.select(*SERIES, F.col("ml_date_point").alias("ts"), F.col("qty").alias("actual"))
    scored = preds.join(actual, [*SERIES, "ts"], "left")
    m = scored_metrics(scored, SERIES)
    return m.select(*SERIES, F.col("n").alias("n_actual"), "mape", "mae", "bias", "coverage")


def model_store(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                out_dir: str | None = None) -> DataFrame:
    """Save, replace, reload and list fitted models by name; returns the listing."""
    store = ModelStore(spark, out_dir or new_run_dir(spark, "models"))
    multi = fit_seasonal_mean(training_set(spark, data_dir, as_of), SERIES, on_error="skip")
    store.save("ticket_sales_forecast", multi)
    senior, keys = with_single_series(
        senior_series(spark, data_dir).withColumn("day_of_week", iso_weekday(F.to_date("ml_date_point"))), [])
    store.save("ticket_sales_seniors", fit_seasonal_mean(senior, keys, on_error="skip"))
    store.save("ticket_sales_forecast", store.load("ticket_sales_forecast"))
    return store.listing()


def series_folds(series: DataFrame, n_folds: int = 3, test_days: int = 30) -> list[tuple[int, dt.date, dt.date]]:
    """Consecutive test windows of which the last ends on the last day of ``series``; none without days."""
    last = series.agg(F.max(F.to_date("ml_date_point")).alias("d")).collect()[0]["d"]
    return [] if last is None else sorted(
        (k, last - dt.timedelta(days=test_days * (n_folds - k) + test_days - 1), last - dt.timedelta(days=test_days * (n_folds - k)))
        for k in range(1, n_folds + 1))


def model_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Store evaluated seasonal-mean models with their error metrics, and read the metrics of the whole store."""
    store = ModelStore(spark, out_dir or new_run_dir(spark, "models"))
    train = checkpointed(training_set(spark, data_dir, as_of))
    store.save("ticket_sales_forecast", fit_seasonal_mean(train, SERIES, on_error="skip"),
               {"metrics": seasonal_metrics(explode_folds(train, backtest_folds(as_of)), SERIES)})
    seniors = checkpointed(senior_series(spark, data_dir)).select(
        F.lit(None).cast("bigint").alias("cinema_id"), F.lit("Senior").alias("ticket_type"), "*",
        iso_weekday(F.to_date("ml_date_point")).alias("day_of_week"))
    model, windows = fit_seasonal_mean(seniors, SERIES, on_error="skip"), series_folds(seniors)
    store.save("ticket_sales_seniors", model, {"metrics": seasonal_metrics(explode_folds(seniors, windows), SERIES)} if windows else None)
    store.save("seniors_unevaluated", model)
    return store.all_metrics(SERIES)
