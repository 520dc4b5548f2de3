"""Jobs with the learned forecasters and the single-series classical methods."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import DEFAULT_AS_OF, as_date, calendar_columns, ntz_literal
from marquee.functions.stats import central_z
from marquee.operators import learned as L
from marquee.operators.common import null_safe_join
from marquee.operators.long_series import forecast_long_series
from marquee.operators.model_store import ModelStore
from marquee.operators.seasonal import (
    fit_seasonal_mean, fit_status, predict_seasonal_mean, scored_metrics, with_single_series)
from marquee.operators.series_models import SeriesModels
from marquee.plans.forecast_jobs import (
    ACTUALS_FROM, backtest, backtest_folds, explode_folds, fold_metrics, horizon_rows, overlay, series_folds, stored_folds)
from marquee.plans.sales_jobs import (
    SERIES, model_windows, sales_enriched, scoring_set, senior_series, training_set)
from marquee.session import checkpointed, new_run_dir
from marquee.sources.snapshots import read_snapshot, write_snapshot

NUMERIC_FEATURES = ["year", "month", "day_of_month", "day_of_week", "week_of_year", "day_of_year",
                    "is_school_holiday_week"]
CATEGORICAL_FEATURES = ["month_name", "day_name"]


def _fast(train: DataFrame, keys: list[str], on_error: str = "skip", **kw) -> L.LearnedModel:
    return L.fit_learned(train, keys, "fast", numeric=NUMERIC_FEATURES,
                         categorical=CATEGORICAL_FEATURES, on_error=on_error, **kw)


def _best(train: DataFrame, keys: list[str]) -> L.LearnedModel:
    return L.fit_learned(train, keys, "best", numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES, on_error="skip")


def forecast_fast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, coverage: float = 0.95) -> DataFrame:
    """Boosted-tree forecasts with intervals for the scoring window, every series in parallel."""
    _, train, score = model_windows(spark, data_dir, as_of)
    return L.predict_learned(_fast(train, SERIES), score, coverage)


def forecast_best(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, coverage: float = 0.95) -> DataFrame:
    """Ensemble forecasts (ridge-Fourier, AR on differences, Holt-Winters, boosted trees) per series."""
    _, train, score = model_windows(spark, data_dir, as_of)
    return L.predict_learned(_best(train, SERIES), score, coverage)


def feature_importance(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each fitted series' features ranked by their share of the boosted trees' split gain."""
    return L.importance_table(_fast(training_set(spark, data_dir, as_of), SERIES))


def forecast_fast_evaluate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           coverage: float = 0.95, n_folds: int = 3) -> DataFrame:
    """Rolling-origin backtest of the boosted trees: error metrics per series and fold."""
    scored = backtest(stored_folds(spark, data_dir, as_of, n_folds), SERIES, _fast, lambda model, test: L.predict_learned(model, test, coverage))
    return fold_metrics(scored, SERIES)


# ------------------------------------------------------------ single series

def _with_calendar(series: DataFrame, ts_col: str = "ml_date_point") -> DataFrame:
    return series.select("*", *calendar_columns(F.to_date(ts_col)))


def _filled_days(series: DataFrame, ts_col: str = "ml_date_point", target: str = "qty") -> DataFrame:
    """Every day from the first to the last of a daily series, target 0 where absent."""
    days = (series.agg(F.min(F.to_date(ts_col)).alias("lo"), F.max(F.to_date(ts_col)).alias("hi"))
            .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    obs = series.select(F.to_date(ts_col).alias("day"), F.col(target).alias("__y"))
    return (days.join(obs, "day", "left")
            .select(F.col("day").cast("timestamp_ntz").alias(ts_col),
                    F.coalesce(F.col("__y").cast("double"), F.lit(0.0)).alias(target)))


def _single_series_job(series: DataFrame, compute, min_rows: int, label: str) -> DataFrame:
    """Run ``compute(days, y) -> (forecast, lower, upper)`` on one whole series.

    The series is one group, bounded by the days it spans.
    """
    series = checkpointed(series)
    n = series.count()
    if n < min_rows:
        raise ValueError(f"{label} needs at least {min_rows} days, the series has {n}")
    schema = "step int, ts timestamp_ntz, forecast double, lower_bound double, upper_bound double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ml_date_point", kind="mergesort")
        days = L._day_numbers(pdf["ml_date_point"])
        y = pdf["qty"].astype(float).to_numpy()
        fc, lo, hi = compute(days, y)
        steps = np.arange(1, len(fc) + 1)
        ts = (days.max() + steps).astype("datetime64[D]").astype("datetime64[us]")
        return pd.DataFrame({"step": steps.astype("int32"), "ts": ts, "forecast": fc,
                             "lower_bound": lo, "upper_bound": hi})

    return (series.withColumn("__series", F.lit(1)).groupBy("__series")
            .applyInPandas(lambda p: run(p.drop(columns="__series")), schema))


def holt_winters_forecast(spark: SparkSession, data_dir: str, steps: int = 60,
                          coverage: float = 0.95) -> DataFrame:
    """Additive Holt-Winters (weekly season, fixed constants) on the filled Senior series."""
    z = central_z(coverage)

    def compute(days, y):
        fc, sigma = L.holt_winters_forecast(y, steps)
        return fc, fc - z * sigma, fc + z * sigma

    return _single_series_job(_filled_days(senior_series(spark, data_dir)), compute, 14, "Holt-Winters")


def arima_forecast(spark: SparkSession, data_dir: str, steps: int = 60, coverage: float = 0.95) -> DataFrame:
    """AR(7) on first differences of the filled Senior series, fitted by least squares."""
    z = central_z(coverage)

    def compute(days, y):
        fc, sigma = L.ar_forecast(y, steps)
        width = z * sigma * np.sqrt(np.arange(1, steps + 1))
        return fc, fc - width, fc + width

    return _single_series_job(_filled_days(senior_series(spark, data_dir)), compute, 30, "ARIMA")


def ridge_fourier_forecast(spark: SparkSession, data_dir: str, steps: int = 60,
                           coverage: float = 0.95, penalty: float = 1.0) -> DataFrame:
    """Trend, weekly and yearly Fourier terms and the holiday flag by ridge regression
    on the observed Senior days."""
    z = central_z(coverage)

    def compute(days, y):
        first = days.min()
        theta = L.ridge_fit(L.fourier_features(days, first), y, penalty)
        resid = y - L.ridge_predict(theta, L.fourier_features(days, first))
        sigma = float(np.std(resid, ddof=1))
        future = days.max() + np.arange(1, steps + 1)
        fc = L.ridge_predict(theta, L.fourier_features(future, first))
        return fc, fc - z * sigma, fc + z * sigma

    return _single_series_job(senior_series(spark, data_dir), compute, 30, "ridge regression")


# -------------------------------------------------------------- end to end

def senior_forecast_job(spark: SparkSession, data_dir: str, steps: int = 60, coverage: float = 0.25,
                        actuals_from=dt.date(2024, 1, 1), store_dir: str | None = None) -> DataFrame:
    """Senior series end to end: boosted-tree fit with rolling-origin evaluation,
    stored model and metrics, a ``steps``-day forecast and the overlay with actuals."""
    series = checkpointed(senior_series(spark, data_dir))
    feats = _with_calendar(series)
    keyed, keys = with_single_series(feats, [])
    store = ModelStore(spark, store_dir or new_run_dir(spark, "models"))
    # evaluation: refit on each fold's past, score its test days
    folds = explode_folds(keyed, series_folds(series))
    fold_model = _fast(folds.filter(F.col("role") == "train"), [*keys, "fold"], on_error="abort")
    test = folds.filter(F.col("role") == "test")
    scored = L.predict_learned(fold_model, test, 0.95).join(
        test.select(*keys, "fold", F.col("ml_date_point").alias("ts"), "test_start",
                    F.col("qty").alias("actual")), [*keys, "fold", "ts"])
    metrics = fold_metrics(scored, keys).drop(*keys)
    model = _fast(keyed, keys, on_error="abort")
    store.save("ticket_sales_seniors", model, extra={"metrics": metrics})
    model = store.load("ticket_sales_seniors")
    future = horizon_rows(series, steps)
    future = future.select("step", "ml_date_point", *calendar_columns(F.to_date("ml_date_point")))
    future, _ = with_single_series(future, [])
    preds = L.predict_learned(model, future, coverage)
    actual = (series.filter(F.to_date("ml_date_point") >= F.lit(as_date(actuals_from)))
              .select(F.to_date("ml_date_point").alias("date_value"), F.col("qty").alias("actual")))
    return overlay(actual, preds.select("ts", "forecast", "lower_bound", "upper_bound"), [])


def ticket_type_forecast_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             coverage: float = 0.95, forecast_days_back: int = 7,
                             store_dir: str | None = None) -> DataFrame:
    """Every (cinema, ticket type) series end to end: cut the windows, fit boosted trees in
    skip mode, store the predictions and the skipped series, return the overlay."""
    as_of = as_date(as_of)
    store_dir = store_dir or new_run_dir(spark, "predictions")
    both, train, score = model_windows(spark, data_dir, as_of)
    model = _fast(train, SERIES, on_error="skip")
    preds = L.predict_learned(model, score, coverage)
    write_snapshot(spark, store_dir, {"predictions": preds, "status": model.status})
    stored = read_snapshot(spark, store_dir, "predictions")
    actual = (both.filter(F.col("date_value").between(F.lit(ACTUALS_FROM), F.lit(as_of)))
              .select(*SERIES, "date_value", F.col("qty").alias("actual")))
    recent = stored.filter(F.col("ts") >= F.lit(as_of - dt.timedelta(days=forecast_days_back)).cast("timestamp_ntz"))
    return overlay(actual, recent, SERIES)


def forecast_best_evaluate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           coverage: float = 0.95, n_folds: int = 3) -> DataFrame:
    """Rolling-origin backtest of the ensemble, fold for fold comparable with the
    boosted-tree and seasonal-mean backtests."""
    scored = backtest(stored_folds(spark, data_dir, as_of, n_folds), SERIES, _best, lambda model, test: L.predict_learned(model, test, coverage))
    return fold_metrics(scored, SERIES)


def long_series_forecast(spark: SparkSession, series: DataFrame, first, last, store_dir: str | None = None,
                         coverage: float = 0.95) -> DataFrame:
    """Forecast every hour from ``first`` to ``last``, trained on all earlier hours of ``series`` (ts, qty).

    The model and the predictions are stored; ``actual`` is what the series says of an hour.
    """
    store_dir = store_dir or new_run_dir(spark, "long-series")
    hours = spark.range(1).select(F.explode(F.sequence(ntz_literal(first), ntz_literal(last), F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    found = forecast_long_series(series.where(F.col("ts") < ntz_literal(first)), hours, store_dir, coverage)
    actual = series.select("ts", F.col("qty").alias("actual"))
    write_snapshot(spark, f"{store_dir}/predictions", {"predictions": found.join(actual, "ts", "left").select(
        "ts", "actual", "forecast", "lower_bound", "upper_bound")})
    return read_snapshot(spark, f"{store_dir}/predictions", "predictions")


def refresh_forecasts(spark: SparkSession, train: DataFrame, folder: str) -> DataFrame:
    """Bring the boosted-tree models stored in ``folder`` up to date with the training rows, series by series."""
    return SeriesModels(spark, folder, SERIES).refresh(train, lambda rows: _fast(rows, SERIES))


def _seasonal(*extra: str):
    """How to fit and predict the seasonal mean, refined by further features."""
    return (lambda rows, keys: fit_seasonal_mean(rows, keys, extra_cols=extra, on_error="skip"), predict_seasonal_mean)


#: How each candidate is fitted and predicts; the first wins ties.
CANDIDATES = {"seasonal_mean": _seasonal(), "exogenous": _seasonal("is_school_holiday_week"),
              "fast": (_fast, L.predict_learned), "best": (_best, L.predict_learned)}


def choose(errors: dict[str, F.Column], tolerance: float = 1e-9) -> F.Column:
    """Name of the smallest error; near ties go to the earlier name, and so does a row without errors."""
    names = list(errors)
    name, least = F.lit(names[0]), errors[names[0]]
    for other in names[1:]:
        error = errors[other]
        better = error.isNotNull() & (least.isNull() | (least - error >= tolerance * least) & (error < least))
        name, least = F.when(better, other).otherwise(name), F.when(better, error).otherwise(least)
    return name


def forecast_champion_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, coverage: float = 0.95, n_folds: int = 3,
                          store_dir: str | None = None) -> DataFrame:
    """Backtest every candidate on each series, then forecast the series by the one with the smallest error.

    All candidates are tested on the same stored folds. Each is then fitted on the series
    that chose it alone. Scores, choices, skipped series and predictions are stored together.
    """
    _, train, score = model_windows(spark, data_dir, as_of)
    folds, found = explode_folds(train, backtest_folds(as_of, n_folds)), None
    for name, (fit, predict) in CANDIDATES.items():
        error = scored_metrics(backtest(folds, SERIES, fit, predict), SERIES).select(*SERIES, F.col("mape").alias(f"mape_{name}"))
        found = checkpointed(error if found is None else null_safe_join(found, error, SERIES, "outer"))
    status = fit_status(train, SERIES, "ml_date_point", "qty")
    errors = {name: F.col(f"mape_{name}") for name in CANDIDATES}
    chosen = checkpointed(null_safe_join(status, found, SERIES, "left").withColumn("method", F.when(F.col("status") == "ok", choose(errors))))
    parts = []
    for name, (fit, predict) in CANDIDATES.items():
        mine = chosen.where(F.col("method") == name).select(*SERIES)
        rows = null_safe_join(train, mine, SERIES, "left_semi")
        parts.append(predict(fit(rows, SERIES), null_safe_join(score, mine, SERIES, "left_semi"), coverage))
    columns = [*SERIES, "ts", "method", "forecast", "lower_bound", "upper_bound", *errors.values()]
    predictions = null_safe_join(reduce(DataFrame.unionByName, parts), chosen, SERIES).select(*columns)
    store_dir = store_dir or new_run_dir(spark, "champions")
    write_snapshot(spark, store_dir, {"predictions": predictions, "choices": chosen})
    return read_snapshot(spark, store_dir, "predictions")
