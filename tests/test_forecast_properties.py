"""Laws of the forecasters on a small seasonal fixture built in the test."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.functions.dates import calendar_columns
from marquee.operators.model_store import ModelStore
from marquee.operators.seasonal import (
    FitError, fit_seasonal_mean, fit_status, predict_seasonal_mean)

START = dt.date(2024, 1, 1)


def fixture_rows(days=120, series=("a", "b"), seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for s_i, s in enumerate(series):
        for d in range(days):
            day = START + dt.timedelta(days=d)
            weekly = [10, 12, 11, 13, 20, 35, 30][day.isoweekday() - 1]
            rows.append((s, dt.datetime.combine(day, dt.time()), float(weekly * (1 + s_i) + rng.normal(0, 1))))
    return rows


@pytest.fixture()
def series_df(spark):
    df = spark.createDataFrame(fixture_rows(), "key string, ml_date_point timestamp_ntz, qty double")
    return df.select("*", *calendar_columns(F.to_date("ml_date_point")))


def future_rows(spark, days=14, series=("a", "b")):
    rows = [(s, dt.datetime.combine(START + dt.timedelta(days=120 + d), dt.time()), None)
            for s in series for d in range(days)]
    df = spark.createDataFrame(rows, "key string, ml_date_point timestamp_ntz, qty double")
    return df.select("*", *calendar_columns(F.to_date("ml_date_point")))


def test_bounds_bracket_and_widen(spark, series_df):
    model = fit_seasonal_mean(series_df, ["key"])
    narrow = {(r.key, r.ts): r for r in predict_seasonal_mean(model, future_rows(spark), 0.25).collect()}
    wide = {(r.key, r.ts): r for r in predict_seasonal_mean(model, future_rows(spark), 0.95).collect()}
    assert len(narrow) == 28
    for k, r in narrow.items():
        assert r.lower_bound <= r.forecast <= r.upper_bound
        assert wide[k].upper_bound - wide[k].lower_bound > r.upper_bound - r.lower_bound


def test_scoring_never_reads_the_target(spark, series_df):
    model = fit_seasonal_mean(series_df, ["key"])
    a = predict_seasonal_mean(model, future_rows(spark)).orderBy("key", "ts").collect()
    b = predict_seasonal_mean(model, future_rows(spark).withColumn("qty", F.lit(1e9))).orderBy("key", "ts").collect()
    assert a == b


def test_results_ignore_partitioning(spark, series_df):
    m1 = fit_seasonal_mean(series_df.repartition(1), ["key"])
    m2 = fit_seasonal_mean(series_df.repartition(7, "ml_date_point"), ["key"])
    p1 = sorted((r.key, r.ts, round(r.forecast, 9), round(r.upper_bound, 9))
                for r in predict_seasonal_mean(m1, future_rows(spark)).collect())
    p2 = sorted((r.key, r.ts, round(r.forecast, 9), round(r.upper_bound, 9))
                for r in predict_seasonal_mean(m2, future_rows(spark)).collect())
    assert p1 == p2


def test_bad_series_is_skipped_or_aborts(spark, series_df):
    one = spark.createDataFrame([("c", dt.datetime(2024, 1, 1), 5.0)], "key string, ml_date_point timestamp_ntz, qty double")
    dup = spark.createDataFrame([("d", dt.datetime(2024, 1, 1), 5.0), ("d", dt.datetime(2024, 1, 1), 6.0),
                                 ("d", dt.datetime(2024, 1, 2), 6.0)], "key string, ml_date_point timestamp_ntz, qty double")
    nul = spark.createDataFrame([(None, dt.datetime(2024, 1, 1), 5.0), (None, dt.datetime(2024, 1, 2), 7.0)],
                                "key string, ml_date_point timestamp_ntz, qty double")
    extra = one.unionByName(dup).unionByName(nul).select("*", *calendar_columns(F.to_date("ml_date_point")))
    df = series_df.unionByName(extra)
    status = {r.key: (r.status, r.message) for r in fit_status(df, ["key"], "ml_date_point", "qty").collect()}
    assert status["c"] == ("skipped", "too_few_observations")
    assert status["d"] == ("skipped", "duplicate_timestamps")
    assert status[None] == ("ok", None)
    with pytest.raises(FitError):
        fit_seasonal_mean(df, ["key"], on_error="abort")
    alone = fit_seasonal_mean(series_df, ["key"], on_error="skip").series.orderBy("key").collect()
    mixed = fit_seasonal_mean(df, ["key"], on_error="skip").series.filter(F.col("key").isNotNull()).orderBy("key").collect()
    # double-valued targets: equal up to the order of floating-point additions
    assert [(r.key, r.n_obs) for r in alone] == [(r.key, r.n_obs) for r in mixed]
    for a, b in zip(alone, mixed):
        assert abs(a.series_mean - b.series_mean) < 1e-12 and abs(a.sigma - b.sigma) < 1e-12


def test_reloaded_model_predicts_the_same(spark, series_df, scratch):
    store = ModelStore(spark, scratch)
    model = fit_seasonal_mean(series_df, ["key"])
    before = sorted(predict_seasonal_mean(model, future_rows(spark)).collect())
    store.save("m", model)
    after = sorted(predict_seasonal_mean(store.load("m"), future_rows(spark)).collect())
    assert before == after
    store.save("m", model)
    assert store.listing().count() == 1


def test_metrics_come_back_with_their_model(spark, series_df, scratch):
    store, model = ModelStore(spark, scratch), fit_seasonal_mean(series_df, ["key"])
    store.save("m", model, extra={"metrics": spark.createDataFrame([(1, 0.25)], "fold int, mape double")})
    assert [tuple(r) for r in store.metrics("m").collect()] == [(1, 0.25)]
    store.save("m", model)
    for name in ("m", "other"):
        with pytest.raises(KeyError):
            store.metrics(name)


FEATURES = dict(numeric=["day_of_week", "is_school_holiday_week", "day_of_year"], categorical=["day_name"])


def test_integer_targets_fit_identically_under_any_partitioning(spark):
    rows = [(k, __import__("datetime").datetime(2024, 1, 1) + __import__("datetime").timedelta(days=d), (d * 37 + i) % 50)
            for i, k in enumerate(["x", "y", "z"]) for d in range(200)]
    df = spark.createDataFrame(rows, "key string, ml_date_point timestamp_ntz, qty bigint")
    df = df.select("*", *calendar_columns(F.to_date("ml_date_point")))
    a = fit_seasonal_mean(df.repartition(1), ["key"], extra_cols=["is_school_holiday_week"])
    b = fit_seasonal_mean(df.repartition(13, "ml_date_point"), ["key"], extra_cols=["is_school_holiday_week"])
    assert sorted(a.series.collect()) == sorted(b.series.collect())
    assert sorted(a.weekday.collect()) == sorted(b.weekday.collect())
