"""Forecasts that look after themselves: refreshed models, chosen methods, stored metrics."""

import datetime as dt
import glob

import numpy as np
import pytest
from pyspark.sql import functions as F
from marquee.plans import forecast_jobs, learned_jobs, sales_jobs

KEYS = ["cinema_id", "ticket_type"]


def series(spark, values):
    """Daily rows of made-up series, by cinema."""
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=d), c, "Adult", v, d % 7) for c, ys in values.items() for d, v in enumerate(ys)]
    return spark.createDataFrame(rows, "ml_date_point timestamp_ntz, cinema_id bigint, ticket_type string, qty bigint, day int")


def test_the_smallest_error_wins_and_near_ties_go_to_the_first(spark):
    rows = [(1, 0.3, 0.2, 0.1, 0.4, "c"), (2, 0.2, 0.2 * (1 - 1e-12), None, 0.3, "a"), (3, None, None, 0.5, 0.5, "c"),
            (4, None, None, None, None, "a"), (5, 0.0, 0.0, 0.0, 0.0, "a"), (6, 0.4, None, None, 0.0, "d")]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, d double, expected string")
    found = df.select("id", learned_jobs.choose({c: F.col(c) for c in "abcd"}).alias("method"), "expected").collect()
    assert all(r["method"] == r["expected"] for r in found), found


def test_each_series_is_forecast_by_its_best_method(spark, sf0001, scratch):
    rows = learned_jobs.forecast_champion_job(spark, sf0001, store_dir=f"{scratch}/c").collect()
    names = list(learned_jobs.CANDIDATES)
    by_key = {(r["cinema_id"], r["ticket_type"], r["ts"]): r for r in rows}
    assert len(by_key) == len(rows) and all(r["lower_bound"] <= r["forecast"] <= r["upper_bound"] for r in rows)
    for r in rows:
        known = [r[f"mape_{n}"] for n in names if r[f"mape_{n}"] is not None]
        assert r[f"mape_{r['method']}"] == pytest.approx(min(known)) if known else r["method"] == "seasonal_mean"
    assert len({r["method"] for r in rows}) > 1
    for method, job in (("seasonal_mean", forecast_jobs.seasonal_mean_forecast), ("exogenous", forecast_jobs.forecast_exogenous)):
        expected = {(r["cinema_id"], r["ticket_type"], r["ts"]): r["forecast"] for r in job(spark, sf0001).collect()}
        assert set(expected) == set(by_key)
        assert all(r["forecast"] == pytest.approx(expected[k]) for k, r in by_key.items() if r["method"] == method)


def test_stored_metrics_are_those_of_the_backtests(spark, sf0001, scratch):
    found = [tuple(r) for r in forecast_jobs.model_metrics(spark, sf0001, out_dir=f"{scratch}/m").collect()]
    assert sorted(r[1:] for r in found if r[0] == "ticket_sales_forecast") == sorted(map(tuple, forecast_jobs.forecast_evaluate(spark, sf0001).collect()))
    seniors = {r[3]: r for r in found if r[0] == "ticket_sales_seniors"}
    days = {r["ml_date_point"].date(): r["qty"] for r in sales_jobs.senior_series(spark, sf0001).collect()}
    assert len(found) == len({r[:4] for r in found}) and {r[0] for r in found} == {"ticket_sales_forecast", "ticket_sales_seniors"}
    for fold in (1, 2, 3):
        start = max(days) - dt.timedelta(days=30 * (3 - fold) + 29)
        past = [(d.weekday(), y) for d, y in days.items() if d < start]
        test = [(d, y) for d, y in days.items() if start <= d < start + dt.timedelta(days=30)]
        mean = lambda w: np.mean([y for v, y in past if v == w] or [y for _, y in past])
        errors = [(abs(mean(d.weekday()) - y), y) for d, y in test]
        assert seniors[fold][1:6] == (None, "Senior", fold, start, len(test))
        assert seniors[fold][6:8] == pytest.approx((np.mean([e / abs(y) for e, y in errors if y]), np.mean([e for e, _ in errors])))


def test_a_long_series_is_learned_by_all_tasks(spark, scratch):
    """A made-up hourly series with a daily and a weekly pattern."""
    hours = spark.range(24 * 500).select(
        (F.lit("2022-01-03 00:00:00").cast("timestamp_ntz") + F.make_interval(hours=F.col("id").cast("int"))).cast("timestamp_ntz").alias("ts"), "id")
    day, hour = (F.col("id") / 24).cast("int"), F.col("id") % 24
    series = hours.select("ts", (hour * 3 + F.when(day % 7 >= 5, 40).otherwise(0) + F.xxhash64("id") % 4).cast("bigint").alias("qty"))
    first, last = dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 21, 23)
    run = lambda rows, name: {r["ts"]: tuple(r)[1:] for r in learned_jobs.long_series_forecast(spark, rows, first, last, f"{scratch}/{name}").collect()}
    found = run(series, "a")
    errors = [abs(forecast - actual) for actual, forecast, _, _ in found.values() if actual is not None]
    assert len(found) == 21 * 24 and np.mean(errors) < 6 and all(low <= f <= high for _, f, low, high in found.values())
    changed = run(series.withColumn("qty", F.when(F.col("ts") < F.lit(first).cast("timestamp_ntz"), F.col("qty")).otherwise(0)), "b")
    assert {t: r[1:] for t, r in changed.items()} == {t: r[1:] for t, r in found.items()}


def test_days_far_off_their_pattern_are_listed(spark, scratch):
    """Sales made up for the test: 20 tickets a day, one day with 90, one with none known, and a short series."""
    from decimal import Decimal
    from marquee.sources.tables import SCHEMAS
    start, rows = dt.date(2024, 6, 1), []
    for i in range(273):
        day = start + dt.timedelta(days=i)
        qty = 90 if day == dt.date(2025, 2, 10) else 20 + i % 3
        if day != dt.date(2025, 2, 12):
            rows.append((i, 1, day, "Adult", qty, Decimal(qty), dt.datetime(2025, 3, 1)))
        if i > 235:
            rows.append((1000 + i, 2, day, "Adult", 900 if i == 260 else 5 + i % 2, Decimal(5), dt.datetime(2025, 3, 1)))
    spark.createDataFrame(rows, SCHEMAS["ticket_sales"]).write.parquet(f"{scratch}/ticket_sales.parquet")
    spark.createDataFrame([(c, "C", "T", None, 1, None) for c in (1, 2)], SCHEMAS["cinemas"]).write.parquet(f"{scratch}/cinemas.parquet")
    found = forecast_jobs.sales_anomalies(spark, scratch).collect()
    assert [(r["cinema_id"], r["date_value"], r["actual"], r["direction"]) for r in found] == [(1, dt.date(2025, 2, 10), 90, "high")]
    assert 20 <= found[0]["forecast"] <= 22 and found[0]["deviation"] > 50
