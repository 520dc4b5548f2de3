import datetime as dt

import numpy as np
import pytest

from marquee.operators import hierarchy

#: Which cinemas (columns) each unit of the made-up chain adds up.
UNITS = {("cinema", "N", 1): [1, 0, 0], ("cinema", "N", 2): [0, 1, 0], ("cinema", None, 3): [0, 0, 1],
         ("region", "N", None): [1, 1, 0], ("region", None, None): [0, 0, 1], ("chain", None, None): [1, 1, 1]}


def test_reconciled_forecasts_are_the_least_squares_ones(spark):
    forecast, variance = np.array([10.0, 5.0, 7.0, 18.0, 6.0, 30.0]), np.array([4.0, 1.0, 2.0, 3.0, 5.0, 6.0])
    rows = [(*unit, dt.date(2025, 1, 1), float(f), float(v)) for unit, f, v in zip(UNITS, forecast, variance)]
    df = spark.createDataFrame(rows, "level string, region string, cinema_id bigint, day date, forecast double, variance double")
    found = {tuple(r[:3]): r["forecast"] for r in hierarchy.reconcile(df, "day").collect()}
    sums, weight = np.array(list(UNITS.values()), float), np.diag(1 / variance)
    best = sums @ np.linalg.solve(sums.T @ weight @ sums, sums.T @ weight @ forecast)
    assert found == pytest.approx(dict(zip(UNITS, best)))


def test_roll_up(spark):
    rows = [(1, "N", "a", 2), (1, "N", "a", 3), (2, "N", "a", None), (3, None, "a", 7), (3, None, "b", 1)]
    df = spark.createDataFrame(rows, "cinema_id bigint, region string, day string, qty bigint")
    assert {tuple(r) for r in hierarchy.roll_up(df, ["day"], "qty").collect()} == {
        ("cinema", "N", 1, "a", 5), ("cinema", "N", 2, "a", None), ("cinema", None, 3, "a", 7), ("cinema", None, 3, "b", 1),
        ("region", "N", None, "a", 5), ("region", None, None, "a", 7), ("region", None, None, "b", 1),
        ("chain", None, None, "a", 12), ("chain", None, None, "b", 1)}
