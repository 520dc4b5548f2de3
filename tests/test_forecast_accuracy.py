"""Learned forecasters against the seasonal mean on the sf0.01 sales."""

from pyspark.sql import functions as F

from marquee.plans import forecast_jobs, learned_jobs, sales_jobs


def _pooled_mape(preds, actual):
    return preds.join(actual, ["cinema_id", "ticket_type", "ts"]).select(
        F.avg(F.abs(F.col("forecast") - F.col("a")) / F.abs("a"))).collect()[0][0]


def test_fast_is_no_worse_than_a_quarter_above_the_seasonal_mean(spark, sf001):
    actual = (sales_jobs.scoring_set(spark, sf001)
              .select("cinema_id", "ticket_type", F.col("ml_date_point").alias("ts"), F.col("qty").alias("a"))
              .filter("a is not null and a != 0"))
    base = _pooled_mape(forecast_jobs.seasonal_mean_forecast(spark, sf001), actual)
    fast = learned_jobs.forecast_fast(spark, sf001)
    assert fast.filter(~((F.col("lower_bound") <= F.col("forecast"))
                         & (F.col("forecast") <= F.col("upper_bound")))).count() == 0
    assert _pooled_mape(fast, actual) <= 1.25 * base


def test_fast_backtest_metrics_follow_their_definitions(spark, sf001):
    rows = learned_jobs.forecast_fast_evaluate(spark, sf001).collect()
    assert {r.fold for r in rows} == {1, 2, 3}
    for r in rows:
        if r.n_test:
            assert r.mae <= r.rmse + 1e-12
            assert 0.0 <= r.coverage <= 1.0
        assert r.mape is None or r.mape >= 0


def test_ensemble_backtest_has_every_fold(spark, sf0001):
    rows = learned_jobs.forecast_best_evaluate(spark, sf0001).collect()
    assert {r.fold for r in rows} == {1, 2, 3}
    assert all(r.mae is None or r.mae <= r.rmse + 1e-12 for r in rows)
