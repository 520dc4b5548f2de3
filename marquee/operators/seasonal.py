"""The seasonal-mean forecaster: exact, explainable, computed with Spark aggregates.

The forecast for a row is the mean target of its series in the row's cell
(ISO weekday, optionally refined by categorical features), falling back to
coarser cells and finally to the series mean when a cell was never seen.
The interval is ``forecast +/- z * sigma`` where ``sigma`` is the sample
standard deviation of the in-sample residuals against the finest cell mean.

Fitting is three small aggregations: per finest cell (count, sum, population
variance), then per weekday and per series from those. Population variance
per cell times its count is that cell's residual sum of squares, so ``sigma``
never needs a second pass over the observations, and everything aggregates
partially before shuffling, whatever the size of a series.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.stats import central_z
from marquee.operators.common import null_safe_join
from marquee.session import checkpointed


class FitError(RuntimeError):
    """Raised in abort mode when a series cannot be fitted."""


def fit_status(df: DataFrame, series_cols: list[str], ts_col: str, target: str) -> DataFrame:
    """Per series: observations, and whether it can be fitted.

    A series is fitted when it has at least two non-null targets and no two
    of them share a timestamp; otherwise it is skipped with a reason.
    """
    obs = df.filter(F.col(target).isNotNull())
    counts = df.groupBy(*series_cols).agg(F.count(target).alias("n_obs"))
    dups = (obs.groupBy(*series_cols, ts_col).agg(F.count(F.lit(1)).alias("__c"))
            .filter(F.col("__c") > 1)
            .groupBy(*series_cols).agg(F.lit(True).alias("__dup")))
    joined = null_safe_join(counts, dups, series_cols, "left")
    message = (F.when(F.col("__dup").isNotNull(), "duplicate_timestamps")
               .when(F.col("n_obs") < 2, "too_few_observations"))
    return joined.select(
        *series_cols, "n_obs",
        F.when(message.isNull(), "ok").otherwise("skipped").alias("status"),
        message.alias("message"))


def check_abort(status: DataFrame, series_cols: list[str]) -> None:
    """Fail, naming one skipped series, when any series is skipped."""
    bad = status.filter(F.col("status") != "ok").limit(1).collect()
    if bad:
        row = bad[0].asDict()
        key = {c: row[c] for c in series_cols}
        raise FitError(f"series {key} cannot be fitted: {row['message']}")


def with_single_series(df: DataFrame, series_cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Give a one-series input a constant key so the per-series code applies."""
    if series_cols:
        return df, list(series_cols)
    return df.withColumn("__series", F.lit("all")), ["__series"]


@dataclass
class SeasonalMeanModel:
    """Fitted seasonal means: one row per (series, cell), plus per-series stats."""

    series_cols: list[str]
    season_col: str
    extra_cols: list[str]
    cells: DataFrame          # series + season + extras: cell_mean
    weekday: DataFrame        # series + season: mean_qty
    series: DataFrame         # series: series_mean, sigma, n_obs (fitted series only)
    status: DataFrame         # series: n_obs, status, message
    method: str = "seasonal_mean"
    params: dict = field(default_factory=dict)

    def frames(self) -> dict[str, DataFrame]:
        return {"cells": self.cells, "weekday": self.weekday, "series": self.series,
                "status": self.status}


def fit_seasonal_mean(df: DataFrame, series_cols: list[str], ts_col: str = "ml_date_point",
                      target: str = "qty", season_col: str = "day_of_week",
                      extra_cols: list[str] | tuple = (), on_error: str = "abort") -> SeasonalMeanModel:
    """Fit weekday (or weekday-by-feature) means per series."""
    if on_error not in ("abort", "skip"):
        raise ValueError("on_error must be 'abort' or 'skip'")
    extra_cols = list(extra_cols)
    # The input is read twice (status, then cell statistics); keep it for the
    # second read, and store the small fitted tables so every later use of
    # the model reads them instead of refitting.
    df = df.persist()
    status = checkpointed(fit_status(df, series_cols, ts_col, target))
    if on_error == "abort":
        check_abort(status, series_cols)
    ok = status.filter(F.col("status") == "ok").select(*series_cols)
    obs = null_safe_join(df.filter(F.col(target).isNotNull()), ok, series_cols, "left_semi")
    fine = [season_col, *extra_cols]
    integral = isinstance(df.schema[target].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if integral:
        # exact integer sums: a cell's residual sum of squares is
        # (n * sum(y^2) - sum(y)^2) / n from exact numerators
        y = F.col(target).cast("decimal(38,0)")
        cell = checkpointed(obs.groupBy(*series_cols, *fine)
                            .agg(F.count(F.lit(1)).alias("__n"), F.sum(y).alias("__s"),
                                 F.sum(y * y).alias("__ss"))
                            .select(*series_cols, *fine, "__n", F.col("__s").cast("double").alias("__s"),
                                    ((F.col("__n") * F.col("__ss") - F.col("__s") * F.col("__s"))
                                     .cast("double") / F.col("__n")).alias("__rss")))
    else:
        cell = checkpointed(obs.groupBy(*series_cols, *fine)
                            .agg(F.count(F.lit(1)).alias("__n"), F.sum(target).cast("double").alias("__s"),
                                 F.var_pop(F.col(target).cast("double")).alias("__vp"))
                            .select(*series_cols, *fine, "__n", "__s",
                                    (F.col("__vp") * F.col("__n")).alias("__rss")))
    df.unpersist()
    # Per-series sums run over the series' cells in a fixed order (a series
    # has at most seven cells per feature level), so they do not depend on
    # how the cells were partitioned.
    parts = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in fine], "__n", "__s", "__rss")))
    series = (cell.groupBy(*series_cols).agg(parts.alias("__c"))
              .select(*series_cols,
                      F.aggregate("__c", F.lit(0).cast("bigint"), lambda acc, x: acc + x["__n"]).alias("n_obs"),
                      F.aggregate("__c", F.lit(0.0), lambda acc, x: acc + x["__s"]).alias("__total"),
                      F.aggregate("__c", F.lit(0.0), lambda acc, x: acc + x["__rss"]).alias("__rss"))
              .select(*series_cols,
                      (F.col("__total") / F.col("n_obs")).alias("series_mean"),
                      F.sqrt(F.col("__rss") / (F.col("n_obs") - 1)).alias("sigma"),
                      "n_obs"))
    cells = cell.select(*series_cols, *fine, (F.col("__s") / F.col("__n")).alias("cell_mean"))
    if extra_cols:
        wparts = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in extra_cols], "__n", "__s")))
        weekday = (cell.groupBy(*series_cols, season_col).agg(wparts.alias("__c"))
                   .select(*series_cols, season_col,
                           (F.aggregate("__c", F.lit(0.0), lambda acc, x: acc + x["__s"])
                            / F.aggregate("__c", F.lit(0).cast("bigint"), lambda acc, x: acc + x["__n"]))
                           .alias("mean_qty")))
    else:
        weekday = cells.withColumnRenamed("cell_mean", "mean_qty")
    return SeasonalMeanModel(series_cols, season_col, extra_cols, cells, weekday, series, status,
                             params={"ts_col": ts_col, "target": target})


def fit_table(model: SeasonalMeanModel) -> DataFrame:
    """The fitted weekday means with their series' mean, spread and size."""
    return null_safe_join(model.weekday, model.series, model.series_cols, "inner").select(
        *model.series_cols, model.season_col, "mean_qty", "series_mean", "sigma", "n_obs")


def predict_seasonal_mean(model: SeasonalMeanModel, rows: DataFrame, coverage: float = 0.95,
                          ts_col: str = "ml_date_point", target: str | None = "qty") -> DataFrame:
    """Forecast and central interval for every row of a fitted series.

    The target column, if present, is dropped first: scoring never reads it.
    Rows of skipped or unknown series get no prediction.
    """
    z = central_z(coverage)
    keys = model.series_cols
    need = [*keys, ts_col, model.season_col, *model.extra_cols]
    r = rows.select(*need)
    if target is not None and target in r.columns:
        r = r.drop(target)
    r = null_safe_join(r, model.series, keys, "inner")
    r = null_safe_join(r, model.weekday, [*keys, model.season_col], "left")
    if model.extra_cols:
        r = null_safe_join(r, model.cells, [*keys, model.season_col, *model.extra_cols], "left")
        forecast = F.coalesce("cell_mean", "mean_qty", "series_mean")
    else:
        forecast = F.coalesce("mean_qty", "series_mean")
    half = F.lit(z) * F.col("sigma")
    return r.select(*keys, F.col(ts_col).alias("ts"), forecast.alias("forecast"),
                    (forecast - half).alias("lower_bound"), (forecast + half).alias("upper_bound"))


def scored_metrics(scored: DataFrame, keys: list[str], order_col: str = "ts",
                   actual: str = "actual") -> DataFrame:
    """MAPE, MAE, RMSE, bias and coverage per group over the rows with an actual.

    A group is one series' window (a fold's test days or a scoring window),
    so its rows are few; they are gathered, put in time order and summed in
    that order, which makes the metrics independent of partitioning.
    """
    rows = F.array_sort(F.collect_list(F.struct(
        F.col(order_col).alias("o"), F.col(actual).cast("double").alias("a"), F.col("forecast").alias("f"),
        F.col("lower_bound").alias("lo"), F.col("upper_bound").alias("hi"))))
    g = scored.groupBy(*keys).agg(rows.alias("__r"))
    has = F.filter("__r", lambda x: x["a"].isNotNull())
    nonzero = F.filter("__r", lambda x: x["a"].isNotNull() & (x["a"] != 0))

    def mean(arr, fn):
        size = F.size(arr)
        return F.when(size > 0, F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + fn(x)) / size)

    def inside(x):
        return F.when((x["lo"] <= x["a"]) & (x["a"] <= x["hi"]), 1.0).otherwise(0.0)

    return g.select(
        *keys, F.size(has).cast("bigint").alias("n"),
        mean(nonzero, lambda x: F.abs(x["f"] - x["a"]) / F.abs(x["a"])).alias("mape"),
        mean(has, lambda x: F.abs(x["f"] - x["a"])).alias("mae"),
        F.sqrt(mean(has, lambda x: (x["f"] - x["a"]) * (x["f"] - x["a"]))).alias("rmse"),
        mean(has, lambda x: x["f"] - x["a"]).alias("bias"),
        mean(has, inside).alias("coverage"))
