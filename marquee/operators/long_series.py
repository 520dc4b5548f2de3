"""Forecasts of one series that is too long for one task.

Boosted trees are trained by Spark's MLlib, which leaves the observations where they
are and adds up split statistics over all tasks.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import holiday_flag, iso_weekday
from marquee.functions.stats import central_z

#: Hours of one kind share the weekday, the holiday flag and the hour.
KIND = ["day_of_week", "is_school_holiday_week", "hour"]
FEATURES = [*KIND, "day_of_year", "usual"]


def hour_features(rows: DataFrame, ts: str = "ts") -> DataFrame:
    """``rows`` with the calendar features of their hour."""
    day = F.to_date(ts)
    return rows.select("*", iso_weekday(day).alias("day_of_week"), holiday_flag(day).alias("is_school_holiday_week"),
                       F.hour(ts).alias("hour"), F.dayofyear(day).alias("day_of_year"))


def usual_values(train: DataFrame, target: str) -> DataFrame:
    """Mean of each kind of hour; one row for each kind, however long the series is."""
    return train.groupBy(*KIND).agg(F.avg(target).alias("usual"))


def _vectors(rows: DataFrame, usual: DataFrame) -> DataFrame:
    """Feature vectors; a kind of hour that was never seen takes the mean of all kinds."""
    mean = usual.agg(F.avg("usual")).first()[0]
    joined = rows.join(F.broadcast(usual), KIND, "left").fillna({"usual": mean})   # at most 7 x 2 x 24 rows
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined)


def train_trees(train: DataFrame, target: str, folder: str, trees: int = 20) -> None:
    """Fit boosted trees on the rows of ``train`` (see ``hour_features``), and store them in ``folder``."""
    usual = usual_values(train, target)
    usual.write.parquet(f"{folder}/usual")
    rows = _vectors(train, train.sparkSession.read.parquet(f"{folder}/usual")).withColumn(target, F.col(target).cast("double"))
    GBTRegressor(labelCol=target, maxIter=trees, maxDepth=5, stepSize=0.2, seed=1).fit(rows).save(f"{folder}/trees")


def predict_trees(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with the ``forecast`` of the model stored in ``folder``."""
    usual = rows.sparkSession.read.parquet(f"{folder}/usual")
    found = GBTRegressionModel.load(f"{folder}/trees").transform(_vectors(rows, usual))
    return found.withColumnRenamed("prediction", "forecast").drop("features", "usual")


def forecast_long_series(series: DataFrame, future: DataFrame, folder: str, coverage: float = 0.95, target: str = "qty",
                         held_out: float = 0.1) -> DataFrame:
    """Forecast the times of ``future`` (ts) from all of ``series`` (ts and ``target``), with intervals.

    The width of an interval is the error at that hour of the day in the last ``held_out``
    share of the series, predicted by trees fitted on the rest. Both models are stored
    under ``folder``. Rows without a value teach nothing.
    """
    known = hour_features(series.where(F.col(target).isNotNull()))
    span = known.agg(F.min(F.unix_seconds(F.col("ts").cast("timestamp"))), F.max(F.unix_seconds(F.col("ts").cast("timestamp")))).first()
    if span[0] is None:
        raise ValueError("the series has no values")
    early = F.unix_seconds(F.col("ts").cast("timestamp")) <= span[1] - held_out * (span[1] - span[0])
    train_trees(known.where(early), target, f"{folder}/early")
    train_trees(known, target, f"{folder}/model")
    error = F.col("forecast") - F.col(target)
    spread = predict_trees(known.where(~early), f"{folder}/early").groupBy("hour").agg(F.sqrt(F.avg(error * error)).alias("sigma"))
    half = F.lit(central_z(coverage)) * F.coalesce("sigma", F.lit(0.0))
    return predict_trees(hour_features(future), f"{folder}/model").join(F.broadcast(spread), "hour", "left").select(   # 24 rows
        "ts", "forecast", (F.col("forecast") - half).alias("lower_bound"), (F.col("forecast") + half).alias("upper_bound"))
