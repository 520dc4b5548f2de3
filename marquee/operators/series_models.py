"""Fitted models of many series, of which single ones can be replaced."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.common import null_safe_join
from marquee.operators.learned import FeatureSpec, LearnedModel
from marquee.operators.seasonal import fit_status
from marquee.session import checkpointed
from marquee.sources.keyed import KeyedTable


def observations_digest(rows: DataFrame, series_cols: list[str], ts_col: str, target: str) -> DataFrame:
    """One number per series that tells whether its observations changed, whatever their order.

    The digest adds up a hash of each (time, value), so it is combined before the shuffle.
    """
    known = rows.where(F.col(target).isNotNull())
    seen = F.sum(F.xxhash64(ts_col, F.col(target).cast("double")).cast("decimal(38,0)"))
    return known.groupBy(*series_cols).agg(seen.cast("string").alias("digest"))


class SeriesModels:
    """A stored model under ``folder`` with one row for each fitted series.

    ``refresh`` brings it up to date with the training rows: only series whose observations
    changed are fitted again, and only the parts of the table that hold them are written.
    """

    def __init__(self, spark: SparkSession, folder: str, series_cols: list[str]):
        self.spark, self.series_cols = spark, series_cols
        self.table = KeyedTable(spark, folder, "series")

    def load(self) -> LearnedModel:
        """The stored model, ready to predict."""
        rows = self.table.read()
        about = rows.select("about").limit(1).collect()
        spec = json.loads(about[0]["about"]) if about else {"method": "fast", "params": {"features": {"numeric": [], "categorical": []}}}
        return LearnedModel(spec["method"], self.series_cols, FeatureSpec(**spec["params"]["features"]),
                            rows.select(*self.series_cols, "model", "sigma", "n_obs"),
                            rows.select(*self.series_cols, "n_obs", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("message")),
                            params=spec["params"])

    def refresh(self, rows: DataFrame, fit: Callable[[DataFrame], LearnedModel], ts_col: str = "ml_date_point",
                target: str = "qty") -> DataFrame:
        """Refit what changed in ``rows``, and return each series with its ``action`` and ``n_obs``.

        Actions are ``kept`` (same observations), ``refitted``, ``added`` and ``removed`` (the series
        can be fitted only now, or only before) and ``skipped`` (neither). A stored series
        of which ``rows`` holds nothing leaves the store too.
        """
        keys, name = self.series_cols, F.to_json(F.struct(*self.series_cols)).alias("series")
        rows = checkpointed(rows)
        state = null_safe_join(fit_status(rows, keys, ts_col, target), observations_digest(rows, keys, ts_col, target), keys, "left")
        stored = (self.table.read().select("series", F.col("digest").alias("stored")) if self.table.exists()
                  else self.spark.createDataFrame([], "series string, stored string"))
        fits, held = F.col("status") == "ok", F.col("stored").isNotNull()
        action = (F.when(fits & held, F.when(F.col("digest") == F.col("stored"), "kept").otherwise("refitted"))
                  .when(fits, "added").when(held, "removed").otherwise("skipped"))
        plan = checkpointed(state.withColumn("series", name).join(stored, "series", "left")
                            .select("series", *keys, action.alias("action"), "n_obs", "digest"))
        due = plan.where(F.col("action").isin("refitted", "added"))
        gone = stored.join(plan.where(F.col("action") != "removed"), "series", "left_anti").select("series")
        if due.isEmpty():
            if self.table.exists():
                self.table.merge(self.table.read().limit(0), gone)
            return plan.select(*keys, "action", "n_obs")
        model = fit(null_safe_join(rows, due.select(*keys), keys, "left_semi"))
        about = json.dumps({"method": model.method, "params": model.params})
        fitted = checkpointed(model.models.withColumn("series", name).join(due.select("series", "digest"), "series")
                              .withColumn("about", F.lit(about)))
        if self.table.exists():
            self.table.merge(fitted, gone)
        else:
            self.table.replace(fitted)
        return plan.select(*keys, "action", "n_obs")
