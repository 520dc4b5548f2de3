"""A store of fitted forecasting models, one snapshot table per model name.

Each model is saved as the DataFrames that hold its fitted state (one row per
series or per series cell) plus a commit row describing it. Saving a name
again commits a new version that replaces the old one for every reader; the
listing reads only the commit rows, never the model state.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.seasonal import SeasonalMeanModel
from marquee.sources.snapshots import committed_versions, current_commit, read_snapshot, write_snapshot


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, name: str) -> str:
        if not name or "/" in name or name.startswith((".", "_")):
            raise ValueError(f"bad model name {name!r}")
        return f"{self.root}/{name}"

    def save(self, name: str, model, extra: dict[str, DataFrame] | None = None) -> str:
        """Persist ``model`` (and any ``extra`` frames, such as its evaluation
        metrics) under ``name``, replacing any model of that name."""
        frames = dict(model.frames())
        frames.update(extra or {})
        counts = frames["status"].agg(
            F.count(F.when(F.col("status") == "ok", 1)).alias("n_series"),
            F.count(F.when(F.col("status") != "ok", 1)).alias("n_skipped"),
            F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("n_obs"))), F.lit(0)).alias("n_rows"),
        ).collect()[0]
        spec = {"series_cols": model.series_cols, "season_col": getattr(model, "season_col", None),
                "extra_cols": getattr(model, "extra_cols", []), "params": model.params}
        meta = {"model_name": name, "method": model.method,
                "n_series": int(counts["n_series"]), "n_skipped": int(counts["n_skipped"]),
                "n_rows": int(counts["n_rows"]), "spec": json.dumps(spec, default=str)}
        return write_snapshot(self.spark, self._dir(name), frames, meta)

    def metrics(self, name: str) -> DataFrame:
        """The error metrics saved with the current model of ``name``."""
        commit = current_commit(self.spark, self._dir(name))
        if commit is None or "metrics" not in commit["parts"].split(","):
            raise KeyError(f"no metrics stored for a model named {name!r}")
        return read_snapshot(self.spark, self._dir(name), "metrics", commit["version"])

    def all_metrics(self, series_cols: list[str]) -> DataFrame:
        """The error metrics of every stored model that was evaluated, with its ``model_name``.

        Models are those whose series are known by ``series_cols``. Nothing is fitted again.
        """
        columns = [*series_cols, "fold", "test_start", "n_test", "mape", "mae", "rmse", "coverage"]
        commits = committed_versions(self.spark, f"{self.root}/*")
        latest = commits.groupBy("model_name").agg(F.max_by("parts", "version").alias("parts")).collect() if commits is not None else []
        found = [self.metrics(r["model_name"]).select(F.lit(r["model_name"]).alias("model_name"), *columns)
                 for r in latest if "metrics" in r["parts"].split(",")]
        if not found:
            raise KeyError("no stored model has metrics")
        return reduce(DataFrame.unionByName, found)

    def load(self, name: str):
        """Reload the current model of ``name``."""
        d = self._dir(name)
        commit = current_commit(self.spark, d)
        if commit is None:
            raise KeyError(f"no model named {name!r}")
        spec = json.loads(commit["spec"])
        version = commit["version"]
        parts = {p: read_snapshot(self.spark, d, p, version) for p in commit["parts"].split(",")}
        if commit["method"] == "seasonal_mean":
            return SeasonalMeanModel(spec["series_cols"], spec["season_col"], spec["extra_cols"],
                                     parts["cells"], parts["weekday"], parts["series"],
                                     parts["status"], params=spec.get("params", {}))
        from marquee.operators.learned import LearnedModel
        return LearnedModel.from_parts(commit["method"], spec, parts)

    def listing(self) -> DataFrame:
        """One row per stored model name: its current version's description."""
        commits = committed_versions(self.spark, f"{self.root}/*")
        cols = ["model_name", "method", "n_series", "n_skipped", "n_rows"]
        if commits is None:
            return self.spark.createDataFrame(
                [], "model_name string, method string, n_series bigint, n_skipped bigint, n_rows bigint")
        latest = (commits.groupBy("model_name")
                  .agg(F.max_by(F.struct(*cols), "version").alias("m"))
                  .select(*[F.col(f"m.{c}").alias(c) for c in cols]))
        return latest.select("model_name", "method", *[F.col(c).cast("bigint") for c in cols[2:]])
