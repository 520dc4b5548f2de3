"""Forecasts at several levels of a chain of cinemas that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.common import null_safe_join

UNIT = ["level", "region", "cinema_id"]


def roll_up(daily: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Sums of ``value`` per day (``keys``) for each cinema, each region and the chain.

    A null region is a region of its own. ``region`` is null for the chain, and
    ``cinema_id`` for all but cinemas.
    """
    unit = lambda level, region, cinema: F.struct(F.lit(level).alias("level"), region.alias("region"), cinema.alias("cinema_id"))
    no_region, no_cinema = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    units = F.array(unit("cinema", F.col("region"), F.col("cinema_id")), unit("region", F.col("region"), no_cinema),
                    unit("chain", no_region, no_cinema))
    return (daily.groupBy("region", "cinema_id", *keys).agg(F.sum(value).alias(value))
            .select(F.explode(units).alias("unit"), *keys, value).select("unit.*", *keys, value)
            .groupBy(*UNIT, *keys).agg(F.sum(value).alias(value)))


def reconcile(forecasts: DataFrame, day: str) -> DataFrame:
    """Change ``forecast`` as little as needed for cinemas to add up to regions, and regions to the chain.

    Each level was forecast on its own, with an error of variance ``variance``. The
    changes are the weighted least squares ones: a level's own forecast and the sum of
    its parts are averaged by their variances from the cinemas up, and what is left over
    is shared out again from the chain down, most to the parts that are least certain.
    """
    rows = forecasts.withColumn("variance", F.greatest(F.coalesce("variance", F.lit(0.0)), F.lit(1e-9)))

    def level(name: str) -> DataFrame:
        return rows.where(F.col("level") == name)

    def with_parts(own: DataFrame, parts: DataFrame, keys: list[str], value: str, variance: str) -> DataFrame:
        sums = parts.groupBy(*keys).agg(F.sum(value).alias("parts"), F.sum(variance).alias("parts_variance"))
        weight = F.col("parts_variance") / (F.col("variance") + F.col("parts_variance"))
        return (null_safe_join(own, sums, keys)
                .withColumn("blend", F.col("parts") + weight * (F.col("forecast") - F.col("parts")))
                .withColumn("blend_variance", weight * F.col("variance")))

    regions = with_parts(level("region"), level("cinema"), ["region", day], "forecast", "variance")
    chain = with_parts(level("chain"), regions, [day], "blend", "blend_variance")
    rest = chain.select(day, ((F.col("blend") - F.col("parts")) / F.col("parts_variance")).alias("rest"))
    regions = null_safe_join(regions, rest, [day]).withColumn("blend", F.col("blend") + F.col("rest") * F.col("blend_variance"))
    rest = regions.select("region", day, ((F.col("blend") - F.col("parts")) / F.col("parts_variance")).alias("rest"))
    cinemas = null_safe_join(level("cinema"), rest, ["region", day]).withColumn("blend", F.col("forecast") + F.col("rest") * F.col("variance"))
    return (cinemas.select(*UNIT, day, "blend").unionByName(regions.select(*UNIT, day, "blend"))
            .unionByName(chain.select(*UNIT, day, "blend")).withColumnRenamed("blend", "forecast"))
