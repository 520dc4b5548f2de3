"""Removal of boilerplate lines that many sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpointed

#: Relative error within which an estimate is replaced by an exact count.
MARGIN = 0.1


def _identity(text) -> F.Column:
    """128 bits that stand for a string."""
    return F.struct(F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))


def shared_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """``line`` of those seen on ``min_sites`` sites or more.

    ``occurrences`` has line and site. HyperLogLog sketches per line merge by
    aggregation; an estimate within ``MARGIN`` of the threshold gives way to an
    exact distinct count.
    """
    often = occurrences.groupBy("line").count().where(F.col("count") >= min_sites).select("line")
    known = occurrences.join(often, "line", "left_semi")
    sketches = known.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("site"))
    spread = checkpointed(sketches.where(F.col("site") >= min_sites * (1 - MARGIN)))
    near = spread.where(F.col("site") <= min_sites * (1 + MARGIN)).select("line")
    exact = (known.join(near, "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites))
    return spread.where(F.col("site") > min_sites * (1 + MARGIN)).select("line").unionByName(exact.select("line"))


def remove_boilerplate(df: DataFrame, min_sites: int, text: str = "text", site: str = "source") -> DataFrame:
    """``df`` with the lines removed that at least ``min_sites`` distinct sites share.

    Lines are compared without their outer blanks; blank lines stay. All columns
    and rows are kept, in ``df``'s order of columns. A null text stays null, a null
    site is no site, and a text made of boilerplate alone becomes empty. Of the different
    texts that hold a line, the one with the smallest hash keeps it, so an article that many
    sites print with changes survives once. Exact copies keep or lose the same lines.
    """
    columns = df.columns
    at_text, at_site = (f"c{columns.index(c)}" for c in (text, site))
    rows = df.toDF(*(f"c{i}" for i in range(len(columns)))).withColumn("body", _identity(F.col(at_text)))
    lines = F.transform(F.split(at_text, "\n"), lambda x: F.trim(x))
    cut = (rows.where(F.col(at_text).isNotNull())
           .select(F.col(at_site).cast("string").alias("site"), "body", F.transform(lines, lambda x: F.when(x != "", _identity(x))).alias("ids"))
           .select("site", "body", F.posexplode("ids").alias("at", "line"))
           .where(F.col("line").isNotNull())
           .select("line", "site", "at", "body"))
    shared = checkpointed(shared_lines(cut.select("line", "site"), min_sites))
    keeper = checkpointed(cut.select("line", "body").join(shared, "line", "left_semi").groupBy("line").agg(F.min("body").alias("keeper")))
    drop = (cut.select("line", "at", "body").join(keeper, "line").where(F.col("body") != F.col("keeper"))
            .groupBy("body").agg(F.collect_set("at").alias("drop")))
    kept = F.array_join(F.filter(F.split(at_text, "\n"), lambda x, i: ~F.array_contains("drop", i)), "\n")
    clean = F.when(F.col("drop").isNull(), F.col(at_text)).otherwise(kept)
    return (rows.join(drop, "body", "left").withColumn(at_text, clean)
            .select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(columns))))
