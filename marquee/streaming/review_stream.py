"""Reviews enriched once each as they arrive on a stream.

Each micro-batch keeps one row per review_id, drops the ids already stored
by earlier batches, enriches the rest (translate, then score and summarise
the English text) and writes them under its own batch id. A replayed batch
overwrites its own output, and a repeat that arrives later is dropped by the
anti join, so no review is enriched twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marquee.operators import reviews as R
from marquee.sources.tables import SCHEMAS

_TABLE_SCHEMA = ", ".join(f"{c} {t}" for c, t in R.REVIEW_TABLE)


def stored(spark: SparkSession, state_dir: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{state_dir}/reviews")
    except AnalysisException:
        return spark.createDataFrame([], _TABLE_SCHEMA + ", epoch bigint")


def apply_batch(spark: SparkSession, batch: DataFrame, epoch: int, glossary: DataFrame,
                lexicon: DataFrame, state_dir: str) -> None:
    seen = stored(spark, state_dir).filter(F.col("epoch") < epoch).select("review_id")
    new = R.to_review_table(batch).join(seen, "review_id", "left_anti")
    enriched = R.enrich(new, glossary, lexicon)
    (enriched.withColumn("epoch", F.lit(epoch).cast("bigint"))
     .write.mode("overwrite").parquet(f"{state_dir}/reviews/epoch={epoch}"))


def run(spark: SparkSession, source_dir: str, glossary: DataFrame, lexicon: DataFrame,
        state_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Enrich every review file available under ``source_dir`` and stop; resumable."""
    reader = spark.readStream.schema(SCHEMAS["customer_reviews"]).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source_dir).writeStream
             .foreachBatch(lambda df, epoch: apply_batch(spark, df, epoch, glossary, lexicon, state_dir))
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def review_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The enriched review table built so far, one row per review_id."""
    return stored(spark, state_dir).select(*R.REVIEW_COLUMNS)
