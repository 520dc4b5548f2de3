"""Offers for reviews as they arrive on a stream, one for each review.

The review table is split by key, so a micro-batch reads and writes only the parts
that hold its reviews. Offers are logged as the model writes them: a batch that is
replayed after a stop finds them there and does not ask again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import reviews as R
from marquee.plans.review_jobs import generate_offers, offer_terms_for
from marquee.session import checkpointed
from marquee.sources.keyed import KeyedTable
from marquee.sources.tables import SCHEMAS


def table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """The review table with its offers; ``had_offer`` marks reviews that came with one."""
    return KeyedTable(spark, f"{state_dir}/reviews", "review_id")


def _offered(spark: SparkSession, rows: DataFrame, model: str, backend, state_dir: str) -> DataFrame:
    """``rows`` of the review table, with the offers that the model has written."""
    written = generate_offers(spark, rows, model, f"{state_dir}/offers", backend)
    return (rows.join(written, "review_id", "left").withColumn("offer", F.coalesce("offer", "generated")).drop("generated"))


def apply_batch(spark: SparkSession, batch: DataFrame, glossary: DataFrame, lexicon: DataFrame, model: str, backend,
                state_dir: str) -> None:
    """Enrich the reviews of a batch that are new, and store them with their offers."""
    reviews, arrived = table(spark, state_dir), R.to_review_table(batch)
    if reviews.exists():
        known = reviews.read(reviews.parts_of(arrived)).select("review_id")
        arrived = arrived.join(known, "review_id", "left_anti")
    new = checkpointed(R.enrich(arrived, glossary, lexicon).withColumn("had_offer", F.col("offer").isNotNull()))
    rows = _offered(spark, new, model, backend, state_dir)
    if reviews.exists():
        reviews.merge(rows)
    else:
        reviews.replace(rows)


def retry(spark: SparkSession, model: str, backend, state_dir: str) -> None:
    """Ask again for the offers whose call failed in an earlier run."""
    reviews = table(spark, state_dir)
    if reviews.exists():
        failed = checkpointed(reviews.read().where("offer IS NULL"))
        reviews.merge(_offered(spark, failed, model, backend, state_dir).where("offer IS NOT NULL"))


def run(spark: SparkSession, source_dir: str, glossary: DataFrame, lexicon: DataFrame, model: str, backend, state_dir: str,
        glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Retry what failed before, then work through every review file that has arrived, and stop; resumable."""
    retry(spark, model, backend, state_dir)
    reader = spark.readStream.schema(SCHEMAS["customer_reviews"]).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source_dir).writeStream
             .foreachBatch(lambda df, epoch: apply_batch(spark, df, glossary, lexicon, model, backend, state_dir))
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def offers(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every review with its offer; terms only where the offer was written here."""
    reviews = table(spark, state_dir)
    if not reviews.exists():
        return spark.createDataFrame([], "review_id bigint, had_offer boolean, discount_pct int, offer_code string, offer string")
    rows = reviews.read()
    terms = offer_terms_for(rows.where("NOT had_offer"))
    return rows.join(terms, "review_id", "left").select("review_id", "had_offer", "discount_pct", "offer_code", "offer")
