"""Streaming jobs over the input folder, run until every available row has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import generation as G
from marquee.session import new_run_dir
from marquee.sources.tables import read_table
from marquee.streaming import offer_stream, review_stream, sales_stream


def sales_stream_daily_totals(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily totals per cinema and ticket type maintained from the settlements read as a stream."""
    state_dir = state_dir or new_run_dir(spark, "sales-stream")
    sales_stream.run(spark, data_dir, read_table(spark, data_dir, "cinemas"), state_dir,
                     glob="ticket_sales.parquet")
    return sales_stream.daily_totals(spark, state_dir)


def review_stream_enrichment(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Reviews read as a stream and enriched once each."""
    state_dir = state_dir or new_run_dir(spark, "review-stream")
    review_stream.run(spark, data_dir, read_table(spark, data_dir, "glossary"),
                      read_table(spark, data_dir, "lexicon"), state_dir, glob="customer_reviews.parquet")
    return review_stream.review_table(spark, state_dir)


def review_stream_offers(spark: SparkSession, data_dir: str, model: str | None = None, backend=None,
                         state_dir: str | None = None) -> DataFrame:
    """Reviews read as a stream, each with an offer that is written once."""
    state_dir = state_dir or new_run_dir(spark, "offer-stream")
    model = model or G.completion_models(read_table(spark, data_dir, "llm_models"))[0]
    offer_stream.run(spark, data_dir, read_table(spark, data_dir, "glossary"), read_table(spark, data_dir, "lexicon"), model,
                     backend or G.DeterministicTestBackend(), state_dir, glob="customer_reviews.parquet")
    return offer_stream.offers(spark, state_dir)
