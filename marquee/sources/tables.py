"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (rather than inferring one) keeps types stable
across files and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "ticket_sales": (
        "sale_id bigint, cinema_id bigint, ticket_date date, ticket_type string, "
        "qty int, total_amount decimal(10,2), loaded_at timestamp_ntz"),
    "cinemas": (
        "cinema_id bigint, cinema_name string, town string, region string, "
        "screens int, opened_on date"),
    "customer_reviews": (
        "review_id bigint, cinema_id bigint, review_date timestamp_ntz, name string, "
        "email string, lang string, review string, offer string"),
    "review_questions": (
        "question_id bigint, review_id bigint, question string, asked_at timestamp_ntz"),
    "support_chats": (
        "chat_id bigint, turn int, role string, content string, sent_at timestamp_ntz"),
    "llm_models": "model_name string, model_function string, context_tokens int",
    "lexicon": "word string, kind string",
    "glossary": "src_lang string, word string, word_en string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
