"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage reads what the one before it kept and returns whole documents, except
for the last, which returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import contamination, language, lines, pieces, queries, simhash
from marquee.session import checkpointed, new_run_dir


def document_key() -> Column:
    """Tells documents apart where ids are missing or repeat; those without an id sort last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, which have no language.

    Where no document names its language, nothing can be learned, and all documents with letters stay.
    """
    model = language.learn(docs, queries.vocabulary())
    if not model.languages:
        return docs.where(language.has_letters())
    return docs.where(language.prediction(model)["lang_pred"] != language.UNDETERMINED)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many sources share; ``n_chars`` follows the text."""
    clean = lines.remove_boilerplate(docs, queries.BOILERPLATE_SITES)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id.

    A document without an id stays only if no other of its group has one. A row
    that repeats stays once.
    """
    groups = simhash.near_duplicates(docs.select(document_key().alias("key"), "text"), queries.SIMHASH_SHINGLE_WORDS,
                                     queries.SIMHASH_DISTANCE, key="key")
    first = checkpointed(groups.where(F.col("key") == F.col("component_id")).groupBy("key").count())
    single, repeated = first.where("count = 1"), first.where("count > 1")
    return (docs.join(single, document_key() == single["key"], "left_semi").unionByName(
        docs.join(repeated, document_key() == repeated["key"], "left_semi").dropDuplicates(["doc_id", "text"])))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, whether they have an id or not."""
    leaks = contamination.contained_items(docs.select(document_key().alias("key"), "text"), queries.read(spark, sf_dir, "benchmark"),
                                          doc_key="key").select("key").distinct()
    return docs.join(leaks, document_key() == leaks["key"], "left_anti")


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    model = queries.vocabulary()
    return pieces.decode(pieces.encode(docs, model), model)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written, then read by the next."""
    docs, folder = queries.read(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
