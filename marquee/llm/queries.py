"""The text and vector operators with their production settings, over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    contamination, dialogue, language, licences, likelihood, lines, negatives, neighbours, passages, pieces, quality, simhash, toxicity)

#: Sites that must share a line before it counts as boilerplate.
BOILERPLATE_SITES = 10
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_DISTANCE = 4
TOXIC_SCORE = 0.7


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet")


def vocabulary() -> bytes:
    """The public vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def fold(folds: int) -> Column:
    """A document's fold, fixed by its id, so that held-out rows stay held out everywhere."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the decoded text."""
    model = vocabulary()
    both = pieces.decode(pieces.encode(read(spark, sf_dir, "documents"), model), model)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and the share of it found."""
    return contamination.contained_items(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from three of four folds."""
    docs = read(spark, sf_dir, "documents")
    held_out = fold(4) == 2
    model = language.learn(docs.where(F.coalesce(~held_out, F.lit(False))), vocabulary())
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    return simhash.near_duplicates(read(spark, sf_dir, "documents"), SIMHASH_SHINGLE_WORDS, SIMHASH_DISTANCE)


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    return lines.remove_boilerplate(read(spark, sf_dir, "documents"), BOILERPLATE_SITES)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest(read(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licences.scan(read(spark, sf_dir, "documents"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of each document, learned from six of seven folds."""
    docs = read(spark, sf_dir, "documents")
    scores = likelihood.log_probability(docs, fold(7) != 2, fold(7) == 3)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and offending spans of each document, learned from two of three folds."""
    docs = read(spark, sf_dir, "documents")
    model = toxicity.learn(docs.where(fold(3) != 1), read(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "spans")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of fifty words or more that documents share."""
    return passages.repeated_passages(read(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it is worth keeping."""
    return quality.assess(read(spark, sf_dir, "documents"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conversations``, whose turns as they came are ``turns``."""
    found = dialogue.summaries(dialogue.repair(turns))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("repaired", F.lit("")).cast("binary"), 256).alias("repaired_sha256"))


def hard_negative_pairs(vectors: DataFrame) -> DataFrame:
    """For every hundredth vector and each of its five best positives, the five best negatives just below."""
    return negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
