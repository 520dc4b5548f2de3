"""Offline text operators over a text column: sentiment, translation, summaries,
extractive answers and embeddings.

These are classical baselines (lexicon scores, glossary substitution,
frequency-based extractive summaries, term-overlap answers, signed feature
hashing). They are deterministic and cheap, and they do not match a language
model's quality. Generation, which has no sensible classical baseline, goes
through a pluggable backend (``marquee.operators.generation``).

All operators take an id column and keep one output row per input row.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.functions.text import TOKEN_PATTERN, lang_code, sentences, words


# ---------------------------------------------------------------- sentiment

def sentiment(df: DataFrame, id_col: str, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Lexicon sentiment in [-1, 1], one row per distinct id: (positive - negative) / hits.

    Each lexicon word in the text counts +1 (positive) or -1 (negative),
    flipped when the word just before it is a negator; no hits scores 0 and
    null text scores null. Rows with the same id must be copies.

    Words are exploded with their predecessor, left-joined to the lexicon
    and summed per input row. All
    words of a row come from one task, so the sum is complete before the
    shuffle, which carries one small row per input row, never the text;
    copies of a text are then reduced to one row per id.
    """
    lex = lexicon.select(F.lower("word").alias("word"), "kind").distinct()
    polar = (lex.filter(F.col("kind").isin("positive", "negative"))
             .groupBy("word").agg(F.max(F.when(F.col("kind") == "positive", 1).otherwise(-1)).alias("__pol")))
    negators = (lex.filter(F.col("kind") == "negator")
                .select(F.col("word").alias("__prev"), F.lit(True).alias("__negated")).distinct())
    base = df.select(F.col(id_col).alias("__id"), F.monotonically_increasing_id().alias("__row"),
                     F.col(text_col).isNull().alias("__null"), words(F.col(text_col)).alias("__w"))
    pairs = base.select(
        "__id", "__row", "__null",
        F.explode_outer(F.transform("__w", lambda w, i: F.struct(
            w.alias("word"), F.when(i > 0, F.element_at(F.col("__w"), i)).alias("__prev")))).alias("__t"))
    scored = (pairs.select("__id", "__row", "__null", "__t.word", "__t.__prev")
              .join(polar, "word", "left")
              .join(negators, "__prev", "left")
              .select("__id", "__row", "__null",
                      F.when(F.col("__negated").isNotNull(), -F.col("__pol")).otherwise(F.col("__pol")).alias("__s")))
    per_row = (scored.groupBy("__id", "__row")
               .agg(F.max("__null").alias("__null"), F.sum("__s").alias("__sum"), F.count("__s").alias("__hits")))
    hits = F.when(F.col("__null"), F.lit(None)).otherwise(F.col("__hits"))
    score = (F.when(F.col("__null"), F.lit(None))
             .when(F.col("__hits") > 0, F.col("__sum") / F.col("__hits"))
             .otherwise(F.lit(0.0)))
    out = per_row.select(F.col("__id").alias(id_col), hits.cast("int").alias("hits"),
                         score.cast("double").alias("sentiment"))
    return out.dropDuplicates([id_col])


# -------------------------------------------------------------- translation

def translate(df: DataFrame, id_col: str, text_col: str, lang_col: str, glossary: DataFrame) -> DataFrame:
    """Glossary translation to English: replace each word whose lower-case form is a glossary
    word of the row's language by its translation; keep every other character.

    Text already in English, or with no language, is not touched. Only rows
    whose language has glossary entries are split into letter and non-letter
    runs; those runs are joined to the glossary and put back together in order. Since all runs of one text come from one input
    row, the ordered collect is combined map-side before the shuffle.
    """
    gl = (glossary.select(F.lower(F.col("src_lang")).alias("__lang"), F.col("word").alias("__key"),
                          "word_en")
          .dropDuplicates(["__lang", "__key"]))
    langs = gl.select("__lang").distinct()
    rows = df.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"),
                     lang_code(F.col(lang_col)).alias("lang_code"))
    tagged = rows.join(langs, rows["lang_code"] == langs["__lang"], "left")
    needs = F.col("__lang").isNotNull() & (F.col("lang_code") != "en") & F.col("__text").isNotNull()
    passthrough = (tagged.filter(~needs | needs.isNull())
                   .select("__id", "lang_code",
                           F.when(F.col("__text").isNull() | F.col("lang_code").isNull(), F.lit(None))
                           .otherwise(F.col("__text")).alias("__en")))
    todo = tagged.filter(needs).select("__id", "lang_code", "__text")
    toks = todo.select("__id", "lang_code", F.posexplode(
        F.regexp_extract_all("__text", F.lit(TOKEN_PATTERN), 0)).alias("__pos", "__tok"))
    joined = toks.join(gl,
                       (toks["lang_code"] == F.col("__lang")) & (F.lower(toks["__tok"]) == F.col("__key")),
                       "left")
    rebuilt = (joined.groupBy("__id", "lang_code")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "__pos", F.coalesce("word_en", "__tok").alias("__out")))).alias("__parts"))
               .select("__id", "lang_code", F.array_join(F.transform("__parts", lambda p: p["__out"]), "")
                       .alias("__en")))
    # a text of only empty runs produces no tokens; it translates to itself
    empty = todo.filter(F.col("__text") == "").select("__id", "lang_code", F.col("__text").alias("__en"))
    out = passthrough.unionByName(rebuilt).unionByName(empty)
    return out.select(F.col("__id").alias(id_col), "lang_code", F.col("__en").alias(f"{text_col}_en"))


# ----------------------------------------------------------------- summaries

def _summarize_one(sents, sent_words, k: int):
    if sents is None:
        return None, None, None
    if len(sents) > k:
        counts = Counter(w for ws in sent_words for w in ws)
        scores = [sum(counts[w] for w in ws) / len(ws) if len(ws) else 0.0 for ws in sent_words]
        best = sorted(range(len(sents)), key=lambda i: (-scores[i], i))[:k]
    else:
        best = range(len(sents))
    summary = " ".join(sents[i] for i in sorted(best))
    return summary, len(sents), len(summary)


def summary(text: str, k: int = 2) -> F.Column:
    """A struct of summary, n_sentences and summary_chars for the text of each row; see ``summarize``."""
    @pandas_udf("summary string, n_sentences int, summary_chars int")
    def _udf(sents: pd.Series, sent_words: pd.Series) -> pd.DataFrame:
        rows = [_summarize_one(s, w, k) for s, w in zip(sents, sent_words)]
        return pd.DataFrame(rows, columns=["summary", "n_sentences", "summary_chars"]).astype(
            {"n_sentences": "Int32", "summary_chars": "Int32"})

    sents = sentences(F.col(text))
    return _udf(sents, F.transform(sents, words))


def summarize(df: DataFrame, id_col: str, text_col: str, k: int = 2) -> DataFrame:
    """Extractive summary: the ``k`` sentences with the highest mean word frequency
    (frequency counted over the whole text), ties to the earlier, in text order.

    Word frequencies are per text, so the work is done where the text already
    is, in an Arrow-batched pandas UDF: no words are shuffled and each text is
    read once, in full.
    """
    return df.select(F.col(id_col), summary(text_col, k).alias("__s")).select(
        id_col, "__s.summary", "__s.n_sentences", "__s.summary_chars")


# ------------------------------------------------------------------- answers

# Question words that carry no content and are ignored when matching sentences.
QUESTION_STOPWORDS = ("the", "a", "an", "was", "were", "is", "are", "did", "do", "does", "what",
                      "how", "they", "about", "say", "said", "like", "of", "to", "in", "on", "at")


def extract_answer(df: DataFrame, text_col: str, question_col: str) -> DataFrame:
    """Add ``answer`` and ``score``: the earliest sentence sharing the most question
    words with the question, and that count over the number of question words.

    Evaluated per row with higher-order functions: each sentence is split and
    intersected with the question's word set once, so the work is linear in
    the text.
    """
    stop = F.array(*[F.lit(w) for w in QUESTION_STOPWORDS])
    qwords = F.array_distinct(F.filter(words(F.col(question_col)),
                                       lambda w: ~F.array_contains(stop, w)))
    x = df.withColumn("__q", qwords).withColumn("__sent", sentences(F.col(text_col)))
    x = x.withColumn("__counts", F.transform(
        "__sent", lambda s: F.size(F.array_intersect(F.col("__q"), words(s)))))
    best = F.array_max("__counts")
    ok = (F.size("__q") > 0) & best.isNotNull() & (best > 0)
    idx = F.array_position(F.col("__counts"), best)
    return (x.withColumn("answer", F.when(ok, F.element_at(F.col("__sent"), idx.cast("int"))))
             .withColumn("score", F.when(ok, best / F.size("__q")).cast("double"))
             .drop("__q", "__sent", "__counts"))


# ---------------------------------------------------------------- embeddings

def _bucket_and_sign(word: str, dim: int) -> tuple[int, float]:
    """Bucket and sign from separate bytes of one digest, so neither tells the other."""
    digest = hashlib.blake2b(word.encode("utf-8"), digest_size=9).digest()
    return int.from_bytes(digest[:8], "little") % dim, (1.0 if digest[8] & 1 else -1.0)


def embed_words(texts, dim: int):
    """A vector for each list of words; null for a null list."""
    out = []
    for ws in texts:
        if ws is None:
            out.append(None)
            continue
        vec = np.zeros(dim, dtype=np.float64)
        for w, n in Counter(ws).items():
            b, s = _bucket_and_sign(w, dim)
            vec[b] += n * s
        norm = math.sqrt(float(vec @ vec))
        if norm > 0:
            vec /= norm
        out.append(vec.astype(np.float32))
    return out


def embed(df: DataFrame, id_col: str, text_col: str, dim: int = 768) -> DataFrame:
    """Signed feature-hashing embedding of each text, scaled to unit length.

    Each lower-case word adds +1 or -1 (from a second hash) to one of ``dim``
    buckets. Per-text numeric work, so it runs in an Arrow-batched pandas UDF
    with numpy; null text gives a null vector, a text without words the zero vector.
    """
    if dim not in (768, 1024):
        raise ValueError("dim must be 768 or 1024")

    @pandas_udf("array<float>")
    def _udf(texts: pd.Series) -> pd.Series:
        return pd.Series(embed_words(texts, dim))

    return df.select(id_col, F.lit(dim).alias("dim"), _udf(words(F.col(text_col))).alias("embedding"))
