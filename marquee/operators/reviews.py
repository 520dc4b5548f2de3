"""The review table: declared layout, loading, enrichment, keyed write-back and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import lang_code, words
from marquee.operators.text import sentiment, summary, translate
from marquee.session import checkpointed

# Declared layout of the stored review table; the derived columns start empty.
REVIEW_TABLE = (
    ("review_id", "bigint"), ("cinema_id", "bigint"), ("review_date", "timestamp_ntz"),
    ("name", "string"), ("email", "string"), ("lang", "string"), ("review", "string"),
    ("review_en", "string"), ("review_en_summary", "string"), ("offer", "string"),
    ("sentiment", "double"))

REVIEW_COLUMNS = tuple(c for c, _ in REVIEW_TABLE)
DERIVED = ("review_en", "review_en_summary", "sentiment")


def distinct_reviews(raw: DataFrame) -> DataFrame:
    """One row per review_id (rows equal in review_id are copies).

    ``dropDuplicates`` on the key aggregates partially, so a review repeated
    many times collapses before the shuffle.
    """
    return raw.dropDuplicates(["review_id"])


def to_review_table(raw: DataFrame) -> DataFrame:
    """Raw reviews in the declared table layout: stored columns as they are,
    derived columns null, each column cast to its declared type."""
    present = set(raw.columns)
    cols = []
    for name, typ in REVIEW_TABLE:
        src = F.col(name) if name in present and name not in DERIVED else F.lit(None)
        cols.append(src.cast(typ).alias(name))
    return distinct_reviews(raw).select(*cols)


def pending_enrichment(table: DataFrame):
    """Rows still to enrich: a review and a language but no English text yet."""
    return (F.col("review_en").isNull() & F.col("review").isNotNull()
            & lang_code(F.col("lang")).isNotNull())


def enrich(table: DataFrame, glossary: DataFrame, lexicon: DataFrame,
           checkpoint: bool = True) -> DataFrame:
    """Translate pending reviews to English, then score and summarise the English text.

    Rows that are already enriched (or can never be: no review, no language)
    pass through untouched, so a rerun recomputes nothing that is done. Translated
    rows are checkpointed whole: they are read for the score and for the result.
    """
    todo = pending_enrichment(table)
    done = table.filter(~todo | todo.isNull())
    pending = table.filter(todo).drop(*DERIVED)
    english = pending.join(translate(pending, "review_id", "review", "lang", glossary).select("review_id", "review_en"), "review_id", "left")
    if checkpoint:
        english = checkpointed(english)
    scores = sentiment(english, "review_id", "review_en", lexicon).select("review_id", "sentiment")
    enriched = (english.withColumn("review_en_summary", summary("review_en", 2)["summary"])
                .join(scores, "review_id", "left"))
    return done.select(*REVIEW_COLUMNS).unionByName(enriched.select(*REVIEW_COLUMNS))


class ConflictingUpdates(ValueError):
    """Two different updates were given for one key."""


def apply_updates(table: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Write ``columns`` of ``updates`` onto the rows of ``table`` with a matching key.

    Identical repeated updates count once; two different updates for one key
    make the whole write fail before anything is written. Unknown keys are
    ignored and unmatched rows keep their values.
    """
    distinct = updates.select(key, *columns).distinct()
    clash = (distinct.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
             .filter(F.col("__n") > 1).limit(1).collect())
    if clash:
        raise ConflictingUpdates(f"conflicting updates for {key}={clash[0][key]}")
    new = distinct.select(key, *[F.col(c).alias(f"__new_{c}") for c in columns],
                          F.lit(True).alias("__hit"))
    joined = table.join(new, key, "left")
    out = []
    for c in table.columns:
        if c in columns:
            out.append(F.when(F.col("__hit").isNotNull(), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


# Markers used in review titles: mood bands and language flags.
MOOD_MARKERS = {"happy": " 😊 ", "mixed": " 🤨 ", "unhappy": " 🤬 "}
LANG_MARKERS = {"en": " 🇬🇧 ", "fr": " 🇫🇷 ", "other": " 🏴 "}


def label_reviews(enriched: DataFrame) -> DataFrame:
    """Sentiment band, language band and a one-line browsing title per review.

    Null and zero sentiment fall in the unhappy band; only the exact strings
    'en' and 'fr' get their own language band.
    """
    s = F.col("sentiment")
    mood = F.when(s > 0.5, "happy").when(s > 0, "mixed").otherwise("unhappy")
    band = F.when(F.col("lang") == "en", "en").when(F.col("lang") == "fr", "fr").otherwise("other")
    mood_mark = F.when(mood == "happy", MOOD_MARKERS["happy"]).when(
        mood == "mixed", MOOD_MARKERS["mixed"]).otherwise(MOOD_MARKERS["unhappy"])
    lang_mark = F.when(band == "en", LANG_MARKERS["en"]).when(
        band == "fr", LANG_MARKERS["fr"]).otherwise(LANG_MARKERS["other"])
    title = F.concat(F.date_format("review_date", "yyyy-MM-dd HH:mm:ss"), F.lit(" | "),
                     F.substring("review", 1, 40), F.lit(" ... "), mood_mark, lang_mark)
    return enriched.select("review_id", mood.alias("mood"), band.alias("lang_band"),
                           title.alias("review_title"))


def complaint_words(enriched: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words per cinema that unhappy reviews use most above happy ones.

    A review without sentiment does not count; one above 0 is happy. Words of the
    lexicon say that a guest is unhappy, not why, so they are left out. ``gap`` is the
    word's share of unhappy reviews less its share of happy ones. Within a cinema, gaps
    are compared by whole numbers, multiplied by both totals; ties go to the first word.
    """
    rows = enriched.where(F.col("sentiment").isNotNull()).select(
        "cinema_id", (F.col("sentiment") > 0).alias("happy"), F.array_distinct(words(F.col("review_en"))).alias("words"))
    count = lambda happy, name: F.count(F.when(F.col("happy") == happy, 1)).alias(name)
    totals = rows.groupBy("cinema_id").agg(count(False, "all_unhappy"), count(True, "all_happy"))
    used = (rows.select("cinema_id", "happy", F.explode("words").alias("word"))
            .groupBy("cinema_id", "word").agg(count(False, "unhappy_reviews"), count(True, "happy_reviews"))
            .join(lexicon.select(F.lower("word").alias("word")).distinct(), "word", "left_anti").join(totals, "cinema_id"))
    total = {c: F.greatest(F.col(f"all_{c}"), F.lit(1)) for c in ("unhappy", "happy")}
    lead = (F.col("unhappy_reviews").cast("decimal(19,0)") * total["happy"].cast("decimal(19,0)")
            - F.col("happy_reviews").cast("decimal(19,0)") * total["unhappy"].cast("decimal(19,0)"))
    order = Window.partitionBy("cinema_id").orderBy(F.desc("lead"), "word")
    return (used.withColumn("lead", lead).where("lead > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("cinema_id", "rank", "word", "unhappy_reviews", "happy_reviews",
                    (F.col("unhappy_reviews") / total["unhappy"] - F.col("happy_reviews") / total["happy"]).alias("gap")))


def offer_fault(offer: F.Column, discount_pct: F.Column, epoch_seconds: F.Column) -> F.Column:
    """The first promised term that an offer's text breaks, or null.

    ``no_code``; ``several_codes`` that differ; ``bad_code``, which is not one to four
    of A-Z and 0-9 before the review's epoch seconds; ``bad_discount``, where none or
    another percentage is named. Codes and percentages may be repeated.
    """
    codes = F.array_distinct(F.regexp_extract_all(offer, F.lit("<([^<>]+)>"), 1))
    code, ending = F.get(codes, F.lit(0)), epoch_seconds.cast("string")
    prefix = F.substring(code, F.lit(1), F.length(code) - F.length(ending))
    good_code = code.endswith(ending) & prefix.rlike(r"\A[A-Z0-9]{1,4}\z")
    percentages = F.transform(F.regexp_extract_all(offer, F.lit("([0-9]+)%"), 1), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    good_discount = (F.size(percentages) > 0) & F.forall(percentages, lambda p: p == discount_pct.cast("string"))
    return (F.when(F.size(codes) == 0, "no_code").when(F.size(codes) > 1, "several_codes")
            .when(~F.coalesce(good_code, F.lit(False)), "bad_code").when(~F.coalesce(good_discount, F.lit(False)), "bad_discount"))


def review_details(enriched: DataFrame, review_ids: list[int]) -> DataFrame:
    """Chosen reviews with a 'name (email)' heading, a two-decimal score and an offer flag."""
    ids = sorted({int(i) for i in review_ids})
    chosen = enriched.filter(F.col("review_id").isin(ids)) if ids else enriched.limit(0)
    return chosen.select(
        "review_id",
        F.concat(F.col("name"), F.lit(" ("), F.col("email"), F.lit(")")).alias("heading"),
        "review",
        F.format_number(F.col("sentiment"), 2).alias("score_text"),
        F.col("offer").isNotNull().alias("has_offer"))


def resubmissions(raw: DataFrame) -> DataFrame:
    """Reviews sent more than once (same cinema, author, email and exact text),
    each pointed at the copy to keep: the earliest, ties to the smallest id.

    Groups are summarised by aggregation (partial, so a very large group of
    copies collapses map-side) and joined back to their members; no window
    holds a whole group.
    """
    keys = ["cinema_id", "name", "email", "review"]
    rows = (distinct_reviews(raw)
            .filter(F.col("name").isNotNull() & F.col("review").isNotNull()
                    & (F.regexp_replace("review", r"^\s+|\s+$", "") != ""))
            .select("review_id", "review_date", *keys))
    groups = (rows.groupBy(*keys)
              .agg(F.min(F.struct("review_date", "review_id")).alias("__k"),
                   F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") >= 2))
    from marquee.operators.common import null_safe_join
    members = null_safe_join(rows, groups, keys, "inner")
    return members.select("review_id", F.col("__k.review_id").alias("kept_review_id"),
                          F.col("copies").cast("int").alias("copies"))
