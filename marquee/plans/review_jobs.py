"""Review and chat jobs: load, enrich, label, write back, offers and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import lang_code, words
from marquee.operators import generation as G
from marquee.operators import reviews as R
from marquee.operators import text as TX
from marquee.operators.chats import conversations
from marquee.session import checkpointed, new_run_dir
from marquee.sources.keyed import KeyedTable
from marquee.sources.tables import read_table


def _reviews(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "customer_reviews")


def _distinct(spark, data_dir) -> DataFrame:
    return R.distinct_reviews(_reviews(spark, data_dir))


def review_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """The stored review table, which is changed in place by review_id."""
    return KeyedTable(spark, table_dir, "review_id")


def review_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Declare the review table and fill it from the raw reviews (derived columns empty).

    Loading replaces the table's rows for every reader.
    """
    table = review_table(spark, out_dir or new_run_dir(spark, "reviews"))
    table.replace(R.to_review_table(_reviews(spark, data_dir)))
    return table.read()


def enrich_store(table: KeyedTable, glossary: DataFrame, lexicon: DataFrame) -> str | None:
    """Enrich the pending rows of the stored review table, and write only the parts that hold them."""
    rows = table.read()
    return table.merge(R.enrich(rows.where(R.pending_enrichment(rows)), glossary, lexicon))


def review_enrichment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Translate every review to English, then score and summarise the English text,
    writing the three results back into the stored review table."""
    table = review_table(spark, out_dir or new_run_dir(spark, "reviews"))
    table.replace(R.to_review_table(_reviews(spark, data_dir)))
    enrich_store(table, read_table(spark, data_dir, "glossary"), read_table(spark, data_dir, "lexicon"))
    return table.read()


def enriched_reviews(spark: SparkSession, data_dir: str, chosen: F.Column | None = None) -> DataFrame:
    """The enriched review table as a plan (not stored), for reports built on it.

    With ``chosen``, only the reviews it holds for are read and enriched.
    """
    raw = _reviews(spark, data_dir)
    return R.enrich(R.to_review_table(raw if chosen is None else raw.filter(chosen)),
                    read_table(spark, data_dir, "glossary"), read_table(spark, data_dir, "lexicon"))


def text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment of each review as stored, negators flipping the next word."""
    return TX.sentiment(_reviews(spark, data_dir), "review_id", "review",
                        read_table(spark, data_dir, "lexicon"))


def text_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glossary translation of each review to English, the language taken from the row."""
    return TX.translate(_distinct(spark, data_dir), "review_id", "review", "lang",
                        read_table(spark, data_dir, "glossary"))


def review_translate_to(spark: SparkSession, data_dir: str, target: str = "fr") -> DataFrame:
    """Each review in the language ``target``: English, or a source language of the glossary.

    A review in another language goes by way of English. The glossary is read backwards for
    that, and of several words with one English meaning the first in code-point order is taken.
    """
    glossary, reviews = read_table(spark, data_dir, "glossary"), _distinct(spark, data_dir)
    if target != "en" and glossary.where(F.col("src_lang") == target).isEmpty():
        raise ValueError(f"the glossary has no language {target!r}")
    english = TX.translate(reviews, "review_id", "review", "lang", glossary)
    if target == "en":
        return english.withColumnRenamed("review_en", "translated")
    english = checkpointed(english)
    back = (glossary.where(F.col("src_lang") == target).groupBy("src_lang", F.lower("word_en").alias("en"))
            .agg(F.min("word").alias("word_en")).select("src_lang", F.col("en").alias("word"), "word_en"))
    own = F.col("lang_code") == target
    foreign = english.where(~own).select("review_id", F.col("review_en").alias("text"), F.lit(target).alias("lang"))
    same = english.where(own).join(reviews.select("review_id", "review"), "review_id").select("review_id", F.col("review").alias("translated"))
    found = TX.translate(foreign, "review_id", "text", "lang", back).select("review_id", F.col("text_en").alias("translated"))
    return english.select("review_id", "lang_code").join(same.unionByName(found), "review_id", "left")


def text_summarize(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The two most representative sentences of each review, in their original order."""
    return TX.summarize(_distinct(spark, data_dir), "review_id", "review", k)


def text_extract_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each stored question from the text of the review it is about."""
    questions = read_table(spark, data_dir, "review_questions")
    texts = _distinct(spark, data_dir).select("review_id", F.col("review").alias("__text"))
    joined = questions.join(texts, "review_id", "left")
    return TX.extract_answer(joined, "__text", "question").select(
        "question_id", "review_id", "answer", "score")


def text_embed(spark: SparkSession, data_dir: str, dim: int = 768) -> DataFrame:
    """A 768- (or 1,024-) number hashed embedding of each review."""
    return TX.embed(_distinct(spark, data_dir), "review_id", "review", dim)


def review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mood and language bands and a browsing title per enriched review."""
    return R.label_reviews(enriched_reviews(spark, data_dir))


def review_detail(spark: SparkSession, data_dir: str, review_ids: list[int]) -> DataFrame:
    """Chosen reviews by key with heading, formatted score and has-offer flag."""
    chosen = F.col("review_id").isin([int(i) for i in review_ids])
    return R.review_details(enriched_reviews(spark, data_dir, chosen), review_ids)


def review_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews submitted more than once, each pointed at the copy to keep."""
    return R.resubmissions(_reviews(spark, data_dir))


def review_sentiment_by_cinema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review sentiment per cinema."""
    e = enriched_reviews(spark, data_dir)
    s = F.col("sentiment")
    return (e.groupBy("cinema_id", F.trunc(F.to_date("review_date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.count(s).alias("n_scored"),
                 F.avg(s).alias("mean_sentiment"),
                 F.avg(F.when(s.isNotNull(), F.when(s > 0, 1.0).otherwise(0.0))).alias("share_happy")))


def review_complaint_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """What unhappy guests of each cinema write about more than happy ones."""
    return R.complaint_words(enriched_reviews(spark, data_dir), read_table(spark, data_dir, "lexicon"), k)


def review_translation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of non-English reviews that the glossary cannot translate, with counts."""
    glossary = read_table(spark, data_dir, "glossary").select(
        F.lower("src_lang").alias("lang_code"), F.col("word")).distinct()
    langs = glossary.select("lang_code").distinct()
    rows = (_distinct(spark, data_dir)
            .select("review_id", lang_code(F.col("lang")).alias("lang_code"), "review")
            .join(langs, "lang_code"))
    toks = rows.select("review_id", "lang_code", F.explode(words(F.col("review"))).alias("word"))
    unknown = toks.join(glossary, ["lang_code", "word"], "left_anti")
    per_review = unknown.groupBy("lang_code", "word", "review_id").agg(F.count(F.lit(1)).alias("__n"))
    return (per_review.groupBy("lang_code", "word")
            .agg(F.sum("__n").alias("occurrences"), F.count(F.lit(1)).alias("n_reviews")))


def write_back(spark: SparkSession, table_dir: str, updates: DataFrame, key: str,
               columns: list[str]) -> str | None:
    """Apply keyed updates to the stored review table, all or nothing; parts without an updated row stay as they are."""
    table = KeyedTable(spark, table_dir, key)
    rows = table.read(table.parts_of(updates)).join(updates.select(key), key, "left_semi")
    return table.merge(R.apply_updates(rows, updates, key, columns))


# Placed before each review unless the caller gives an instruction.
OFFER_INSTRUCTION = "Answer this guest's feedback with a voucher."


def prompt_template(spark: SparkSession, data_dir: str, instruction: str = OFFER_INSTRUCTION) -> DataFrame:
    """Each review's offer prompt: the instruction, a newline, then the review in tags, escaped."""
    rows = _distinct(spark, data_dir).filter(F.col("review").isNotNull())
    return rows.select("review_id", G.prompt_with_review(instruction, F.col("review")).alias("prompt"))


def offer_terms_for(enriched: DataFrame, seed: str = "offers") -> DataFrame:
    """10% off food for a happy review (sentiment > 0), else 25%; a code made of a
    seeded 1-4 character prefix and the review time in epoch seconds, inside <>."""
    epoch = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                             F.col("review_date"))
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("review_id").cast("string")))
    prefix = F.substring(F.conv(F.substring(digest, 1, 8), 16, 36), 1, 4)
    return enriched.select(
        "review_id",
        F.when(F.col("sentiment") > 0, 10).otherwise(25).cast("int").alias("discount_pct"),
        epoch.cast("bigint").alias("epoch_seconds"),
        F.concat(F.lit("<"), prefix, epoch.cast("string"), F.lit(">")).alias("offer_code"))


def offer_terms(spark: SparkSession, data_dir: str, seed: str = "offers") -> DataFrame:
    """Offer terms for every review from its enriched sentiment and review time."""
    return offer_terms_for(enriched_reviews(spark, data_dir), seed)


def _offer_instruction() -> F.Column:
    """States the discount and the code, the two facts an offer must carry."""
    return F.concat(F.lit("Voucher: "), F.col("discount_pct").cast("string"), F.lit("% on snacks and drinks, code "),
                    F.col("offer_code"), F.lit(". Tell the guest about it and quote the code exactly."))


def generate_offers(spark: SparkSession, enriched: DataFrame, model: str, store_dir: str, backend, seed: str = "offers") -> DataFrame:
    """``review_id`` and ``generated``: all offers written so far, after asking for those that ``enriched`` lacks."""
    need = (enriched.filter(F.col("offer").isNull())
            .join(offer_terms_for(enriched, seed), "review_id")
            .select("review_id", F.lit(model).alias("model"),
                    G.prompt_with_review(_offer_instruction(),
                                         F.coalesce("review_en", "review")).alias("prompt")))

    def generate(pending):
        return G.complete(pending, "review_id", "model", "prompt", backend).select(
            "review_id", F.col("response").alias("generated"))

    return G.backfill(spark, need, "review_id", store_dir, generate, "generated")


def offer_backfill(spark: SparkSession, enriched: DataFrame, model: str, store_dir: str,
                   backend, seed: str = "offers", table_dir: str | None = None) -> DataFrame:
    """Generate an offer email for every review that has none and store it by review_id.

    Reviews that already carry an offer keep it. Failed calls stay pending;
    a second run finds nothing pending and calls nothing. With ``table_dir``, the
    folder of the stored review table, the offers are also written to its ``offer``
    column by review_id.
    """
    terms = offer_terms_for(enriched, seed)
    stored = generate_offers(spark, enriched, model, store_dir, backend, seed)
    out = enriched.select("review_id", "offer").join(terms, "review_id", "left").join(stored, "review_id", "left")
    missing = enriched.filter(F.col("offer").isNull()).select("review_id")
    updates = stored.join(missing, "review_id", "left_semi").select("review_id", F.col("generated").alias("offer"))
    if table_dir and not updates.isEmpty():
        write_back(spark, table_dir, updates, "review_id", ["offer"])
    had = F.col("offer").isNotNull() & F.col("generated").isNull()
    return out.select("review_id", had.alias("had_offer"),
                      F.when(~had, F.col("discount_pct")).alias("discount_pct"),
                      F.when(~had, F.col("offer_code")).alias("offer_code"),
                      F.coalesce("offer", "generated").alias("offer"))


def review_offer_backfill(spark: SparkSession, data_dir: str, model: str | None = None,
                          backend=None, store_dir: str | None = None) -> DataFrame:
    """Offer emails for every review without one, written back by review key."""
    models = G.completion_models(read_table(spark, data_dir, "llm_models"))
    model = model or models[0]
    if model not in models:
        raise ValueError(f"{model!r} is not a completion model of the catalogue")
    table_dir = new_run_dir(spark, "reviews")
    table = review_table(spark, table_dir)
    table.replace(enriched_reviews(spark, data_dir))
    return offer_backfill(spark, table.read(), model,
                          store_dir or new_run_dir(spark, "offers"),
                          backend or G.DeterministicTestBackend(), table_dir=table_dir)


def correct_offers(spark: SparkSession, enriched: DataFrame, model: str, store_dir: str, backend, seed: str = "offers") -> DataFrame:
    """Check every offer in ``enriched`` against its terms, and have the faulty ones written anew.

    An answer is stored only if it keeps the terms itself and quotes the review's own
    code; otherwise its call counts as failed and is repeated in the next run. A
    correction belongs to the terms it was written for: new terms call for a new one.
    The offers themselves stay as they are.
    """
    terms = offer_terms_for(enriched, seed)
    fault = R.offer_fault(F.col("offer"), F.col("discount_pct"), F.col("epoch_seconds"))
    offers = (enriched.where(F.col("offer").isNotNull()).join(terms, "review_id")
              .select("review_id", fault.alias("fault"), "discount_pct", "epoch_seconds", "offer_code",
                      F.concat_ws("% ", F.col("discount_pct").cast("string"), "offer_code").alias("terms"),
                      G.prompt_with_review(_offer_instruction(), F.coalesce("review_en", "review", F.lit(""))).alias("prompt")))
    offers = checkpointed(offers)

    def generate(pending: DataFrame) -> DataFrame:
        answers = G.complete(pending.withColumn("model", F.lit(model)), "review_id", "model", "prompt", backend)
        kept = R.offer_fault(F.col("response"), F.col("discount_pct"), F.col("epoch_seconds")).isNull() & F.contains("response", "offer_code")
        facts = offers.select("review_id", "discount_pct", "epoch_seconds", "offer_code")
        return answers.join(facts, "review_id").where(kept).select("review_id", F.col("response").alias("correction"))

    faulty = offers.where(F.col("fault").isNotNull() & F.col("prompt").isNotNull())
    written = G.backfill(spark, faulty, "review_id", store_dir, generate, "correction", version_col="terms")
    current = F.when(F.col("fault").isNotNull(), F.col("correction")).alias("correction")
    return offers.join(written, ["review_id", "terms"], "left").select("review_id", "fault", "discount_pct", "offer_code", current)


def offer_correction_job(spark: SparkSession, data_dir: str, model: str | None = None, backend=None,
                         store_dir: str | None = None) -> DataFrame:
    """Offers that break the promised terms, each with a corrected one."""
    models = G.completion_models(read_table(spark, data_dir, "llm_models"))
    model = model or models[0]
    if model not in models:
        raise ValueError(f"{model!r} is not a completion model of the catalogue")
    return correct_offers(spark, enriched_reviews(spark, data_dir), model, store_dir or new_run_dir(spark, "offer-corrections"),
                          backend or G.QuotingTestBackend())


# The same words for every model, so that only the models differ.
FANOUT_INSTRUCTION = "Write back to the author of this review and include a voucher."


def offer_fanout(enriched: DataFrame, names: list[str], models: list[str], backend) -> DataFrame:
    """Every chosen review through every given model, one response per pair.

    The model list comes from a size-checked catalogue and is expanded per
    review row by a generator, not a join.
    """
    chosen = enriched.filter(F.col("name").isin(list(names))) if names else enriched.limit(0)
    prompt = F.concat(F.lit(FANOUT_INSTRUCTION + "<review>"), F.coalesce("review_en", F.lit("")),
                      F.lit("</review>"))
    pairs = chosen.select("review_id", "name", "email", "sentiment", prompt.alias("prompt"),
                          F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
    keyed = pairs.withColumn("pair_id", F.concat_ws("|", F.col("review_id").cast("string"), "model"))
    resp = G.complete(keyed, "pair_id", "model", "prompt", backend).drop("model")
    return (keyed.join(resp, "pair_id")
            .select("review_id", "name", "email", "sentiment", "model", "response"))


def review_offer_fanout(spark: SparkSession, data_dir: str, names: list[str], backend=None) -> DataFrame:
    """Chosen authors' reviews through every completion model of the catalogue."""
    models = G.completion_models(read_table(spark, data_dir, "llm_models"))
    return offer_fanout(enriched_reviews(spark, data_dir, F.col("name").isin(list(names))), names, models,
                        backend or G.DeterministicTestBackend())


def text_complete(spark: SparkSession, data_dir: str, backend=None) -> DataFrame:
    """A response for each review's prompt, the model taken per row from a column."""
    models = G.completion_models(read_table(spark, data_dir, "llm_models"))
    prompts = prompt_template(spark, data_dir)
    with_model = G.assign_models(prompts, "review_id", models)
    resp = G.complete(with_model, "review_id", "model", "prompt", backend or G.DeterministicTestBackend())
    return with_model.join(resp.drop("model"), "review_id").select("review_id", "model", "prompt", "response")


def chat_conversation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each help-desk chat as an ordered conversation, with whether it awaits a reply."""
    return conversations(read_table(spark, data_dir, "support_chats"))


def text_complete_chat(spark: SparkSession, data_dir: str, model: str | None = None,
                       backend=None) -> DataFrame:
    """The next assistant turn for every chat waiting for a reply."""
    models = G.completion_models(read_table(spark, data_dir, "llm_models"))
    model = model or models[0]
    waiting = (chat_conversation(spark, data_dir).filter(F.col("needs_reply"))
               .select("chat_id", "n_turns", F.lit(model).alias("model"), "messages"))
    replies = G.complete_chat(waiting, "chat_id", "model", "messages", backend or G.DeterministicTestBackend())
    return waiting.select("chat_id", "n_turns").join(replies, "chat_id").select(
        "chat_id", "n_turns", "model", "reply")


def reply_backfill(spark: SparkSession, chats: DataFrame, model: str, store_dir: str, backend) -> DataFrame:
    """Generate and store the next reply of each waiting chat, keyed by chat_id.

    A chat that has grown since its stored reply gets a new one.
    """
    waiting = (conversations(chats).filter(F.col("needs_reply"))
               .select("chat_id", "n_turns", F.lit(model).alias("model"), "messages"))

    def generate(pending):
        return G.complete_chat(pending, "chat_id", "model", "messages", backend)

    stored = G.backfill(spark, waiting, "chat_id", store_dir, generate, "reply", version_col="n_turns")
    return waiting.select("chat_id", "n_turns").join(stored, ["chat_id", "n_turns"]).select(
        "chat_id", "n_turns", "model", "reply")


def chat_reply_backfill(spark: SparkSession, data_dir: str, model: str | None = None,
                        backend=None, store_dir: str | None = None) -> DataFrame:
    """Stored next replies for every chat waiting on one, safely re-runnable."""
    models = G.completion_models(read_table(spark, data_dir, "llm_models"))
    model = model or models[0]
    if model not in models:
        raise ValueError(f"{model!r} is not a completion model of the catalogue")
    return reply_backfill(spark, read_table(spark, data_dir, "support_chats"), model,
                          store_dir or new_run_dir(spark, "replies"),
                          backend or G.DeterministicTestBackend())
