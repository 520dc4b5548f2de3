"""Text baselines on small rows built in the test, including odd ones."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import text as TX

LEXICON = [("good", "positive"), ("great", "positive"), ("Rude", "negative"), ("bad", "negative"),
           ("not", "negator"), ("never", "negator"), ("great", "positive")]
GLOSSARY = [("fr", "le", "the"), ("fr", "film", "film"), ("fr", "était", "was"), ("fr", "très", "very"),
            ("fr", "bon", "good"), ("fr", "le", "the")]


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, kind string")


@pytest.fixture()
def glossary(spark):
    return spark.createDataFrame(GLOSSARY, "src_lang string, word string, word_en string")


def rows(spark, data):
    return spark.createDataFrame(data, "id bigint, text string, lang string")


def test_sentiment_rules(spark, lexicon):
    # made-up review texts for the test
    df = rows(spark, [
        (1, "Good film, GREAT seats!", "en"),
        (2, "The staff were not good and rude.", "en"),
        (3, "never  bad", "en"),
        (4, None, "en"),
        (5, "   ", "en"),
        (6, "Nothing to say", "en"),
        (7, "good \t\n GOOD!!! good", "en"),
    ])
    got = {r.id: (r.hits, r.sentiment) for r in TX.sentiment(df, "id", "text", lexicon).collect()}
    assert got[1] == (2, 1.0)
    assert got[2] == (2, -1.0)
    assert got[3] == (1, 1.0)
    assert got[4] == (None, None)
    assert got[5] == (0, 0.0)
    assert got[6] == (0, 0.0)
    assert got[7] == (3, 1.0)


def test_translation_keeps_every_other_character(spark, glossary):
    df = rows(spark, [
        (1, "Le film était TRÈS bon !", "fr"),
        (2, "Le film était très bon", " FR "),
        (3, "Le film", "en"),
        (4, "Le film", "it"),
        (5, None, "fr"),
        (6, "Le film", None),
        (7, "", "fr"),
        (8, "«Le» 😀 inconnu…", "fr"),
    ])
    got = {r.id: (r.lang_code, r.text_en) for r in TX.translate(df, "id", "text", "lang", glossary).collect()}
    assert got[1] == ("fr", "the film was very good !")
    assert got[2] == ("fr", "the film was very good")
    assert got[3] == ("en", "Le film")
    assert got[4] == ("it", "Le film")
    assert got[5] == ("fr", None)
    assert got[6] == (None, None)
    assert got[7] == ("fr", "")
    assert got[8] == ("fr", "«the» 😀 inconnu…")


def test_summary_keeps_top_two_in_order(spark):
    text = "Seats were fine. Food food food was food. The food and seats! Parking? Food seats food."
    df = rows(spark, [(1, text, "en"), (2, "One. Two!", "en"), (3, None, "en"), (4, "  ", "en"),
                      (5, "No break here", "en"), (6, "Wait... what?! Yes.", "en")])
    got = {r.id: (r.summary, r.n_sentences, r.summary_chars) for r in TX.summarize(df, "id", "text").collect()}
    assert got[1] == ("Food food food was food. Food seats food.", 5, 41)
    assert got[2] == ("One. Two!", 2, 9)
    assert got[3] == (None, None, None)
    assert got[4] == ("", 0, 0)
    assert got[5] == ("No break here", 1, 13)
    assert got[6][1] == 3
    for summary, _, chars in got.values():
        if summary is not None:
            assert chars == len(summary)


def test_extract_answer(spark):
    # made-up reviews and questions for the test
    data = [(1, "Parking took an hour. The popcorn was cold. We left early.",
             "What popcorn did they sell?"),
            (2, "Nice seats.", "What about parking?"),
            (3, "Nice seats.", "the a an"),
            (4, None, "What about seats?"),
            (5, "Seats. Seats here, seats there.", "Seats?")]
    df = spark.createDataFrame(data, "id bigint, text string, q string")
    got = {r.id: (r.answer, r.score) for r in TX.extract_answer(df, "text", "q").collect()}
    assert got[1] == ("The popcorn was cold.", 0.5)
    assert got[2] == (None, None)
    assert got[3] == (None, None)
    assert got[4] == (None, None)
    assert got[5] == ("Seats.", 1.0)


def test_embedding_is_unit_length_and_deterministic(spark):
    df = rows(spark, [(1, "great film great seats", "en"), (2, None, "en"), (3, "!!!", "en"),
                      (4, "great film great seats", "en")])
    got = {r.id: r.embedding for r in TX.embed(df, "id", "text", 1024).collect()}
    assert len(got[1]) == 1024
    assert abs(sum(x * x for x in got[1]) - 1.0) < 1e-5
    assert got[1] == got[4]
    assert got[2] is None
    assert all(x == 0 for x in got[3])
    with pytest.raises(ValueError):
        TX.embed(df, "id", "text", 100)


def test_embedding_signs_do_not_follow_from_buckets():
    # 20,000 made-up words of one length over 768 buckets
    signs = {}
    for i in range(20_000):
        bucket, sign = TX._bucket_and_sign(f"w{i:06d}", 768)
        signs.setdefault(bucket, []).append(sign)
    assert len(signs) == 768 and all(len(set(s)) == 2 for s in signs.values())
