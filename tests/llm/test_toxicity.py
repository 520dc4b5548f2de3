"""The texts and the insulting words are made up for the test."""

import random

from marquee.llm import toxicity

CLEAN = [f"plain{i}" for i in range(60)]
INSULTS = ["snarglefool", "blorkhead", "grumptwit"]


def made_up(rng, toxic):
    words = rng.choices(CLEAN, k=30)
    for at in rng.sample(range(30), 3 if toxic else 0):
        words[at] = rng.choice(INSULTS)
    return " ".join(words)


def test_held_out_texts_spans_and_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, i % 5 == 0)) for i in range(800)]
    labels = [(i, int(i % 5 == 0)) for i in range(600)] + [(0, 1), (601, None), (None, 1), (9999, 1)]
    shifted = "İİİİ ß😀é SNARGLEFOOL plain1 plain2 Blorkhead"
    odd = [(903, shifted), (10, rows[10][1]), (None, "plain1"), (900, None), (901, ""), (902, "plain1 " * 20_000)]
    df = spark.createDataFrame(rows + odd, "doc_id bigint, text string")
    model = toxicity.learn(df, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    found = toxicity.score(df, model).collect()
    assert len(found) == len(rows) + len(odd)
    score = {r["doc_id"]: r for r in found}
    assert all((score[i]["score"] >= 0.7) == (i % 5 == 0) for i in range(600, 800))
    assert score[900]["score"] == score[901]["score"] < 0.7 and score[902]["score"] < 0.7
    assert [shifted[s["start"]:s["end"]] for s in score[903]["spans"]] == ["SNARGLEFOOL", "Blorkhead"]
    text = dict(rows)
    spans = [text[i][s["start"]:s["end"]] for i in range(600, 800) for s in score[i]["spans"]]
    assert spans and all(s in INSULTS for s in " ".join(spans).split())


def test_tables_without_rows_or_labels(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score(empty, toxicity.learn(empty, labels)).collect() == []
    one = spark.createDataFrame([(1, "plain1")], empty.schema)
    assert 0 <= toxicity.score(one, toxicity.learn(one, labels)).first()["score"] <= 1
