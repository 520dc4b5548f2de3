import numpy as np
from pyspark.sql import functions as F

from marquee.llm import neighbours


def brute(rows, k):
    """Made by comparing every query with every row, one by one."""
    good = {i: np.array(v) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in (i for i in good if i % 50 == 0):
        near = [(-float((good[q] * v).sum() / np.sqrt((good[q] ** 2).sum() * (v * v).sum())), i) for i, v in good.items() if i != q]
        out[q] = sorted((round(s, 9), i) for s, i in near)[:k]
    return out


def search(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("rank", F.lit("x"))
    found = {}
    for r in sorted(neighbours.nearest(df, F.col("vec_id") % 50 == 0, 5).collect()):
        found.setdefault(r["query_id"], []).append((round(-r["score"], 9), r["vec_id"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_recall_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    vectors = np.random.default_rng(2).normal(size=(3000, 24))
    vectors[500:1500] = vectors[500]
    rows = list(enumerate(vectors.tolist()))
    found, expected = search(spark, rows), brute(rows, 5)
    assert found.keys() == expected.keys() and all(len(f) == 5 for f in found.values())
    hits = [len(set(found[q]) & set(expected[q])) for q in expected]
    assert sum(hits) >= 0.9 * 5 * len(expected)
    assert all(found[q] == expected[q] for q in range(500, 1500, 50))


def test_odd_vectors_and_few_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (50, [-1.0, -3.0]), (2, [0.0, 0.0]), (3, None), (4, [None, 1.0]), (100, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (None, [1.0, 1.0]), (6, [0.5, 0.0])]
    assert search(spark, rows) == brute(rows, 5)
    assert search(spark, []) == {} and search(spark, rows[:1]) == {}
