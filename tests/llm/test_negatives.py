import numpy as np
from pyspark.sql import functions as F

from marquee.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def by_comparison(rows, is_anchor):
    """All windows of all anchors, from every score."""
    rows = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), l) for i, v, l in rows
            if l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for a, v, label in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-int(v @ w), b, m) for b, w, m in rows if b != a and len(w) == len(v))
        for p, b, m in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            found += [(a, b, rank, c, -p, -n) for rank, (n, c, _) in enumerate(inside, 1)]
    return sorted(found)


def test_windows_equal_those_from_every_score(spark, monkeypatch):
    monkeypatch.setattr(negatives, "GROUP_ANCHORS", 30)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(size=12) * 0.5).round(1).tolist(), int(rng.integers(3)) if i % 5 else 0) for i in range(900)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(150)] + [(2000 + i, [0.5, i / 9], i % 2) for i in range(9)]
    rows += [(3000, None, 1), (3010, [0.1, None], 1), (3020, [float("nan"), 1.0], 1), (3030, [float("inf"), 1.0], 0), (3040, [1.0, 1.0], None), (3050, [], 1)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("clash")).repartition(4)
    found = negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == by_comparison(rows, lambda i: i % 10 == 0)
    assert negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_the_curve_visits_neighbours(spark):
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    place = negatives.hilbert(grid, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_rule_out_far_blocks(spark):
    anchors = negatives.Anchors(np.array([1, 2]), np.array([0, 1]), np.array([[10.0, -2.0], [-10.0, 1.0]]),
                                np.array([[50.0], [50.0]]), np.array([[90.0], [90.0]]), False)
    assert anchors.near(np.array([5.0, 0.0]), np.array([6.0, 1.0]), 1).tolist() == [0]
    assert anchors.near(np.array([5.0, 0.0]), np.array([6.0, 1.0]), 0).tolist() == []
    assert anchors.near(np.array([10.0, 0.0]), np.array([12.0, 1.0]), 1).tolist() == []
