import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import likelihood


def tokens(text):
    return [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()] + [None]


def check(rows, found, learned):
    count = Counter(t for key, text in rows if learned(key) for t in tokens(text))
    total, kinds = sum(count.values()), len(count)
    assert len(found) == len(rows)
    by_key = {r["doc_id"]: r for r in found}
    for key, text in rows:
        r, own = by_key[key], tokens(text)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(count[t] > 0 for t in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((count[t] + 1) / (total + kinds + 1)) for t in own))


def test_counts_match_and_pairs_help(spark, monkeypatch):
    """Made-up texts in which each word is followed by one of two; blocks are small, so there are many."""
    monkeypatch.setattr(likelihood, "BLOCK_TEXT", 5000)
    rng, rows = random.Random(1), [(-1, None), (-2, ""), (-3, " \n ")]
    for i in range(400):
        at, words = rng.randrange(60), []
        for _ in range(rng.randint(1, 80)):
            words.append(f"W{at}" if rng.random() < 0.9 else f"rare{rng.random()}")
            at = (at * 7 + rng.randint(0, 1)) % 60
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id int, text string").repartition(4)
    found = likelihood.log_probability(df, F.col("doc_id") % 5 != 2, F.col("doc_id") % 5 == 3).collect()
    check(rows, found, lambda k: math.fmod(k, 5) != 2)
    held = [r for r in found if r["doc_id"] % 5 == 2 and r["doc_id"] > 0]
    assert sum(r["score"] for r in held) > 0.85 * sum(r["base_score"] for r in held)
    assert all(r["score"] < 0 for r in found)


def plain_scores(rows, counted, scored):
    """Sum of scores and scores by key under each weight, with pairs of the texts in ``counted``."""
    word = Counter(t for key, text in rows if key % 5 != 2 for t in tokens(text))
    pair = Counter(p for key, text in rows if counted(key) for p in zip([None, *tokens(text)], tokens(text)))
    size, found = sum(word.values()) + len(word) + 1, []
    for weight in likelihood.WEIGHTS:
        found.append({})
        for key, text in rows:
            if scored(key):
                total = 0.0
                for a, b in zip([None, *tokens(text)], tokens(text)):
                    chance = (word[b] + 1) / size
                    level = 2 ** (pair[a, b].bit_length() - 1) if pair[a, b] else 0
                    total += math.log10((1 - weight) * chance + weight * level / word[a] if word[a] else chance)
                found[-1][key] = total
    return found


@pytest.mark.parametrize("broadcast_bytes", [likelihood.BROADCAST_BYTES, -1])
def test_all_pairs_count(spark, monkeypatch, broadcast_bytes):
    """Made-up texts: many pairs occur once, and some only in the texts for tuning.

    With 40 probes the filter makes no errors here, so that scores equal those of exact counts.
    """
    monkeypatch.setattr(likelihood, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{(7 * k + i % 11) % 90} v{rng.randrange(40)}" for k in range(rng.randint(5, 40)))) for i in range(150)]
    df = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    found = {r["doc_id"]: r["score"] for r in likelihood.log_probability(df, F.col("doc_id") % 5 != 2, F.col("doc_id") % 5 == 3, probes=40).collect()}
    trials = plain_scores(rows, lambda k: k % 5 not in (2, 3), lambda k: k % 5 == 3)
    best = max(range(len(trials)), key=lambda i: sum(trials[i].values()))
    assert best > 0
    assert found == pytest.approx(plain_scores(rows, lambda k: k % 5 != 2, lambda k: True)[best])


def test_levels_are_never_low_and_seldom_high():
    rng = np.random.default_rng(4)
    pairs = rng.integers(0, 2**64, 200_000, dtype=np.uint64)
    levels = np.minimum(rng.geometric(0.7, 100_000), 40).astype(np.uint8)
    held = likelihood.filter_of(pairs[:100_000], levels, 8)
    assert len(held) * 8 < 12 * levels.sum()
    read = likelihood.levels_in(held, pairs, 8)
    assert (read[:100_000] >= levels).all()
    assert (read[:100_000] > levels).mean() < 1.3 / 256 and (read[100_000:] > 0).mean() < 1.3 / 256
    assert not likelihood.levels_in(likelihood.filter_of(pairs[:0], levels[:0], 8), pairs, 8).any()


def test_odd_rows(odd, empty):
    found = likelihood.log_probability(odd, F.col("lang") == "en", F.lit(False)).collect()
    assert len(found) == odd.count() and all(r["score"] == r["base_score"] for r in found)
    assert likelihood.log_probability(empty, F.lit(True), F.lit(True)).count() == 0
