import random

import numpy as np
import xxhash

from marquee.llm import simhash
from marquee.llm.components import components


def plain_fingerprint(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance):
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_odd_rows(odd, empty):
    rows = simhash.near_duplicates(odd, 4, 4).collect()
    assert len(rows) == odd.count()
    texts = {r["doc_id"]: r["text"] for r in odd.collect()}
    found = {r["doc_id"]: r for r in rows}
    for key, row in found.items():
        assert row["fingerprint"] == f"{plain_fingerprint(texts[key], 4):016x}"
    assert found[2]["component_id"] == found[3]["component_id"] == found[4]["component_id"] == 2
    assert simhash.near_duplicates(empty, 4, 4).count() == 0


def test_links_match_all_pairs(spark, monkeypatch):
    """Random fingerprints and chains of close ones, with buckets cut into many parts."""
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 50)
    rng, values = random.Random(3), {0}
    for _ in range(60):
        at = rng.getrandbits(64)
        for _ in range(8):
            values.add(at)
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                at ^= 1 << bit
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame(list(zip(signed, range(len(values)))), "fp bigint, first bigint")
    root = {r["node"]: r["root"] for r in components(simhash.links(prints, 4)).collect()}
    found = [root.get(s, s) for s in signed]
    expected = plain_groups(values, 4)
    assert len(set(expected)) < len(values)
    assert len(set(zip(found, expected))) == len(set(found)) == len(set(expected))


def test_thresholds_miss_no_pair():
    ones, correlation = np.full(64, 0.5), np.eye(64)
    for n in (100, 10**6, 10**9):
        plan = simhash.plan_search(n, ones, correlation, 4)
        left = (1 << 64) - 1
        for mask, _ in plan:
            assert left & mask == mask
            left ^= mask
        assert sum(t + 1 for _, t in plan) == 4 + 1


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(5, 5)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 60)}}
