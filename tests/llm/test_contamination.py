import random
import re

from marquee.llm import contamination


def plain(text, size=5):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_matches_brute_force(spark):
    """Made-up documents hold items whole, with one word changed, in halves, or not at all."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    items = [(i, " ".join(word() for _ in range(rng.choice((6, 12, 40, 150, 700))))) for i in range(40)]
    items += [(100, None), (101, "never there"), (102, items[0][1]), (103, " ".join(items[3][1].split()[:3])), (104, items[4][1].split()[1]), (105, "?!")]
    docs = [(0, None), (1, ""), (None, items[3][1])]
    for i in range(2, 160):
        words = [word() for _ in range(rng.choice((5, 300, 4000)))]
        held = rng.choice(items[:40])[1].split()
        if i % 3 == 0:
            held[len(held) // 2] = "changed"
        if i % 7 == 0:
            held = held[: len(held) // 2]
        at = rng.randrange(len(words))
        docs.append((i, ", ".join(words[:at] + held + words[at:]).upper() if i % 5 else " ".join(words)))
    expected = {}
    for key, text in docs:
        runs = {size: plain(text, size) for size in range(1, 6)}
        for item, of in items:
            size = min(5, len((of or "").split()))
            want, have = plain(of, size), runs.get(size, set())
            if want and len(want & have) >= 0.8 * len(want):
                expected[key, item] = len(want & have) / len(want)
    found = contamination.contained_items(spark.createDataFrame(docs + docs[:20], "doc_id bigint, text string"),
                                          spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r[0], r[1]): r[2] for r in found} == expected
    assert len(found) == len(expected) > 60 and {103, 104} <= {r[1] for r in found}


def test_empty_tables(spark, odd, empty):
    items = spark.createDataFrame([(1, "the cat sat on the mat near")], "item_id int, text string")
    assert contamination.contained_items(empty, items).count() == 0
    assert contamination.contained_items(odd, items.limit(0)).count() == 0
    assert [tuple(r) for r in contamination.contained_items(odd, items).collect()] == [(1, 1, 1.0)]
