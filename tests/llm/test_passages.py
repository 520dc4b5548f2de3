import random

from marquee.llm import passages


def test_planted_passages_are_found(spark, odd, empty):
    """Made-up documents of random words, some with a passage of a shared pool, whole or with small changes."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    pool = [[word() for _ in range(rng.choice((40, 51, 60, 120)))] for _ in range(12)]
    rows, planted, owner = [], {}, {}
    for i in range(150):
        words, which = [word() for _ in range(rng.randint(0, 300))], rng.randrange(12)
        at, held = rng.randint(0, len(words)), list(pool[which])
        changed = i % 4 == 1 and which in owner and len(held) == 120
        if changed:
            held[40] = word()
            held.insert(80, word())
            del held[90]
        if i % 3:
            words[at:at] = held
            if which in owner and len(held) > 50:
                planted[i] = (at, at + len(held))
            owner.setdefault(which, i)
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame([*rows, *rows[:5], (None, rows[1][1]), (900, None)], "doc_id bigint, text string").repartition(5)
    found = {r["doc_id"]: r for r in passages.repeated_passages(df).collect()}
    assert found.keys() == planted.keys() and len(planted) > 40
    for i, (start, end) in planted.items():
        assert abs(found[i]["start_word"] - start) <= 1 and abs(found[i]["end_word"] - end) <= 1
        assert all(j < i for j in found[i]["found_in"])
    assert passages.repeated_passages(odd).count() == 0 and passages.repeated_passages(empty).count() == 0


def test_chain_takes_segments_in_order():
    assert sorted(map(sorted, passages.chain([(0, 20, 0, 20, 20), (22, 40, 21, 39, 18), (25, 35, 200, 210, 10), (45, 60, 42, 57, 15)]))) == [[0, 1, 3], [2]]
