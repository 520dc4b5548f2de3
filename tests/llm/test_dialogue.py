import random
from functools import cache

from pyspark.sql import functions as F

from marquee.llm import dialogue

GRAMMAR = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def by_search(turns):
    """Counts, cost, edits and repaired lines of sorted turns, by trying every edit at every place."""
    faults, seen = [], set()
    for _, role, text in turns:
        words = (text or "").rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(i, last, inserted):
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        for role in ("user", "assistant") if inserted < 2 else ():
            if (last, role[0]) in GRAMMAR:
                cost, edits, lines = best(i, role[0], inserted + 1)
                found.append((cost + 3, "I" + edits, (role + ":", *lines)))
        if i < len(turns):
            cost, edits, lines = best(i + 1, last, 0)
            found.append((cost + 4, "D" + edits, lines))
            if faults[i] not in ("blank", "duplicate"):
                for edit, role in (("K", turns[i][1] or " "), ("R", "user"), ("R", "assistant")):
                    if (last, role[:1]) in GRAMMAR:
                        cost, edits, lines = best(i + 1, role[0], 0)
                        found.append((cost + 3 * (edit == "R") + 3 * (faults[i] == "truncated"), edit + edits, (f"{role}:{turns[i][2]}", *lines)))
        return min(found, default=(10**6, "", ()))

    for i in reversed(range(0, len(turns), 50)):
        for last in ("", "s", "u", "a"):
            best(i, last, 0)
    cost, edits, lines = best(0, "", 0)
    initials = [(r or " ")[0] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, "\n".join(lines)


def rows_at_random(conversations, longest, seed):
    """Turns made up for the test, with every fault that the repair knows."""
    rng, rows = random.Random(seed), []
    for c in range(conversations):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice([f"Said {rng.randint(0, 9)}.", f"cut {turn}", f"Why {turn}?", f"Yes {turn}! \n", " ", "", None])
            rows.append((c, turn, role, text))
    return rows


def repaired(df):
    return {r["conv_id"]: tuple(r)[1:] for r in dialogue.summaries(dialogue.repair(df)).collect()}


def test_repairs_equal_those_of_a_full_search(spark):
    rows = rows_at_random(400, 7, 1)
    found = repaired(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(5))
    for c in range(400):
        turns = [r[1:] for r in rows if r[0] == c]
        assert found[c] == (0, *by_search(turns)), turns


def test_a_conversation_that_spans_all_tasks(spark):
    rows = [(0, turn, role, text) for _, turn, role, text in rows_at_random(1, 1, 2)] + [
        (1, i, r, t) for i, (_, _, r, t) in enumerate(rows_at_random(300, 5, 3))] + [(2, 4, "user", "Hello."), (2, 9, "assistant", "Hi.")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = repaired(df)
    assert found[1] == (0, *by_search([r[1:] for r in rows if r[0] == 1]))
    assert found[2] == (4, 0, 0, 0, 0, 0, "KK", "user:Hello.\nassistant:Hi.")


def test_repeated_turns_and_missing_numbers(spark):
    rows = [(1, None, "user", "A."), (1, 3, "user", "A."), (1, 3, "user", "A."), (1, 3, "user", "A."), (1, 6, "assistant", "B.")]
    rows += [(None, None, None, None), (None, None, None, None), (3, None, "user", "Alone.")]
    found = repaired(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert found == {1: (2, 0, 3, 0, 3, 12, "KDDDK", "user:A.\nassistant:B."), None: (0, 2, 0, 0, 1, 8, "DD", ""),
                     3: (0, 0, 0, 0, 0, 3, "KI", "user:Alone.\nassistant:")}


def test_empty_tables_and_extra_columns(spark):
    df = spark.createDataFrame([(1, 0, "user", "Hi.", 7, 8)], "conv_id int, turn int, role string, text string, key int, at int")
    assert dialogue.repair(df.limit(0)).count() == 0
    edits = dialogue.repair(df).orderBy("at").select("edit", "role", "text", "cost").collect()
    assert [tuple(r) for r in edits] == [("K", "user", "Hi.", 0), ("I", "assistant", "", 3)]
