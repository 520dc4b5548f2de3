import re
from collections import Counter

from marquee.llm import quality

BLANK = r"[\x20\x09-\x0D]+"


def by_hand(text):
    """The measures of one text, one word and one line at a time."""
    words = [w for w in re.split(BLANK, text or "") if w]
    phrases = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, covered, seen, repeats = Counter(phrases), set(), set(), 0
    for i, phrase in enumerate(phrases):
        if often[phrase] > 1:
            covered |= {i, i + 1, i + 2}
    for line in (text or "").split("\n"):
        if re.sub(BLANK, "", line):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeats, len(covered)


def test_measures_equal_those_found_word_by_word(odd, spark):
    more = spark.createDataFrame([(20, "a b c a b c a\n\n x \n x\nx\n x ", "s"), (21, "one one one one #1 é*é", "s"), (22, "a b a b a", None)],
                                 "doc_id bigint, text string, source string")
    docs = odd.select("doc_id", "text", "source").unionByName(more)
    found = sorted(tuple(r) for r in quality.profiles(docs).select("key", *quality._MEASURES).na.fill(-1, ["key"]).collect())
    assert found == sorted((-1 if r["doc_id"] is None else r["doc_id"], *by_hand(r["text"])) for r in docs.collect())


def test_pages_filled_by_their_hosts_boilerplate_go(spark):
    """Made-up pages of two hosts: one repeats a menu around a few words, the other has long articles below the same menu."""
    menu = "\n".join(" ".join(f"Menu{i}y{j}" for j in range(6)) for i in range(20))
    own = lambda i, n: " ".join(f"own{i}x{j}" for j in range(n))
    rows = [(i, f"{own(i, 6)}\n{menu.upper() if i % 2 else menu}", "thin") for i in range(12)]
    rows += [(100 + i, f"{menu}\n{own(i, 200)}", "rich") for i in range(12)]
    rows += [(200 + i, own(7, 80), "copies") for i in range(30)]
    rows += [(300 + i, f"{own(i, 6)}\n{menu}", f"site{i}") for i in range(12)] + [(400 + i, f"{own(i, 6)}\n{menu}", None) for i in range(12)]
    found = {r["doc_id"]: r for r in quality.assess(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert {k for k, r in found.items() if not r["kept"]} == set(range(1, 12))
    assert found[0]["boilerplate_words"] == 0 and found[5]["boilerplate_words"] == 120 and found[105]["boilerplate_words"] == 120


def test_base_rules_and_odd_rows(odd, empty, spark):
    rows = [(1, " ".join(f"w{i}" for i in range(50)), "a"), (2, " ".join(f"w{i}" for i in range(49)), "a"), (3, "buy now please " * 40, "a")]
    found = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality.assess(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert found == {1: (False, True), 2: (True, False), 3: (True, False)}
    assert quality.assess(odd).count() == odd.count() and quality.assess(empty).count() == 0
