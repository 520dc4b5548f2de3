import os

import numpy as np

from marquee.llm import language, queries


def every_segmentation(word, pieces, table):
    """Sum over all ways to cut ``word``, by recursion."""
    if not word:
        return 1.0
    total = 0.0
    for n in range(1, len(word) + 1):
        p = table.get(word[:n], language.UNKNOWN_LETTER if n == 1 else 0.0)
        total += p * every_segmentation(word[n:], pieces, table) if p else 0.0
    return total


def test_forward_sums_all_segmentations():
    pieces = ["▁", "▁t", "▁th", "t", "h", "th", "e", "he", "the", "a"]
    hashes = np.array([language._prefix(p)[-1] for p in pieces], np.uint64)
    order = np.argsort(hashes)
    p = np.linspace(0.05, 0.3, len(pieces))
    words = ["the", "a", "thethe", "xé", "hehe"]
    found = language.Lattice(words, hashes[order], 4).log_probability(p[order][:, None])[:, 0]
    table = dict(zip(pieces, p))
    assert np.allclose(np.exp(found), [every_segmentation("▁" + w, pieces, table) for w in words])


def test_odd_rows(odd, empty, vocabulary):
    model = language.learn(odd, vocabulary)
    rows = {r["doc_id"]: r for r in language.identify(odd, model).collect()}
    assert {k for k, r in rows.items() if r["lang_pred"] == "und"} == {2, 3, 4, 7}
    assert rows[None]["lang_pred"] == "fr" and all(0 <= r["score"] <= 1 for r in rows.values())
    nothing = language.learn(empty, vocabulary)
    assert {r["lang_pred"] for r in language.identify(odd, nothing).collect()} == {"und"}
    assert language.identify(empty, model).count() == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = queries.read(spark, folder, "documents").select("doc_id", "lang")
    held = queries.document_languages(spark, folder).where("held_out and lang_pred <> 'und'").join(docs, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.97 * len(held) > 100


def test_marks_alone_are_no_letters(spark):
    rows = [("\u0301",), ("! \u0301\u0302 1\u0301",), ("e\u0301",), ("\u0301 a",), ("",), (None,)]
    found = spark.createDataFrame(rows, "text string").select(language.has_letters()).collect()
    assert [r[0] for r in found] == [False, False, True, True, False, False]
