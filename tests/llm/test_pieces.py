import os

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import pieces


def test_odd_rows_match_the_library(odd, empty, vocabulary):
    sp = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    rows = pieces.decode(pieces.encode(odd, vocabulary), vocabulary).collect()
    expected = [(r["doc_id"], sp.encode(r["text"] or "")) for r in odd.select("doc_id", "text").collect()]
    order = lambda x: (str(x[0]), x[1])
    assert sorted(((r["doc_id"], r["ids"]) for r in rows), key=order) == sorted(expected, key=order)
    assert all(r["decoded"] == sp.decode(r["ids"]) for r in rows)
    assert pieces.encode(empty, vocabulary).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from(" ▁\n\tabeéß.,$😀th\r"), max_size=40), max_size=5))
def test_any_text_matches_the_library(texts):
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table = pieces.WordTable(model, size=20)
    expected = [table.sp.encode(t) for t in texts]
    assert [list(memoryview(x).cast("i")) for x in table.encode(texts)] == expected


def test_a_few_new_words_start_no_threads(vocabulary):
    table, calls = pieces.WordTable(vocabulary), []
    encode = table.sp.encode
    table.sp = type("Recorded", (), {"encode": lambda _, words, **how: calls.append(how) or encode(words, **how)})()
    table.encode(["some words", "more words"])
    assert calls == [{"num_threads": 1}] * 2
