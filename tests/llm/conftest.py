import os

import pytest

from marquee.llm import pieces

#: Rows made up for the tests: nulls, empty and blank texts, repeats, ties, symbols and a long text.
ODD = [
    (1, "The cat sat on the mat near the old barn door.", "en", "a"), (1, "The cat sat on the mat near the old barn door.", "en", "a"),
    (2, None, "en", "b"), (3, "", None, "c"), (4, " \n\t ", "fr", None), (None, "Le chat est sur la table avec le chien.", "fr", "a"),
    (5, "  a  b▁c ▁ d\r\nx\ty  ", "en", "b"), (6, "ﬁ Ⅷ é 😀 <s> </s> <unk> <0x0A> \x00z", None, "c"),
    (7, "12345 !!! ***", "en", "a"), (8, "word " * 30_000, "en", "a"), (9, "x" * 50_000, "en", "b"), (10, "日本語 テキスト", "ja", "b"),
]
SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="session")
def odd(spark):
    # Columns that operators use as names of their own clash on purpose.
    return spark.createDataFrame([(*r, 0, 0, 0) for r in ODD], SCHEMA + ", key int, ids int, body int").repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
