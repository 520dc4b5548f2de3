"""SentencePiece encoding and decoding of whole texts.

In a vocabulary whose pieces hold the whitespace marker only at their front, no
merge crosses from a word into the next marker, so a text falls into marked
words that are segmented independently. Each task keeps a table of the distinct
marked words it has met with their ids, segments only new ones, and joins the
ids back by position. The table is emptied at a fixed number of words, so memory
is bounded and a task that is run again gives the same ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import blocks

MARK = "▁"
TABLE_WORDS = 300_000
_MARKED_WORD = re.compile(r" *[^ \n]+| +|\n")


def load_model(path: str) -> bytes:
    """Read a model on the driver; its bytes travel to the tasks with the function."""
    return Path(path).read_bytes()


def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def check_model(model: bytes) -> None:
    """Raise unless words can be segmented one by one under this model.

    That needs pieces without a marker behind another character or a newline
    beside one, and a normaliser that leaves text as it is and puts one marker
    before it.
    """
    sp = _processor(model)
    pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
    crossing = [p for p in pieces if re.search(f"[^{MARK}]{MARK}", p) or "\n" in p]
    probe = "  ﬁ  á \n b "
    if crossing or sp.decode(sp.encode(probe)) != probe or sp.encode("\n")[:1] != sp.encode("\n\n")[:1]:
        raise ValueError("the model's pieces or normaliser do not keep marked words apart")


class WordTable:
    """Ids of distinct marked words, as bytes of 32-bit integers."""

    def __init__(self, model: bytes, size: int = TABLE_WORDS):
        self.sp, self.size, self.ids = _processor(model), size, {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        out = []
        for text in texts:
            words = _MARKED_WORD.findall(" " + text.replace(MARK, " ")) if text else []
            new = [w for w in set(words) if w not in self.ids]
            if len(self.ids) + len(new) > self.size:
                self.ids.clear()
                new = list(set(words))
            # Behind a newline the library adds no marker of its own to the word. For a list it would
            # start threads anew at each call, which takes longer than a text's few new words.
            for word, ids in zip(new, self.sp.encode(["\n" + w for w in new], num_threads=1)):
                self.ids[word] = np.array(ids[2:], np.int32).tobytes()
            out.append(b"".join(map(self.ids.__getitem__, words)))
        return out


def encode(df: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of int) for every row of ``df``.

    The ids equal the library's ``encode`` without begin or end ids. A null or
    empty text has an empty array; repeated rows and null keys stay as they are;
    other columns are left behind.
    """
    check_model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)
        for batch in blocks(batches, 1):
            found = table.encode(batch.column(1).to_pylist())
            offsets = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["key", "ids"])

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, ids array<int>").select(F.col("key").alias(key), "ids")


def decode(df: DataFrame, model: bytes, key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` and ``decoded``, the library's ``decode`` of ``ids`` (null ids: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = _processor(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sizes = pc.fill_null(pc.list_value_length(part.column(1)), 0).to_numpy(zero_copy_only=False)
                ids, ends = part.column(1).flatten().to_numpy(), np.cumsum(sizes)
                texts = [sp.decode(ids[b - n: b].tolist()) if n else "" for b, n in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["key", "ids", "decoded"])

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), "ids")
    return rows.mapInArrow(run, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)
