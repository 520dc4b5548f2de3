"""Quality rules for documents, and rejection of pages that their host's own boilerplate fills.

A document is measured where it lies: words, symbols, repeated lines and repeated
phrases. Its lines leave the task as hashes, so that distinct documents can be
counted for each line of a host. Lines in too many documents are boilerplate; a
document that loses most of its words with them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import NEWLINE, Words, blocks, mix, split_words
from marquee.session import checkpointed

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS = 50
PHRASE_WORDS = 3
#: Documents of one host that may share a line.
LINE_DOCUMENTS = 10

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_row(row: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(row, weight, rows).astype(np.int64)


def _in_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only where the rows are equal too."""
    return mix(hashes + mix(row.astype(np.uint64) + np.uint64(1)))


def repeated_words(words: Words, size: int = PHRASE_WORDS) -> np.ndarray:
    """Per row, the words that lie in a run of ``size`` words which its text holds twice or more."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(words.rows, np.int64)
    phrase = np.zeros(n, np.uint64)
    for k in range(size):
        phrase = mix(phrase + words.hash[k: k + n])
    inside = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    twice = inside[pd.Series(_in_row(phrase[inside], words.row[inside])).duplicated(keep=False).to_numpy()]
    covered = np.zeros(len(words.hash), bool)
    for k in range(size):
        covered[twice + k] = True
    return _per_row(words.row, covered, words.rows)


def measure(texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The measures of each text, and its normalised lines as (row, hash, words) without repeats."""
    words, lines = split_words(texts, lower=False), split_words(texts, NEWLINE, lower=False)
    data = np.frombuffer(words.buffer, np.uint8)
    limits = np.cumsum([0, *(len((t or "").encode("utf-8", "replace")) + 1 for t in texts)])
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    line = np.searchsorted(lines.start, words.start, side="right") - 1
    size = np.bincount(line, minlength=len(lines.start))
    filled = np.flatnonzero(size)
    again = pd.Series(_in_row(lines.hash[filled], lines.row[filled])).duplicated().to_numpy()
    measures = [words.per_row(), _per_row(words.row, characters[words.end] - characters[words.start], words.rows),
                symbols[limits[1:]] - symbols[limits[:-1]],
                _per_row(lines.row[filled], again, words.rows), repeated_words(words)]
    if not len(filled):
        return measures, [np.zeros(0, np.int64)] * 3
    # A line is known by its words in lower case and their order, whatever blanks lie between them.
    folded = split_words(texts).hash
    first = np.cumsum(size[filled]) - size[filled]
    place = np.arange(len(folded)) - np.repeat(first, size[filled])
    known = np.add.reduceat(mix(folded + mix(place.astype(np.uint64))), first)
    table = pd.DataFrame({"row": lines.row[filled], "hash": known.view(np.int64), "words": size[filled]})
    merged = table.groupby(["row", "hash"], as_index=False)["words"].sum()
    return measures, [merged[c].to_numpy() for c in ("row", "hash", "words")]


def profiles(df: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source") -> DataFrame:
    """``key``, ``site``, ``body`` (hash of the text), the measures and the distinct ``lines`` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 3):
            measures, (row, known, size) = measure(batch.column(3).to_pylist())
            offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))])
            lines = pa.StructArray.from_arrays([pa.array(known, pa.int64()), pa.array(size, pa.int32())], ["line", "words"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(m, pa.int64()) for m in measures),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines)],
                ["key", "site", "body", *_MEASURES, "lines"])

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(site).cast("string").alias("site"), F.xxhash64(text).alias("body"),
                     F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, site string, body bigint, {', '.join(f'{m} bigint' for m in _MEASURES)}, "
                                "lines array<struct<line: bigint, words: int>>")


def assess(df: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
           line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """``key``, the measures, ``boilerplate_words``, ``base_failed`` and ``kept`` for every row of ``df``.

    ``base_failed`` marks texts of fewer than 50 words and those of which repeated
    phrases hold over half. Of the rest, a document is kept unless over half its words
    stand in lines that ``line_documents`` or more different texts of its site hold.
    The document with the smallest key keeps such lines, so one of many near copies
    stays. Exact copies count as one document and share their fate but for that. A null
    site shares no lines. A null text has no words; repeated rows are all returned.
    """
    rows = checkpointed(profiles(df, key, text, site).withColumn("id", F.monotonically_increasing_id()))
    holder = F.struct(F.isnull("key"), "key", "body").alias("holder")
    lines = (rows.where(F.col("site").isNotNull()).select("id", "site", "body", holder, F.explode("lines").alias("l"))
             .select("id", "site", "body", "holder", "l.line", "l.words"))
    shared = (lines.groupBy("site", "line").agg(F.count_distinct("body").alias("documents"), F.min("holder").alias("first"))
              .where(F.col("documents") >= line_documents).select("site", "line", "first"))
    lost = (lines.join(shared, ["site", "line"]).where(F.col("holder.body") != F.col("first.body"))
            .groupBy("id").agg(F.sum("words").alias("boilerplate_words")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = rows.drop("lines").join(lost, "id", "left").withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
    return found.select(F.col("key").alias(key), *_MEASURES, "boilerplate_words", failed.alias("base_failed"),
                        (~failed & (2 * F.col("boilerplate_words") <= F.col("n_words"))).alias("kept"))
