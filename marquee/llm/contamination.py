"""Search for benchmark items inside documents.

An item is contained in a document when most of its word shingles occur there.
A MinHash signature samples an item's shingles evenly, so the share of the
signature that a document holds estimates the containment however long the
document is. Items are partitioned by size: each class has its own signature
length, and meets only documents large enough to hold its items. Candidates are
verified by their exact share of distinct shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import PUNCTUATION, Words, blocks, mix, shingles, split_words
from marquee.session import checkpointed

SHINGLE_WORDS = 5
#: Upper size of a class of items in shingles, and the length of its signatures.
SIZE_CLASSES = ((64, 16), (512, 32), (None, 64))
#: Largest chance that a contained item is missed by its signature.
MISS = 1e-6
FILTER_BITS = 1 << 26


def signature_length(size: int) -> int:
    return next(k for limit, k in SIZE_CLASSES if limit is None or size < limit)


def least_hits(length: int, containment: float) -> int:
    """Most hits to ask for, so that a contained item reaches them but for a chance of ``MISS``."""
    below, hits = 0.0, 0
    while hits < length:
        below += comb(length, hits) * containment**hits * (1 - containment) ** (length - hits)
        if below > MISS:
            break
        hits += 1
    return max(1, hits)


def signature(found: np.ndarray) -> np.ndarray:
    """The shingle with the smallest hash under each hash function, repeats included."""
    seeds = mix(np.arange(1, signature_length(len(found)) + 1, dtype=np.uint64))
    return np.array([found[np.argmin(mix(found ^ seed))] for seed in seeds], np.uint64)


def _runs(words: Words, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of the word runs of all ``sizes``, row by row."""
    found, row = (np.concatenate(x) for x in zip(*(shingles(words, size) for size in sizes)))
    if len(sizes) > 1:
        order = np.argsort(row, kind="stable")
        found, row = found[order], row[order]
    return found, row


def _signed(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.view(np.int64)))


def _item_table(items: DataFrame, containment: float, key: str, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            words = split_words(batch.column(1).to_pylist(), PUNCTUATION)
            sizes = np.minimum(words.per_row(), SHINGLE_WORDS)
            runs = {int(size): shingles(words, int(size)) for size in np.unique(sizes[sizes > 0])}
            sets = [np.unique(runs[n][0][runs[n][1] == i]) if n else [] for i, n in enumerate(sizes.tolist())]
            keep = [i for i, s in enumerate(sets) if len(s)]
            sets = [sets[i] for i in keep]
            marks = [signature(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keep, pa.int64())), _signed(sets), _signed(marks),
                 pa.array([least_hits(len(m), containment) for m in marks], pa.int32()), pa.array(sizes[keep], pa.int32())],
                ["item", "shingles", "signature", "need", "words"])

    kind = items.schema[key].dataType.simpleString()
    rows = items.select(F.col(key).alias("key"), F.lower(text).alias("text"))
    return rows.mapInArrow(run, f"item {kind}, shingles array<bigint>, signature array<bigint>, need int, words int")


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits, whatever the number of hashes, with a bit set for each."""
    at = F.col("h").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (hashes.groupBy(F.shiftright(at, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast((h & {FILTER_BITS - 1}) & 63 as int))")).alias("bits")).toArrow())
    bitmap = np.zeros(FILTER_BITS // 64, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def _in_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(FILTER_BITS - 1)
    return (bitmap[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, doc_key: str = "doc_id",
                    item_key: str = "item_id", text: str = "text") -> DataFrame:
    """One row for each document and item it contains: both keys and ``containment``.

    Words are runs of letters and digits, lower-cased. An item shorter than five
    words is looked for whole; one without words takes no part. Null texts hold nothing; repeated rows
    give one result; rows without a key give results with a null key. Two bitmaps
    of fixed size are broadcast, never the items.
    """
    table = checkpointed(_item_table(items, containment, item_key, text))
    marks = table.select("item", "need", F.size("shingles").alias("size"), F.explode("signature").alias("h"))
    sizes = sorted(r["words"] for r in table.select("words").distinct().collect()) or [SHINGLE_WORDS]
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((_filter(marks), _filter(table.select(F.explode("shingles").alias("h")))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_signature, in_item = shared.value
        for batch in blocks(batches, 1):
            found, row = _runs(split_words(batch.column(1).to_pylist(), PUNCTUATION), sizes)
            hit = _in_filter(in_signature, found)
            docs_hit = np.unique(row[hit])
            starts, ends = np.searchsorted(row, docs_hit), np.searchsorted(row, docs_hit, side="right")
            marks_found, known = [], []
            for a, b in zip(starts, ends):
                marks_found.append(np.unique(found[a:b][hit[a:b]]))
                known.append(np.unique(found[a:b][_in_filter(in_item, found[a:b])]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(docs_hit)), _signed(marks_found), _signed(known),
                 pa.array(ends - starts, pa.int64())], ["doc", "marks", "known", "size"])

    kind = docs.schema[doc_key].dataType.simpleString()
    rows = docs.select(F.col(doc_key).alias("key"), F.lower(text).alias("text"))
    found = checkpointed(rows.mapInArrow(run, f"doc {kind}, marks array<bigint>, known array<bigint>, size bigint"))
    hits = (found.select("doc", "known", F.col("size").alias("doc_size"), F.explode("marks").alias("h"))
            .join(marks, "h").where(F.col("doc_size") >= containment * F.col("size"))
            .groupBy("doc", F.xxhash64("known").alias("row"), "item")
            .agg(F.count("*").alias("hits"), F.first("need").alias("need"), F.first("known").alias("known"))
            .where("hits >= need"))
    share = F.size(F.array_intersect("known", "shingles")) / F.size("shingles")
    return (hits.join(table.select("item", "shingles"), "item")
            .select(F.col("doc").alias(doc_key), F.col("item").alias(item_key), share.alias("containment"))
            .where(F.col("containment") >= containment)
            .groupBy(doc_key, item_key).agg(F.max("containment").alias("containment")))
