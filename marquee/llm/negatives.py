"""Hard negatives: rows of another label that score just below an anchor's positives.

Candidates are written in blocks along a Hilbert curve, so a block holds vectors that
lie close together, with the smallest and largest value of each dimension. From those,
interval arithmetic bounds the score of any vector of a block with an anchor. Only
blocks whose bounds reach into an anchor's windows are read and compared.

Anchors are worked off in groups of bounded size that lie along the same curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.session import new_run_dir

BLOCK_ROWS = 1024
GROUP_ANCHORS = 16_384
#: Anchors whose scores are held at once.
SLICE = 512
#: Dimensions of the curve (those that vary most) and bits of each; the other bits of a place part copies.
CURVE_DIMENSIONS, CURVE_BITS, SPREAD_BITS = 15, 3, 18
MAX_RANGES = 200


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points``, whose values have ``bits`` bits.

    After J. Skilling, Programming the Hilbert curve (2004): undo the turns of the curve
    from the highest bit down, then read the result as a Gray code.
    """
    if not points.size:
        return np.zeros(len(points), np.int64)
    x = points.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(len(x)):
            turned = (x[i] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips, place = np.zeros_like(x[0]), np.zeros_like(x[0])
    for bit in range(1, bits):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    for bit in reversed(range(bits)):
        for row in x:
            place = place << 1 | (row ^ flips) >> bit & 1
    return place


class Anchors(NamedTuple):
    """Anchors with vectors of one size, and the scores between which each of their windows lies."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    """Whether candidates have the anchor's own label, rather than another one."""

    def near(self, low: np.ndarray, high: np.ndarray, label: int) -> np.ndarray:
        """Anchors for which a vector between ``low`` and ``high`` may lie in a window."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        inside = (up @ high + down @ low >= self.low.min(axis=1)) & (up @ low + down @ high <= self.high.max(axis=1))
        return np.flatnonzero(inside & ((self.labels == label) == self.same))


class Best:
    """The best ``count`` candidates so far for each window of each anchor."""

    def __init__(self, anchors: Anchors, count: int):
        self.anchors, self.count = anchors, count
        self.score = np.full((*anchors.low.shape, count), -np.inf)
        self.id = np.full(self.score.shape, np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray, label: int) -> None:
        order = np.argsort(ids)
        ids, vectors = ids[order], vectors[order]
        near = self.anchors.near(vectors.min(axis=0), vectors.max(axis=0), label)
        for at in range(0, len(near), SLICE):
            rows = near[at: at + SLICE]
            scores = self.anchors.vectors[rows] @ vectors.T
            scores[self.anchors.ids[rows][:, None] == ids] = -np.inf
            order = np.argsort(-scores, axis=1, kind="stable")
            ranked = np.take_along_axis(scores, order, 1)
            for window in range(self.score.shape[1]):
                first = (scores > self.anchors.high[rows, window, None]).sum(axis=1)
                place = first[:, None] + np.arange(self.count)
                inside = place < len(ids)
                place = np.minimum(place, len(ids) - 1)
                score = np.take_along_axis(ranked, place, 1)
                inside &= (score >= self.anchors.low[rows, window, None]) & (score > -np.inf)
                score = np.concatenate([self.score[rows, window], np.where(inside, score, -np.inf)], axis=1)
                found = np.where(inside, ids[np.take_along_axis(order, place, 1)], np.iinfo(np.int64).max)
                found = np.concatenate([self.id[rows, window], found], axis=1)
                best = np.lexsort((found, -score), axis=1)[:, : self.count]
                self.score[rows, window] = np.take_along_axis(score, best, 1)
                self.id[rows, window] = np.take_along_axis(found, best, 1)

    def rows(self) -> pa.RecordBatch:
        anchor, window, _ = found = np.nonzero(self.score > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.anchors.ids[anchor]), pa.array(window), pa.array(self.id[found]), pa.array(self.score[found].astype(np.int64))],
            ["anchor", "window", "id", "score"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _runs(*columns: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of rows in which no column changes."""
    change = reduce(or_, (np.diff(c) != 0 for c in columns))
    cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(columns[0])]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def _curve(rows: DataFrame) -> DataFrame:
    """Add ``place``: the place on the curve, then some bits of a hash, so that equal vectors can be parted."""
    spread = (rows.select("size", F.posexplode("vector").alias("at", "x")).groupBy("size", "at")
              .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.var_pop("x").alias("var")))
    dimensions: dict[int, list] = {}
    for r in spread.orderBy(F.desc("var"), "at").collect():
        dimensions.setdefault(r["size"], []).append((r["at"], r["low"], r["high"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, place = batch["size"].to_numpy(), np.zeros(batch.num_rows, np.int64)
            for n in np.unique(size):
                at, low, high = np.array(dimensions.get(n, [])[:CURVE_DIMENSIONS]).reshape(-1, 3).T
                rows = np.flatnonzero(size == n)
                x = _matrix(batch["vector"].take(pa.array(rows)))[:, at.astype(int)] if n else np.zeros((len(rows), 0))
                place[rows] = hilbert((x - low) / (high - low + 1) * (1 << CURVE_BITS), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "place"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    noise = F.pmod(F.xxhash64("id"), F.lit(1 << SPREAD_BITS))
    return rows.mapInArrow(run, f"{schema}, place bigint").withColumn("place", F.shiftleft("place", SPREAD_BITS) + noise)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the blocks of a sorted partition; a block has one size and one label."""
    block, held, last = TaskContext.get().partitionId() << 32, 0, None
    for batch in batches:
        size, label, number = batch["size"].to_numpy(), batch["label"].to_numpy(), np.zeros(batch.num_rows, np.int64)
        for a, b in _runs(size, label) if batch.num_rows else []:
            if (size[a], label[a]) != last:
                block, held, last = block + 1, 0, (size[a], label[a])
            place = held + np.arange(b - a)
            number[a:b] = block + place // BLOCK_ROWS
            block, held = block + (held + b - a) // BLOCK_ROWS, (held + b - a) % BLOCK_ROWS
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], [*batch.schema.names, "block"])


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest and largest value of each dimension, for every block or piece of one."""
    for batch in batches:
        found = []
        for a, b in _runs(batch["block"].to_numpy()) if batch.num_rows else []:
            x = _matrix(batch["vector"].slice(a, b - a))
            found.append({"block": batch["block"][a], "size": batch["size"][a], "label": batch["label"][a],
                          "low": x.min(axis=0).tolist(), "high": x.max(axis=0).tolist()})
        yield from pa.Table.from_pylist(found, pa.schema([("block", pa.int64()), ("size", pa.int32()), ("label", pa.int64()),
                                                          ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))])).to_batches()


def _must_read(zones: DataFrame, groups: dict[int, Anchors]) -> Column:
    """A condition on ``block`` for those whose bounds reach into a window of any anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = [z["block"] for z in batch.to_pylist() if z["size"] in groups
                      and len(groups[z["size"]].near(np.array(z["low"]), np.array(z["high"]), z["label"]))]
            yield pa.RecordBatch.from_arrays([pa.array(needed, pa.int64())], ["block"])

    blocks = np.unique(zones.mapInArrow(run, "block bigint").toArrow()["block"].to_numpy())
    if not len(blocks):
        return F.lit(False)
    # Close the smallest gaps, so that the condition stays short; tasks skip the blocks between.
    gaps = np.diff(blocks)
    cuts = np.sort(np.argsort(-gaps, kind="stable")[: min(MAX_RANGES - 1, int((gaps > 1).sum()))])
    first, last = blocks[np.r_[0, cuts + 1]], blocks[np.r_[cuts, len(blocks) - 1]]
    return reduce(or_, (F.col("block").between(int(a), int(b)) for a, b in zip(first, last)))


def _search(candidates: DataFrame, groups: dict[int, Anchors], count: int) -> DataFrame:
    """anchor, window, id and score of the best ``count`` candidates in each window, ranked from 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {size: Best(anchors, count) for size, anchors in groups.items()}
        for batch in batches:
            sizes, labels = batch["size"].to_numpy(), batch["label"].to_numpy()
            for a, b in _runs(batch["block"].to_numpy()) if batch.num_rows else []:
                if sizes[a] in best:
                    best[sizes[a]].add(batch["id"].to_numpy()[a:b], _matrix(batch["vector"].slice(a, b - a)), labels[a])
        for found in best.values():
            yield found.rows()

    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    found = candidates.mapInArrow(run, "anchor bigint, window bigint, id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _grouped(rows: pa.Table, low: np.ndarray, high: np.ndarray, same: bool) -> dict[int, Anchors]:
    groups, size = {}, rows["size"].to_numpy()
    for n in np.unique(size):
        at = np.flatnonzero(size == n)
        part = rows.take(pa.array(at)).combine_chunks()
        vectors = _matrix(part["vector"].combine_chunks())
        groups[int(n)] = Anchors(part["id"].to_numpy(), part["label"].to_numpy(), vectors, low[at], high[at], same)
    return groups


def hard_negatives(df: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in the positive's window.

    Components become ``floor(scale * x)``; a score is the integer inner product of two
    vectors, exact below 2^53. Positives are the ``positives`` other rows of the anchor's
    label with the highest scores. A negative lies in the window of a positive with score
    p if its own score is from ``least`` to ``most`` percent of p, so a positive below zero
    has none. Equal scores are ordered by key. Columns: anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows without a key, label or vector, and vectors with a missing or infinite component, take
    no part. Vectors of different lengths are never compared. A repeated row is a candidate of its own.
    """
    values = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = df.where(sound & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.size(vector).alias("size"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.transform(values, lambda x: F.floor(x * scale)).alias("vector"))
    folder, order = new_run_dir(df.sparkSession, "negatives"), ["size", "label", "place"]
    curve = _curve(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "id bigint, label bigint, size int, anchor boolean, vector array<bigint>, place bigint"
    curve.mapInArrow(_numbered, f"{schema}, block bigint").write.parquet(f"{folder}/candidates")
    spark = df.sparkSession
    candidates = spark.read.parquet(f"{folder}/candidates")
    candidates.mapInArrow(_zones, "block bigint, size int, label bigint, low array<double>, high array<double>").write.parquet(f"{folder}/zones")
    zones, anchors = spark.read.parquet(f"{folder}/zones"), candidates.where("anchor")

    groups = -(-anchors.count() // GROUP_ANCHORS)
    cuts = anchors.agg(F.percentile_approx("place", [k / groups for k in range(1, groups)], 10_000)).first()[0] if groups > 1 else []
    for k, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        inside = [F.col("place") > low] * (low is not None) + [F.col("place") <= high] * (high is not None)
        mine = reduce(lambda frame, limit: frame.where(limit), inside, anchors).select("id", "label", "size", "vector").toArrow()
        ends = np.full((mine.num_rows, 1), np.inf)
        near = _search(candidates, _grouped(mine, -ends, ends, True), positives).toArrow()
        row = np.searchsorted(np.sort(mine["id"].to_numpy()), near["anchor"].to_numpy())
        row = np.argsort(mine["id"].to_numpy(), kind="stable")[row]
        # A window without a positive is empty: its lower end lies above its upper end.
        score = np.full((2, mine.num_rows, positives), np.nan)
        score[:, row, near["rank"].to_numpy() - 1] = near["score"].to_numpy() * np.array([[least], [most]])
        lower, upper = np.nan_to_num(np.ceil(score[0] / 100), nan=np.inf), np.nan_to_num(np.floor(score[1] / 100), nan=-np.inf)
        windows = _grouped(mine, lower, upper, False)
        hits = _search(candidates.where(_must_read(zones, windows)), windows, negatives)
        of = spark.createDataFrame(pa.table({"anchor": near["anchor"], "window": pa.array(near["rank"].to_numpy() - 1, pa.int64()),
                                             "positive_id": near["id"], "positive_score": near["score"]}))
        hits.join(of, ["anchor", "window"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{folder}/found/{k}")
    return spark.read.parquet(f"{folder}/found/*")
