"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Unit vectors are projected on Gaussian directions and cut into cells; a bucket is
a cell of one hash table. A query visits its own bucket and those around it in
order of estimated success: the nearer the cell's border, the sooner. Candidates
of all tables are compared exactly, in blocks inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.words import mix
from marquee.session import checkpointed

#: Few tables with many probes: each table copies every vector, a probe only those of queries.
TABLES, PROJECTIONS, WIDTH = 2, 5, 2.5
#: Rows of the sample on which the number of probes is fitted, and its queries.
SAMPLE_ROWS, SAMPLE_QUERIES = 20_000, 300
TARGET_RECALL = 0.97
BLOCK_ROWS = 4096
_STEPS = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)))


class Tables(NamedTuple):
    directions: np.ndarray
    offsets: np.ndarray

    def buckets(self, units: np.ndarray, probes: int) -> np.ndarray:
        """Ids of the ``probes`` likeliest buckets of each vector, by vector, table and rank."""
        place = np.einsum("nd,tdm->ntm", units, self.directions) / WIDTH + self.offsets
        cell = np.floor(place)
        inside = place - cell
        if probes == 1:
            visited = cell[:, :, None, :]
        else:
            border = np.stack([inside, np.zeros_like(inside), 1 - inside], axis=-1) ** 2
            cost = sum(border[:, :, m, :][:, :, _STEPS[:, m] + 1] for m in range(PROJECTIONS))
            visited = cell[:, :, None, :] + _STEPS[np.argsort(cost, axis=2, kind="stable")[:, :, :probes]]
        code = np.broadcast_to(np.arange(TABLES, dtype=np.uint64)[None, :, None], visited.shape[:3])
        for m in range(PROJECTIONS):
            code = mix(code + visited[..., m].astype(np.int64).view(np.uint64))
        return code.view(np.int64)


def make_tables(dimension: int, seed: int = 1) -> Tables:
    rng = np.random.default_rng(seed)
    return Tables(rng.normal(size=(TABLES, dimension, PROJECTIONS)), rng.uniform(size=(TABLES, PROJECTIONS)))


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def fit_probes(tables: Tables, sample: np.ndarray, k: int) -> int:
    """Fewest probes, doubling from one, that find the sample's neighbours at the target recall.

    Neighbours within a sample are farther apart than in the whole table, and
    harder to find, so the recall over all rows is at least about as high.
    """
    units = _units(sample)
    queries = np.arange(min(SAMPLE_QUERIES, len(units)))
    near = units[queries] @ units.T
    near[queries, queries] = -2
    nearest = np.argsort(-near, axis=1)[:, : min(k, len(units) - 1)]
    homes = tables.buckets(units, 1)[:, :, 0]
    probes = 1
    while probes < len(_STEPS) and nearest.size:
        visited = tables.buckets(units[queries], probes)
        found = (visited[:, None, :, :] == homes[nearest][:, :, :, None]).any(axis=(2, 3))
        if found.mean() >= TARGET_RECALL:
            break
        probes *= 2
    return min(probes, len(_STEPS))


def _compare(k: int):
    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["id"].to_numpy()
        vectors = np.stack(table["vector"].to_numpy())
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        rows, q = np.flatnonzero(~asks), np.flatnonzero(asks)
        out = [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        for at in range(0, len(q) if len(rows) else 0, 256):
            part = q[at: at + 256]
            near = (vectors[part] @ vectors[rows].T) / np.outer(norms[part], norms[rows])
            near[ids[part][:, None] == ids[rows][None, :]] = -np.inf
            limit = -np.partition(-near, min(k, len(rows)) - 1, axis=1)[:, min(k, len(rows)) - 1]
            # Products in blocks may differ in the last digits; near ties are compared by plain sums.
            a, b = np.nonzero((near >= limit[:, None] - 1e-9) & np.isfinite(near))
            a, b = part[a], rows[b]
            score = (vectors[a] * vectors[b]).sum(axis=1) / (norms[a] * norms[b])
            order = np.lexsort((ids[b], -score, a))
            a, b, score = a[order], b[order], score[order]
            rank = np.arange(len(a)) - np.searchsorted(a, a)
            keep = rank < k
            out = [np.concatenate(x) for x in zip(out, (ids[a][keep], ids[b][keep], score[keep]))]
        return pa.table({"query_id": out[0], "vec_id": out[1], "score": out[2]})

    return run


def _search(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query's buckets. Large buckets are cut into blocks that every query visits."""
    large = (rows.where("not asks").groupBy("bucket").count().where(F.col("count") > BLOCK_ROWS)
             .select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    cut = rows.join(large, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.array(F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    blocks = cut.withColumn("block", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)))
    found = (blocks.groupBy("bucket", "block").applyInArrow(_compare(k), "query_id bigint, vec_id bigint, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest(df: DataFrame, is_query: F.Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of each query's ``k`` nearest rows.

    Every row but those with the query's own key is a candidate; ties go to the
    smaller key. Rows take no part if their key or vector is null, if the vector is
    zero, holds null or non-finite numbers, or is not of the usual length. A query
    whose buckets hold fewer than ``k`` others is compared with all rows.
    """
    numbers = F.col(vector).cast("array<double>")
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = df.select(F.col(key).cast("bigint").alias("id"), numbers.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & fit)
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, count = usual or (1, 0)
    rows = rows.where(F.size("vector") == size)
    share = min(1.0, SAMPLE_ROWS / max(count, 1))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * SAMPLE_ROWS).select("vector").toArrow()
    tables = make_tables(size)
    probes = fit_probes(tables, np.stack(sample["vector"].to_numpy()), k) if len(sample) else 1

    def to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                units = _units(np.stack(part.column(1).to_numpy(zero_copy_only=False)))
                asks = part.column(2).to_numpy(zero_copy_only=False)
                for asking, who in ((False, np.arange(len(units))), (True, np.flatnonzero(asks))):
                    if not len(who):
                        continue
                    visited = tables.buckets(units[who], probes if asking else 1).reshape(len(who), -1)
                    owner = np.repeat(who, visited.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(visited.ravel()), part.column(0).take(pa.array(owner)), part.column(1).take(pa.array(owner)),
                         pa.array(np.full(len(owner), asking))],
                        ["bucket", "id", "vector", "asks"])

    found = checkpointed(_search(rows.mapInArrow(to_buckets, "bucket bigint, id bigint, vector array<double>, asks boolean"), k))
    short = rows.where("asks").join(found.where(F.col("rank") == k), F.col("id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        everywhere = rows.withColumn("asks", F.lit(False)).unionByName(short).withColumn("bucket", F.lit(0).cast("bigint"))
        again = _search(everywhere, k)
        found = found.join(short.select("id"), F.col("id") == F.col("query_id"), "left_anti").unionByName(again)
    return found.select("query_id", "rank", "vec_id", "score")
