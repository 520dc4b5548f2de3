"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a Hamming distance are found by a generalised pigeonhole
search: correlated bits are grouped into partitions, each partition gets its own
threshold, and two fingerprints within the distance must agree within the
threshold of at least one partition. A dynamic programme picks the thresholds
from the estimated cost of probes and candidates. Candidates are compared in
blocks inside tasks, and only links that join two groups leave a task, so a large
group of copies costs rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.words import _LOWER, blocks
from marquee.session import checkpointed

BUCKET_ROWS = 4096
#: Cost of a probe row that is shuffled, in comparisons of two fingerprints.
PROBE_COST = 500


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: a bit is 1 if over half of the shingle hashes set it."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    line, hashed = b" ".join(words), xxhash.xxh64_intdigest
    cuts = np.cumsum([0, *(len(w) + 1 for w in words)])
    size = min(shingle_words, len(words))
    ones, n = np.zeros(64, np.int64), len(words) - size + 1
    for at in range(0, n, 50_000):
        stop = min(n, at + 50_000)
        starts, ends = cuts[at:stop].tolist(), (cuts[at + size: stop + size] - 1).tolist()
        h = np.fromiter((hashed(line[a:b], 42) for a, b in zip(starts, ends)), ">u8", stop - at)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(df: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fp`` (the fingerprint as a signed bigint) for every row.

    Words are split at ASCII white space after lower-casing A-Z; a text shorter
    than a shingle counts as one; a text without words has fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["key", "fp"])

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, fp bigint").withColumnRenamed("key", key)


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of fingerprints, share of ones of each bit, and correlation of each two bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((65, 65))
        for batch in batches:
            fps = batch.column(0).to_numpy()
            for at in range(0, len(fps), 100_000):
                h = fps[at: at + 100_000].astype(">i8")
                bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
                bits = np.concatenate([bits, np.ones((len(bits), 1), np.float32)], axis=1)
                total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(65 * 65)), pa.array(total.ravel())], ["cell", "n"])

    cells = prints.select("fp").mapInArrow(run, "cell bigint, n double").groupBy("cell").agg(F.sum("n")).collect()
    total = np.zeros(65 * 65)
    for cell, n in cells:
        total[cell] = n
    total = total.reshape(65, 65)
    n = max(total[64, 64], 1.0)
    p = total[:64, 64] / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    return int(total[64, 64]), p, (total[:64, :64] / n - np.outer(p, p)) / np.outer(spread, spread)


def group_bits(correlation: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the bits into equally large groups, each bit to the open group it correlates with most."""
    bits, size = len(correlation), -(-len(correlation) // groups)
    strength = np.abs(correlation) - np.eye(bits)
    found: list[list[int]] = [[] for _ in range(groups)]
    for bit in np.argsort(-strength.max(axis=1), kind="stable"):
        open_groups = [g for g in found if len(g) < size]
        # Near ties go to the emptier group; noise of a few hundredths is no correlation.
        best = max(open_groups, key=lambda g: (round(strength[bit, g].max(), 1) if g else 0.0, -len(g)))
        best.append(int(bit))
    return [sorted(g) for g in found]


def allocate(n: int, ones: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Thresholds of the groups, at the least estimated cost, that miss no pair within ``distance``.

    If the thresholds sum to ``distance - groups + 1``, a pair that exceeds every
    one of them differs in more than ``distance`` bits. -1 leaves a group out.
    """
    differ = 2 * ones * (1 - ones)
    cost = []
    for group in groups:
        within = np.zeros(distance + 2)
        within[0] = 1.0
        for bit in group:
            within[1:] = within[1:] * (1 - differ[bit]) + within[:-1] * differ[bit]
            within[0] *= 1 - differ[bit]
        near = np.cumsum(within[: distance + 1])
        cost.append([0.0] + [n * PROBE_COST * sum(comb(len(group), k) for k in range(t + 1)) + n * n * near[t] / 2
                             for t in range(distance + 1)])
    best = {0: (0.0, [])}
    for row in cost:
        after: dict[int, tuple[float, list[int]]] = {}
        for spent, (so_far, chosen) in best.items():
            for t, c in enumerate(row, start=-1):
                if spent + t not in after or so_far + c < after[spent + t][0]:
                    after[spent + t] = (so_far + c, [*chosen, t])
        best = after
    return best[distance - len(groups) + 1]


def plan_search(n: int, ones: np.ndarray, correlation: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """(mask of a partition, threshold) of the cheapest plan over all numbers of partitions."""
    plans = []
    for count in range(1, distance + 2):
        groups = group_bits(correlation, count)
        cost, thresholds = allocate(n, ones, groups, distance)
        plans.append((cost, [(sum(1 << (63 - b) for b in g), t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _probes(plan: list[tuple[int, int]]):
    """For each partition: its mask, and the patterns that change up to its threshold of bits."""
    for mask, threshold in plan:
        bits = [1 << b for b in range(64) if mask >> b & 1]
        yield np.uint64(mask), [np.uint64(sum(c)) for k in range(threshold + 1) for c in combinations(bits, k)]


def join_groups(prints: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join fingerprints within ``distance`` of the same group, one per fingerprint at most.

    ``group`` must be sorted. Row i is compared with row i + d for growing d, so a
    group of g rows takes g * g / 2 comparisons and g rows of memory.
    """
    root = np.arange(len(prints))
    here, step = np.arange(len(prints)), 0

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    while True:
        step += 1
        here = here[here + step < len(prints)]
        here = here[group[here] == group[here + step]]
        if not len(here):
            break
        near = here[np.bitwise_count(prints[here] ^ prints[here + step]) <= distance]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            a, b = find(i), find(i + step)
            root[max(a, b)] = min(a, b)
        if len(near):
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fp`` within ``distance`` bits of each other.

    Buckets above ``BUCKET_ROWS`` are cut into parts, and each two parts meet in a
    task of their own, so no task holds a whole hot bucket.
    """
    plan = plan_search(*_bit_statistics(prints), distance)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                fps = batch.column(0).slice(at, 20_000).to_numpy().view(np.uint64)
                for part, (mask, changes) in enumerate(_probes(plan)):
                    for change in changes:
                        keys = mix_part((fps ^ change) & mask, part)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys.view(np.int64)), pa.array(fps.view(np.int64))], ["bucket", "fp"])

    rows = prints.select("fp").mapInArrow(probe, "bucket bigint, fp bigint")
    large = (rows.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS)
             .select("bucket", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("parts")))
    spread = (rows.join(large, "bucket", "left")
              .withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("own", F.pmod(F.xxhash64("fp"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "fp"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            block, fp = (np.concatenate([h, batch.column(i).to_numpy()]) for i, h in enumerate(held))
            last = np.searchsorted(block, block[-1]) if len(block) else 0
            held = block[last:], fp[last:]
            if last:
                yield pa.RecordBatch.from_arrays(_edges(fp[:last], block[:last], distance), ["a", "b"])
        if len(held[0]):
            yield pa.RecordBatch.from_arrays(_edges(held[1], held[0], distance), ["a", "b"])

    return spread.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a bigint, b bigint")


def _edges(fp: np.ndarray, block: np.ndarray, distance: int) -> list[pa.Array]:
    return [pa.array(x.view(np.int64)) for x in join_groups(fp.view(np.uint64), block, distance)]


def mix_part(keys: np.ndarray, part: int) -> np.ndarray:
    """Keep the keys of different partitions apart."""
    from marquee.llm.words import mix

    return mix(keys + np.uint64(part + 1) * np.uint64(0x9E3779B97F4A7C15))


def near_duplicates(df: DataFrame, shingle_words: int, distance: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    ``component_id`` is the smallest key that can be reached over links between
    fingerprints that differ in at most ``distance`` bits. Empty and null texts
    share fingerprint zero and are linked like any other. A row with a null key
    keeps its group's id, and names no group (null if the whole group has none).
    """
    prints = checkpointed(fingerprints(df, shingle_words, key, text))
    classes = checkpointed(prints.groupBy("fp").agg(F.min(key).alias("first")))
    roots = components(links(classes, distance))
    smallest = (classes.join(roots, classes["fp"] == roots["node"]).groupBy("root").agg(F.min("first").alias("lowest")))
    named = (classes.join(roots, classes["fp"] == roots["node"], "left").join(smallest, "root", "left")
             .select("fp", F.coalesce("lowest", "first").alias("component_id")))
    return (prints.join(named, "fp")
            .select(key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
