"""Log-probability of texts under a bigram model.

Counts of words are exact. Counts of pairs of words are kept as levels, powers of
two, in a log-frequency Bloom filter: a pair of level n is entered n times, once
with each level up to its own, and its level is read back by probing one level
after the other until one is absent. A level is never read too low, and too high
only at a set error rate, because the filter's size follows from the counted pairs.

The filter is cut into segments by the pairs' hashes. Together they are broadcast
if the number of tokens proves them small. Otherwise the pairs of all texts go to
their segments once, and each is filled and probed in a task of its own, with the
same results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import blocks, distinct, mix, split_words
from marquee.session import new_run_dir

BLOCK_TEXT = 6_000_000
#: Distinct words of blocks, and pairs of words, that one task sums.
GROUP_ENTRIES = 2_000_000
#: Bytes kept of a pair's hash within its segment, which few pairs share.
PAIR_BYTES = 5
#: Size up to which the filters of pairs are sent whole to every worker.
BROADCAST_BYTES = 64 << 20
#: Levels of counts below 2^63.
LEVELS = 63
#: The end of a text, which is also what its first word follows.
END = np.uint64(0x5BD1E995_1B873593)
#: Candidate weights of the pair model; the best on texts it has not seen is used.
WEIGHTS = (0.0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9)


def _stored(df: DataFrame, label: str) -> DataFrame:
    folder = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _planes(codes: np.ndarray) -> bytes:
    """Numbers with their lowest bytes first, then the next ones: the high bytes, mostly zero, compress well."""
    return codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _codes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: its distinct words, their training counts, and every text as word numbers."""
    for number, batch in enumerate(blocks(batches, 1, BLOCK_TEXT)):
        words = split_words(batch.column(1).to_pylist())
        sizes = words.per_row()
        ends = np.cumsum(sizes + 1) - 1
        hashes = np.full(len(words.hash) + batch.num_rows, END)
        inside = np.ones(len(hashes), bool)
        inside[ends] = False
        hashes[inside] = words.hash
        first, codes = distinct(hashes)
        learn = np.repeat(batch.column(2).to_numpy(zero_copy_only=False), sizes + 1)
        counts = np.bincount(codes[learn], minlength=len(first))
        learns, tunes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
        row = {
            "block": pa.array([(TaskContext.get().partitionId() << 32) + number]),
            "keys": pa.array([batch.column(0).to_pylist()], pa.list_(batch.column(0).type)),
            "pairs": [(learns & ~tunes).tolist()], "tune": [(learns & tunes).tolist()], "sizes": [(sizes + 1).tolist()],
            "codes": [_planes(codes)], "hashes": [hashes[first].tobytes()],
            "counts": [counts.astype(np.int64).tobytes()], "kinds": [len(first)], "tokens": [len(codes)]}
        yield pa.RecordBatch.from_pydict(row)


def _by_group(groups: int):
    """Cut a block's distinct words into groups by their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, hashes, counts in zip(*(c.to_pylist() for c in batch.columns)):
                h, c = np.frombuffer(hashes, np.uint64), np.frombuffer(counts, np.int64)
                group = h % np.uint64(groups)
                order = np.argsort(group, kind="stable")
                cuts = np.searchsorted(group[order], np.arange(groups + 1))
                filled = np.flatnonzero(np.diff(cuts))
                parts = [order[cuts[i]:cuts[i + 1]] for i in filled]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(filled), pa.int64()), pa.array(filled), pa.array([h[p].tobytes() for p in parts]),
                     pa.array([c[p].tobytes() for p in parts])], ["block", "part", "hashes", "counts"])
    return run


def _sum_group(table: pa.Table) -> pa.Table:
    """Total count of each word, for every block that has it; and the group's own totals."""
    hashes, counts = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("hashes", np.uint64), ("counts", np.int64)))
    first, codes = distinct(hashes)
    total = np.bincount(codes, counts, len(first)).astype(np.int64)
    sizes = np.array([len(h) // 8 for h in table["hashes"].to_pylist()])
    each = np.split(total[codes], np.cumsum(sizes)[:-1])
    known, n = int((total > 0).sum()), len(table)
    return pa.table({"block": table["block"], "part": table["part"], "totals": [x.tobytes() for x in each],
                     "kinds": [known] + [0] * (n - 1), "tokens": [int(total.sum())] + [0] * (n - 1)})


def _pairs(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text's first follows the end token."""
    word = hashes[codes]
    before = np.empty_like(word)
    before[1:] = word[:-1]
    if len(word):
        before[0] = END
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _packed(counts: np.ndarray) -> tuple[bytes, bytes]:
    """Counts as one byte each, and those of 255 or more in full."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype(np.int64).tobytes()


def _unpacked(small: pa.ChunkedArray, large: pa.ChunkedArray) -> np.ndarray:
    counts = np.frombuffer(b"".join(small.to_pylist()), np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(b"".join(large.to_pylist()), np.int64)
    return counts


def _by_segment(pairs: np.ndarray, segments: int) -> list[tuple[int, slice]]:
    """The segments that sorted pairs fall into, each with its slice of them."""
    shift = np.uint64(64 - segments.bit_length() + 1)
    cuts = np.searchsorted(pairs, np.arange(1, segments, dtype=np.uint64) << shift)
    edges = [0, *cuts.tolist(), len(pairs)]
    return [(i, slice(a, b)) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]


def _short(pairs: np.ndarray) -> bytes:
    return pairs.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES].tobytes()


def _whole(short: bytes) -> np.ndarray:
    pairs = np.zeros((len(short) // PAIR_BYTES, 8), np.uint8)
    pairs[:, :PAIR_BYTES] = np.frombuffer(short, np.uint8).reshape(-1, PAIR_BYTES)
    return pairs.view("<u8").ravel()


def _pair_rows(segments: int, learned_only: bool):
    """A block's distinct pairs by segment, with their counts in learned and in tuning texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, hashes, codes, sizes, learns, tunes in zip(*(c.to_pylist() for c in batch.columns)):
                found = _pairs(np.frombuffer(hashes, np.uint64), _codes(codes))
                learn, tune = (np.repeat(np.array(use, bool), sizes) for use in (learns, tunes))
                if learned_only:
                    used = learn | tune
                    found, learn, tune = found[used], learn[used], tune[used]
                pairs, number = np.unique(found, return_inverse=True)
                learned, tuned = (np.bincount(number[use], minlength=len(pairs)) for use in (learn, tune))
                rows = [(block, part, _short(pairs[at]), *_packed(learned[at]), *_packed(tuned[at])) for part, at in _by_segment(pairs, segments)]
                if rows:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))],
                                                     ["block", "part", "pairs", "learned", "learned_large", "tuned", "tuned_large"])
    return run


def _level(counts: np.ndarray) -> np.ndarray:
    """0 for a count of 0, else 1 + floor(log2 count)."""
    return np.frexp(counts)[1].astype(np.uint8)


def _bit(pairs: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    """Where a probe for one level of each pair looks in a filter of ``size`` bits."""
    return mix(pairs + mix(np.array([(level << 8) + probe], np.uint64))) % np.uint64(size)


def filter_of(pairs: np.ndarray, levels: np.ndarray, probes: int) -> bytes:
    """A Bloom filter of the pairs' levels, half full, so that an absent entry passes once in 2^probes."""
    size = 64 * (1 + int(levels.sum(dtype=np.int64) * probes / np.log(2)) // 64)
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        entered = pairs[levels >= level]
        for probe in range(probes):
            bits[_bit(entered, level, probe, size)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def levels_in(held: bytes, pairs: np.ndarray, probes: int) -> np.ndarray:
    """The level of each pair: the number of levels found before the first that is absent."""
    bits, found, left = np.frombuffer(held, np.uint8), np.zeros(len(pairs), np.uint8), np.arange(len(pairs))
    for level in range(1, LEVELS + 1):
        for probe in range(probes):
            at = _bit(pairs[left], level, probe, 8 * len(bits))
            left = left[(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
        if not len(left):
            break
        found[left] = level
    return found


def _fill(table: pa.Table, probes: int) -> tuple[np.ndarray, np.ndarray, dict[str, bytes]]:
    """A segment's distinct pairs, their numbers by row, and its filters without and with the tuning texts."""
    pairs = _whole(b"".join(table["pairs"].to_pylist()))
    first, codes = distinct(pairs)
    learned, tuned = (np.bincount(codes, _unpacked(table[c], table[f"{c}_large"])) for c in ("learned", "tuned"))
    return pairs[first], codes, {kind: filter_of(pairs[first], _level(total), probes)
                                 for kind, total in (("trial", learned), ("final", learned + tuned))}


def _filters(probes: int):
    """One row for each segment: its two filters."""
    def run(table: pa.Table) -> pa.Table:
        return pa.table({"part": table["part"][:1], **{kind: [held] for kind, held in _fill(table, probes)[2].items()}})
    return run


def _answers(probes: int):
    """Levels of each block's pairs, read from the filters of their segment."""
    def run(table: pa.Table) -> pa.Table:
        pairs, codes, held = _fill(table, probes)
        cuts = np.cumsum([len(p) // PAIR_BYTES for p in table["pairs"].to_pylist()])[:-1]
        return pa.table({"block": table["block"], "part": table["part"], **{
            kind: [x.tobytes() for x in np.split(levels_in(held[kind], pairs, probes)[codes], cuts)] for kind in held}})
    return run


def _answered(row: dict, pairs: np.ndarray, kind: str) -> np.ndarray:
    """Levels that the segments sent to a block, in the order of its pairs."""
    return np.frombuffer(b"".join(t[kind] for t in sorted(row["pairs"], key=lambda t: t["part"])), np.uint8)


def _probed(shared, segments: int, probes: int):
    """Levels from filters that every worker holds."""
    def levels(row: dict, pairs: np.ndarray, kind: str) -> np.ndarray:
        found, held = np.zeros(len(pairs), np.uint8), shared.value[kind]
        for part, at in _by_segment(pairs, segments):
            if part in held:
                found[at] = levels_in(held[part], _whole(_short(pairs[at])), probes)
        return found
    return levels


def _score(groups: int, kinds: int, tokens: int, levels):
    """Per text: tokens, known tokens, the score by word counts alone, and the score under each weight.

    ``levels`` gives the levels of a block's distinct pairs from one of the two filters.

    Texts for tuning also get scores by the pairs of the other texts alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch.schema.field("keys").type.value_type
            for row in batch.to_pylist():
                hashes, codes = np.frombuffer(row["hashes"], np.uint64), _codes(row["codes"])
                count = np.empty(len(hashes), np.int64)
                totals = b"".join(t["totals"] for t in sorted(row["parts"], key=lambda t: t["part"]))
                count[np.argsort(hashes % np.uint64(groups), kind="stable")] = np.frombuffer(totals, np.int64)
                sizes = np.array(row["sizes"])
                n, text = len(sizes), np.repeat(np.arange(len(sizes)), sizes)
                word = count[codes]
                before = np.empty_like(word)
                before[1:], before[0] = word[:-1], count[codes[-1]]
                chance = (word + 1) / (tokens + kinds + 1)
                base = np.bincount(text, np.log10(chance), n)
                pairs, number = np.unique(_pairs(hashes, codes), return_inverse=True)

                def weighted(kind: str, use: np.ndarray) -> np.ndarray:
                    level = levels(row, pairs, kind)[number]
                    # A pair with a word that was never learned can't have been learned either.
                    seen = (level > 0) & (word > 0) & (before > 0)
                    paired = np.flatnonzero(use & seen)
                    follows = np.minimum(2.0 ** (level[paired] - 1.0), np.minimum(word, before)[paired]) / before[paired]
                    alone = np.bincount(text[use & (before > 0) & ~seen], minlength=n)
                    return np.stack([base + alone * np.log10(1 - weight) + np.bincount(
                        text[paired], np.log10((1 - weight) + weight * follows / chance[paired]), n) for weight in WEIGHTS], axis=1)

                tune = np.array(row["tune"], bool)
                trials = weighted("trial", tune[text]).tolist() if tune.any() else [None] * n
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(row["keys"], kind), "tune": row["tune"], "n_tokens": sizes,
                    "n_known": np.bincount(text[word > 0], minlength=n), "base_score": base,
                    "scores": weighted("final", np.ones(len(text), bool)).tolist(),
                    "trials": pa.array([t if used else None for t, used in zip(trials, tune)], pa.list_(pa.float64()))})
    return run


def log_probability(df: DataFrame, learn: Column, tune: Column, key: str = "doc_id", text: str = "text", probes: int = 8) -> DataFrame:
    """Score every row of ``df`` with word and pair counts of the rows that ``learn`` marks.

    Tokens are the words between ASCII white space, with A-Z lower-cased, and one end
    for each text; a null text has the end alone. Returns ``key``, ``n_tokens``,
    ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score`` (log10 with word
    counts plus one) and ``score`` (log10 with pairs). Rows that ``tune`` marks among the
    learned ones decide how much weight pairs get: they are scored by the pairs of the
    others for that, and their own pairs count in ``score``. Without such rows pairs get
    no weight. A pair never seen reads as seen once in 2^``probes``.
    """
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                     F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(tune, F.lit(False)).alias("tune"))
    kind = df.schema[key].dataType.simpleString()
    held = _stored(rows.mapInArrow(_tokenise, (
        f"block bigint, keys array<{kind}>, pairs array<boolean>, tune array<boolean>, sizes array<bigint>, "
        "codes binary, hashes binary, counts binary, kinds bigint, tokens bigint")), "blocks-of-words")
    entries, all_tokens = held.agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    groups = max(32, entries // GROUP_ENTRIES)
    totals = _stored(held.select("block", "hashes", "counts")
                     .mapInArrow(_by_group(groups), "block bigint, part bigint, hashes binary, counts binary")
                     .groupBy("part").applyInArrow(_sum_group, "block bigint, part bigint, totals binary, kinds bigint, tokens bigint"),
                     "word-counts")
    kinds, tokens = totals.agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    segments = 1 << max(5, (all_tokens // GROUP_ENTRIES).bit_length())
    # The levels of a pair are at most its count, so the tokens bound the size of both filters.
    small = 2 * tokens * probes / np.log(2) / 8 <= BROADCAST_BYTES
    pairs = held.select("block", "hashes", "codes", "sizes", "pairs", "tune").mapInArrow(_pair_rows(segments, small), (
        "block bigint, part bigint, pairs binary, learned binary, learned_large binary, tuned binary, tuned_large binary")).groupBy("part")
    parts = totals.groupBy("block").agg(F.collect_list(F.struct("part", "totals")).alias("parts"))
    texts = held.select("block", "keys", "tune", "sizes", "codes", "hashes").join(parts, "block")
    if small:
        rows = pairs.applyInArrow(_filters(probes), "part bigint, trial binary, final binary").collect()
        shared = df.sparkSession.sparkContext.broadcast({kind: {r["part"]: bytes(r[kind]) for r in rows} for kind in ("trial", "final")})
        levels = _probed(shared, segments, probes)
    else:
        answers = (pairs.applyInArrow(_answers(probes), "block bigint, part bigint, trial binary, final binary")
                   .groupBy("block").agg(F.collect_list(F.struct("part", "trial", "final")).alias("pairs")))
        texts, levels = texts.join(answers, "block"), _answered
    scored = _stored(texts.mapInArrow(_score(groups, kinds, tokens, levels), (
        f"key {kind}, tune boolean, n_tokens bigint, n_known bigint, base_score double, scores array<double>, trials array<double>")), "scores")
    sums = scored.where("tune").agg(*(F.sum(F.get("trials", F.lit(i))).alias(f"w{i}") for i in range(len(WEIGHTS)))).first()
    best = max(range(len(WEIGHTS)), key=lambda i: sums[i]) if sums[0] is not None else 0
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", F.get("scores", F.lit(best)).alias("score"))
