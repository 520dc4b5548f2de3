"""Passages that repeat across documents, exactly or with small changes.

Runs of words are sampled as seeds, so that any repeat long enough shares some. A
seed links each place it occurs to its first one, never all places to each other,
so the links of a passage grow with its copies and not with their square. Per pair
of documents, seeds on one diagonal join into segments; a Fenwick tree chains
segments in order at the least gap cost; and the words between them are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.contamination import _filter, _in_filter
from marquee.llm.words import Words, blocks, shingles, split_words

SEED_WORDS, WINDOW = 8, 16
#: Words kept before and after the start of a seed; gaps within a chain are no longer.
BEFORE, AFTER = WINDOW, 32
GAP_COST = 0.5
#: Shortest chain that counts towards a passage.
LEAST_CHAIN = 12


def seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word number of the smallest seed of every window, within each text."""
    found, row = shingles(words, SEED_WORDS)
    at = np.arange(len(words.hash) - SEED_WORDS + 1) if len(words.hash) >= SEED_WORDS else np.zeros(0, np.int64)
    at = at[words.row[at] == words.row[at + SEED_WORDS - 1]] if len(at) else at
    if not len(found):
        return found, at
    size = min(WINDOW, len(found))
    windows = np.lib.stride_tricks.sliding_window_view(found, size)
    lowest = windows.argmin(axis=1) + np.arange(len(windows))
    # Windows that touch two texts pick seeds too: more than needed, and each text keeps its own.
    edges = np.flatnonzero(np.diff(row, prepend=-1))
    keep = np.unique(np.concatenate([lowest, edges]))
    return found[keep], at[keep]


def _around(words: Words, at: np.ndarray) -> np.ndarray:
    """16 bits of each word around the seeds; places outside the text hold zero."""
    short = (words.hash >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    place = at[:, None] + np.arange(-BEFORE, AFTER)[None, :]
    inside = (place >= 0) & (place < len(short))
    place = np.where(inside, place, 0)
    return np.where(inside & (words.row[place] == words.row[at][:, None]), short[place], np.uint16(0))


def _seed_rows(shared=None):
    """Seed hashes alone, or with their places once the filter of repeated seeds is known."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            words = split_words(batch.column(1).to_pylist())
            found, at = seeds(words)
            doc = batch.column(0).take(pa.array(words.row[at] if len(at) else at))
            if shared is None:
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), doc], ["h", "doc"])
                continue
            keep = np.flatnonzero(_in_filter(shared.value, found))
            sizes = words.per_row()
            first = (np.cumsum(sizes) - sizes)[words.row[at[keep]]]
            around = _around(words, at[keep])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[keep].view(np.int64)), doc.take(pa.array(keep)), pa.array((at[keep] - first).astype(np.int32)),
                 pa.array([a.tobytes() for a in around], pa.binary())], ["h", "doc", "at", "words"])
    return run


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two short runs of words."""
    best = np.zeros(len(b) + 1, np.int64)
    for word in a:
        best[1:] = np.maximum(best[1:], np.where(b == word, best[:-1] + 1, 0))
        best = np.maximum.accumulate(best)
    return int(best[-1])


def chain(segments: list[tuple[int, int, int, int, int]]) -> list[list[int]]:
    """Best chains of (start, end, start there, end there, matches), each segment used once.

    A Fenwick tree over places in the other document holds the best score of chains
    that end before a place; the gap cost is linear, so it splits between the ends.
    """
    order = sorted(range(len(segments)), key=lambda i: segments[i][0])
    ends = sorted(range(len(segments)), key=lambda i: segments[i][1])
    places = sorted({s[3] for s in segments})
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(places) + 1)
    score, before, done = [0.0] * len(segments), [-1] * len(segments), 0
    from bisect import bisect_left, bisect_right

    for i in order:
        start, _, there, _, matches = segments[i]
        while done < len(ends) and segments[ends[done]][1] <= start:
            j = ends[done]
            value, at = (score[j] + GAP_COST * (segments[j][1] + segments[j][3]), j), bisect_left(places, segments[j][3]) + 1
            while at <= len(places):
                tree[at] = max(tree[at], value)
                at += at & -at
            done += 1
        at, best = bisect_right(places, there), (-1e18, -1)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain, j = best[0] - GAP_COST * (start + there), best[1]
        near = j >= 0 and max(start - segments[j][1], there - segments[j][3]) <= AFTER - SEED_WORDS
        score[i], before[i] = (matches + gain, j) if near and gain > 0 else (float(matches), -1)
    used, chains = set(), []
    for i in sorted(range(len(segments)), key=lambda i: -score[i]):
        links = []
        while i >= 0 and i not in used:
            used.add(i)
            links.append(i)
            i = before[i]
        if links:
            chains.append(links[::-1])
    return chains


def _run_length(same: np.ndarray) -> np.ndarray:
    """How many values at the start of each row are true."""
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))


def repeated_spans(doc: np.ndarray, other: np.ndarray, at: np.ndarray, there: np.ndarray, mine: np.ndarray, theirs: np.ndarray,
                   least_words: int, similarity: float) -> Iterator[tuple[int, int, int, float, list[int]]]:
    """(document number, start, end, similarity, other documents) of each passage of whole documents.

    Seeds are sorted by document, other document and place.
    """
    same = (mine == theirs) & (mine > 0)
    edge = (np.diff(doc, prepend=-1) != 0) | (np.diff(other, prepend=other[:1] - 1) != 0)
    opens = edge | (np.diff(at - there, prepend=0) != 0) | (np.diff(at, prepend=0) > AFTER)
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(at)) - 1
    left = _run_length(same[first, :BEFORE][:, ::-1])
    right = _run_length(same[last, BEFORE:])
    # Words between seeds of a segment lie opposite each other and are compared one by one.
    counted = np.concatenate([np.zeros((len(at), 1), np.int64), np.cumsum(same[:, BEFORE:], axis=1)], axis=1)
    step = np.append(np.diff(at), 0)
    step[last] = 0
    inner = np.add.reduceat(counted[np.arange(len(at)), np.clip(step, 0, AFTER)], first)
    start, end, start_there, end_there = at[first] - left, at[last] + right, there[first] - left, there[last] + right
    matches = inner + left + right

    groups = np.flatnonzero(edge[first])
    spans: dict[int, list[tuple[int, int, int, int]]] = {}
    for a, b in zip(groups.tolist(), [*groups[1:].tolist(), len(first)]):
        parts = [(int(start[i]), int(end[i]), int(start_there[i]), int(end_there[i]), int(matches[i])) for i in range(a, b)]
        for links in chain(parts) if b - a > 1 else [[0]]:
            total = sum(parts[i][4] for i in links)
            for i, j in zip(links, links[1:]):
                gap, gap_there, seed = parts[j][0] - parts[i][1], parts[j][2] - parts[i][3], last[a + i]
                if gap and gap_there:
                    from_here, from_there = BEFORE + parts[i][1] - at[seed], BEFORE + parts[i][3] - there[seed]
                    total += common_words(mine[seed, from_here: from_here + gap], theirs[seed, from_there: from_there + gap_there])
            here = parts[links[-1]][1] - parts[links[0]][0]
            size = max(here, parts[links[-1]][3] - parts[links[0]][2])
            if here >= LEAST_CHAIN and total >= similarity * size:
                spans.setdefault(int(doc[first[a]]), []).append((parts[links[0]][0], parts[links[-1]][1], total, int(other[first[a]])))
    for number, found in spans.items():
        found.sort()
        merged: list[list] = []
        for begin, stop, total, match in found:
            if merged and begin <= merged[-1][1] + 1:
                merged[-1][1] = max(merged[-1][1], stop)
                merged[-1][2].append((total / max(stop - begin, 1), match))
            else:
                merged.append([begin, stop, [(total / max(stop - begin, 1), match)]])
        for begin, stop, matched in merged:
            if stop - begin >= least_words:
                yield number, begin, stop, min(1.0, max(m[0] for m in matched)), sorted({m[1] for m in matched})


def repeated_passages(df: DataFrame, least_words: int = 50, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of ``least_words`` words or more that another document has too.

    Returns ``key``, ``start_word``, ``end_word`` (from 0, end excluded), ``n_words``,
    ``similarity`` (share of words that agree) and ``found_in``: the earlier documents, by
    key, that hold the passage or parts of it. The document that has a passage first
    appears in ``found_in`` of the others and not in a row of its own. Words are split at
    ASCII white space, with A-Z lower-cased. Rows without an integer key take no part,
    nor do repeats within one document or among rows with the same key.
    """
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    several = (rows.mapInArrow(_seed_rows(), "h bigint, doc bigint").groupBy("h")
               .agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").select("h"))
    shared = df.sparkSession.sparkContext.broadcast(_filter(several))
    places = rows.mapInArrow(_seed_rows(shared), "h bigint, doc bigint, at int, words binary")
    origin = (places.groupBy("h").agg(F.min(F.struct("doc", "at", "words")).alias("f"), F.max("doc").alias("high")).where("f.doc < high")
              .select("h", F.col("f.doc").alias("other"), F.col("f.at").alias("there"), F.col("f.words").alias("theirs")))
    links = places.join(origin, "h").where("doc <> other").select("doc", "other", "at", "there", "words", "theirs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def passages(table: pa.Table) -> pa.RecordBatch:
            number = {"doc": table["doc"].to_numpy(), "other": table["other"].to_numpy(), "at": table["at"].to_numpy().astype(np.int64),
                      "there": table["there"].to_numpy().astype(np.int64)}
            around = [np.frombuffer(b"".join(table[c].to_pylist()), np.uint16).reshape(-1, BEFORE + AFTER) for c in ("words", "theirs")]
            found = list(repeated_spans(*number.values(), *around, least_words, similarity))
            columns = list(zip(*found)) or [[]] * 5
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64())))],
                ["doc", "start_word", "end_word", "similarity", "found_in"])

        for batch in batches:
            if not batch.num_rows:
                continue
            docs = batch.column(0).to_numpy()
            cut = int(np.searchsorted(docs, docs[-1]))
            if cut or (held and held[0].column(0)[0].as_py() != docs[0]):
                ready = pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
                if ready.num_rows:
                    yield passages(ready)
            held.append(batch.slice(cut))
        if held:
            yield passages(pa.Table.from_batches(held))

    found = links.repartition("doc").sortWithinPartitions("doc", "other", "at", "there").mapInArrow(
        run, "doc bigint, start_word bigint, end_word bigint, similarity double, found_in array<bigint>")
    return found.select(F.col("doc").alias(key), "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"),
                        "similarity", "found_in")
