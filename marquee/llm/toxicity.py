"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say whether a document is toxic, not where. Words that appear in many
surroundings of toxic documents and in few of clean ones mark the toxic tokens of a
bounded sample; on these a two-tag field is trained, whose features are a word's
hash and those of its first and last bytes. Forward-backward gives each token's
marginal; the marginals of a document make its score, and show where it offends.
The field runs over passages of at most ``PASSAGE`` words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import PUNCTUATION, Words, blocks, distinct, mix, split_words

PASSAGE = 64
FEATURE_BITS = 18
PREFIXES, SUFFIXES = (3, 4, 5, 6), (3, 4)
#: Least number of surroundings in toxic documents, and logarithm of the odds, that mark a word.
MARK_CONTEXTS, MARK_ODDS = 4, 2.5


class Model(NamedTuple):
    weights: np.ndarray
    """Of each feature, for the toxic tag."""
    moves: np.ndarray
    """Of going from one tag to the next."""
    score: np.ndarray
    """Of a document's measures."""


def lower_case(text: str | None) -> str:
    """``text`` in lower case, each character in its place; one whose small form is longer stays as it is."""
    lower = (text or "").lower()
    return lower if len(lower) == len(text or "") else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def word_features(words: Words, which: np.ndarray) -> np.ndarray:
    """Hashes of the word, its beginnings and its ends, for the words at ``which``."""
    data = np.frombuffer(words.buffer, np.uint8)
    start, end = words.start[which], words.end[which]
    found = [words.hash[which]]
    for sizes, at, step in ((PREFIXES, start, 1), (SUFFIXES, end - 1, -1)):
        h = np.full(len(which), step + 2, np.uint64)
        for k in range(max(sizes)):
            here = at + k * step
            inside = (here >= start) & (here < end)
            h = h * np.uint64(0x100000001B3) + np.where(inside, data[np.where(inside, here, 0)] + np.uint64(1), np.uint64(0))
            if k + 1 in sizes:
                found.append(mix(h + np.uint64(k)))
    return np.stack(found, axis=1)


def _slots(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words by passage, and which places are filled."""
    sizes = words.per_row()
    within = np.arange(len(words.row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.flatnonzero(within % PASSAGE == 0)
    lengths = np.diff(np.append(starts, len(words.row)))
    filled = np.arange(PASSAGE)[None, :] < lengths[:, None]
    return np.where(filled, starts[:, None] + np.arange(PASSAGE)[None, :], 0), filled


def marginals(emission: np.ndarray, filled: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag at each place, and expected number of each move.

    ``emission`` is the log-weight of the toxic tag against the clean one.
    """
    n, size = emission.shape
    local = np.stack([np.ones_like(emission), np.exp(np.clip(emission, -30, 30))], axis=2)
    step = np.exp(moves)
    ahead, back = np.empty((n, size, 2)), np.ones((n, size, 2))
    for t in range(size):
        now = local[:, t] * (ahead[:, t - 1] @ step if t else 1.0)
        now /= now.sum(axis=1, keepdims=True)
        ahead[:, t] = np.where(filled[:, t, None], now, ahead[:, t - 1] if t else now)
    for t in range(size - 2, -1, -1):
        now = (local[:, t + 1] * back[:, t + 1]) @ step.T
        now /= now.sum(axis=1, keepdims=True)
        back[:, t] = np.where(filled[:, t + 1, None], now, 1.0)
    both = ahead * back
    tags = both[:, :, 1] / both.sum(axis=2)
    pairs = ahead[:, :-1, :, None] * step * (local * back)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return np.where(filled, tags, 0.0), pairs[filled[:, 1:]].sum(axis=0)


def mark_tokens(words: Words, features: np.ndarray, codes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Tokens of toxic texts whose word, or its beginning or end, belongs to toxic texts.

    Evidence is the number of distinct words before a feature, not of documents, so
    copies of one toxic document do not make its other words toxic.
    """
    before = np.concatenate([words.hash[:1], words.hash[:-1]])
    in_toxic = toxic[words.row]
    marked = np.zeros(len(features), bool)
    for column in features.T:
        _, kind = np.unique(column, return_inverse=True)
        token = kind[codes]
        seen = []
        for side in (in_toxic, ~in_toxic):
            context = distinct(mix(before[side] + token[side].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))[0]
            seen.append(np.bincount(token[side][context], minlength=kind.max() + 1))
        odds = np.log((seen[0] + 0.5) / (seen[0].sum() + 1)) - np.log((seen[1] + 0.5) / (seen[1].sum() + 1))
        marked |= ((seen[0] >= MARK_CONTEXTS) & (odds >= MARK_ODDS))[kind]
    return marked[codes] & in_toxic


def train_field(slots: np.ndarray, codes: np.ndarray, place: np.ndarray, filled: np.ndarray, tags: np.ndarray,
                passes: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the tags' conditional likelihood with adaptive gradient steps."""
    weights, moves = np.zeros(1 << FEATURE_BITS), np.zeros((2, 2))
    grown_w, grown_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    truth = np.where(filled, tags[place], False).astype(int)
    real_moves = np.zeros((2, 2))
    np.add.at(real_moves, (truth[:, :-1][filled[:, 1:]], truth[:, 1:][filled[:, 1:]]), 1)
    bias = -2.0
    for _ in range(passes):
        each = weights[slots].sum(axis=1) + bias
        found, expected = marginals(each[codes][place], filled, moves)
        error = np.bincount(codes[place[filled]], (truth - found)[filled], len(slots))
        gradient = np.bincount(slots.ravel(), np.repeat(error, slots.shape[1]), len(weights)) - 0.01 * weights
        grown_w += gradient**2
        weights += 0.5 * gradient / np.sqrt(grown_w)
        change = real_moves - expected - 0.01 * moves
        grown_m += change**2
        moves += 0.2 * change / np.sqrt(grown_m)
    return weights, moves - np.array([[0.0, -bias], [0.0, -bias]])


def measures(words: Words, tags: np.ndarray) -> np.ndarray:
    """What a document's score is made of: expected toxic words, their share, and the surest one.

    Only words likelier toxic than not add up, or the slight doubts of a very long text would.
    """
    total = np.bincount(words.row, np.where(tags > 0.5, tags, 0.0), words.rows)
    surest = np.zeros(words.rows)
    np.maximum.at(surest, words.row, tags)
    return np.stack([np.ones(words.rows), np.log1p(total), surest, np.sqrt(total / np.maximum(words.per_row(), 1))], axis=1)


def tag(words: Words, model: Model) -> np.ndarray:
    """Marginal of the toxic tag of each word."""
    tags = np.zeros(len(words.hash))
    if len(tags):
        first, codes = distinct(words.hash)
        each = model.weights[_slots(word_features(words, first))].sum(axis=1)
        place, filled = passages(words)
        for at in range(0, len(place), 4000):
            here, there = place[at: at + 4000], filled[at: at + 4000]
            tags[here[there]] = marginals(each[codes][here], there, model.moves)[0][there]
    return tags


def fit(texts: list[str | None], toxic: np.ndarray, weight: np.ndarray) -> Model:
    """Train the field on one half of a sample and the score on the other. ``weight``: rows that each text stands for."""
    half = np.arange(len(texts)) % 2 == 0
    words = split_words([t for t, h in zip(texts, half) if h], PUNCTUATION)
    model = Model(np.zeros(1 << FEATURE_BITS), np.zeros((2, 2)), np.zeros(4))
    if toxic[half].any() and not toxic[half].all() and len(words.hash):
        first, codes = distinct(words.hash)
        features = word_features(words, first)
        tags = mark_tokens(words, features, codes, toxic[half])
        model = model._replace(**dict(zip(("weights", "moves"), train_field(_slots(features), codes, *passages(words), tags))))
    other = split_words([t for t, h in zip(texts, half) if not h], PUNCTUATION)
    x, y, w = measures(other, tag(other, model)), toxic[~half].astype(float), weight[~half]
    score = np.zeros(4)
    for _ in range(25 if len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ score, -30, 30)))
        curve = (x * (w * p * (1 - p))[:, None]).T @ x + np.eye(4) * 0.1
        score += np.clip(np.linalg.solve(curve, x.T @ (w * (y - p)) - 0.1 * score), -2, 2)
    return model._replace(score=score)


def learn(df: DataFrame, labels: DataFrame, sample_rows: int = 2500, key: str = "doc_id", text: str = "text",
          label: str = "toxic") -> Model:
    """Train on about ``sample_rows`` texts of each label, chosen by a hash of their key.

    A key that ``labels`` has twice counts as toxic if either row says so; null labels
    teach nothing.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("k")).agg((F.max(label) > 0).alias("toxic"))
    known = known.join(df.select(F.col(key).alias("k")).distinct(), "k", "left_semi")
    counts = {bool(r[0]): r[1] for r in known.groupBy("toxic").count().collect()}
    share = {side: min(1.0, sample_rows / max(1, counts.get(side, 0))) for side in (False, True)}
    place = F.pmod(F.xxhash64("k"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = known.where(place < F.when(F.col("toxic"), share[True]).otherwise(share[False]))
    # About two times ``sample_rows`` keys, so that texts stay where they are; repeated keys give one text.
    sample = (df.select(F.col(key).alias("k"), F.col(text).alias("text")).join(F.broadcast(chosen), "k")
              .groupBy("k", "toxic").agg(F.min("text").alias("text")).toArrow().sort_by("k"))
    toxic = np.array(sample["toxic"].to_pylist(), bool)
    return fit([lower_case(t) for t in sample["text"].to_pylist()], toxic, np.where(toxic, 1 / share[True], 1 / share[False]))


def score(df: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``spans`` for every row of ``df``.

    ``spans`` holds start, end (characters of the text as it is, end excluded) and probability of runs of
    words that are likelier toxic than not. Empty and null texts get the score of a
    text without toxic words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            texts = [lower_case(t) for t in batch.column(1).to_pylist()]
            words = split_words(texts, PUNCTUATION)
            tags = tag(words, model)
            scores = 1 / (1 + np.exp(-np.clip(measures(words, tags) @ model.score, -30, 30)))
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            # Characters before each byte of the block, and before each text.
            before = np.concatenate([[0], np.cumsum((np.frombuffer(words.buffer, np.uint8) & 0xC0) != 0x80)])
            first = np.cumsum([0, *(len(t) + 1 for t in texts)])
            last = -2
            for i in np.flatnonzero(tags > 0.5).tolist():
                row = words.row[i]
                start, end = before[words.start[i]] - first[row], before[words.end[i]] - first[row]
                if last == i - 1 and spans[row]:
                    spans[row][-1].update(end=end, probability=max(spans[row][-1]["probability"], tags[i]))
                else:
                    spans[row].append({"start": start, "end": end, "probability": tags[i]})
                last = i
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(spans, kind)], ["key", "score", "spans"])

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, score double, spans array<struct<start:int,end:int,probability:double>>") \
        .withColumnRenamed("key", key)
