"""Language identification by piece probabilities, summed over all segmentations.

Each language has a unigram distribution over the pieces of a fixed public
vocabulary. The probability of a word is the sum over every way to cut it into
pieces, found by a forward pass over its letters; expectation maximisation fits
the piece probabilities from word counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.pieces import MARK, _processor
from marquee.llm.words import _power_tables, blocks, distinct, split_words

UNDETERMINED = "und"
#: Longer words are cut into parts of this many letters.
PART_LETTERS = 32
UNKNOWN_LETTER = 1e-8
#: Share of probability that is spread evenly over all pieces.
EVEN_SHARE = 0.01


class Model(NamedTuple):
    languages: list[str]
    hashes: np.ndarray
    """Sorted hashes of the pieces."""
    longest: int
    probability: np.ndarray
    """A row for each piece and a column for each language."""


class Lattice:
    """Where pieces of the vocabulary lie in a list of words, longest word first."""

    def __init__(self, words: list[str], hashes: np.ndarray, longest: int):
        self.owner, parts = [], []
        for i, word in enumerate(words):
            marked = MARK + word
            for at in range(0, len(marked), PART_LETTERS):
                parts.append(marked[at: at + PART_LETTERS])
                self.owner.append(i)
        order = sorted(range(len(parts)), key=lambda i: -len(parts[i]))
        parts, self.owner, self.words = [parts[i] for i in order], np.array(self.owner)[order], len(words)
        self.size = np.array([len(p) for p in parts])
        self.start = np.cumsum(self.size) - self.size
        self.longest = longest
        total = _prefix("".join(parts))
        self.piece = []
        inverse = _power_tables(len(total))[1]
        common = np.zeros(1 << 20, bool)
        common[(hashes >> np.uint64(44)).astype(np.int64)] = True
        for length in range(1, longest + 1):
            h = (total[length:] - total[:-length]) * inverse[: max(0, len(total) - length)]
            piece = np.full(len(h), len(hashes), np.int32)
            maybe = np.flatnonzero(common[(h >> np.uint64(44)).astype(np.int64)])
            place = np.minimum(np.searchsorted(hashes, h[maybe]), len(hashes) - 1)
            same = hashes[place] == h[maybe]
            piece[maybe[same]] = place[same]
            self.piece.append(piece)

    def steps(self) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """(letters before, letters after, parts that are long enough, their pieces) in reading order."""
        for end in range(1, int(self.size[0]) + 1 if len(self.size) else 0):
            live = int(np.searchsorted(-self.size, -end, side="right"))
            for length in range(1, min(end, self.longest) + 1):
                yield end - length, end, live, self.piece[length - 1][self.start[:live] + end - length]

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """Probability of each part's first letters, by part, number of letters and language."""
        before = np.zeros((int(self.size[0]) + 1 if len(self.size) else 1, len(self.size), probability.shape[1]))
        before[0] = 1.0
        for a, b, live, piece in self.steps():
            if b - a == 1:
                before[b, :live] += before[a, :live] * np.where(
                    (piece < len(probability) - 1)[:, None], probability[piece], UNKNOWN_LETTER)
            else:
                known = np.flatnonzero(piece < len(probability) - 1)
                before[b, known] += before[a, known] * probability[piece[known]]
        return before

    def log_probability(self, probability: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability in each language."""
        table = np.vstack([probability, np.zeros(probability.shape[1])])
        whole = np.log(self.forward(table)[self.size, np.arange(len(self.size))])
        return np.stack([np.bincount(self.owner, w, self.words) for w in whole.T], axis=1)

    def expected_counts(self, probability: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of words that occur ``counts`` times."""
        table = np.vstack([probability, np.zeros(probability.shape[1])])
        before = self.forward(table)
        whole = before[self.size, np.arange(len(self.size))]
        after = np.zeros_like(before)
        after[self.size, np.arange(len(self.size))] = counts[self.owner] / whole
        used = np.zeros_like(table)
        for a, b, live, piece in reversed(list(self.steps())):
            p = table[piece] if b - a > 1 else np.where((piece < len(probability))[:, None], table[piece], UNKNOWN_LETTER)
            flow = after[b, :live] * p
            after[a, :live] += flow
            for k in range(used.shape[1]):
                used[:, k] += np.bincount(piece, flow[:, k] * before[a, :live, k], len(table))
        return used[:-1]


def _prefix(text: str) -> np.ndarray:
    letters = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    values = letters * np.uint64(0xD6E8FEB86659FD93) ^ (letters << np.uint64(17))
    total = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(values * _power_tables(len(letters) + 1)[0][: len(letters)], out=total[1:])
    return total


def _letters(text: str) -> F.Column:
    """Lower-case runs of letters with their marks, separated by blanks. Marks without a letter are left out."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"^\p{M}+|[^\p{L}\p{M}]+\p{M}*", " "))


def has_letters(text: str = "text") -> F.Column:
    return _letters(text) != ""


def learn(df: DataFrame, vocabulary: bytes, text: str = "text", language: str = "lang",
          sample_rows: int = 2000, sample_words: int = 20_000, passes: int = 4) -> Model:
    """Fit the languages of ``df`` on a bounded sample of its labelled rows.

    About ``sample_rows`` texts of each language are taken by the hash of their text, and
    their ``sample_words`` most frequent words reach the driver. Rows without text
    or language teach nothing.
    """
    sp = _processor(vocabulary)
    pieces = {sp.id_to_piece(i) for i in range(sp.get_piece_size())
              if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
    pieces = sorted(p for p in pieces if p == p.lower() and (p.removeprefix(MARK).isalpha() or p == MARK))
    hashes = np.array([_prefix(p)[-1] for p in pieces], np.uint64)
    order = np.argsort(hashes)

    labelled = df.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("h"))
    share = F.lit(0.0)
    for name, n in labelled.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == name, sample_rows / n).otherwise(share)
    sample = labelled.where(F.pmod("h", F.lit(1 << 40)) / F.lit(float(1 << 40)) < share)
    words = (sample.select("lang", F.explode(F.split(_letters("text"), " ")).alias("word")).where("word <> ''")
             .groupBy("lang", "word").count())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    rows = words.withColumn("rank", rank).where(F.col("rank") <= sample_words).select("lang", "word", "count").toArrow().to_pylist()
    languages = sorted({r["lang"] for r in rows})
    known = {w: i for i, w in enumerate(sorted({r["word"] for r in rows}))}
    counts = np.zeros((len(known), len(languages)))
    for r in rows:
        counts[known[r["word"]], languages.index(r["lang"])] = r["count"]
    longest = max(map(len, pieces))
    probability = np.full((len(pieces), len(languages)), 1.0 / len(pieces))
    if languages:
        lattice = Lattice(list(known), hashes[order], longest)
        for _ in range(passes):
            used = lattice.expected_counts(probability, counts)
            probability = (1 - EVEN_SHARE) * used / used.sum(axis=0) + EVEN_SHARE / len(pieces)
    return Model(languages, hashes[order], longest, probability)


class WordScores:
    """Log-probabilities of words, remembered across blocks up to a fixed number of words."""

    size, part = 400_000, 20_000

    def __init__(self, model: Model):
        self.model = model
        self.hashes, self.scores = np.zeros(0, np.uint64), np.zeros((0, len(model.languages)))

    def __call__(self, hashes: np.ndarray, text) -> np.ndarray:
        """Scores of words given by distinct hashes; ``text`` maps a place in ``hashes`` to its word."""
        place = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == hashes[inside]
        out = np.empty((len(hashes), len(self.model.languages)))
        out[known] = self.scores[place[known]]
        new = np.flatnonzero(~known)
        for at in range(0, len(new), self.part):
            here = new[at: at + self.part]
            out[here] = Lattice([text(i) for i in here], self.model.hashes, self.model.longest).log_probability(self.model.probability)
        if len(new):
            full = len(self.hashes) + len(new) > self.size
            self.hashes = hashes if full else np.concatenate([self.hashes, hashes[new]])
            self.scores = out if full else np.concatenate([self.scores, out[new]])
            order = np.argsort(self.hashes)
            self.hashes, self.scores = self.hashes[order], self.scores[order]
        return out


def prediction(model: Model, text: str = "text") -> Column:
    """A struct of ``lang_pred`` and ``score`` for each row; see ``identify``."""
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(model)
        for batch in texts:
            names, sure = [], []
            for block in blocks(iter([pa.RecordBatch.from_arrays([batch], ["text"])]), 0):
                words = split_words(block.column(0).to_pylist())
                first, number = distinct(words.hash)
                best, score = np.full(block.num_rows, -1), np.zeros(block.num_rows)
                if len(first) and model.languages:
                    each = scores(words.hash[first], lambda i: words.text(first[i]))[number]
                    total = np.stack([np.bincount(words.row, x, block.num_rows) for x in each.T], axis=1)
                    has_words = words.per_row() > 0
                    odds = np.exp(total - total.max(axis=1, keepdims=True))
                    best[has_words] = odds.argmax(axis=1)[has_words]
                    score[has_words] = (1 / odds.sum(axis=1))[has_words]
                names += [model.languages[i] if i >= 0 else UNDETERMINED for i in best]
                sure += score.tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure, pa.float64())], ["lang_pred", "score"])

    return predict(_letters(text))


def identify(df: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` for every row of ``df``.

    ``score`` is the probability of the language, given the text and languages that
    are equally likely beforehand; ties go to the first language by name. A text
    without letters, or a model without languages, gives ``und`` and score 0.
    """
    return df.select(F.col(key), prediction(model, text).alias("found")).select(key, "found.lang_pred", "found.score")
