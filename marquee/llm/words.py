"""Words of whole texts as numpy arrays, for operators that run inside Arrow tasks.

A batch of documents is cut into blocks of a few megabytes of text, so the
arrays stay small however many rows or how long texts a batch holds. Words are
found and hashed with array operations over the bytes of a block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 500_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NEWLINE = np.arange(256) == 10
#: Everything but ASCII letters, ASCII digits and bytes of non-ASCII characters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """The words of a block: byte positions in ``buffer``, row of the block, hash."""

    buffer: bytes
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    rows: int

    def text(self, i: int) -> str:
        return self.buffer[self.start[i]:self.end[i]].decode("utf-8", "replace")

    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0], _powers[1]


def split_words(texts: Sequence[str | None], separators: np.ndarray = SPACE, lower: bool = True) -> Words:
    """Words of ``texts``, with A-Z lower-cased if ``lower``; a null text has none."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    buffer = b"\n".join(parts) + b"\n"
    if lower:
        buffer = buffer.translate(_LOWER)
    data = np.frombuffer(buffer, np.uint8)
    inside = ~separators[data]
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0))
    start, end = edges[0::2], edges[1::2]
    limits = np.cumsum([len(p) + 1 for p in parts]) if parts else np.zeros(0, np.int64)
    row = np.searchsorted(limits, start, side="right")
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    values = _BYTE_VALUE[data]
    values *= power[: len(data)]
    np.cumsum(values, out=total[1:])
    return Words(buffer, start, end, row, mix((total[end] - total[start]) * inverse[start]), len(parts))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of every run of ``size`` words that lies within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.hash[k: k + n]
    whole = words.row[:n] == words.row[size - 1:]
    return mix(total)[whole], words.row[:n][whole]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position of each distinct hash, and for each hash its distinct number."""
    import pandas as pd

    codes, _ = pd.factorize(hashes)
    if not len(codes):
        return np.zeros(0, np.int64), codes
    highest = np.maximum.accumulate(codes)
    return np.flatnonzero(np.r_[True, codes[1:] > highest[:-1]]), codes


def blocks(batches: Iterator[pa.RecordBatch], text: int, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
