"""Columns filled by calls to models that the user supplies, each call made once.

A step fills one column from others. Its answers go to a log of their own, so the
log says which calls are still to be made: a failed call, and whatever needs its
answer, waits for the next run, and nothing else is asked again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from marquee.sources.answers import AnswerLog

CALL_ROWS = 64


class Step(NamedTuple):
    """Fills ``column`` (of Spark type ``kind``) with ``ask(*lists of the columns in needs)``.

    ``ask`` returns one answer for each row, None where it failed; an answer that
    ``accept`` turns down counts as failed. A row with a null in ``needs`` is not asked about.
    """

    column: str
    needs: tuple[str, ...]
    ask: Callable[..., Sequence]
    kind: str
    accept: Callable[[object], bool] = lambda answer: True


def answers(step: Step, rows: list[tuple]) -> list:
    """One answer for each row. If a call for many rows breaks, each row is asked about alone."""
    def asked(part: list[tuple]) -> list:
        found = list(step.ask(*map(list, zip(*part))))
        if len(found) != len(part):
            raise ValueError("the model returned a different number of answers")
        return found

    def alone(row: tuple):
        try:
            return asked([row])[0]
        except Exception:
            return None

    try:
        found = asked(rows)
    except Exception:
        found = [alone(row) for row in rows]
    return [a if a is not None and step.accept(a) else None for a in found]


def call(df: DataFrame, key: str, step: Step) -> DataFrame:
    """``key`` and the step's column for the rows of ``df`` that got an answer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CALL_ROWS):
                part = batch.slice(at, CALL_ROWS)
                found = answers(step, list(zip(*(c.to_pylist() for c in part.columns[1:]))))
                good = [i for i, a in enumerate(found) if a is not None]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(good, pa.int64())), pa.array([found[i] for i in good], kind)], [key, step.column])

    schema = f"{key} {df.schema[key].dataType.simpleString()}, {step.column} {step.kind}"
    kind = to_arrow_type(df.sparkSession.createDataFrame([], schema).schema[step.column].dataType)
    return df.select(key, *step.needs).mapInArrow(run, schema)


def fill(spark: SparkSession, rows: DataFrame, key: str, steps: Sequence[Step], folder: str) -> DataFrame:
    """``rows`` with the column of each step, in order; later steps may need earlier columns.

    ``rows`` holds each ``key`` once. Answers are kept under ``folder``, by key.
    """
    for step in steps:
        schema = f"{key} {rows.schema[key].dataType.simpleString()}, {step.column} {step.kind}"
        log = AnswerLog(spark, f"{folder}/{step.column}", schema, [key])
        known = log.ask(rows.dropna(subset=list(step.needs)), lambda pending, step=step: call(pending, key, step))
        rows = rows.join(known, key, "left")
    return rows


class DeterministicTestModels:
    """Stands in for real models in tests: its answers are digests of what it was asked.

    A text that contains ``fail_when`` fails. A set of real models has the same methods, each for a
    list of texts at a time, and must be picklable.
    """

    def __init__(self, fail_when: str | None = None):
        self.fail_when = fail_when

    def _digest(self, task: str, *asked: str) -> bytes | None:
        if self.fail_when is not None and any(self.fail_when in a for a in asked):
            return None
        return hashlib.sha256("\0".join((task, *asked)).encode("utf-8", "replace")).digest()

    def _text(self, task: str, *asked: str) -> str | None:
        digest = self._digest(task, *asked)
        return digest and f"{task} {digest.hex()[:16]}"

    def translate(self, texts: list[str], languages: list[str]) -> list[str | None]:
        return [self._text("translation", t, lang) for t, lang in zip(texts, languages)]

    def summarize(self, texts: list[str]) -> list[str | None]:
        return [self._text("summary", t) for t in texts]

    def answer(self, texts: list[str], questions: list[str]) -> list[str | None]:
        return [self._text("answer", t, q) for t, q in zip(texts, questions)]

    def sentiment(self, texts: list[str]) -> list[float | None]:
        return [d and d[0] / 127.5 - 1 for d in (self._digest("sentiment", t) for t in texts)]

    def embed(self, texts: list[str]) -> list[list[float] | None]:
        return [d and [(d[i % 32] - 127.5) / 2048 for i in range(768)] for d in (self._digest("embedding", t) for t in texts)]


def is_sentiment(value: object) -> bool:
    return -1 <= value <= 1


def is_embedding(value: Sequence) -> bool:
    return len(value) == 768 and all(x is not None and math.isfinite(x) for x in value)
