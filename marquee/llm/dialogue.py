"""Repair of conversations whose turns are lost, repeated, empty, cut off or out of turn.

A repaired conversation has at most one system turn, then user and assistant turns by
turns. The cheapest edits come from a dynamic programme over four states: what the
conversation so far ends with. Its cost vectors, less their smallest value, take only a
few forms, so tables made once hold the step over every block of ``BLOCK`` turns (the
method of the Four Russians). Blocks are looked up from the last to the first, then
each is expanded from the vector behind it to find the edits in reading order.

Turns are sorted over all tasks, so a long conversation may span many of them. What a
task needs to know of the others is one table entry for each end of its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpointed

#: Costs of the edits, and of leaving a turn that was cut off.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
BLOCK = 4
BLANKS = " \t\n\x0b\f\r"
FAULTS = (None, "blank", "duplicate", "truncated")

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state behind the role that may follow each state, unless that is a system turn.
_FOLLOWS = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Initials of roles; every other role is the last symbol. Cut-off turns have symbols of their own.
_INITIALS = "sua"
_NO_TURN = 2 * (len(_INITIALS) + 1)


def _kept(state: int, symbol: int) -> int | None:
    """The state behind a turn that stays as it is, if it may stand there."""
    role = symbol % 4
    if role == 0:
        return SYSTEM if state == START else None
    return role + 1 if role < 3 and _FOLLOWS[state] == role + 1 else None


def _choices(state: int, symbol: int, after: tuple) -> list[tuple[int, str, int]]:
    """(cost to the end, edit, state behind it) of each way to take in a turn."""
    cut = CUT_OFF if symbol >= 4 else 0
    found = [(DELETE + after[state], "D", state), (REROLE + cut + after[_FOLLOWS[state]], "R", _FOLLOWS[state])]
    kept = _kept(state, symbol)
    return found + ([(cut + after[kept], "K", kept)] if kept is not None else [])


def _before(symbol: int, after: tuple) -> tuple:
    """Cost to the end from each state before a turn, given the costs behind it."""
    costs = [min(_choices(q, symbol, after))[0] for q in range(4)]
    for _ in range(4):
        costs = [min(c, INSERT + costs[_FOLLOWS[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


class Tables(NamedTuple):
    """Steps over blocks; vectors are numbered, and number 0 holds at the end of a conversation."""

    vectors: list[tuple]
    before: np.ndarray
    """[vector behind, block]: the vector before it."""
    state: np.ndarray
    """[vector behind, block, state before]: the state behind it on the chosen path."""

    def edits(self, after: int, symbol: int, state: int) -> tuple[list[tuple[str, str | None]], int]:
        """The cheapest edits at one turn, first by letter among equals, each with its new role."""
        behind, found = self.vectors[after], []
        costs = _before(symbol, behind)
        while True:
            ways = [(edit, to) for cost, edit, to in _choices(state, symbol, behind) if cost == costs[state]]
            if costs[state] == INSERT + costs[_FOLLOWS[state]]:
                ways.append(("I", _FOLLOWS[state]))
            edit, state = min(ways)
            found.append((edit, _ROLES[state] if edit in "IR" else None))
            if edit != "I":
                return found, state

    def expand(self, block: int, after: int, state: int) -> list[list[tuple[str, str | None]]]:
        """The edits at each turn of a block."""
        symbols = [s for s in (block // (_NO_TURN + 1) ** k % (_NO_TURN + 1) for k in range(BLOCK)) if s != _NO_TURN]
        behind = [after]
        for symbol in symbols[:-1]:
            behind.append(int(self.before[behind[-1], _padded([symbol])[0]]))
        out = []
        for symbol, vector in zip(reversed(symbols), reversed(behind)):
            found, state = self.edits(vector, symbol, state)
            out.append(found)
        return out


def _padded(symbols) -> np.ndarray:
    """Numbers of the blocks that hold ``symbols``, the last filled up."""
    full = np.full(-(-len(symbols) // BLOCK) * BLOCK, _NO_TURN)
    full[: len(symbols)] = symbols
    return full.reshape(-1, BLOCK) @ (_NO_TURN + 1) ** np.arange(BLOCK)[::-1]


@lru_cache(1)
def tables() -> Tables:
    """Find all cost vectors, then build the steps over blocks from those over single turns."""
    end = (0, 2 * INSERT, INSERT, 0)
    vectors, steps, at = [end], [], 0
    while at < len(vectors):
        row = []
        for symbol in range(_NO_TURN):
            costs = _before(symbol, vectors[at])
            costs = tuple(c - min(costs) for c in costs)
            if costs not in vectors:
                vectors.append(costs)
            row.append(vectors.index(costs))
        steps.append([*row, at])
        at += 1
    known = Tables(vectors, np.zeros(0), np.zeros(0))
    before = np.array(steps)
    state = np.array([[[known.edits(v, s, q)[1] for q in range(4)] for s in range(_NO_TURN)] + [list(range(4))]
                      for v in range(len(vectors))])
    one_before, one_state = before, state
    v, q = np.arange(len(vectors)), np.arange(4)
    for _ in range(BLOCK - 1):   # one more turn in front of every block
        ahead = [(one_before[before, s], one_state[before, s]) for s in range(_NO_TURN + 1)]
        state = np.concatenate([np.take_along_axis(state, moved, 2) for _, moved in ahead], axis=1)
        before = np.concatenate([vector for vector, _ in ahead], axis=1)
    return Tables(vectors, before, state)


class Part(NamedTuple):
    """The turns of one conversation that lie in one partition."""

    key: object
    rows: slice
    symbols: np.ndarray
    initials: np.ndarray


class Turns:
    """Sorted turns of a partition."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        batches = [b for b in batches if b.num_rows]
        self.table = pa.Table.from_batches(batches).combine_chunks() if batches else None
        if batches:
            number = lambda c: self.table[c].to_numpy()
            self.fault, self.initial, self.times = number("fault"), number("initial"), number("times")
            key = self.table["key"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
            self.cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]

    def part(self, k: int) -> Part:
        rows = slice(self.cuts[k], self.cuts[k + 1])
        fault, initial = self.fault[rows], self.initial[rows]
        stays = (fault == 0) | (fault == 3)
        return Part(self.table["key"][rows.start].as_py(), rows, (initial + 4 * (fault == 3))[stays], initial)

    def __len__(self) -> int:
        return len(self.cuts) - 1 if self.table is not None else 0


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the first and last conversation of a partition: what its turns do to any vector and state."""
    turns, known = Turns(batches), tables()
    for k in sorted({0, len(turns) - 1}) if len(turns) else []:
        part = turns.part(k)
        vector, behind, blocks = np.arange(len(known.vectors)), [], _padded(part.symbols)
        for block in blocks[::-1]:
            behind.append(vector)
            vector = known.before[vector, block]
        state = np.tile(np.arange(4), (len(vector), 1))
        for block, after in zip(blocks, reversed(behind)):
            state = known.state[after[:, None], block, state]
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), turns.table["key"].combine_chunks().slice(part.rows.start, 1),
             pa.array([int(part.initials[-1])], pa.int32()), pa.array([vector.tolist()]), pa.array([state.ravel().tolist()])],
            ["part", "key", "initial", "vector", "state"])


def _surroundings(ends: list) -> dict[tuple[int, object], tuple[int, int, int, bool]]:
    """By partition and conversation: vector behind it, state and initial before it, whether it ends there.

    ``ends`` holds at most two rows for each partition, whatever the number of turns.
    """
    spans: dict[object, list] = {}
    for row in sorted(ends, key=lambda r: r["part"]):
        spans.setdefault(row["key"], []).append(row)
    found = {}
    for key, rows in spans.items():
        behind = [0]
        for row in reversed(rows[1:]):
            behind.append(row["vector"][behind[-1]])
        state, initial = START, -1
        for row, vector in zip(rows, reversed(behind)):
            found[row["part"], key] = vector, state, initial, row is rows[-1]
            state, initial = row["state"][4 * vector + state], row["initial"]
    return found


def _repairs(turns: Turns, around: dict, part_id: int) -> Iterator[tuple]:
    """Edits in order: row (or none), edit, new role, times, fault, illegal neighbours, cost."""
    known = tables()
    expand = lru_cache(50_000)(known.expand)
    for k in range(len(turns)):
        part = turns.part(k)
        after, state, initial, last = around.get((part_id, part.key), (0, START, -1, True))
        blocks, behind = _padded(part.symbols), []
        for block in blocks[::-1]:
            behind.append(after)
            after = known.before[after, block]
        edits = []
        for block, vector in zip(blocks.tolist(), reversed(behind)):
            edits += expand(block, int(vector), int(state))
            state = known.state[vector, block, state]
        edits = iter(edits)
        for row in range(part.rows.start, part.rows.stop):
            fault, now, times = int(turns.fault[row]), int(turns.initial[row]), int(turns.times[row])
            # Legal neighbours are system and user, user and assistant, assistant and user.
            illegal = int(initial >= 0 and (initial, now) not in ((0, 1), (1, 2), (2, 1))) + times - 1
            initial = now
            if fault in (1, 2):
                yield row, "D", None, times, fault, illegal, DELETE * times
                continue
            for edit, role in next(edits):
                if edit == "I":
                    yield None, "I", role, 1, 0, 0, INSERT
                else:
                    cost = DELETE if edit == "D" else REROLE * (edit == "R") + CUT_OFF * (fault == 3)
                    yield row, edit, role, 1, fault, illegal, cost
            if times > 1:
                yield row, "D", None, times - 1, 2, 0, DELETE * (times - 1)
        while last and state in (SYSTEM, USER):
            state = _FOLLOWS[state]
            yield None, "I", _ROLES[state], 1, 0, 0, INSERT
        yield part.rows.stop


def repair(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest repair of each conversation of ``df``, one row for each edit.

    Columns: ``key``, ``at`` (order of the edits), ``turn``, ``edit`` (K keeps a turn, R gives
    it the role user or assistant, D deletes it, I inserts an empty turn), ``role`` and
    ``text`` (new ones where the edit sets them), ``times`` (repeated deletions of the same
    turn), ``fault``, ``illegal`` (wrong neighbours among the turns as given) and ``cost``.

    Blank turns, and turns whose role and text were seen before, go. Turns that do not
    end a sentence may stay at a cost. Equal costs are settled by the first letter that
    differs. Turns without a number come first; those with the same number are ordered
    by role, then by a hash of their text. A null text is blank, a null role is none of the
    three; rows without a key form one conversation.
    """
    given = F.struct(F.isnull("role").alias("r"), "role", F.isnull("text").alias("t"), "text")
    rows = df.select(*(F.col(c).alias(n) for c, n in ((key, "key"), (turn, "turn"), (role, "role"), (text, "text"))))
    rows = rows.select("*", F.xxhash64(given).alias("h1"), F.xxhash64(F.lit(1), given).alias("h2"))
    words = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    initial = F.array_position(F.array(*map(F.lit, _INITIALS)), F.substring("role", 1, 1))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    turns = rows.groupBy("key", "turn", "role", "h1", "h2").agg(
        F.count("*").alias("times"), F.min(words == "").alias("blank"),
        F.min(~F.substring(words, -1, 1).isin(".", "!", "?")).alias("cut_off"))
    first = (turns.groupBy(F.struct("key").alias("k"), F.col("h1").alias("f1"), F.col("h2").alias("f2"))
             .agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"))
    same = (F.struct("key") == F.col("k")) & (F.col("h1") == F.col("f1")) & (F.col("h2") == F.col("f2"))
    coded = turns.join(first, same, "left").select(
        "key", "turn", "role", "h1", "h2", "times",
        F.coalesce(F.when(initial > 0, initial - 1), F.lit(3)).cast("int").alias("initial"),
        F.when(F.col("blank"), 1).when(F.col("first") != place, 2).when(F.col("cut_off"), 3).otherwise(0).alias("fault"))
    order = ["key", "turn", "role", "h1", "h2"]
    ordered = checkpointed(coded.repartitionByRange(*order).sortWithinPartitions(*order).drop("role"))

    kinds = {f.name: f.dataType.simpleString() for f in ordered.schema}
    ends = ordered.mapInArrow(_ends, f"part int, key {kinds['key']}, initial int, vector array<bigint>, state array<bigint>").collect()
    around = _surroundings(ends)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns, part, out, at = Turns(batches), TaskContext.get().partitionId(), [], 0
        here = {k: v for k, v in around.items() if k[0] == part}
        start = 0
        for edit in _repairs(turns, here, part):
            if isinstance(edit, tuple):
                out.append((start, *edit))
                continue
            start = edit
            if len(out) >= 10_000 or edit == turns.table.num_rows:
                of, row, *rest = zip(*out)
                source = turns.table.take(pa.array(row, pa.int64()))
                columns = [turns.table["key"].take(pa.array(of, pa.int64())), pa.array(np.arange(at, at + len(out)) + (part << 40)),
                           source["turn"], source["h1"], source["h2"],
                           *(pa.array(c, t) for c, t in zip(rest, (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())))]
                yield from pa.table(columns, ["key", "at", "turn", "h1", "h2", "edit", "new", "times", "fault", "illegal", "cost"]).to_batches()
                at, out = at + len(out), []

    edits = ordered.mapInArrow(run, f"key {kinds['key']}, at bigint, turn {kinds['turn']}, h1 bigint, h2 bigint, edit string, new string, "
                                    "times bigint, fault bigint, illegal bigint, cost bigint")
    texts = rows.groupBy(F.struct("key").alias("k"), F.col("h1").alias("f1"), F.col("h2").alias("f2")).agg(
        F.first("role").alias("role"), F.first("text").alias("text"))
    fault = F.get(F.array(*map(F.lit, FAULTS)), F.col("fault").cast("int"))
    return edits.join(texts, same, "left").select(
        F.col("key").alias(key), "at", F.col("turn").alias(turn), "edit", F.coalesce("new", "role").alias(role),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias(text), "times", fault.alias("fault"), "illegal", "cost")


def summaries(edits: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation that ``repair`` edited: its faults, cost, ``audit`` (all edits in
    order) and ``repaired`` (its lines of role and text).

    ``gaps`` counts the numbers that no turn has between the smallest and the largest. The
    repaired text of a conversation is one string, so it must fit into one.
    """
    steps = F.array_sort(F.collect_list(F.struct(
        "at", F.col(turn).alias("turn"), F.expr("repeat(edit, int(times))").alias("edits"),
        F.when(F.col("edit") != "D", F.concat_ws(":", role, text)).alias("line"))))
    count = lambda name: F.sum(F.when(F.col("fault") == name, F.col("times")).otherwise(0)).alias(name)
    found = edits.groupBy(key).agg(*map(count, FAULTS[1:]), F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                   F.min(turn).alias("low"), F.max(turn).alias("high"), steps.alias("steps"))
    different = F.size(F.array_distinct(F.array_compact("steps.turn")))
    return found.select(key, F.coalesce(F.col("high") - F.col("low") + 1 - different, F.lit(0)).cast("long").alias("gaps"), *FAULTS[1:],
                        "illegal", "cost", F.array_join("steps.edits", "").alias("audit"), F.array_join("steps.line", "\n").alias("repaired"))
