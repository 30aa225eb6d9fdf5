"""Repairing the structure of conversations at the least cost.

A sound conversation has pairs of a user's and an assistant's turn, after a
system turn at most.  Rows can be kept, given another role or deleted, and empty
turns inserted; the cheapest edits that give a sound conversation are applied.

All rows of a conversation stream through one task, sorted, and are never held
together.  They pass twice: first backwards and without their texts, while the
least costs of what follows are carried from row to row and one byte a row says
what to do in each state; then forwards, when those bytes are read from their end
and the edits applied.  The bytes of giant conversations are spilled.  Of equally
cheap edits this gives the list that is first in the alphabet, as each step
takes the first letter that still leads to the least cost.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
LETTERS = sorted((KEEP, REROLE, DELETE, INSERT))
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a truncated turn costs that isn't deleted.
TRUNCATED_COST = 5

#: Where a conversation stands after some turns; it may end at START and ANSWERED.
START, INSTRUCTED, ASKED, ANSWERED = range(4)
MAY_END = (START, ANSWERED)
#: The role that a new or changed turn gets in each state, and the state after it.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (ASKED, ASKED, ANSWERED, ASKED)
SOUND_NEIGHBOURS = {"su", "ua", "au"}

BLANKS = " \t\n\x0b\f\r"
#: Bytes of edits held in memory; further ones of the same conversation go to disk.
SPILL_BYTES = 1 << 22
#: Rows and characters of a batch of repaired turns.
BATCH_ROWS, BATCH_CHARS = 5_000, 1 << 23

ONLY_ID, BACKWARD, FORWARD = range(3)


class Turn(NamedTuple):
    """A turn after the repair; deleted ones are still listed."""

    edit: str
    turn: int | None
    role: str
    text: str


def _after(costs: tuple[int, ...], options: Callable[[int], dict[str, int]]) -> tuple[tuple[int, ...], int]:
    """The least cost from each state, and a byte with the first letter that leads to it in each."""
    found = [options(state) for state in range(4)]
    least = [min(ways.values(), default=1 << 40) for ways in found]
    for _ in range(3):  # inserts lead on to another state; three in a row reach every one
        least = [min(least[s], COSTS[INSERT] + least[NEXT_STATE[s]]) for s in range(4)]
    choices = 0
    for state, ways in enumerate(found):
        ways = ways | {INSERT: COSTS[INSERT] + least[NEXT_STATE[state]]}
        letter = next(n for n, name in enumerate(LETTERS) if ways.get(name) == least[state])
        choices |= letter << 2 * state
    return tuple(least), choices


@cache
def before_row(costs: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """The least costs from before a row, given those from after it, and what to do with the row."""

    def options(state: int) -> dict[str, int]:
        ways = {DELETE: COSTS[DELETE] + costs[state]}
        if fault in (None, "truncated"):
            extra = TRUNCATED_COST if fault else 0
            ways[REROLE] = COSTS[REROLE] + extra + costs[NEXT_STATE[state]]
            if initial == NEXT_ROLE[state][0]:
                ways[KEEP] = extra + costs[NEXT_STATE[state]]
            elif initial == "s" and state == START:
                ways[KEEP] = extra + costs[INSTRUCTED]
        return ways

    return _after(costs, options)


#: After the last row only inserts are left; where none is needed, the letter isn't read.
AT_END = tuple(0 if s in MAY_END else COSTS[INSERT] * (1 if s == ASKED else 2) for s in range(4))


class Edits:
    """The edits of one conversation: collected from its last row to its first, applied from the first."""

    def __init__(self):
        self._costs, self._base = AT_END, 0
        # Spark's own folders for spilled data; the file has no name there and goes with the task.
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        self._bytes = SpooledTemporaryFile(SPILL_BYTES, dir=folder if os.path.isdir(folder) else None)
        self._left, self._block, self._state = 0, b"", START

    def look_back(self, initial: str, fault: str | None) -> None:
        costs, choices = before_row(self._costs, initial, fault)
        low = min(costs)  # only differences matter, so few cases are ever worked out
        self._base += low
        self._costs = tuple(cost - low for cost in costs)
        self._bytes.write(bytes((choices,)))
        self._left += 1

    @property
    def cost(self) -> int:
        return self._base + self._costs[START]

    def apply(self, turn: int | None, role: str, text: str) -> Iterator[Turn]:
        """The next row, after the turns to be inserted before it."""
        choices = self._read()
        while True:
            letter, state = LETTERS[choices >> 2 * self._state & 3], self._state
            if letter == INSERT:
                yield self._inserted()
                continue
            if letter == KEEP and role[:1] == "s":
                self._state = INSTRUCTED
            elif letter != DELETE:
                self._state = NEXT_STATE[state]
            yield Turn(letter, turn, NEXT_ROLE[state] if letter == REROLE else role, text)
            return

    def finish(self) -> Iterator[Turn]:
        while self._state not in MAY_END:
            yield self._inserted()
        self._bytes.close()

    def _inserted(self) -> Turn:
        role, self._state = NEXT_ROLE[self._state], NEXT_STATE[self._state]
        return Turn(INSERT, None, role, "")

    def _read(self) -> int:
        """The byte before the last one read."""
        if not self._block:
            start = max(0, self._left - SPILL_BYTES)
            self._bytes.seek(start)
            self._block = self._bytes.read(self._left - start)
            self._left = start
            self._at = len(self._block)
        self._at -= 1
        choices = self._block[self._at]
        if not self._at:
            self._block = b""
        return choices


def _sweeps(conversations: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Each conversation's rows in one partition: backwards without texts, then forwards."""
    rows = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")), F.lit(True).alias("present"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id", F.lit(False).alias("present")), allowMissingColumns=True)
    in_order = [F.asc_nulls_first("turn"), "role", "text"]
    stripped = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(stripped == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated"))
    placed = (rows.repartition("conv_id")
              .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*in_order)))
              .withColumn("copy", F.row_number().over(
                  Window.partitionBy("conv_id", "role", "text").orderBy("place")))
              .withColumn("fault", fault))
    one = lambda sweep, place, text: F.struct(
        F.lit(sweep).alias("sweep"), place.alias("place"), text.alias("text"))
    sweeps = F.when(F.col("present"), F.array(
        one(BACKWARD, -F.col("place"), F.lit("")), one(FORWARD, F.col("place"), F.col("text")),
    )).otherwise(F.array(one(ONLY_ID, F.lit(0), F.lit(""))))
    return (placed.select("conv_id", "turn", "role", "fault", F.explode(sweeps).alias("s"))
            .select("conv_id", "s.sweep", "s.place", "turn", "role", "fault", "s.text")
            .sortWithinPartitions("conv_id", "sweep", "place"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1_000):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 1_000).columns))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation after its cheapest repair.

    Rows are taken by ``turn``, nulls first, then by role and text.  A blank turn
    (nothing but white space) or a repeated one (role and text seen earlier in the
    conversation) is always deleted; one that doesn't end in ``.``, ``!`` or ``?``
    is truncated and costs extra unless deleted.  Missing roles and texts count as
    empty; rows without ``conv_id`` are one conversation; other columns are not read.

    Returns ``conv_id``, ``place`` (1, 2, ... in the repaired conversation),
    ``edit`` (K for kept, R for a changed role, I for inserted), ``turn`` (null
    for inserted turns), ``role`` and ``text``.  A conversation of which nothing
    is left has no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                        ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def turns(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, key=lambda row: row[0]):
            place = 0
            for step in _repaired(conversation, Edits()):
                if step.edit != DELETE:
                    place += 1
                    yield conv_id, place, *step

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, chars = [], 0
        for row in turns(_rows(batches)):
            ready.append(row)
            chars += len(row[-1])
            if len(ready) >= BATCH_ROWS or chars >= BATCH_CHARS:
                yield _batch(ready, schema)
                ready, chars = [], 0
        yield _batch(ready, schema)

    return _sweeps(conversations, None).mapInArrow(
        repair, "conv_id long, place long, edit string, turn long, role string, text string")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _repaired(conversation: Iterable[tuple], edits: Edits) -> Iterator[Turn]:
    for _, sweep, _, turn, role, fault, text in conversation:
        if sweep == BACKWARD:
            edits.look_back(role[:1], fault)
        elif sweep == FORWARD:
            yield from edits.apply(turn, role, text)
    yield from edits.finish()


class _Tally:
    """What is wrong with the rows of one conversation, from its forward sweep."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.distinct, self.first, self.last, self._before = 0, 0, None, None, None

    def watch(self, conversation: Iterable[tuple]) -> Iterator[tuple]:
        for row in conversation:
            _, sweep, _, turn, role, fault, _ = row
            if sweep == FORWARD:
                if fault:
                    self.faults[fault] += 1
                if self._before is not None and self._before + role[:1] not in SOUND_NEIGHBOURS:
                    self.illegal += 1
                self._before = role[:1]
                if turn is not None and turn != self.last:
                    self.distinct += 1
                    self.first = turn if self.first is None else self.first
                    self.last = turn
            yield row

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.distinct if self.distinct else 0


def audit_conversations(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what is wrong with it and how it is repaired.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault,
    ``illegal`` neighbouring roles that may not follow each other.  ``cost`` is
    that of the repair, ``audit`` its edits as letters (D for deleted, the others
    as in ``repair_conversations``, which also defines the faults) and
    ``repaired_sha256`` a hash of the repaired turns, ``role:text`` joined by new
    lines.  Conversations named by ``conv_id`` in ``ids`` are reported even if
    they have no rows; repeats there don't matter.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in counts),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = []
        for conv_id, conversation in groupby(_rows(batches), key=lambda row: row[0]):
            tally, edits, letters, digest, joint = _Tally(), Edits(), bytearray(), hashlib.sha256(), ""
            for step in _repaired(tally.watch(conversation), edits):
                letters += step.edit.encode()
                if step.edit != DELETE:
                    digest.update(f"{joint}{step.role}:{step.text}".encode("utf-8", "surrogatepass"))
                    joint = "\n"
            ready.append((conv_id, tally.gaps, *tally.faults.values(), tally.illegal, edits.cost,
                          letters.decode(), digest.hexdigest()))
            if len(ready) >= BATCH_ROWS:
                yield _batch(ready, schema)
                ready = []
        yield _batch(ready, schema)

    return _sweeps(conversations, ids).mapInArrow(
        audit, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
               "cost long, audit string, repaired_sha256 string")
