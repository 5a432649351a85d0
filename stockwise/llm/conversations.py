"""Repair of chat conversations whose turns are damaged or out of order.

A sound conversation is empty, or has an optional system turn followed by
pairs of a user and an assistant turn.  Turns can be kept, given to the other
speaker, deleted or inserted, each at a price; the cheapest list of edits is
found by depth-first branch and bound.  Its search keeps an explicit stack,
skips prefixes whose cost plus a lower bound for the remaining turns exceeds
the best repair so far, and records the best prefix for every point that it
reaches, so worse ones stop there.  The bounds are tight, so the first repair
found is rarely bettered; the search ends when the stack is empty, which
proves it optimal, also among lists of equal cost.

A task reads one conversation after another as sorted rows and searches
``STRETCH`` turns at a time, from every ending that the turns before can have,
so a conversation of any length takes little memory.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5

#: What the repaired conversation ends with so far, and what each speaker's turn leads to from there.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {
    NOTHING: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
COMPLETE = (NOTHING, ASSISTANT)
STRETCH = 256

_BLANKS = " \t\n\x0b\f\r"


def _least_costs(turns: str, ends: tuple[int, ...]) -> list[list[float]]:
    """For every suffix of ``turns`` and every ending before it, the least that the suffix can cost."""
    bounds = [[0 if last in ends else math.inf for last in _FOLLOWS]]
    for turn in ["", *reversed(turns)]:
        later = bounds[-1]
        costs = list(later)
        if turn:
            costs = [DELETE + cost for cost in later]
            if turn != "x":
                kept = UNFINISHED if turn.isupper() else 0
                for last, follows in _FOLLOWS.items():
                    for role, ending in follows.items():
                        if role == turn.lower() or role != "s":
                            costs[last] = min(costs[last], kept + (role != turn.lower()) * RELABEL + later[ending])
        for last in (USER, NOTHING, SYSTEM, ASSISTANT, USER):
            costs[last] = min([costs[last], *(INSERT + costs[e] for r, e in _FOLLOWS[last].items() if r != "s")])
        bounds.append(costs)
    return bounds[:0:-1]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, start: int = NOTHING, ends: tuple[int, ...] = COMPLETE) -> tuple[int, str, int] | None:
    """Cost, edits and ending of the cheapest repair of ``turns``, or None if there is none.

    A turn is the initial of its role, upper-case if its text breaks off, or
    ``x`` if it must go.  Edits are D(elete), I(nsert), K(eep) and R(elabel)
    in order; of equally cheap lists the first in ASCII order wins.
    """
    least = _least_costs(turns, ends)
    best = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        i, last, cost, edits = stack.pop()
        bound = cost + least[i][last]
        if bound == math.inf or best and (bound, edits) > (best[0], best[1][: len(edits)]):
            continue
        if (i, last) in reached and reached[i, last] <= (cost, edits):
            continue
        reached[i, last] = cost, edits
        if i == len(turns) and last in ends and (best is None or (cost, edits) < best[:2]):
            best = cost, edits, last
        follows = _FOLLOWS[last]
        after = [(i, follows[r], cost + INSERT, edits + "I") for r in "ua" if r in follows]
        if i < len(turns):
            after.append((i + 1, last, cost + DELETE, edits + "D"))
            if turns[i] != "x":
                kept = cost + (UNFINISHED if turns[i].isupper() else 0)
                after += [(i + 1, follows[r], kept + RELABEL, edits + "R") for r in "ua" if r in follows]
                if turns[i].lower() in follows:
                    after.append((i + 1, follows[turns[i].lower()], kept, edits + "K"))
        stack += sorted(after, key=lambda node: (node[2] + least[node[0]][node[1]], node[3]), reverse=True)
    return best


def _edited(turns: Iterator[tuple], edits: str, last: int) -> Iterator[tuple]:
    """``turn, role, text, edit`` of the turns that remain after ``edits``; ``turns`` are ``turn, role, text``."""
    for edit in edits:
        turn, role, text = (None, None, b"") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == USER else "user"
        last = _FOLLOWS[last][role[:1]]
        yield turn, role, text, edit


class _Repair:
    """The repair of one conversation, fed turn by turn."""

    def __init__(self):
        self.ways = {NOTHING: (0, "", hashlib.sha256())}
        self.codes, self.turns = [], []
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.distinct = 0
        self.first = self.turn = self.initial = None

    def add(self, turn: int | None, role: str, text: bytes, fault: str | None) -> None:
        if len(self.codes) == STRETCH:
            self._advance((NOTHING, SYSTEM, USER, ASSISTANT))
        initial = role[:1]
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.distinct = turn, self.distinct + 1
        code = initial if initial in ("s", "u", "a") else "o"
        if fault:
            self.counts[fault] += 1
            code = code.upper() if fault == "truncated" else "x"
        self.codes.append(code)
        self.turns.append((turn, role, text))

    def _advance(self, ends: tuple[int, ...]) -> None:
        """Continue every way to repair the turns so far through the current stretch, and keep the best per ending."""
        best: dict[int, tuple] = {}
        for start, (cost, edits, _) in self.ways.items():
            for end in ends:
                found = cheapest_edits("".join(self.codes), start, (end,))
                if found:
                    way = (cost + found[0], edits + found[1], start, found[1])
                    best[end] = min(best.get(end, way), way)
        if ends == COMPLETE:
            end = min(best, key=lambda e: best[e][:2])
            best = {end: best[end]}
        ways = {}
        for end, (cost, edits, start, added) in best.items():
            digest = self.ways[start][2].copy()
            separator = b"" if start == NOTHING else b"\n"
            for _, role, text, _ in _edited(iter(self.turns), added, start):
                digest.update(separator + role.encode() + b":" + text)
                separator = b"\n"
            ways[end] = cost, edits, digest
        self.ways = ways
        self.codes, self.turns = [], []

    def result(self) -> tuple:
        self._advance(COMPLETE)
        ((cost, edits, digest),) = self.ways.values()
        gaps = self.turn - self.first + 1 - self.distinct if self.distinct else 0
        return gaps, *self.counts.values(), self.illegal, cost, edits, digest.hexdigest()


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns of whole conversations together and in order, with the first fault of each."""
    trimmed = F.rtrim("text", F.lit(_BLANKS))
    key = ["conv_id", "role", "text"]
    seen = F.row_number().over(Window.partitionBy(*key).orderBy("turn"))
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.col("_nth") > 1, "duplicate")
        .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated")
    )
    return (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .withColumn("_nth", seen)
        .sortWithinPartitions("conv_id", "turn", "role", "text", "_nth")
        .select("conv_id", "turn", "role", F.col("text").cast("binary").alias("text"), fault.alias("fault"))
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 5000)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)


_REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string, repaired_sha256 string"
)


def _diagnose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reports() -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), key=itemgetter(0)):
            repair = _Repair()
            for _, turn, role, text, fault in turns:
                repair.add(turn, role, text, fault)
            yield conv_id, *repair.result()

    long, text = pa.int64(), pa.string()
    return _batches(reports(), pa.schema(
        [(c, long) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        + [("edits", text), ("repaired_sha256", text)]
    ))


def diagnose_conversations(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id`` and ``turn`` (integers), ``role`` and ``text``;
    other columns are not read.  Turns stand by number, null first, and at the
    same number by role and text.  Returns per conversation:

    * ``gaps``: numbers missing between the first and the last turn;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no
      text, role and text seen before, no closing ``.``, ``!`` or ``?``;
    * ``illegal``: neighbours that no sound conversation has;
    * ``cost`` and ``edits`` of the cheapest repair (see ``cheapest_edits``);
    * ``repaired_sha256`` of its turns as ``role:text`` lines.

    A null role is an unknown speaker, a null text is blank, and rows without
    ``conv_id`` are one conversation.  The digest of a conversation can only
    be taken in order, so its turns pass through one task, as a stream.
    """
    return _in_order(turns).mapInArrow(_diagnose, f"conv_id long, {_REPORT}")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def repaired() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)):
            edits = next(rows)[4].decode()
            turns = ((turn, role, text) for _, _, turn, role, text in rows)
            for place, row in enumerate(_edited(turns, edits, NOTHING)):
                yield conv_id, place, *row

    return _batches(repaired(), pa.schema([
        ("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()),
        ("role", pa.string()), ("text", pa.string()), ("edit", pa.string()),
    ]))


def repair_conversations(turns: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """The turns of every conversation after the repair that ``diagnose_conversations`` found.

    Returns ``conv_id``, ``place`` (from 0), the original ``turn`` (null if
    inserted), ``role``, ``text`` and the ``edit`` that the turn went through.
    """
    text = F.coalesce("text", F.lit(""))
    edits = diagnosed.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
                             F.lit("").alias("role"), F.col("edits").alias("text"))
    rows = turns.select("conv_id", F.lit(1).alias("part"), "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    return (
        edits.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
        .withColumn("text", F.col("text").cast("binary"))
        .mapInArrow(_apply, "conv_id long, place long, turn long, role string, text string, edit string")
    )
