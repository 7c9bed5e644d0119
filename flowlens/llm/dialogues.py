"""Repairing the turn structure of conversations at the lowest cost.

A well-formed conversation may open with a system turn and then alternates
between user and assistant, ending with the assistant.  Repairs are deductions
over items "the first i turns are done, and the last role is r": each edit of
the next turn, or an inserted turn, leads from one item to another.  Items leave
an agenda in order of cost, then progress, then edit letters; every edit makes
a derivation heavier in that order, so the first one to leave is the lightest,
and the search ends when the goal does (Knuth's lightest derivation).
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.batches import map_batches

WHITE_SPACE = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")

#: Which role may follow which, by initial letter; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

#: Costs of the edits Delete, Insert and Rerole; Keep is free.  A truncated turn that stays costs one more.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

#: Turns searched at a time; longer conversations go on from each possible last role.
BLOCK = 1_000

#: Rows and characters handed on at a time.
OUTPUT_ROWS, OUTPUT_CHARS = 10_000, 4_000_000


def _steps(role: str, turn: tuple[str, str] | None) -> Iterator[tuple[int, int, str, str]]:
    """Deductions from an item: cost, turns used, edit letter, new last role."""
    for inserted in FOLLOWS[role]:
        if inserted in ROLES:
            yield INSERT, 0, "I", inserted
    if turn is None:
        return
    initial, fault = turn
    yield DELETE, 1, "D", role
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault == "truncated" else 0
    for new in FOLLOWS[role]:
        if new == initial:
            yield extra, 1, "K", new
        elif new in ROLES:
            yield REROLE + extra, 1, "R", new


@lru_cache(maxsize=50_000)
def _lightest(turns: tuple, starts: tuple, last: bool) -> dict[str, tuple[int, str]]:
    """Cost and edits of the lightest repair of ``turns`` for each last role, or for the goal alone (``last``).

    ``starts`` holds the cost and role of each way to begin, by the order of
    the edits before it; the number of the way stands first in the edits.
    """
    agenda: list[tuple[int, int, str, str]] = []
    for number, (cost, role) in enumerate(starts):
        heappush(agenda, (cost, 0, str(number), role))
    final, ends = set(), {}
    while agenda:
        cost, done, edits, role = heappop(agenda)
        if (done, role) in final:
            continue
        final.add((done, role))
        if done == len(turns):
            if not last:
                ends[role] = cost, edits
                continue
            if role in COMPLETE:
                return {role: (cost, edits)}
        for weight, used, edit, new in _steps(role, turns[done] if done < len(turns) else None):
            if (done + used, new) not in final:
                heappush(agenda, (cost + weight, done + used, edits + edit, new))
    return ends


def _blocks(turns: Iterator) -> Iterator[tuple[tuple, bool]]:
    """Blocks of turns, each with whether it is the last."""
    block = tuple(islice(turns, BLOCK))
    while True:
        following = tuple(islice(turns, BLOCK))
        yield block, not following
        if not following:
            return
        block = following


def lightest_repair(turns: Iterable[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edit letters of the cheapest repair of turns given as role
    initial and fault; of equally cheap ones the first in ASCII order.

    A block boundary keeps one repair per last role.  Edits that use the same
    turns at the same cost never begin with one another, so what follows can't
    change their order.
    """
    starts, before = ((0, ""),), [None]
    for block, last in _blocks(iter(turns)):
        ends = sorted(_lightest(block, starts, last).items(), key=lambda end: end[1][1])
        before = [(before[int(edits[0])], edits[1:]) for _, (_, edits) in ends]
        starts = tuple((cost, role) for role, (cost, _) in ends)
    pieces, link = [], before[0]
    while link:
        link, piece = link
        pieces.append(piece)
    return starts[0][0], "".join(reversed(pieces))


def repaired_turns(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Apply edit letters to turns (role, text): edit, role and text of each turn that results."""
    last = ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if last == "u" else "u"]
        last = role[0]
        yield edit, role, text


class _Tally:
    """Faults and gaps of one conversation, counted while its turns pass by."""

    def __init__(self) -> None:
        self.faults = Counter()
        self.illegal = 0
        self.first = self.last = None
        self.distinct = 0
        self.before = None

    def watch(self, rows: Iterable[tuple]) -> Iterator[tuple[str, str]]:
        for _, _, turn, role, _, fault in rows:
            initial = role[:1]
            self.faults[fault] += 1
            if self.before is not None:
                self.illegal += not (initial and initial in FOLLOWS.get(self.before, "") and self.before)
            self.before = initial
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.distinct += 1
            yield initial, fault

    def gaps(self) -> int:
        return min(self.last - self.first + 1 - self.distinct, 2**63 - 1) if self.distinct else 0


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Id, tally, cost, edits and repaired turns of each conversation.  Its turns come twice:
    without texts to find the repair, then with them to apply it."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conversation, readings in groupby(rows, itemgetter(0)):
        tally = _Tally()
        for second, turns in groupby(readings, itemgetter(1)):
            if not second:
                cost, edits = lightest_repair(tally.watch(turns))
            else:
                yield conversation, tally, cost, edits, repaired_turns(edits, ((t[3], t[4]) for t in turns))


def _batched(rows: Iterator[tuple], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += size(row)
        if len(held) >= OUTPUT_ROWS or chars >= OUTPUT_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
REPORTED = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", *FAULTS, "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns = (
        (conversation, position, *turn)
        for conversation, *_, repaired in _conversations(batches)
        for position, turn in enumerate(repaired)
    )
    return _batched(turns, REPAIRED, lambda row: len(row[4]))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reports():
        for conversation, tally, cost, edits, repaired in _conversations(batches):
            digest = hashlib.sha256()
            for position, (_, role, text) in enumerate(repaired):
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            faults = (tally.faults[fault] for fault in FAULTS)
            yield conversation, tally.gaps(), *faults, tally.illegal, cost, edits, digest.hexdigest()

    return _batched(reports(), REPORTED, lambda row: len(row[7]))


def _read_twice(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation in one piece and order, first without texts, then with them."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (
        F.when(trimmed == "", "blank").when(seen > 1, "duplicate").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return (
        turns.repartition("conv_id")
        .withColumn("fault", F.coalesce(fault, F.lit("")))
        .withColumn("again", F.explode(F.array(F.lit(False), F.lit(True))))
        .sortWithinPartitions("conv_id", "again", "turn", "role", "text", "fault")
        .select("conv_id", "again", "turn", "role", F.when(F.col("again"), F.col("text")).alias("text"), "fault")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns of every conversation: ``conv_id``, ``position``,
    ``edit`` (K kept, R given another role, I inserted), ``role``, ``text``.

    Turns (``conv_id``, ``turn``, ``role``, ``text``) are taken in order of
    ``turn``, nulls first, equal ones by role and text.  Blank turns and
    repeats of an earlier role and text are deleted; null roles and texts
    count as empty, and a null ``conv_id`` is a conversation too.  One task
    reads a conversation, however long, from sorted storage and holds a few
    letters per turn.  Without turns the result is empty.
    """
    return map_batches(_read_twice(turns), _repair, "conv_id bigint, position bigint, edit string, role string, text string")


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers (``gaps``), turns by first
    fault (``blank``, ``duplicate``, ``truncated``), ``illegal`` neighbours,
    ``cost`` and edit letters (``audit``: K, R, I and D for deleted) of the repair of
    :func:`repair_conversations`, and a checksum of the repaired ``role:text`` lines."""
    counts = ", ".join(f"{name} bigint" for name in ("conv_id", "gaps", *FAULTS, "illegal", "cost"))
    return map_batches(_read_twice(turns), _report, f"{counts}, audit string, repaired_sha256 string")
