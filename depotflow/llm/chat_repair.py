"""Repairing the role structure of conversations with the cheapest edits.

A sound conversation may start with a system turn; then user and assistant take
turns, and the assistant has the last word:

    conversation -> (nothing) | turns | system turns
    turns        -> user assistant | turns user assistant

A generalised LR parser reads each conversation once.  Besides shifting a turn as it
is, it may delete it, give it the role that the grammar wants, or insert a missing
turn, each at a cost.  All ways of reading so far live in one graph of stacks;
stacks with the same top are merged into the one with the smallest (cost, edits).
What all remaining stacks agree on is written at once, so memory doesn't grow with the
length of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.common import BLANKS

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# What it costs to keep a turn that breaks off in the middle of a sentence.
TRUNCATED_COST = 5

# Tops of the parser's stacks, and the top after the next turn by the first letter of its role.
START, SYSTEM, TURNS, USER = range(4)
SHIFTS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, TURNS: {"u": USER}, USER: {"a": TURNS}}
WANTED = {START: "user", SYSTEM: "user", TURNS: "user", USER: "assistant"}
SOUND_ENDS = (START, TURNS)
FOLLOWS = {"su", "ua", "au"}
# From any top, the edits of any other can be copied at this extra cost: insert an assistant turn, delete a system turn.
DETOUR = COSTS[INSERT] + COSTS[DELETE]

OUT_ROWS = 2048
OUT_BYTES = 16 << 20
TURN_COLUMNS = "conv_id long, place long, edit string, fault string, illegal boolean, cost long, turn long, role string, text string"
TURN_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.string(), pa.string()]
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

Tops = dict[int, tuple[int, str]]


def offer(tops: Tops, top: int, cost: int, edits: str) -> bool:
    """Merge a stack into ``tops``; true when it beats the one with the same top."""
    if top in tops and tops[top] <= (cost, edits):
        return False
    tops[top] = (cost, edits)
    return True


def with_inserts(tops: Tops) -> Tops:
    """``tops`` and all that inserted turns make of them."""
    open_tops = list(tops)
    while open_tops:
        top = open_tops.pop()
        cost, edits = tops[top]
        after = SHIFTS[top][WANTED[top][0]]
        if offer(tops, after, cost + COSTS[INSERT], edits + INSERT):
            open_tops.append(after)
    return tops


def read_turn(tops: Tops, initial: str, fault: str | None) -> Tops:
    """All stacks after one more turn, but for those that can no longer win."""
    after: Tops = {}
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for top, (cost, edits) in with_inserts(tops).items():
        offer(after, top, cost + COSTS[DELETE], edits + DELETE)
        if fault in (None, "truncated"):
            if initial in SHIFTS[top]:
                offer(after, SHIFTS[top][initial], cost + extra, edits + KEEP)
            offer(after, SHIFTS[top][WANTED[top][0]], cost + COSTS[REROLE] + extra, edits + REROLE)
    least = min(after.values())[0]
    return {top: stack for top, stack in after.items() if stack[0] <= least + DETOUR}


class Repair:
    """Reads the turns of one conversation and gives them back repaired."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.place, self.last = conv_id, 0, None
        self.tops: Tops = {START: (0, "")}
        # Turns whose edits are still open, and the stack top before them.
        self.waiting, self.before = [], START

    def decided(self, edits: str) -> Iterator[tuple]:
        """The turns that ``edits`` make of the waiting ones."""
        used = 0
        for edit in edits:
            fault, illegal, turn, role, text = (None, False, None, None, "") if edit == INSERT else self.waiting[used]
            used += edit != INSERT
            cost = COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            if edit in (REROLE, INSERT):
                role = WANTED[self.before]
            if edit != DELETE:
                self.before = SHIFTS[self.before][role[0]]
            yield self.conv_id, self.place, edit, fault, illegal, cost, turn, role, text
            self.place += 1
        del self.waiting[:used]

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        illegal = self.last is not None and self.last + role[:1] not in FOLLOWS
        self.last = role[:1]
        self.waiting.append((fault, illegal, turn, role, text))
        self.tops = read_turn(self.tops, role[:1], fault)
        agreed = commonprefix([edits for _, edits in self.tops.values()])
        if agreed:
            self.tops = {top: (cost, edits[len(agreed):]) for top, (cost, edits) in self.tops.items()}
            yield from self.decided(agreed)

    def end(self) -> Iterator[tuple]:
        tops = with_inserts(self.tops)
        yield from self.decided(min(tops[top] for top in SOUND_ENDS if top in tops)[1])


def repaired_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs conversations whose turns come in order."""
    names = [c.split()[0] for c in TURN_COLUMNS.split(", ")]
    out, size, current = [], 0, None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(names), TURN_TYPES)], names=names)

    for batch in batches:
        for conv_id, turn, role, text, fault in zip(*[c.to_pylist() for c in batch.columns]):
            if current is None or current.conv_id != conv_id:
                if current:
                    out += current.end()
                current = Repair(conv_id)
            out += current.read(turn, role, text, fault)
            size += len(text)
            if len(out) >= OUT_ROWS or size >= OUT_BYTES:
                yield batch_of(out)
                out, size = [], 0
    if current:
        out += current.end()
    yield batch_of(out)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn of every conversation with its cheapest edit, and the turns that were missing.

    Takes conv_id, turn, role and text; other columns are ignored.  Turns are read by
    turn, NULL first, then role and text.  Returns one row per turn read or
    inserted: conv_id, place (its order, from 0), edit (K kept, R given another role, D deleted, I
    inserted), fault (blank, duplicate, truncated or NULL), illegal (its role could not follow the one before
    it), cost, turn, role and text after the edit.  A conversation without its deleted turns is sound.

    Blank and repeated turns are always deleted.  NULL texts are blank.  A NULL or
    unknown role is never kept.  Of equally cheap repairs, the one whose edits come first in
    the alphabet counts.  Each conversation is read as a stream by one task.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turns = conversations.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text")).repartition("conv_id")
    # Both sorts happen inside the partitions by conversation.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    written = F.btrim("text", F.lit(BLANKS))
    fault = (
        F.when(written == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(written, -1, 1).isin(".", "!", "?"), "truncated")
    )
    ordered = turns.withColumn("copy", copy).select("conv_id", "turn", "role", "text", fault.alias("fault")).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInArrow(repaired_rows, TURN_COLUMNS)


class Summary:
    """Adds up the repaired turns of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.first, self.last, self.distinct, self.illegal, self.cost = conv_id, None, None, 0, 0, 0
        self.faults, self.edits = {"blank": 0, "duplicate": 0, "truncated": 0}, []
        self.digest, self.kept = hashlib.sha256(), 0

    def add(self, edit: str, fault: str | None, illegal: bool, cost: int, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += illegal
        self.cost += cost
        self.edits.append(edit)
        if edit != DELETE:
            self.digest.update(("\n" if self.kept else "").encode() + f"{role}:{text}".encode())
            self.kept += 1

    def row(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.distinct
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


def report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in REPORT.split(", ")]
    types = [pa.string() if n in ("audit", "repaired_sha256") else pa.int64() for n in names]
    current = None
    for batch in batches:
        done = []
        columns = [batch.column(n).to_pylist() for n in ("conv_id", "edit", "fault", "illegal", "cost", "turn", "role", "text")]
        for conv_id, *turn in zip(*columns):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.row())
                current = Summary(conv_id)
            current.add(*turn)
        if done:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
    if current:
        yield pa.record_batch([pa.array([v], t) for v, t in zip(current.row(), types)], names=names)


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, what the repair costs and a digest of the result.

    gaps counts missing turn numbers; blank, duplicate, truncated and illegal count faults before
    the repair; audit lists the edits in order; repaired_sha256 digests the remaining turns, each as
    ``role:text``, one per line.  The turns are summed up where they were repaired.
    """
    return repair_conversations(conversations).mapInArrow(report_rows, REPORT)
