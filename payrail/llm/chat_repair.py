r"""Conversations with faults, repaired by the cheapest edits into alternating turns.

A sound conversation is empty, or an optional system turn and then user and assistant in turn,
with the assistant last. Faults of single turns are blank texts, repeated turns and texts that
break off. An edit keeps a turn (K), gives it another role (R), deletes it (D) or inserts an empty
one (I); the letters in order are the audit. Among the cheapest edits the first audit in ASCII
order is taken.

The search goes through the turns once, with the best edits so far for each state of the pattern.
Their audits are linked nodes that share their beginnings. A node has links to its ancestors at
distances of powers of two, and a rolling hash of its letters. Where two audits cost the same,
these lead to the first letter that differs in a logarithmic number of steps. Equal hashes are
trusted only when the nodes are the same or spell the same letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.llm.chat_format import TURNS, in_slices

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
LEGAL_PAIRS = {"su", "ua", "au"}
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1

# States of the pattern: nothing yet, after the system, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ALTERNATE = (USER, USER, ASSISTANT, USER)  # the state after the next user or assistant turn
ROLES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (START, ASSISTANT)

HASH_BASE, HASH_SIZE = 257, (1 << 61) - 1

REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long,"
            " cost long, audit string, turns array<struct<role:string,text:string>>")


class Edits:
    """The last of a sequence of edits; ``up[k]`` is the one ``2 ** k`` edits before."""

    __slots__ = ("letter", "length", "hash", "up")

    def __init__(self, before: Edits | None, letter: str) -> None:
        self.letter = letter
        if before is None:
            self.length, self.hash, self.up = 0, 0, ()
            return
        self.length = before.length + 1
        self.hash = (before.hash * HASH_BASE + ord(letter)) % HASH_SIZE
        up = [before]
        while len(up[-1].up) >= len(up):
            up.append(up[-1].up[len(up) - 1])
        self.up = up

    def audit(self) -> str:
        letters, at = [], self
        while at.up:
            letters.append(at.letter)
            at = at.up[0]
        return "".join(reversed(letters))

    def at(self, length: int) -> Edits:
        """The beginning of this sequence with so many edits."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node


def spell_the_same(a: Edits, b: Edits) -> bool:
    """Whether two sequences of one length are equal, letter by letter up to a shared node."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def precedes(a: Edits, b: Edits) -> bool:
    """Whether the audit of ``a`` comes before that of ``b``."""
    shorter = min(a.length, b.length)
    x, y = a.at(shorter), b.at(shorter)
    if x.hash == y.hash:
        if spell_the_same(x, y):
            return a.length < b.length
        return a.audit() < b.audit()
    for k in reversed(range(len(x.up))):
        if k < len(x.up) and x.up[k].hash != y.up[k].hash:
            x, y = x.up[k], y.up[k]
    if spell_the_same(x.up[0], y.up[0]):
        return x.letter < y.letter
    return a.audit() < b.audit()


class Search:
    """The cheapest edits so far for each state of the pattern."""

    def __init__(self) -> None:
        self.best: list[tuple[int, Edits] | None] = [(0, Edits(None, "")), None, None, None]
        self.insert()

    def offer(self, state: int, cost: int, before: Edits, letter: str) -> None:
        held = self.best[state]
        if held is None or cost < held[0]:
            self.best[state] = cost, Edits(before, letter)
        elif cost == held[0]:
            edits = Edits(before, letter)
            if precedes(edits, held[1]):
                self.best[state] = cost, edits

    def insert(self) -> None:
        """Offer an inserted turn after each state; the order also lets two follow each other."""
        for state in (START, SYSTEM, ASSISTANT, USER):
            if self.best[state]:
                cost, before = self.best[state]
                self.offer(ALTERNATE[state], cost + COSTS["I"], before, "I")

    def turn(self, initial: str, removed: bool, extra: int) -> None:
        """Take one more turn, which may be kept unless it must be removed."""
        earlier, self.best = self.best, [None] * 4
        for state, held in enumerate(earlier):
            if not held:
                continue
            cost, before = held
            if not removed:
                to = ALTERNATE[state]
                if initial == ROLES[to][0]:
                    self.offer(to, cost + COSTS["K"] + extra, before, "K")
                else:
                    self.offer(to, cost + COSTS["R"] + extra, before, "R")
                    if state == START and initial == "s":
                        self.offer(SYSTEM, cost + COSTS["K"] + extra, before, "K")
            self.offer(state, cost + COSTS["D"], before, "D")
        self.insert()

    def result(self) -> tuple[int, str]:
        ends = [self.best[state] for state in COMPLETE if self.best[state]]
        cost = min(x for x, _ in ends)
        first, *others = [edits for x, edits in ends if x == cost]
        for edits in others:
            if precedes(edits, first):
                first = edits
        return cost, first.audit()


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[dict]:
    """The turns that an audit leaves."""
    rows, state, repaired = iter(turns), START, []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        state = SYSTEM if letter == "K" and role[:1] == "s" else ALTERNATE[state]
        repaired.append({"role": role if letter == "K" else ROLES[state], "text": text})
    return repaired


@dataclass
class Faults:
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0


def repair(rows: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation's rows in order."""
    turns = [(" " if x["role"] is None else x["role"], " " if x["text"] is None else x["text"])
             for x in rows]
    faults, search, seen = Faults(), Search(), set()
    for turn in turns:
        role, text = turn
        said = text.strip(BLANKS)
        blank, duplicate = not said, turn in seen
        truncated = not blank and not duplicate and not said.endswith(SENTENCE_ENDS)
        faults.blank += blank
        faults.duplicate += duplicate and not blank
        faults.truncated += truncated
        seen.add(turn)
        search.turn(role[:1], blank or duplicate, TRUNCATED_COST * truncated)
    cost, audit = search.result()
    numbers = {x["turn"] for x in rows} - {None}
    return vars(faults) | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a[:1] + b[:1] not in LEGAL_PAIRS for (a, _), (b, _) in zip(turns, turns[1:])),
        "cost": cost, "audit": audit, "turns": apply_edits(turns, audit)}


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    Returns the conversation's faults: gaps in its turn numbers; blank, duplicate and truncated
    turns, each counted for the first that applies; and illegal, the neighbours whose roles may
    not follow each other. Then cost and audit of the cheapest edits, and the repaired turns.

    Turns are taken by number, nulls first, and by role and text where numbers repeat. A null
    role or text is a blank. Rows without conv_id form one conversation. ``conversations``
    (conv_id) names others that may have no turns: they have no faults and need no edits. As for
    training, a conversation must fit in a task's memory.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = [repair(x.as_py()) for x in batch.column("rows")]
            names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *[pa.array([x[k] for x in rows], pa.int64()) for k in names],
                 pa.array([x["audit"] for x in rows], pa.string()),
                 pa.array([x["turns"] for x in rows], TURNS)],
                names=["conv_id", *names, "audit", "turns"])

    row = F.struct(F.col("turn").cast("long").alias("turn"), "role", "text").alias("row")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), row)
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None)))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
            .mapInArrow(work, REPAIRED))
