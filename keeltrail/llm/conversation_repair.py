"""Repair of chat conversations: the cheapest edits that give a well-formed role order.

A well-formed conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn; roles are told by their first letter. Per turn, edits are Keep
(costs 0), Rerole to user or assistant (2) and Delete (3); an empty user or assistant turn
may be Inserted anywhere (2). Blank turns and repeats of an earlier turn must be deleted,
and a truncated turn that stays costs 1 more. Among equally cheap repairs the one whose
edit initials come first in ASCII order wins.

Edits are edges of a directed acyclic graph: a turn's place and the last role so far. A
path's weight is one big integer. Its high digits are the cost; below them lie a fixed
number of digits, the edit initials from the first on, with zeros at the end. The least
integer at each node thus decides cost and order at once. Digits that all paths share are
written out and removed, so a long conversation takes time in proportion to its turns.

Turns are taken by ``turn`` (nulls first), then role and text. A null text is blank, a null
role has no letter. Each conversation gives one row, so its texts must fit in one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

BITS, EDITS = 3, " DIKR"  # an edit's digit is its place here
EMPTY, SYSTEM, USER, ASSISTANT = range(4)  # the last role so far
AFTER_USER = {USER: ASSISTANT}
NEXT = {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER} | AFTER_USER
KEPT = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": AFTER_USER}
COMMIT_TURNS = 32
# From any path, two inserts (4) give a last role from which another path's further edits
# work as well, but for a system turn that must then be deleted (3).
CATCH_UP = 7
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles array<string>, texts array<string>"


class _Paths:
    """The least path weight for each last role, over the turns so far."""

    def __init__(self):
        self.best, self.width, self.written = {EMPTY: 0}, 0, []

    def _longer(self, weight: int, cost: int, edit: str) -> int:
        digits = weight & ((1 << BITS * self.width) - 1)
        free = ((digits & -digits).bit_length() - 1) // BITS if digits else self.width
        return weight + (cost << BITS * self.width) + (EDITS.index(edit) << BITS * (free - 1))

    def _take(self, into: dict[int, int], moves: dict[int, int], cost: int, edit: str) -> None:
        for state, weight in self.best.items():
            if state in moves:
                new, to = self._longer(weight, cost, edit), moves[state]
                into[to] = min(new, into.get(to, new))

    def _widen(self, digits: int) -> None:
        self.best = {state: weight << BITS * digits for state, weight in self.best.items()}
        self.width += digits

    def insert(self) -> None:
        """Insert up to two turns here; a third would only come back to a role at a cost."""
        self._widen(2)
        for _ in range(2):
            new = dict(self.best)
            self._take(new, NEXT, 2, "I")
            self.best = new

    def turn(self, letter: str, fault: str | None) -> None:
        self.insert()
        self._widen(1)
        new: dict[int, int] = {}
        self._take(new, {state: state for state in self.best}, 3, "D")
        if fault not in ("blank", "duplicate"):
            more = int(fault == "truncated")
            self._take(new, KEPT.get(letter, {}), more, "K")
            self._take(new, NEXT, 2 + more, "R")
        dear = (min(new.values()) >> BITS * self.width) + CATCH_UP + 1 << BITS * self.width
        self.best = {state: weight for state, weight in new.items() if weight < dear}

    def commit(self) -> None:
        """Write out the first edits, as far as all paths agree."""
        mask = (1 << BITS * self.width) - 1
        digits = [weight & mask for weight in self.best.values()]
        differ = 0
        for d in digits:
            differ |= d ^ digits[0]
        ends = max((d & -d).bit_length() - 1 if d else BITS * self.width for d in digits)
        rest = max(-(-differ.bit_length() // BITS), ends // BITS)
        self.written += [EDITS[(digits[0] >> BITS * i) % 2**BITS] for i in range(self.width - 1, rest - 1, -1)]
        low = (1 << BITS * rest) - 1
        self.best = {state: (w >> BITS * self.width << BITS * rest) | (w & low) for state, w in self.best.items()}
        self.width = rest

    def finish(self) -> tuple[int, str]:
        self.insert()
        least = min(self.best[state] for state in (EMPTY, ASSISTANT) if state in self.best)
        last = [EDITS[(least >> BITS * i) % 2**BITS] for i in range(self.width - 1, -1, -1)]
        return least >> BITS * self.width, "".join(self.written + last).rstrip()


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost without the written digits' loss, and initials, of the best repair of turns
    given as (first letter of the role, fault)."""
    paths = _Paths()
    for i, (letter, fault) in enumerate(turns, 1):
        paths.turn(letter, fault)
        if i % COMMIT_TURNS == 0:
            paths.commit()
    return paths.finish()


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``edits`` make of ``turns``."""
    out, left, state = [], iter(turns), EMPTY
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit == "K":
            state = KEPT[role[0]][state]
        else:
            state = NEXT[state]
            role = "user" if state == USER else "assistant"
        out.append((role, text))
    return out


def _report(rows: list[tuple]) -> tuple:
    turns = {r[1] for r in rows} - {None}
    letters = [(r[2] or "")[:1] for r in rows]
    faults = [r[4] for r in rows]
    cost, audit = cheapest_edits(list(zip(letters, faults)))
    repaired = apply_edits([(r[2] or "", r[3] or "") for r in rows], audit)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, [r for r, _ in repaired], [t for _, t in repaired]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): missing turn
    numbers (``gaps``), turns by their first fault, ``illegal`` neighbours, the cost and
    initials (``audit``) of the cheapest repair, and the repaired turns."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)), "blank").when(F.col("repeat"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    # One shuffle serves the search for repeats and the walk through each conversation.
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").withColumn("repeat", repeat)
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text", "repeat").select("conv_id", "turn", "role", "text", fault.alias("fault"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", *(field.split()[0] for field in REPORT.split(", "))]
        types = [pa.int64()] * 6 + [pa.string()] + [pa.list_(pa.string())] * 2
        id_type = None

        def each() -> Iterator[tuple]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field(0).type
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def packed(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*found), [id_type, *types])], names)

        found, size = [], 0
        for conv_id, rows in groupby(each(), key=lambda r: r[0]):
            found.append((conv_id, *_report(list(rows))))
            size += len(found[-1][7]) + 1
            if size > 5000:
                yield packed(found)
                found, size = [], 0
        if found:
            yield packed(found)

    return rows.mapInArrow(walk, f"conv_id {kind}, {REPORT}")
