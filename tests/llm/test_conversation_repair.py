"""Conversation repair against a search of all edits; the chats are made up for the test."""

from __future__ import annotations

import heapq
import random
import re

from keeltrail.llm import conversation_repair as C


def searched(turns):
    """The least (cost, initials), trying repairs from the cheapest on."""
    heap, seen, best = [(0, "", 0, "")], set(), None
    while heap:
        now = heapq.heappop(heap)
        cost, edits, i, roles = now
        if best and cost > best[0]:
            return best
        if now in seen:
            continue
        seen.add(now)
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            best = min(best or (cost, edits), (cost, edits))
        steps = [(2, "I", i, roles + r) for r in "ua"]
        if i < len(turns):
            letter, fault = turns[i]
            steps.append((3, "D", i + 1, roles))
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                steps += [(more, "K", i + 1, roles + (letter or "?"))] + [(2 + more, "R", i + 1, roles + r) for r in "ua"]
        for more, edit, at, new in steps:
            if re.fullmatch(r"(s?(ua)*u?)?", new):
                heapq.heappush(heap, (cost + more, edits + edit, at, new))
    return best


def test_repairs_equal_a_search_of_all_edits(monkeypatch):
    monkeypatch.setattr(C, "COMMIT_TURNS", 2)
    draw = random.Random(6)
    for _ in range(300):
        turns = [(draw.choice(["s", "u", "a", "u", "a", ""]), draw.choice([None] * 4 + ["blank", "duplicate", "truncated"])) for _ in range(draw.randint(0, 5))]
        assert C.cheapest_edits(turns) == searched(turns), turns


def test_long_conversation():
    assert C.cheapest_edits([("u", None), ("a", None)] * 20_000) == (0, "KK" * 20_000)


def test_odd_rows(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "user", "Hi!"), (1, 4, "assistant", "Hello there"),
        (2, None, "user", "Who?"), (2, 0, "user", "Who?"), (2, 1, None, None), (3, 5, "assistant", " \t"),
        (None, 0, "user", "A?"), (None, 1, "assistant", "B.\n"),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: tuple(r)[1:] for r in C.repair_conversations(table).collect()}
    assert got == {
        1: (1, 0, 1, 1, 1, 4, "KKDK", ["system", "user", "assistant"], ["Be kind.", "Hi!", "Hello there"]),
        2: (0, 1, 1, 0, 2, 8, "KDDI", ["user", "assistant"], ["Who?", ""]),
        3: (0, 1, 0, 0, 0, 3, "D", [], []),
        None: (0, 0, 0, 0, 0, 0, "KK", ["user", "assistant"], ["A?", "B.\n"]),
    }
    assert C.repair_conversations(table.limit(0)).count() == 0
