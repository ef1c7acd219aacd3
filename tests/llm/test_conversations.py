"""Conversation repair against an exhaustive search, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tidewater.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, codes int"
LEGAL = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})


def _cheapest(turns: list[tuple[str, str]], faults: str) -> tuple[int, str, tuple]:
    """Best-first search over all edits, by cost and then by audit."""
    heap, seen = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            return cost, audit, out
        if (i, state) in seen:
            continue
        seen.add((i, state))
        options = [(2, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, out))
            if faults[i] not in "bd":
                more = int(faults[i] == "t")
                options += [(more, "K", i + 1, role, text), (2 + more, "R", i + 1, "user", text),
                            (2 + more, "R", i + 1, "assistant", text)]
        for price, edit, at, role, text in options:
            if role[:1] in LEGAL[state]:
                heapq.heappush(heap, (cost + price, audit + edit, at, LEGAL[state][role[:1]],
                                      (*out, f"{role}:{text}")))


def _expected(rows: list[tuple]) -> dict:
    found = {}
    for key in {r[0] for r in rows}:
        own = sorted(((turn is not None, turn or 0, *(" " if x is None else x for x in (role, text)))
                     for k, turn, role, text, *_ in rows if k == key))
        numbers = {r[1] for r in own if r[0]}
        faults, seen = "", set()
        for *_, role, text in own:
            words = re.findall(r"[^\x20\x09-\x0D]", text)
            faults += "b" if not words else "d" if (role, text) in seen else \
                "." if words[-1] in ".!?" else "t"
            seen.add((role, text))
        cost, audit, lines = _cheapest([r[2:] for r in own], faults)
        found[key] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                      *map(faults.count, "bdt"),
                      sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in
                          zip(own, own[1:])), cost, audit,
                      hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?  ", "cut off", "", " \n", None, "ß.", "a\vb"]
    # Made-up chats, one of them with more turns than a few chunks hold.
    sizes = {**dict.fromkeys(range(60), 9), 100: 700}
    made = [(key, rng.choice([None, *range(12)]) if size < 10 else n,
             rng.choices(roles, [9, 9, 2, 1, 1, 1])[0],
             rng.choice(texts) if size < 10 or n % 3 else f"Answer {n}.", "x", 1)
            for key, size in sizes.items() for n in range(rng.randint(1, size) if size < 10 else size)]
    return made + [(None, 1, "user", "Hello.", "x", 1), (None, 1, "user", "Hello.", "x", 1)]


@pytest.mark.parametrize("chunk", [7, 1024])
def test_repairs_equal_exhaustive_search(spark, rows, monkeypatch, chunk):
    monkeypatch.setattr(conversations, "CHUNK", chunk)
    found = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == _expected(rows)
    assert len(found) == 62


def test_no_turns(spark):
    assert conversations.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rerun_stops_at_a_constant_difference():
    codes = ["u.", "a.", "ut", "s.", "xb", "a."] * 5
    for end in ((0, 4, 2, 0), (3, 0, 1, 2), (0, 0, 0, 0)):
        guessed = (5, 5, 0, 1)
        begun = conversations.begin(codes, guessed)
        assert conversations.begin_again(codes, guessed, end, begun) == conversations.begin(codes, end)
