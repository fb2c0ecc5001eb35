"""Repaired conversations against a search over all edits, on small made-up turns."""

from __future__ import annotations

import heapq
import random

import pytest

from quarry.llm import turn_repair

#: What may follow nothing, a system turn, a user's turn and a whole pair, and where it leads.
GRAMMAR = {0: "su", 1: "u", 2: "a", 3: "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, audit, lines) of the best edits, by uniform-cost search; turns are (role, text, fault)."""
    queue, seen = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, place, out = heapq.heappop(queue)
        if (at, place) in seen:
            continue
        seen.add((at, place))
        if at == len(turns) and place in (0, 3):
            return cost, audit, out
        go = lambda more, edit, step, to, line=(): heapq.heappush(queue, (cost + more, audit + edit, at + step, to, out + line))
        for role in GRAMMAR[place]:
            to = "sua".index(role) + 1
            if role != "s":
                go(5, "I", 0, to, ((NAMES[role], ""),))
            if at < len(turns) and turns[at][2] not in ("blank", "duplicate"):
                name, text, fault = turns[at]
                if name[:1] == role:
                    go(5 * (fault == "truncated"), "K", 1, to, ((name, text),))
                if role != "s":
                    go(5 * (fault == "truncated") + 1, "R", 1, to, ((NAMES[role], text),))
        if at < len(turns):
            go(2, "D", 1, place)


def judged(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        out.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"))
        seen.add((role, text))
    return out


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(2)
    texts = ["Yes.", "No!", "Why?", "", " \n", "cut of", "é.", "A. \t", *(f"Line {i}." for i in range(40))]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(n)] for c, n in enumerate([1, 2, 3, *range(4, 30), 150])}  # made-up turns


@pytest.mark.parametrize("piece", [4, 1024])
def test_repairs_match_a_search_over_all_edits(spark, conversations, piece):
    rows = [(c, 2 * k, role, text, 0) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, pos int").repartition(3)
    reports, repaired = turn_repair.repair(frame, piece=piece)
    got = {r.conv_id: r for r in reports.collect()}
    texts = {r.conv_id: r.text for r in turn_repair.whole_texts(repaired).collect()}
    assert len(got) == len(conversations)
    for c, turns in conversations.items():
        faults = judged(turns)
        cost, audit, lines = cheapest(faults)
        count = lambda fault: sum(f == fault for *_, f in faults)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert tuple(got[c])[1:] == (len(turns) - 1, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit)
        assert texts.get(c, "") == "\n".join(f"{r}:{t}" for r, t in lines)


def test_nulls_and_empty_tables(spark):
    # made-up turns
    rows = [(1, None, "user", "Hi."), (1, None, "assistant", "Yes."), (None, 1, "user", "Lost."), (2, 5, None, None), (2, None, "user", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    reports, repaired = turn_repair.repair(frame)
    assert {tuple(r) for r in reports.collect()} == {(1, 0, 0, 0, 0, 0, 2, "RR"), (2, 0, 2, 0, 0, 1, 4, "DD")}
    assert repaired.where("conv_id = 2").count() == 0
    reports, repaired = turn_repair.repair(frame.limit(0))
    assert reports.count() == repaired.count() == turn_repair.whole_texts(repaired).count() == 0
