"""Repairs the order of roles in conversations with the cheapest edits, by generalised LR parsing.

A good conversation follows the grammar

    conversation -> nothing | turns | system turns
    turns        -> user assistant | turns user assistant

The parser reads a conversation turn by turn and follows all ways to edit it at
once. Stacks with the same top accept the same rest, so they share one node, which
keeps the cheapest way to reach it, and of equally cheap ones the first in
alphabetical order. Long conversations are parsed in pieces: a piece finds the best
way from each top it may begin with, and the pieces' ways are then joined in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.spread import per_salt, salt_mask, salt_of
from quarry.operators.ordering import with_position
from quarry.session import saved

#: The stack top after reading a role: tops 3 and 4 have whole turns below, 0 and 1 nothing or a system turn.
#: An assistant's turn completes a pair, which is reduced to ``turns`` at once.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 4}, {"a": 3}]
COMPLETE = (0, 3)
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
NEIGHBOURS = frozenset(("su", "ua", "au"))
#: Turns that are parsed together.
PIECE = 1024
#: White space as it counts here.
BLANKS = r"[ \t-\r]"
#: The cheapest (cost, audit) for each stack top; None where it cannot be reached.
Tops = list[tuple[int, str] | None]


def _offer(tops: Tops, top: int, way: tuple[int, str]) -> bool:
    better = tops[top] is None or way < tops[top]
    if better:
        tops[top] = way
    return better


def with_inserts(tops: Tops) -> Tops:
    """All tops that are reached by inserting turns, too."""
    tops, moved = list(tops), True
    while moved:
        moved = False
        for top, way in enumerate(tops):
            for role, after in NEXT[top].items() if way else ():
                moved |= role != "s" and _offer(tops, after, (way[0] + INSERT, way[1] + "I"))
    return tops


def read_turn(tops: Tops, role: str, must_go: bool, truncated: bool) -> Tops:
    """The tops after one more turn, kept, given another role or deleted."""
    out: Tops = [None] * len(NEXT)
    for top, way in enumerate(with_inserts(tops)):
        if way is None:
            continue
        cost, audit = way
        _offer(out, top, (cost + DELETE, audit + "D"))
        for wanted, after in NEXT[top].items() if not must_go else ():
            cost_here = cost + TRUNCATED * truncated
            if wanted == role:
                _offer(out, after, (cost_here, audit + "K"))
            elif wanted != "s":
                _offer(out, after, (cost_here + REROLE, audit + "R"))
    return out


def parse(turns: list[tuple[str, bool, bool]], start: int = 0) -> Tops:
    """Read turns (role initial, must go, truncated) from the stack top ``start`` on."""
    tops: Tops = [None] * len(NEXT)
    tops[start] = (0, "")
    for turn in turns:
        tops = read_turn(tops, *turn)
    return tops


def join_pieces(pieces: Iterable[list[dict]]) -> tuple[int, str]:
    """Cost and audit of a whole conversation from its pieces' ways (start, top, cost, audit), in order."""
    tops = parse([])
    for ways in pieces:
        out: Tops = [None] * len(NEXT)
        for way in ways:
            before = tops[way["start"]]
            if before:
                _offer(out, way["top"], (before[0] + way["cost"], before[1] + way["audit"]))
        tops = out
    tops = with_inserts(tops)
    return min(tops[t] for t in COMPLETE if tops[t])


def _pieces(table: pa.Table) -> pa.Table:
    """One row for each conversation in a run of turns: its faults, and the best ways through its turns."""
    rows = table.select(["conv", "pos", "initial", "blank", "duplicate", "truncated"]).sort_by("pos").to_pylist()
    groups, out = [list(g) for _, g in groupby(rows, key=lambda r: r["conv"])], []
    for group in groups:
        turns = [(r["initial"], r["blank"] or r["duplicate"], r["truncated"]) for r in group]
        initials = [t[0] for t in turns]
        ways = []
        for start in range(len(NEXT) if group is groups[0] else 1):  # only a run's first turns may go on from an earlier one
            ways += [{"start": start, "top": top, "cost": way[0], "audit": way[1]} for top, way in enumerate(parse(turns, start)) if way]
        out.append({"conv": group[0]["conv"], "pos": group[0]["pos"], **{c: sum(r[c] for r in group) for c in ("blank", "duplicate", "truncated")},
                    "illegal": sum(a + b not in NEIGHBOURS for a, b in zip(initials, initials[1:])),
                    "first": initials[0], "last": initials[-1], "ways": ways})
    way = pa.struct([("start", pa.int64()), ("top", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
    counts = [(c, pa.int64()) for c in ("pos", "blank", "duplicate", "truncated", "illegal")]
    return pa.Table.from_pylist(out, pa.schema([("conv", table.schema.field("conv").type), *counts, ("first", pa.string()), ("last", pa.string()),
                                                ("ways", pa.list_(way))]))


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted pieces of each conversation."""
    schema = None

    def rows() -> Iterator[dict]:
        nonlocal schema
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv"), *[(c, pa.int64()) for c in REPORT], ("audit", pa.string())])
            yield from batch.to_pylist()

    out = []
    for conv, group in groupby(rows(), key=lambda r: r["conv"]):
        group = list(group)
        cost, audit = join_pieces(r["ways"] for r in group)
        illegal = sum(r["illegal"] for r in group) + sum(a["last"] + b["first"] not in NEIGHBOURS for a, b in zip(group, group[1:]))
        out.append({"conv": conv, "pos": group[0]["pos"], **{c: sum(r[c] for r in group) for c in ("blank", "duplicate", "truncated")},
                    "illegal": illegal, "cost": cost, "audit": audit})
        if len(out) == 1000:
            yield from pa.Table.from_pylist(out, schema).to_batches()
            out = []
    if out:
        yield from pa.Table.from_pylist(out, schema).to_batches()


REPORT = ["pos", "blank", "duplicate", "truncated", "illegal", "cost"]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each repaired conversation: the position of the old turn, null if inserted, and the new role, null if kept."""
    for batch in batches:
        for k, (first, audit) in enumerate(zip(batch["pos"].to_pylist(), batch["audit"].to_pylist())):
            edits = np.frombuffer(audit.encode(), "S1")
            stays = edits != b"D"
            pos, edits = (first + np.cumsum(edits != b"I") - 1)[stays], edits[stays]
            line = np.arange(len(edits))
            # pairs end with the assistant, so the roles follow from the number of turns
            role = np.where((line + len(edits)) % 2 == 0, "user", "assistant")
            yield pa.RecordBatch.from_arrays(
                [batch["conv"].take(pa.array([k] * len(edits), pa.int64())), pa.array(line), pa.array(pos, mask=edits == b"I"),
                 pa.array(role.astype(object), pa.string(), mask=edits == b"K")], ["conv", "line", "pos", "new_role"])


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text", piece: int = PIECE) -> tuple[DataFrame, DataFrame]:
    """What is wrong in each conversation, and all conversations repaired.

    The first frame holds (conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit). ``gaps`` counts missing turn numbers. A turn is blank without other
    characters than white space, else a duplicate if its role and text came before,
    else truncated if it does not end with a full stop, question or exclamation mark.
    ``illegal`` counts neighbours whose roles do not follow each other. ``audit``
    has a letter for each edit: K keeps a turn, R gives it another role, D deletes
    it, as happens to blanks and duplicates, and I inserts an empty one.

    The second frame holds the repaired conversations as (conv_id, turn, role, text),
    turns counted from 0; a conversation without any has no row.

    Turns are taken by their number, null first, then by role and a digest of the
    text, and parsed in pieces of ``piece`` turns. Null roles and texts count as empty. Rows with a null conversation belong
    to none and are left out. The audit of one conversation must fit into a row.
    """
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    named = turns.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                                                            value(role_col).alias("role"), value(text_col).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    text = F.col("text")
    light = named.select("conv", "turn", "role", digest, (~text.rlike(r"[^ \t-\r]")).alias("blank"),
                         text.rlike(rf"[.!?]{BLANKS}*+\z").alias("ends"))
    placed = saved(with_position(light, ["conv", "turn", "role", "digest"], "pos", start=0), "turns")
    same, salted = ["conv", "role", "digest"], placed.withColumn("salt", salt_of("pos"))
    first = salted.groupBy(*same).agg(F.min("pos").alias("first"), salt_mask("salt").alias("mask"))
    again = ~F.col("blank") & (F.col("pos") > F.col("first"))
    judged = salted.join(per_salt(first, "mask", "salt"), [*same, "salt"]).select(
        "conv", "pos", F.substring("role", 1, 1).alias("initial"), "blank", again.alias("duplicate"),
        (~F.col("blank") & ~again & ~F.col("ends")).alias("truncated"))
    kind = placed.schema["conv"].dataType.simpleString()
    pieces = judged.groupBy(F.expr(f"pos div {piece}")).applyInArrow(
        _pieces, f"conv {kind}, pos long, blank long, duplicate long, truncated long, illegal long, first string, last string, "
                 "ways array<struct<start: long, top: long, cost: long, audit: string>>")
    parsed = saved(pieces.repartition("conv").sortWithinPartitions("conv", "pos").mapInArrow(
        _join, f"conv {kind}, {', '.join(c + ' long' for c in REPORT)}, audit string"), "repairs")
    gaps = placed.groupBy("conv").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("long").alias("gaps"))
    reports = parsed.join(gaps, "conv").select(F.col("conv").alias(conv_col), F.coalesce("gaps", F.lit(0)).alias("gaps"), *REPORT[1:], "audit")

    lines = parsed.mapInArrow(_lines, f"conv {kind}, line long, pos long, new_role string")
    known = lines.join(placed.select("pos", "role", "digest"), "pos", "left")
    texts = named.groupBy("conv", "role", digest).agg(F.first("text").alias("text"))  # of equal turns only the first can stay
    repaired = known.join(texts, same, "left").select(
        F.col("conv").alias(conv_col), F.col("line").alias("turn"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return reports, repaired


def whole_texts(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """(conv_id, text): the turns of each conversation as lines ``role:text``."""
    line = F.struct("turn", F.concat("role", F.lit(":"), "text").alias("line"))
    return repaired.groupBy(conv_col).agg(F.array_join(F.array_sort(F.collect_list(line))["line"], "\n").alias("text"))
