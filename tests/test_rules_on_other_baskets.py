"""Supports of given itemsets, rules tested on other baskets, and the upper support bound, against plain counting."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from quarry.operators import mining as m

NAMES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def cells():
    rng = random.Random(3)
    return [[None if rng.random() < 0.2 else f"{n}={rng.choice('xxy')}" for n in NAMES] for _ in range(300)]


def plain_count(cells, items):
    return sum(set(items) <= set(c) for c in cells)


def test_supports_of_given_itemsets(spark, cells):
    wanted = [["a=x"], ["b=y", "a=x"], ["d=x", "c=x", "b=x", "a=x"], ["c=never"], ["b=x", "d=y"]]
    frame = spark.createDataFrame([(c,) for c in cells], "cells array<string>")
    got = m.itemset_supports(spark.createDataFrame([(w,) for w in wanted + wanted[:1]], "items array<string>"), frame, NAMES)
    assert {tuple(r["items"]): r.n for r in got.collect()} == {tuple(sorted(w)): plain_count(cells, w) for w in wanted if plain_count(cells, w)}


def test_rules_keep_a_row_without_any_basket(spark, cells):
    rules = [(["a=x"], ["b=x"], 0.5), (["a=x", "c=y"], ["d=never"], 0.9), (["a=never"], ["b=x"], 1.0)]
    frame = spark.createDataFrame([(c,) for c in cells], "cells array<string>")
    made = spark.createDataFrame(rules, "antecedent array<string>, consequent array<string>, confidence double")
    for tested in (cells, []):
        got = m.retested_rules(made, frame.limit(len(tested)), NAMES, len(tested)).collect()
        assert len(got) == 3
        for r in got:
            a, b, ab = (plain_count(tested, x) for x in (r.antecedent, r.consequent, r.antecedent + r.consequent))
            assert (r.a, r.b, r.ab) == (a, b, ab)
            assert r.new_confidence == (pytest.approx(ab / a) if a else None)
            assert r.new_lift == (pytest.approx(ab * len(tested) / (a * b)) if a and b else None)


def test_upper_bound_leaves_out_rules_that_hold_for_too_many(spark, cells):
    baskets = [[x for x in c if x] for c in cells]
    frame = spark.createDataFrame([(b,) for b in baskets], "items array<string>").where("size(items) > 0")
    n = frame.count()
    joint = {}
    for b in baskets:
        for size in range(2, 5):
            for items in combinations(sorted(b), size):
                joint[items] = joint.get(items, 0) + 1
    for upper in (1.0, 0.25):
        got = m.search_support(frame, "confidence", 0.0, 10_000, steps=20, lowest=0.05, upper=upper).collect()
        least, most = (2 * n + 20) // 40, int(upper * n + 0.5)
        want = {items: count for items, count in joint.items() if least <= count <= most}
        assert {tuple(sorted(r.antecedent + r.consequent)): r.ab for r in got} == want
        assert len(got) == sum(2 ** len(items) - 2 for items in want)
