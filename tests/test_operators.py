"""Operators against brute-force Python versions on rows made up here."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import clustering as k
from quarry.operators import mining as m
from quarry.operators.features import (
    drop_column_ranges, equal_frequency_cuts, equal_width_bins, index_categories, rounded_min_count,
)
from quarry.operators.ordering import with_position, with_running_total
from quarry.operators.stats import (
    counts_with_marginals, group_summary, relative_frequency, running_extreme_summary,
)


def brute_cuts(values, bins):
    vals = sorted(v for v in values if v is not None)
    counts = [(v, sum(1 for x in vals if x == v)) for v in sorted(set(vals))]
    cuts, pos, start = [], 0, 0
    total = len(vals)
    for left in range(bins, 1, -1):
        if pos >= len(counts):
            break
        aim = (total - start) / left
        size = counts[pos][1]
        pos += 1
        while pos < len(counts) and abs(size + counts[pos][1] - aim) <= abs(size - aim):
            size += counts[pos][1]
            pos += 1
        if pos >= len(counts):
            break
        cuts.append(counts[pos][0])
        start += size
    return cuts


@pytest.mark.parametrize("values,bins", [
    ([5] * 10, 3),                                  # constant column
    ([1, 2, 3], 5),                                 # fewer values than bins
    ([1, 1, 1, 1, 2, 3, 3, 3, 9, 9, None], 3),      # heavy ties and a null
    (list(range(100)), 3),
    ([random.Random(7).randint(-50, 50) for _ in range(500)], 3),
    ([random.Random(8).choice([0, 0, 0, 1, 2, 5, 8, 13]) for _ in range(300)], 4),
])
def test_equal_frequency_cuts_match_brute_force(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = equal_frequency_cuts(df, ["x"], bins)["x"]
    assert [int(c) for c in got] == brute_cuts(values, bins)


def test_equal_width_bins_edges(spark):
    df = spark.createDataFrame([(0,), (10,), (5,), (None,), (3,)], "x int")
    got = {r["x"]: r["x_bin"] for r in equal_width_bins(df, {"x": 2}).collect()}
    # cut at 5.0; a value on the cut falls in the lower bin
    assert got == {0: 0, 10: 1, 5: 0, None: None, 3: 0}
    const = spark.createDataFrame([(4,), (4,)], "x int")
    assert {r["x_bin"] for r in equal_width_bins(const, {"x": 3}).collect()} == {0}


def test_running_extremes_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(2000):
        key = 1 if i % 3 else rng.randint(2, 6)       # key 1 holds two thirds of the rows
        rows.append((i * 7 + rng.randint(0, 3), key, rng.randint(-500, 500)))
    rows.append(rows[10])                                # an exact copy of a row
    rows += [(100000 + i, 9, -v) for i, v in enumerate([5, 3, 8, 1])]  # all-negative group
    df = spark.createDataFrame(rows, "id long, key int, v int")
    got = {r["key"]: tuple(r)[1:] for r in running_extreme_summary(df, "key", "v", "id", chunks=7).collect()}
    want = {}
    for key in {r[1] for r in rows}:
        seq = [r for r in sorted(set(rows)) if r[1] == key]
        counted = [seq[0][2]]
        hi = lo = seq[0][2]
        for _, _, v in seq[1:]:
            if v > hi or v < lo:
                counted.append(v)
            hi, lo = max(hi, v), min(lo, v)
        s = sum(counted)
        mean = int(s / len(counted)) if s >= 0 else -int(-s / len(counted))
        want[key] = (hi, lo, len(counted), mean)
    assert got == want


def test_group_summary_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, -7), (1, 0), (2, 7), (2, 0)], "k int, v int")
    got = {r["k"]: (r["max_v"], r["min_v"], r["avg_v"], r["n_rows"]) for r in group_summary(df, ["k"], "v").collect()}
    assert got == {1: (0, -7, -3, 2), 2: (7, 0, 3, 2)}


def test_relative_frequency_and_marginals(spark):
    rows = [(21, "a")] * 5 + [(21, "b")] * 2 + [(30, "*")]
    df = spark.createDataFrame(rows, "age int, job string")
    got = {(r["age"], r["job"]): r["bp"] for r in relative_frequency(df, "age", "job").collect()}
    assert got == {(21, "a"): 7142, (21, "b"): 2857, (30, "*"): 10000}
    marg = {(r["age"], r["job"], r["is_total"]): r["n"] for r in counts_with_marginals(df, "age", "job").collect()}
    assert marg[(21, None, True)] == 7 and marg[(30, "*", False)] == 1 and marg[(30, None, True)] == 1


def test_with_position_and_running_total(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["b", "a", "c", "ab"]), i, rng.randint(1, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "s string, i long, w long")
    got = [(r["s"], r["i"]) for r in with_position(df, ["s", "i"], "pos", partitions=5).orderBy("pos").collect()]
    assert got == sorted((s, i) for s, i, _ in rows)
    tot = {r["i"]: (r["total_before"], r["total_through"])
           for r in with_running_total(df, ["s", "i"], "w", partitions=3).collect()}
    acc = 0
    for s, i, w in sorted(rows):
        assert tot[i] == (acc, acc + w)
        acc += w


def test_index_categories_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), (" A",), ("c",), ("c",), (None,)], "x string")
    got = {r["value"]: r["idx"] for r in index_categories(df, ["x"]).collect()}
    assert got == {"a": 0, "c": 1, "b": 2}


def test_drop_column_ranges(spark):
    cols = ["id"] + [f"c{i}" for i in range(1, 18)]
    df = spark.createDataFrame([tuple(range(18))], ", ".join(f"{c} int" for c in cols))
    out = drop_column_ranges(df, "10,12-14", "11-12", offset=1)
    assert out.columns == ["id"] + [f"c{i}" for i in (1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 17)]


def _baskets(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        cells = [f"c{j}={rng.choice('xy' if j < 3 else 'xyz')}" if rng.random() > 0.1 else None
                 for j in range(5)]
        rows.append((i, [c for c in cells if c is not None], cells))
    return rows, spark.createDataFrame(rows, "call_id long, items array<string>, cells array<string>")


def test_itemsets_and_rules_match_brute_force(spark):
    rows, df = _baskets(spark)
    n = len(rows)
    min_count = rounded_min_count(0.1, n)
    got = {tuple(r["items"]): r["n"] for r in m.frequent_itemsets(df, min_count).collect()}
    counts = {}
    for _, items, _ in rows:
        for size in range(1, len(items) + 1):
            for sub in itertools.combinations(sorted(items), size):
                counts[sub] = counts.get(sub, 0) + 1
    want = {s: c for s, c in counts.items() if c >= min_count}
    assert got == want
    sets = spark.createDataFrame([(list(s), len(s), c) for s, c in want.items()],
                                 "items array<string>, size int, n long")
    rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): r for r in m.association_rules(sets, n).collect()}
    expected = 0
    for s, ab in want.items():
        for size in range(1, len(s)):
            for ante in itertools.combinations(s, size):
                cons = tuple(x for x in s if x not in ante)
                a, b = want[ante], want[cons]
                r = rules[(ante, cons)]
                expected += 1
                assert (r["a"], r["b"], r["ab"]) == (a, b, ab)
                assert math.isclose(r["lift"], ab * n / (a * b))
                assert math.isclose(r["conviction"], a * (n - b) / n / (a - ab + 1))
                assert math.isclose(r["leverage"], ab / n - (a / n) * (b / n), abs_tol=1e-12)
    assert len(rules) == expected


def test_pairs_runs_and_chunk_lower_bound(spark):
    rows, df = _baskets(spark)
    pairs = {(r["item_a"], r["item_b"]): r["n"] for r in m.item_pair_counts(df).collect()}
    want = {}
    for _, items, _ in rows:
        for x, y in itertools.combinations(items, 2):
            want[(x, y)] = want.get((x, y), 0) + 1
    assert pairs == want
    from_cells = {(r["item_a"], r["item_b"]): r["n"]
                  for r in m.item_pair_counts_from_cells(df, "cells", 5).collect()}
    assert from_cells == want
    runs = {(r["i"], r["j"], r["k"], tuple(r["items"])): r["n"] for r in m.item_run_counts(df, "cells", 5).collect()}
    want_runs = {}
    for _, _, cells in rows:
        for i, j, kk in itertools.combinations(range(1, 6), 3):
            sel = [cells[i - 1]] + cells[j - 1:kk]
            if all(c is not None for c in sel):
                key = (i, j, kk, tuple(sel))
                want_runs[key] = want_runs.get(key, 0) + 1
    assert runs == want_runs
    pruned = m.chunk_pruned_counts(df, 40, F.pmod(F.col("call_id"), F.lit(5)), 5, "cells", 5).collect()
    support = {}
    for _, items, cells in rows:
        cands = {(x,) for x in items} | set(itertools.combinations(items, 2))
        for i, j, kk in itertools.combinations(range(1, 6), 3):
            sel = [cells[i - 1]] + cells[j - 1:kk]
            if all(c is not None for c in sel):
                cands.add(tuple(sel))
        for c in cands:
            support[c] = support.get(c, 0) + 1
    assert pruned
    for r in pruned:
        assert r["n_lower"] <= support[tuple(r["items"])]


def test_support_steps_round_half_up():
    steps = m.support_steps(4521, 20, 0.25)
    assert steps[-1][:2] == (15, 0.25) and steps[-1][2] == 1130


def test_top_rules_ranking(spark):
    rows = [(["a"], ["b"], 10, 10, 9, 0.9, 1.5, 0.1, 2.0), (["c"], ["b"], 20, 10, 18, 0.9, 1.5, 0.1, 2.0),
            (["d"], ["e"], 10, 10, 5, 0.5, 2.0, 0.1, 1.0)]
    df = spark.createDataFrame(rows, "antecedent array<string>, consequent array<string>, a long, b long, "
                                     "ab long, confidence double, lift double, leverage double, conviction double")
    got = [(r["rank"], r["antecedent"][0]) for r in m.top_rules_by_confidence(df, 0.8, 5).collect()]
    assert got == [(1, "c"), (2, "a")]


def test_kmeans_laws(spark):
    rng = random.Random(2)
    pts = [(i, [rng.gauss(cx, 0.5), rng.gauss(cy, 0.5)])
           for i, (cx, cy) in enumerate([(0, 0)] * 50 + [(10, 10)] * 50 + [(0, 10)] * 50)]
    pts.append((999, [5.0, 5.0]))
    df = spark.createDataFrame(pts, "line_id long, features array<double>")
    centers = k.sample_centers(df, 3, "line_id", 4)
    again = k.sample_centers(df, 3, "line_id", 4)
    assert [r["line_id"] for r in centers.collect()] == [r["line_id"] for r in again.collect()]
    assert len({r["line_id"] for r in centers.collect()}) == 3
    assert k.sample_centers(df.limit(2), 5, "line_id", 1).count() == 2
    start = [r["center"] for r in centers.orderBy("cluster").collect()]
    rows, history = k.kmeans_lloyd(df, start, 1e-4, 100)
    assert sum(r[2] for r in rows) == len(pts)
    assert rows[0][3] == len(history) and (history[-1][1] <= 1e-4 or len(history) == 100)
    costs = [k.clustering_cost(df, c).first()["cost"] for c in (start, [r[1] for r in rows])]
    assert costs[1] <= costs[0]
    # an empty cluster keeps its centre; ties go to the lowest index
    far = start + [[1000.0, 1000.0]]
    step = k.update_centers(df, far)
    assert step[3][1] == 0 and step[3][2] == [1000.0, 1000.0]
    tie = spark.createDataFrame([(1, [0.0, 0.0])], "line_id long, features array<double>")
    assert k.assign_clusters(tie, [[1.0, 0.0], [-1.0, 0.0]]).first()["cluster"] == 0


@pytest.mark.parametrize("skip", [0, 2, 5])
def test_initial_letter_counts_match_brute_force(spark, skip):
    from quarry.operators.text import initial_letter_counts

    # made-up text lines with tabs, hyphens, digits, accents, runs of spaces
    lines = ["Alpha beta\\tgamma-delta  épsilon 42 zeta", "", None, "one", "a b c d e f g h",
             "   Leading and trailing   ", "Über naïve café x-ray"]
    rows = [(i % 3, v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "doc int, value string")
    want, want_doc = {}, {}
    for doc, v in rows:
        if v is None:
            continue
        norm = "".join(ch for ch in v if ("a" <= ch.lower() <= "z" and ch.isascii()) or ch == " ").lower()
        words = norm.split()
        for w in words[:max(len(words) - skip, 0)]:
            want[w[0]] = want.get(w[0], 0) + 1
            want_doc[(doc, w[0])] = want_doc.get((doc, w[0]), 0) + 1
    got = {r["letter"]: r["n"] for r in initial_letter_counts(df, skip_last=skip).collect()}
    got_doc = {(r["doc"], r["letter"]): r["n"] for r in initial_letter_counts(df, skip_last=skip, by=["doc"]).collect()}
    assert got == want and got_doc == want_doc


def test_equal_baskets_are_dealt_to_partitions_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(m, "TASK_BASKETS", 100)
    monkeypatch.setattr(m, "PACK", 10)
    baskets = spark.range(1000).select(F.when(F.col("id") < 900, F.array(F.lit("a=1"), F.lit("b=1"))).otherwise(F.array(F.lit("a=1"))).alias("items"))
    dealt = m.dealt_baskets(m.weighted(baskets, "items"), 1000)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 8 and max(sizes) <= 200
    assert {tuple(r["items"]): r["count"] for r in dealt.groupBy("items").count().collect()} == {("a=1", "b=1"): 900, ("a=1",): 100}
    got = {tuple(r["items"]): r["n"] for r in m.frequent_itemsets(baskets, 900).collect()}
    assert got == {("a=1",): 1000, ("b=1",): 900, ("a=1", "b=1"): 900}
