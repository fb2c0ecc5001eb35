"""Dated versions, drift between deliveries, failure risk and key terms, against plain versions on small rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quarry.operators import text
from quarry.operators.drift import mix_drift
from quarry.operators.history import as_of, dated_versions
from quarry.operators.records import failure_risk
from quarry.operators.text import key_terms, word_counts

START = datetime(2026, 1, 1)
EVENTS = "who string, value string, at timestamp, seq int"


@pytest.fixture(scope="module")
def events():
    """One key holds most of the events, so that it spans several ranges."""
    rng = random.Random(5)
    return [(rng.choice(["hot"] * 8 + ["a", "b"]), rng.choice("xxy"), START + timedelta(hours=rng.randrange(300)), k) for k in range(600)]


def plain_versions(events):
    by_key, out = defaultdict(dict), {}
    for who, value, at, _ in sorted(events, key=lambda e: e[3]):
        by_key[who][at] = value
    for who, values in by_key.items():
        starts = []
        for at in sorted(values):
            if not starts or starts[-1][0] != values[at]:
                starts.append((values[at], at))
        for k, (value, at) in enumerate(starts):
            out[who, k + 1] = (value, at, starts[k + 1][1] if k + 1 < len(starts) else None)
    return out


@pytest.mark.parametrize("partitions", ["1", "9"])
def test_versions_equal_a_plain_replay_in_any_order(spark, events, partitions):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        shuffled = random.Random(1).sample(events, len(events))
        got = dated_versions(spark.createDataFrame(shuffled, EVENTS), ["who"], "value", "at", ["seq"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert len(got) == len(plain_versions(events))
    assert {(r.who, r.version): (r.value, r.valid_from, r.valid_to) for r in got} == plain_versions(events)


def test_state_as_of_a_moment(spark, events):
    history = dated_versions(spark.createDataFrame(events, EVENTS), ["who"], "value", "at", ["seq"])
    moment = START + timedelta(hours=150)
    want = {who: value for (who, _), (value, since, until) in plain_versions(events).items() if since <= moment and (until is None or until > moment)}
    got = as_of(history, F.lit(moment)).collect()
    assert {r.who: r.value for r in got} == want and len(got) == len(want)


def test_drift_counts_values_missing_from_either_side(spark):
    rows = [("f1", "a"), ("f1", "b"), ("f2", "a"), ("f2", "a"), ("f3", None), ("f4", None), ("f4", "a"), ("f4", "c")]
    files = [("f4", 3), ("f3", 2), ("f1", 1), ("f2", 1), ("empty", 0)]
    got = mix_drift(spark.createDataFrame(rows, "name string, v string"), spark.createDataFrame(files, "name string, at int"), "name", "at", ["v"])
    found = {r.name: (r.n_rows, r.n_before, r.drift) for r in got.collect()}
    assert found.keys() == {"f1", "f2", "f3", "f4"}
    assert found["f1"] == (2, 0, None) and found["f2"] == (2, 2, pytest.approx(0.5)) and found["f3"] == (1, 4, pytest.approx(1.0))
    assert found["f4"] == (3, 5, pytest.approx((abs(1 / 3 - 3 / 5) + 1 / 5 + abs(1 / 3 - 1 / 5) + 1 / 3) / 2))


def test_failure_risk_uses_first_results_only(spark):
    rows = [(1, "r1", "ma", "F"), (2, "r1", "PH", "f"), (3, "r1", "MA", "A"), (1, "r2", "MA", "F"), (2, "r2", "PH", "B"),
            (1, "r3", "MA", "X"), (2, "r3", "PH", "C"), (3, "r3", "MA", "F"), (1, "r4", "MA", "C")]
    made = spark.createDataFrame(rows, "k int, roll string, subject string, grade string")
    got = {(r.earlier_subject, r.later_subject): tuple(r)[2:] for r in failure_risk(made.union(made.withColumn("k", F.col("k") + 10)), ["k"]).collect()}
    assert got == {("MA", "PH"): (2, 1, 0, 0, 0.5, None), ("PH", "MA"): (0, 0, 1, 1, None, 1.0)}


def test_key_terms_leave_out_words_of_every_document(spark):
    lines = [(1, "the Cat the cat"), (1, None), (2, "the dog-house"), (3, "THE"), (3, "é 1"), (4, "12 !")]
    got = key_terms(word_counts(spark.createDataFrame(lines, "doc_id int, value string"), ["doc_id"]), top=1).collect()
    assert [tuple(r) for r in sorted(got)] == [(1, 1, "cat", 2, 1, round(2 * math.log(3), 6)), (2, 1, "doghouse", 1, 1, round(math.log(3), 6))]


def test_word_counts_equal_plain_counting(spark):
    texts = {k: " ".join(random.Random(k).choices(["a", "B", "cc", "D-d"], k=k)) for k in range(6)}
    got = word_counts(spark.createDataFrame(list(texts.items()), "doc_id int, value string"), ["doc_id"]).collect()
    want = Counter((k, w.replace("-", "").lower()) for k, text in texts.items() for w in text.split())
    assert {(r.doc_id, r.word): r.n for r in got} == want


def test_key_terms_count_and_rank_words_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(text, "TASK_LINES", 20)
    monkeypatch.setattr(text, "STRETCH", 5)
    rows = [(d, n, f"common own{chr(97 + d)} part{chr(97 + n % 7)}") for d in range(4) for n in range(100)]
    lines = spark.createDataFrame(rows, "doc_id int, line_no int, value string")
    dealt = text.dealt_lines(lines)
    assert dealt.rdd.getNumPartitions() == 400 // 20 + 1
    assert max(dealt.groupBy(F.spark_partition_id()).count().toPandas()["count"]) < 100    # no task holds a whole document
    got = key_terms(word_counts(dealt, ["doc_id"])).collect()
    assert sorted((r["doc_id"], r["word"], r["n"], r["n_docs"]) for r in got) == [(d, f"own{chr(97 + d)}", 100, 1) for d in range(4)]
