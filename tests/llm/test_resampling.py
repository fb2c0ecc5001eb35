"""The draw by importance against a plain version, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import resampling

LAYOUT = "doc_id long, text string, score long, weight string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def counted(texts):
    out = [0] * 10000
    for t in texts:
        for bucket in features(t)[1]:
            out[bucket] += 1
    return out


def drawn(rows, target, percent, least):
    """(n_features, weight, score, rank) per id, one document after the other."""
    s, t = counted(r[1] for r in rows), counted(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t)]
    out, able = {}, []
    for i, text, *_ in rows:
        n, found = features(text)
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
        able += [i] if n >= least else []
    able.sort(key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:len(able) * percent // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["Alpha", "beta", "gämma", "x1", "don't", "漢字", "delta-echo", "A", "z" * 70]
    made = [None, "", " \t.,", "One", "x" * 5000, *(" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(300))]
    return [(i, t, i, "w") for i, t in enumerate(made)]


def test_draw_matches_a_plain_version(spark, rows):
    target = ["Alpha beta gamma x1", "alpha BETA", None, ""]
    frame = spark.createDataFrame(rows, LAYOUT).repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, least in ((5, 20), (40, 1), (0, 1), (100, 0)):
        got = resampling.resample(frame, wanted, percent, least).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == drawn(rows, target, percent, least)


def test_rows_with_equal_or_no_ids_are_drawn_one_by_one(spark):
    # made-up rows: one text under few ids
    frame = spark.createDataFrame([(i, "same words here", 0, "") for i in [None] * 5 + [7] * 15 + [8] * 20], LAYOUT)
    got = resampling.resample(frame, frame, 40, 1).collect()
    assert len(got) == 40 and sorted(r.rank for r in got if r.rank) == list(range(1, 17))


def test_empty_tables(spark):
    none = spark.createDataFrame([], LAYOUT)
    some = spark.createDataFrame([(1, "a b", 0, "")], LAYOUT)
    assert resampling.resample(none, some).count() == 0
    assert resampling.resample(some, none, 100, 1).first().rank == 1


def test_selected_key_is_that_of_a_full_sort(spark):
    rng = random.Random(1)
    keys = [(rng.randrange(-4, 4), rng.randrange(50)) for _ in range(500)] + [(-(1 << 63), -(1 << 63)), ((1 << 63) - 1, 5)]
    frame = spark.createDataFrame(keys, "a long, b long").repartition(5)
    for n in (1, 2, 250, 501, 502):
        assert resampling.nth_key(frame, n) == sorted(keys)[n - 1]


def test_checksum_of_joined_words():
    zeros = resampling.ZeroBytes()
    first, second = b"some bytes", b"more" * 300
    joined = zeros.append(np.array([zlib.crc32(first)], np.uint32), np.array([len(second)])) ^ np.uint32(zlib.crc32(second))
    assert joined.tolist() == [zlib.crc32(first + second)]
    bounds, found = resampling.feature_buckets(pa.array(["B c", "", "d"]), zeros)
    assert bounds.tolist() == [0, 2, 2, 3] and found[:, 0].tolist() == [zlib.crc32(w) % 10000 for w in (b"b", b"c", b"d")]
    assert found[0, 1] == zlib.crc32(b"b c") % 10000 and found[0, 2] == found[1, 1] == resampling.BUCKETS
