"""Passages copied from earlier documents against a plain version, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm import passages

LAYOUT = "doc_id long, text string, copy string, place int"


def without_repeats(rows, window):
    """(n_words, n_removed, text) per id, one window after the other."""
    docs = {i: (t or "").encode().split() for i, t, *_ in rows}  # splits at ASCII white space only
    first = {}
    for i in sorted(docs):
        for k in range(len(docs[i]) - window + 1):
            first.setdefault(tuple(docs[i][k:k + window]), i)
    out = {}
    for i, words in docs.items():
        gone = {p for k in range(len(words) - window + 1) if first[tuple(words[k:k + window])] < i for p in range(k, k + window)}
        out[i] = (len(words), len(gone), b" ".join(w for p, w in enumerate(words) if p not in gone).decode())
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    word = lambda: rng.choice("ab") + str(rng.randrange(30))
    pool = [[word() for _ in range(rng.randrange(8, 90))] for _ in range(12)]
    texts = [None, "", " \t\n", "One", "é漢字 x\x1cy", "same " * 300, "same " * 290]
    for _ in range(120):
        parts = [rng.choice(pool)[rng.randrange(8):] if rng.random() < 0.6 else [word() for _ in range(rng.randrange(20))] for _ in range(4)]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(w for part in parts for w in part))
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, "c", 0) for i, t in zip(ids, texts)]


@pytest.mark.parametrize("window", [5, 20, 50])
def test_what_is_left_matches_a_plain_version(spark, rows, window):
    got = passages.remove_repeats(spark.createDataFrame(rows, LAYOUT).repartition(5), window).collect()
    assert len(got) == len(rows) and {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == without_repeats(rows, window)
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    for r in got:
        assert sum(f.end - f.start for f in r.factors) == r.n_removed
        for f in r.factors:
            last, source = words[r.doc_id][f.end - window:f.end], words[f.source]
            assert f.source < r.doc_id and any(source[k:k + window] == last for k in range(len(source)))


def test_rows_without_an_own_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    made = [(None, text), (3, text), (3, text + " end"), (4, text), (4, text)]
    got = passages.remove_repeats(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 60, 0), (3, 60, 0), (3, 61, 0), (4, 60, 60), (4, 60, 60)]
    assert passages.remove_repeats(spark.createDataFrame([], LAYOUT)).count() == 0


def test_hashes_of_runs_depend_on_their_values_only():
    values = np.random.default_rng(0).integers(0, 1 << 63, 200).astype(np.uint64)
    runs = passages.Runs(np.concatenate([values, values]))
    marks = runs.marks(np.arange(371), 30)
    assert (marks[:171] == marks[200:]).all() and len(set(marks.tolist())) == 200
    assert runs.marks(np.array([3]), np.array([90])) == runs.marks(np.array([203]), np.array([90])) != runs.marks(np.array([3]), np.array([91]))
    for length in (1, 2, 7, 35):
        assert passages.least_of_runs(values, length).tolist() == [min(values[i:i + length].tolist()) for i in range(201 - length)]
