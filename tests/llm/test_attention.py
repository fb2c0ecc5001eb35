"""The attention model's probabilities and gradient against a plain version that goes from token to token."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import attention_lm as lm

IDS = 9


def plain_log_probabilities(p, share, others, inputs, targets):
    """Log probability of each target row after the input rows up to its place, in double precision."""
    gram, out = p["o"].T @ p["o"] + others, []
    for i, target in enumerate(targets):
        seen = p["e"][inputs[:i + 1]]
        weight = np.exp([seen[-1] @ p["q"] @ (row @ p["k"]) + p["d"][i - j] for j, row in enumerate(seen)])
        h = np.tanh(weight / weight.sum() @ (seen @ p["v"]) + seen[-1] @ p["x"] + p["h"])
        out.append(np.log(((p["o"][target] @ h) ** 2 + share[target]) / (h @ gram @ h + 1)))
    return np.array(out)


@pytest.fixture
def made():
    seed = np.random.default_rng(4)
    counts = seed.integers(1, 9, (IDS + 1, 2)).astype(float)
    counts[lm.PAD] = 0
    share = lm.shares(counts)
    p = {k: v.astype(np.float64) for k, v in lm.first_weights(share).items()}
    p["d"] = seed.normal(size=lm.WIDTH)
    p["e"][lm.PAD] = p["o"][lm.PAD] = 0
    return seed, p, counts, share


def single(p):
    return {k: v.astype(np.float32) for k, v in p.items()}


def test_probabilities_of_short_texts_equal_a_plain_version(made):
    seed, p, counts, share = made
    bounds = np.array([0, 1, 1, lm.SCORED, 2 * lm.SCORED - 5])
    inputs, targets = seed.integers(0, IDS, (2, bounds[-1]))
    got = lm.log_probabilities(lm.finished(single(p), counts), inputs, targets, bounds)
    want = [plain_log_probabilities(p, share, 0, inputs[a:b] + 1, targets[a:b] + 1) for a, b in zip(bounds, bounds[1:])]
    assert got == pytest.approx(np.concatenate(want), abs=1e-4)


def test_gradient_equals_small_differences_of_the_loss(made):
    seed, p, _, share = made
    lengths, others = [lm.WIDTH] * lm.TAUGHT + [1, 20], 0.3 * np.eye(lm.HIDDEN)  # more windows than are worked on at once
    rows, goals = seed.integers(1, IDS + 1, (2, len(lengths), lm.WIDTH))
    real = np.arange(lm.WIDTH) < np.array(lengths)[:, None]
    rows[~real] = lm.PAD
    some = single(p)
    grad = lm._gradient(some, rows, goals, real, share, others.astype(np.float32), {k: np.full_like(some[k], 7) for k in "eo"})

    def loss(moved):
        return -np.concatenate([plain_log_probabilities(moved, share, others, r[:n], g[:n]) for r, g, n in zip(rows, goals, lengths)]).mean()

    for name in p:
        way = seed.normal(size=p[name].shape)
        step = 1e-4 * way
        slope = (loss({**p, name: p[name] + step}) - loss({**p, name: p[name] - step})) / 2e-4
        assert float((grad[name] * way).sum()) == pytest.approx(slope, rel=1e-2, abs=1e-4), name


def test_repeated_ids_pass_the_layers_once_a_batch(made):
    _, p, _, share = made
    multiplied = []

    class Watched(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs, **options):
            plain = [np.asarray(v) for v in inputs]
            if ufunc is np.matmul:
                multiplied.append(max(map(len, plain)))
            return getattr(ufunc, method)(*plain, **options)

    some = single(p)
    rows = np.resize([1, 2, 3], (lm.TAUGHT, lm.WIDTH))
    room = {k: np.empty_like(some[k]) for k in "eo"}
    lm._gradient({**some, "e": some["e"].view(Watched)}, rows, rows, rows > 0, share, np.zeros((lm.HIDDEN, lm.HIDDEN), np.float32), room)
    assert multiplied and max(multiplied) <= lm.EMBED  # the layers' own rows; the batch has 1536 places
