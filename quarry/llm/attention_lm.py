"""A small causal self-attention model over subword ids, trained and run in numpy.

The output layer gives id i the probability ((o_i . h)^2 + u_i) / (h' G h + 1),
where h is the hidden state, u the share of each id in training and G the sum of
all o o'. It is normalised over the whole vocabulary, yet costs the same for any
number of ids, which lets the model read a large corpus on plain processors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quarry.llm.words import spans

#: A window scores SCORED tokens and sees CONTEXT more before them; training scores whole windows.
SCORED, CONTEXT = 32, 16
WIDTH = SCORED + CONTEXT
EMBED, KEY, HIDDEN = 24, 7, 32
#: Where the columns of the query, key, value and direct layers begin and end when they lie side by side.
LAYERS = (0, KEY, 2 * KEY, 2 * KEY + HIDDEN, 2 * KEY + 2 * HIDDEN)
#: Windows that are scored at once, and that are taught at once.
WINDOWS, TAUGHT = 64, 32
#: Table rows that are multiplied at once.
STRIP = 4096
PAD = 0
#: Weights that do not belong to one id.
OTHER = "qkvxhd"


@dataclass
class AttentionModel:
    """Per-id tables of a trained model: everything that depends on one id alone is computed once.

    Row 0 of the tables is padding, row i + 1 stands for id i.
    """

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    own: np.ndarray
    distance: np.ndarray
    out: np.ndarray
    gram: np.ndarray
    share: np.ndarray


def windows_of(bounds: np.ndarray, scored: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each window, start and end of its sequence; every token lies in the scored part of one window."""
    counts = -(-np.diff(bounds) // scored)
    first = np.repeat(bounds[:-1], counts)
    return first + spans(np.zeros(len(counts), np.int64), counts) * scored, first, np.repeat(bounds[1:], counts)


def gather(rows: np.ndarray, start: np.ndarray, first: np.ndarray, last: np.ndarray, scored: int) -> np.ndarray:
    """Table rows of whole windows, padding outside their sequence."""
    at = start[:, None] + np.arange(scored - WIDTH, scored)
    found = np.take(rows, at, mode="clip")
    found[(at < first[:, None]) | (at >= last[:, None])] = PAD
    return found


def distance_mask(distance: np.ndarray, scored: int) -> np.ndarray:
    """Score added for each scored token and each token of its window: by distance, and never ahead."""
    gap = np.arange(WIDTH - scored, WIDTH)[:, None] - np.arange(WIDTH)
    return np.where(gap >= 0, distance[np.clip(gap, 0, WIDTH - 1)], -1e4).astype(np.float32)


def log_probabilities(model: AttentionModel, inputs: np.ndarray, targets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log probability of each target id after the inputs up to its place in the same sequence."""
    start, first, last = windows_of(bounds, SCORED)
    rows, goals = inputs.astype(np.int64) + 1, targets.astype(np.int64) + 1
    mask, ones, steps = distance_mask(model.distance, SCORED), np.ones((WIDTH, 1), np.float32), np.arange(SCORED)
    take = lambda table, at: np.take(table, at, axis=0, mode="clip")
    out = np.empty(len(inputs), np.float32)
    for a in range(0, len(start), WINDOWS):
        part = slice(a, a + WINDOWS)
        ids = gather(rows, start[part], first[part], last[part], SCORED)
        now = ids[:, CONTEXT:]
        weight = take(model.query, now) @ np.ascontiguousarray(take(model.key, ids).transpose(0, 2, 1))
        weight += mask
        np.exp(_at_most_60(weight), out=weight)
        hidden = weight @ take(model.value, ids)
        hidden *= 1 / (weight @ ones)
        hidden += take(model.own, now)
        hidden = np.tanh(hidden, out=hidden).reshape(-1, HIDDEN)
        at = (start[part][:, None] + steps).ravel()
        goal = take(goals, at)
        chosen = np.einsum("ij,ij->i", hidden, take(model.out, goal))
        total = np.einsum("ij,ij->i", hidden @ model.gram, hidden)
        found = np.log((chosen * chosen + take(model.share, goal)) / (total + 1))
        real = at < np.repeat(last[part], SCORED)
        out[at[real]] = found[real]
    return out


def shares(counts: np.ndarray) -> np.ndarray:
    """The smoothed share of each table row in all targets, from (inputs, targets) counts of the rows."""
    smooth = counts[:, 1] + 0.1
    smooth[PAD] = 0
    return (smooth / smooth.sum()).astype(np.float32)


def first_weights(share: np.ndarray) -> dict:
    """Random weights to start from, the same ones for the same shares."""
    seed, n = np.random.default_rng(0), len(share)
    p = {"e": seed.normal(0, 0.3, (n, EMBED)), "q": seed.normal(0, 0.2, (EMBED, KEY)), "k": seed.normal(0, 0.2, (EMBED, KEY)),
         "v": seed.normal(0, 0.2, (EMBED, HIDDEN)), "x": seed.normal(0, 0.3, (EMBED, HIDDEN)), "h": seed.normal(0, 0.5, HIDDEN),
         "d": np.zeros(WIDTH), "o": (seed.normal(0, 0.3, (n, HIDDEN)) + 0.3) * np.sqrt(share)[:, None]}
    return {k: v.astype(np.float32) for k, v in p.items()}


class Learner:
    """Moves a copy of given weights by Adam steps on the exact gradient, and counts the rows it met."""

    def __init__(self, weights: dict, share: np.ndarray):
        self.weights, self.share, self.step = {k: v.copy() for k, v in weights.items()}, share, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
        self.counts = np.zeros((len(share), 2))
        self.seed = np.random.default_rng(0)

    def read(self, inputs: np.ndarray, targets: np.ndarray, bounds: np.ndarray, batch: int, rate: float, fade: bool = False) -> None:
        """Learn from each token of some sequences once, ``batch`` windows a step; with ``fade`` the steps shrink to nothing.

        Steps hold fewer windows where there would be less than a hundred steps.
        Rows that do not occur stay as they are, so only the others are worked on.
        """
        x, y = inputs.astype(np.int64) + 1, targets.astype(np.int64) + 1
        self.counts += np.stack([np.bincount(v, minlength=len(self.share)) for v in (x, y)], axis=1)
        start, first, last = windows_of(bounds, WIDTH)
        batch = max(min(batch, 32), min(batch, len(start) // 100))
        parts = np.array_split(self.seed.permutation(len(start)), -(-len(start) // batch))
        met = np.flatnonzero(np.bincount(np.concatenate([[PAD], x, y])))
        place = np.zeros(len(self.share), np.int64)
        place[met] = np.arange(len(met))
        x, y, share = place[x], place[y], self.share[met]
        all_weights, all_moments = self.weights, self.moments
        self.weights = p = {k: v[met] if k in "eo" else v for k, v in all_weights.items()}
        self.moments = {k: tuple(v[met] if k in "eo" else v for v in pair) for k, pair in all_moments.items()}
        others = all_weights["o"].T @ all_weights["o"] - p["o"].T @ p["o"]
        room = {k: np.empty_like(p[k]) for k in "eo"}
        for k, part in enumerate(parts):
            at = start[part][:, None] + np.arange(WIDTH)
            grad = _gradient(p, gather(x, start[part], first[part], last[part], WIDTH), np.take(y, at, mode="clip"),
                             at < last[part][:, None], share, others, room)
            self._move(grad, rate * (1 - k / len(parts) if fade else 1))
        for k in "eo":
            all_weights[k][met] = p[k]
            for old, new in zip(all_moments[k], self.moments[k]):
                old[met] = new
        self.weights, self.moments = all_weights, all_moments

    def _move(self, grad: dict, rate: float) -> None:
        self.step += 1
        pace = rate * min(1, self.step / 50) * (1 - 0.99 ** self.step) ** 0.5 / (1 - 0.9 ** self.step)
        for k, (m, s) in self.moments.items():  # sums instead of means, ten and a hundred times as large
            g = grad[k]  # reused for each product, as the tables are large
            m *= 0.9
            m += g
            g *= g
            s *= 0.99
            s += g
            np.sqrt(s, out=g)
            g += 1e-7
            np.divide(m, g, out=g)
            g *= pace
            self.weights[k] -= g


def packed(weights: dict) -> np.ndarray:
    """All weights in one table: a row for each row of the tables of ids, then the other weights."""
    other = np.concatenate([weights[k].ravel() for k in OTHER])
    other = np.pad(other, (0, -len(other) % (EMBED + HIDDEN))).reshape(-1, EMBED + HIDDEN)
    return np.concatenate([np.column_stack([weights["e"], weights["o"]]), other])


def moved(weights: dict, table: np.ndarray) -> dict:
    """The weights after adding a table of the layout of ``packed``."""
    n = len(weights["e"])
    out = {"e": weights["e"] + table[:n, :EMBED], "o": weights["o"] + table[:n, EMBED:]}
    other, at = table[n:].ravel(), 0
    for k in OTHER:
        out[k] = weights[k] + other[at:at + weights[k].size].reshape(weights[k].shape)
        at += weights[k].size
    return {k: out[k].astype(np.float32) for k in weights}


def mean_move(moves: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The mean of several learners' moves, each row weighted by how often a learner met it, and the summed counts."""
    total, out = sum(counts), np.zeros(moves[0].shape, np.float32)
    for move, met in zip(moves, counts):
        out += move * np.repeat(met / np.maximum(total, 1), [EMBED, HIDDEN], axis=1).astype(np.float32)
    return out, total


def finished(p: dict, counts: np.ndarray) -> AttentionModel:
    """The model of trained weights. Ids that training never met are neutral as inputs and have their smoothed share as targets."""
    e, o = (np.where(counts[:, k:k + 1] > 0, p[name], 0).astype(np.float32) for k, name in enumerate("eo"))
    query = np.column_stack([e @ p["q"], np.ones(len(e))]).astype(np.float32)
    key = np.column_stack([e @ p["k"], np.where(np.arange(len(e)) == PAD, -1e4, 0)]).astype(np.float32)  # rules out padding
    return AttentionModel(query, key, e @ p["v"], e @ p["x"] + p["h"], p["d"], o, o.T @ o, shares(counts))


def warm_up(inputs: np.ndarray, targets: np.ndarray, bounds: np.ndarray, ids: int, passes: int = 2, batch: int = 32,
            rate: float = 2e-2) -> Learner:
    """A learner for ``ids`` possible ids that has read a few sequences ``passes`` times in small steps."""
    counts = np.stack([np.bincount(v.astype(np.int64) + 1, minlength=ids + 1) for v in (inputs, targets)], axis=1)
    share = shares(counts)
    learner = Learner(first_weights(share), share)
    for k in range(passes):
        learner.read(inputs, targets, bounds, batch, rate / (1 + k), fade=k == passes - 1)
    learner.counts = counts.astype(np.float64)
    return learner


def train(inputs: np.ndarray, targets: np.ndarray, bounds: np.ndarray, ids: int) -> AttentionModel:
    """Fit a model for ``ids`` possible ids to a few sequences."""
    learner = warm_up(inputs, targets, bounds, ids)
    return finished(learner.weights, learner.counts)


def _gradient(p: dict, w: np.ndarray, goal: np.ndarray, real: np.ndarray, share: np.ndarray, others: np.ndarray,
              room: dict) -> dict:
    """Gradient of the mean loss of one batch of windows ``w`` towards the ids ``goal``; ``others`` is G of the rows outside ``p``.

    The tables of ids get theirs in the arrays of ``room``, whose contents are lost. Each id goes through the layers once a batch,
    there and back, however often it occurs. A few windows are worked on at a time, so that their arrays stay in the
    processor's cache. Padding needs no mask here: it ends a window, where no real token looks.
    """
    o, flat = p["o"], lambda m: m.reshape(-1, m.shape[-1])
    gram, mask, ones = o.T @ o + others, distance_mask(p["d"], WIDTH), np.ones((WIDTH, 1), np.float32)
    layers = np.concatenate([p[name] for name in "qkvx"], axis=1)
    q, k, v, x = (slice(a, b) for a, b in zip(LAYERS, LAYERS[1:]))
    part = (real / max(real.sum(), 1)).reshape(-1, 1).astype(np.float32)
    w, goal = w.ravel(), goal.ravel()
    for table in room.values():
        table.fill(0)
    met = np.flatnonzero(np.bincount(w))
    place = np.zeros(len(o), np.int64)
    place[met] = np.arange(len(met))
    w, rows = place[w], p["e"][met]
    passed = rows @ layers
    passed[:, x] += p["h"]
    returned, by_gap, spread_out = np.zeros_like(passed), np.zeros_like(mask), np.zeros_like(gram)
    into, onto = _pairs(returned), _pairs(o)
    for start in range(0, len(w), TAUGHT * WIDTH):
        at = slice(start, start + TAUGHT * WIDTH)
        seen = np.take(passed, w[at], axis=0).reshape(-1, WIDTH, LAYERS[-1])
        a = seen[:, :, q] @ seen[:, :, k].transpose(0, 2, 1)
        a += mask
        np.exp(_at_most_60(a), out=a)
        scale = 1 / (a @ ones)
        mean = a @ seen[:, :, v]
        mean *= scale
        h = flat(mean + seen[:, :, x])
        np.tanh(h, out=h)
        out = np.take(o, goal[at], axis=0)
        chosen = np.einsum("ij,ij->i", h, out)[:, None]
        spread = h @ gram
        pull = part[at] * 2 * chosen / (chosen * chosen + share[goal[at], None] + np.float32(1e-12))
        push = part[at] * 2 / (np.einsum("ij,ij->i", spread, h)[:, None] + 1)
        by_window = h.reshape(mean.shape)
        spread_out += (by_window.transpose(0, 2, 1) @ (push * h).reshape(mean.shape)).sum(axis=0)
        _add_at(room["o"], np.take(onto, goal[at], axis=0), h * -pull)
        spread *= push
        out *= pull
        spread -= out
        h *= h
        spread *= np.subtract(1, h, out=h)
        dz, back = spread.reshape(-1, WIDTH, HIDDEN), np.empty_like(seen)
        back[:, :, x] = dz
        dz *= scale
        np.matmul(a.transpose(0, 2, 1), dz, out=back[:, :, v])
        da = dz @ seen[:, :, v].transpose(0, 2, 1)
        da -= np.einsum("ijk,ijk->ij", dz, mean)[:, :, None]
        da *= a
        np.matmul(da, seen[:, :, k], out=back[:, :, q])
        np.matmul(da.transpose(0, 2, 1), seen[:, :, q], out=back[:, :, k])
        _add_at(returned, np.take(into, w[at], axis=0), back)
        by_gap += da.sum(axis=0)
    room["e"][met] = returned @ layers.T
    by_layer = rows.T @ returned
    for start in range(0, len(o), STRIP):
        room["o"][start:start + STRIP] += o[start:start + STRIP] @ spread_out
    gap = np.clip(np.arange(WIDTH)[:, None] - np.arange(WIDTH), 0, WIDTH - 1)
    return {**room, "h": returned[:, x].sum(axis=0), "d": np.bincount(gap.ravel(), by_gap.ravel(), WIDTH).astype(np.float32),
            **{name: by_layer[:, s].copy() for name, s in zip("qkvx", (q, k, v, x))}}


def _at_most_60(scores: np.ndarray) -> np.ndarray:
    """The scores cut at 60 in place, where their powers of e still have room in single precision."""
    return np.minimum(scores, 60, out=scores) if scores.max() > 60 else scores


def _pairs(table: np.ndarray) -> np.ndarray:
    """The numbers of each row's pairs of neighbours in a table."""
    return np.arange(table.size // 2).reshape(len(table), -1)


def _add_at(table: np.ndarray, pairs: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to those pairs of ``table``: as complex numbers, which takes half as many steps."""
    np.add.at(table.view(np.complex64).reshape(-1), pairs.ravel(), values.view(np.complex64).ravel())
