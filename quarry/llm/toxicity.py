"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.labels import hashed, labelled_sample
from quarry.llm.words import code_words, column_of, spans, split_words, steps, sums

HASH_BITS = 18
PREFIXES = (3, 4, 5, 6)
THRESHOLD = 0.3
#: Letters and marks that are no part of a word when they stand at its ends.
OUTER = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»„“”‘’…–—"
#: A feature marks toxic tokens if its excess in toxic documents has this log likelihood ratio and precision.
EVIDENCE, PRECISION = 12.0, 0.9
PASSES, BATCH, RATE, DECAY = 6, 64, 0.3, 1e-5
#: Log odds between the most suspicious word of the clean training documents and a word that decides alone.
MARGIN = 1.0


@dataclass
class Tagger:
    """Feature weights of the toxic tag and log transition weights [from, to]; the clean tag's weights are 0.

    One word is enough for a toxic document if its log odds reach ``level``, which lies above all words of clean training documents.
    """

    weights: np.ndarray
    transitions: np.ndarray
    level: float = 0.0


def word_features(vocabulary: pa.Array) -> np.ndarray:
    """Hashed features of each word: itself without case and outer marks, and its first letters, for inflected forms."""
    core = pc.utf8_trim(pc.utf8_lower(vocabulary), characters=OUTER)
    cut = [core] + [pc.utf8_slice_codeunits(core, 0, n) for n in PREFIXES]
    return np.stack([hashed(x, seed) for seed, x in enumerate(cut)], axis=1) >> np.uint32(32 - HASH_BITS)


def tag_words(features: np.ndarray, codes: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Token labels from document labels: words of toxic documents with a feature that clean documents lack.

    A feature counts once for each pair of neighbouring words around it, so
    passages that several documents copy count once. It marks a word if toxic
    documents hold it far more often than their share of all words explains.
    """
    if not len(codes):
        return np.zeros(0, bool)
    doc = np.repeat(np.arange(len(labels)), np.diff(bounds))
    around = np.roll(codes, 1).astype(np.int64) * 0x9E3779B1 + np.roll(codes, -1) & (1 << 40) - 1
    strong = np.zeros((1 << HASH_BITS, features.shape[1]), bool)
    for kind in range(features.shape[1]):
        places, at = np.unique(around << HASH_BITS | features[codes, kind], return_inverse=True)
        clean = np.zeros(len(places), bool)
        clean[at[labels[doc] == 0]] = True
        mark = places & (1 << HASH_BITS) - 1
        n = np.bincount(mark, minlength=1 << HASH_BITS)
        k = n - np.bincount(mark[clean], minlength=1 << HASH_BITS)
        toxic = min(max(1 - clean.mean(), 1e-9), 1 - 1e-9)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.nan_to_num(k * np.log(k / (n * toxic))) + np.nan_to_num((n - k) * np.log((n - k) / (n * (1 - toxic))))
        strong[:, kind] = (ratio >= EVIDENCE) & (k >= PRECISION * n)
    hit = strong[features, np.arange(features.shape[1])].any(axis=1)
    return hit[codes] & (labels[doc] == 1)


def messages(emission: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of the toxic tag at every token of every document.

    Both recursions forget their start at a fixed rate, so they are solved for
    all tokens at once: each round carries messages one token further, until
    none changes.
    """
    (a, b), (c, d) = np.exp(transitions)
    first, last = bounds[:-1][np.diff(bounds) > 0], bounds[1:][np.diff(bounds) > 0] - 1
    forward, backward = emission.copy(), np.zeros_like(emission)
    for _ in range(10_000):
        odds = np.exp(np.clip(forward[:-1], -30, 30))
        new = emission.copy()
        new[1:] += np.log((b + d * odds) / (a + c * odds))
        new[first] = emission[first]
        odds = np.exp(np.clip(emission[1:] + backward[1:], -30, 30))
        back = np.zeros_like(emission)
        back[:-1] = np.log((c + d * odds) / (a + b * odds))
        back[last] = 0
        moved = max(np.abs(new - forward).max(initial=0), np.abs(back - backward).max(initial=0))
        forward, backward = new, back
        if moved < 1e-4:
            break
    return forward, backward


def marginals(emission: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The probability of the toxic tag at every token."""
    forward, backward = messages(emission, bounds, transitions)
    return 1 / (1 + np.exp(-np.clip(forward + backward, -30, 30)))


def train(texts: list[str], labels: np.ndarray) -> Tagger:
    """Fit the tagger to labelled tokens by gradient steps on the likelihood of whole documents' tags."""
    words = code_words(pa.array(texts, pa.string()), lower=False)
    features = word_features(words.vocabulary)
    tags = tag_words(features, words.codes, words.bounds, labels).astype(np.float64)
    weights, transitions = np.zeros(1 << HASH_BITS), np.zeros((2, 2))
    weights_sum, steps_sum = np.full(1 << HASH_BITS, 1e-6), np.full((2, 2), 1e-6)
    bias = np.log((tags.sum() + 1) / (len(tags) + 2)) / features.shape[1]  # most tokens are clean
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for docs in np.array_split(order.permutation(len(texts)), max(1, len(texts) // BATCH)):
            counts = words.counts[docs]
            at = spans(words.bounds[:-1][docs], counts)
            if not len(at):
                continue
            bounds = np.concatenate([[0], np.cumsum(counts)])
            used, y = features[words.codes[at]], tags[at]
            emission = (weights[used] + bias).sum(axis=1)
            forward, backward = messages(emission, bounds, transitions)
            p = 1 / (1 + np.exp(-np.clip(forward + backward, -30, 30)))
            step = np.bincount(used.ravel(), weights=np.repeat(p - y, used.shape[1]), minlength=len(weights)) + DECAY * weights
            weights_sum += step * step
            weights -= RATE * step / np.sqrt(weights_sum)
            inner = np.ones(len(at), bool)
            inner[bounds[:-1][counts > 0]] = False
            after = np.flatnonzero(inner)
            joint = np.stack([np.exp(np.clip(forward[after - 1] * i + transitions[i, j] + (emission + backward)[after] * j, -60, 60))
                              for i in (0, 1) for j in (0, 1)])
            joint = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
            seen = np.array([[((y[after - 1] == i) & (y[after] == j)).sum() for j in (0, 1)] for i in (0, 1)])
            step = joint - seen
            steps_sum += step * step
            transitions = np.clip(transitions - 0.1 * step / np.sqrt(steps_sum), -2, 2)  # keeps messages short-lived
    tagger = Tagger((weights + bias).astype(np.float32), transitions)
    top = highest(words.bounds, tag_texts(pa.array(texts, pa.string()), tagger)[1])[labels == 0]
    tagger.level = max(0.0, float(log_odds(top).max(initial=0)) + MARGIN)
    return tagger


def tag_texts(texts: pa.Array, tagger: Tagger) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the texts and the toxic tag's probability at every word."""
    words = code_words(texts, lower=False)
    emission = tagger.weights[word_features(words.vocabulary)].sum(axis=1)[words.codes]
    return words.bounds, marginals(emission, words.bounds, tagger.transitions)


def highest(bounds: np.ndarray, p: np.ndarray) -> np.ndarray:
    """The highest of each document's word probabilities, 0 without words."""
    out, full = np.zeros(len(bounds) - 1), np.diff(bounds) > 0
    if full.any():
        out[full] = np.maximum.reduceat(p, bounds[:-1][full])
    return out


def document_scores(bounds: np.ndarray, p: np.ndarray, level: float = 0.0) -> np.ndarray:
    """The probability that a document holds two toxic words, or the score of its most suspicious word if that is higher.

    A word scores ``THRESHOLD`` if its log odds are ``level``. Both count the same in
    texts of any length. Texts without words score 0.
    """
    p = np.minimum(p.astype(np.float64), 1 - 1e-9)
    none = np.exp(sums(np.log1p(-p), bounds))
    two = np.clip(1 - none - none * sums(p / (1 - p), bounds), 0, 1)
    one = 1 / (1 + np.exp(level - log_odds(highest(bounds, p)) - np.log(THRESHOLD / (1 - THRESHOLD))))
    return np.where(np.diff(bounds) > 0, np.maximum(one, two), 0)


def log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-9, 1 - 1e-9)
    return np.log(p / (1 - p))


def word_offsets(text: str) -> np.ndarray:
    """Start and end of each word of a text, in code points."""
    _, words = split_words(pa.array([text], pa.string()), lower=False)
    at, out = 0, []
    for word in words.to_pylist():
        at = text.index(word, at)
        out.append((at, at + len(word)))
        at += len(word)
    return np.array(out, np.int64).reshape(-1, 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: tuple[int, int] = (3000, 1500),
                 text_bytes: int = 1 << 15) -> Tagger:
    """Learn from at most ``rows`` labelled documents of class 0 and 1, of at most ``text_bytes`` bytes each."""
    texts, y, _ = labelled_sample(docs, labels, label, rows, text_bytes)
    return train(texts, y)


def score_toxicity(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted, spans) for every row.

    ``spans`` holds start and end, in code points, of each run of words that are
    likelier toxic than not. Null and empty texts score 0 and have no span.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            texts = column_of(batch, "text")
            bounds, p = tag_texts(texts, tagger)
            found = [[] for _ in range(len(texts))]
            hits = np.flatnonzero(p > 0.5)
            owner = np.searchsorted(bounds, hits, side="right") - 1
            for doc in np.unique(owner):
                at = hits[owner == doc] - bounds[doc]
                places = word_offsets(texts[int(doc)].as_py())
                for run_ in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
                    found[doc].append({"start": int(places[run_[0], 0]), "end": int(places[run_[-1], 1])})
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(document_scores(bounds, p, tagger.level)),
                 pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["id", "score", "spans"])

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    scored = plain.mapInArrow(run, f"id {kind}, score double, spans array<struct<start: long, end: long>>")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
