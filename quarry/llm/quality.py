"""Quality classifier: logistic regression on hashed word n-grams, learned by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.labels import hashed, labelled_sample
from quarry.llm.words import code_words, column_of, steps, sums

HASH_BITS = 18
#: A text is scored as label 1 from this score on.
THRESHOLD = 0.3
#: Follow-the-regularised-leader: learning rate, its smoothing, and the L1 and L2 penalties.
RATE, SMOOTH, L1, L2 = 0.5, 1.0, 0.02, 0.1
PASSES = 4


@dataclass
class Model:
    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the texts and the hashed features of their words, four per word.

    A word gives its letters without case and outer punctuation, and its shape:
    runs of capitals, small letters and digits become A, a and 0, other
    characters stay. A word that repeats the one before it counts as a mark of
    repetition. The features are single words and pairs of neighbours, of both kinds.
    """
    words = code_words(texts, lower=False)
    shape = pc.replace_substring_regex(words.vocabulary, r"\p{Lu}+", "A")
    shape = pc.replace_substring_regex(pc.replace_substring_regex(shape, r"\p{Ll}+", "a"), r"\p{N}+", "0")
    core = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    found = []
    first = np.zeros(len(words.codes), bool)
    first[words.bounds[:-1][words.counts > 0]] = True
    again = np.zeros(len(words.codes), bool)
    again[1:] = words.codes[1:] == words.codes[:-1]
    for seed, kind in enumerate((core, shape)):
        marks = hashed(kind, seed)[words.codes]
        marks[again & ~first] = seed
        before = np.roll(marks, 1)
        before[first] = 7
        found += [marks, before * np.uint32(0x9E3779B1) ^ marks * np.uint32(0x85EBCA6B)]
    stacked = np.stack(found, axis=1) * np.uint32(0xC2B2AE35) >> np.uint32(32 - HASH_BITS)
    return words.bounds, stacked


def train(texts: list[str], labels: np.ndarray, share: float) -> Model:
    """Learn from whole texts, one at a time; ``share`` of class 1 in all labels corrects for an even sample."""
    z, n = np.zeros((1 << HASH_BITS) + 1), np.zeros((1 << HASH_BITS) + 1)
    rows = []
    bounds, marks = features(pa.array(texts, pa.string()))
    for a, b in zip(bounds, bounds[1:]):
        at, counts = np.unique(marks[a:b], return_counts=True)
        rows.append((np.append(at, 1 << HASH_BITS), np.append(counts / np.sqrt(max(b - a, 1)), 1.0)))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = _weights(z[at], n[at])
            g = (_sigmoid(w @ x) - labels[i]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / RATE * w
            n[at] += g * g
    w = _weights(z, n)
    ones = min(max(labels.mean() if len(labels) else 0.5, 1e-6), 1 - 1e-6)
    share = min(max(share, 1e-6), 1 - 1e-6)
    shift = np.log(share / (1 - share)) - np.log(ones / (1 - ones))
    return Model(w[:-1].astype(np.float32), float(w[-1] + shift))


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((SMOOTH + np.sqrt(n)) / RATE + L2), 0.0)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """The probability of label 1 of each whole text; an empty text has the model's bias alone."""
    bounds, marks = features(texts)
    total = sums(model.weights[marks].sum(axis=1), bounds)
    return _sigmoid(total / np.sqrt(np.maximum(np.diff(bounds), 1)) + model.bias)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: tuple[int, int] = (3000, 3000),
                text_bytes: int = 1 << 15) -> Model:
    """Learn from at most ``rows`` labelled documents of class 0 and 1, of at most ``text_bytes`` bytes each."""
    return train(*labelled_sample(docs, labels, label, rows, text_bytes))


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted) for every row; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            score = score_texts(column_of(batch, "text"), model)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], ["id", "score"])

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = plain.mapInArrow(run, f"id {plain.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, whose text the model does not reject."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, text_col):
            yield batch.filter(pa.array(score_texts(column_of(batch, text_col), model) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)
