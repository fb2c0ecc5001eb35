"""Draws documents whose words are distributed like those of a target text, by importance weights and random keys."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import code_words, column_of, steps, sums
from quarry.operators.ordering import with_position
from quarry.session import checkpointed, saved

#: Runs of 1 to RUN words are features, each in one of BUCKETS buckets.
RUN, BUCKETS = 3, 10_000
#: Lower-cases A-Z and turns all other ASCII characters but digits and letters into spaces.
PLAIN = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class ZeroBytes:
    """What appending zero bytes does to a CRC-32, as lookup tables for 1, 2, 4 ... bytes at once."""

    def __init__(self):
        one = lambda x: zlib.crc32(b"\0", x) ^ zlib.crc32(b"\0")
        self.tables = [np.array([[one(b << 8 * k) for b in range(256)] for k in range(4)], np.uint32)]

    def append(self, crc: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Each CRC after ``count`` zero bytes; a joined text's CRC is this one XOR that of its second part."""
        for bit in range(int(count.max(initial=0)).bit_length()):
            if bit == len(self.tables):
                self.tables.append(_look_up(self.tables[-1], self.tables[-1]))
            crc = np.where(count >> bit & 1, _look_up(self.tables[bit], crc), crc)
        return crc


def _look_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def feature_buckets(texts: pa.Array, zeros: ZeroBytes, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the texts' words and, for each word, the buckets of the runs of 1 to ``RUN`` words that it begins.

    A run's bucket is the CRC-32 of its words, joined by spaces, modulo
    ``buckets``. Runs that would pass the end of their text have bucket ``buckets``.
    """
    texts = pa.concat_arrays([pa.array([""]), texts])  # always owns its buffers and starts at their beginning
    _, ends, data = texts.buffers()
    plain = pa.StringArray.from_buffers(len(texts), ends, pa.py_buffer(data.to_pybytes().translate(PLAIN) if data else b""))
    words = code_words(plain[1:], lower=False)
    vocabulary = words.vocabulary.cast(pa.binary()).to_pylist()
    alone = np.fromiter(map(zlib.crc32, vocabulary), np.uint32, len(vocabulary))
    size = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
    spaced = zeros.append(np.full(len(size), zlib.crc32(b" "), np.uint32), size) ^ alone  # a space, then the word
    last = np.repeat(words.bounds[1:], words.counts)
    crc, out = alone[words.codes], np.full((len(words.codes), RUN), buckets, np.int64)
    for k in range(RUN):
        if k:
            crc = zeros.append(crc[:-1], size[words.codes[k:]] + 1) ^ spaced[words.codes[k:]]
        whole = np.arange(len(crc)) + k < last[:len(crc)]
        out[:len(crc), k][whole] = (crc % buckets)[whole]
    return words.bounds, out


def bucket_counts(rows: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zeros, total = ZeroBytes(), np.zeros(buckets + 1, np.int64)
        for batch in steps(batches, "text"):
            total += np.bincount(feature_buckets(column_of(batch, "text"), zeros, buckets)[1].ravel(), minlength=buckets + 1)
        met = np.flatnonzero(total[:buckets])
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    found = rows.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # a row per bucket
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket's smoothed shares in target and corpus, in thousandths, rounded down."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist())],
                    np.int64)


def weigh(rows: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight): the sum of the gains of each text's features."""
    gains = np.append(gains, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zeros = ZeroBytes()
        for batch in steps(batches, "text"):
            bounds, found = feature_buckets(column_of(batch, "text"), zeros, len(gains) - 1)
            words = np.diff(bounds)
            features = sum(np.maximum(words - k, 0) for k in range(RUN))
            weight = sums(gains[found].sum(axis=1), bounds).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, (words, features, weight))], ["id", "n_words", "n_features", "weight"])

    plain = rows.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return plain.mapInArrow(run, "id long, n_words long, n_features long, weight long")


Key = tuple[int, int]
LEAST: Key = (-(1 << 63), -(1 << 63))


def _beyond(a: np.ndarray, b: np.ndarray, key: Key) -> np.ndarray:
    """-1, 0 or 1 for keys below, at and above ``key``."""
    return np.where(a == key[0], np.sign((b > key[1]).astype(np.int8) - (b < key[1])), np.where(a > key[0], 1, -1))


def _split(low: Key | None, high: Key | None, pivot: Key):
    """Of each task's keys between low and high: how many lie below (-1), at (0) and above (1) the pivot, and each part's median."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
            inside = np.ones(len(a), bool)
            if low is not None:
                inside &= _beyond(a, b, low) > 0
            if high is not None:
                inside &= _beyond(a, b, high) < 0
            parts.append((a[inside], b[inside]))
        if not parts:
            return
        a, b = (np.concatenate(x) for x in zip(*parts))
        side, out = _beyond(a, b, pivot), []
        for part in (-1, 0, 1):
            at = np.flatnonzero(side == part)
            if len(at):
                middle = at[np.lexsort((b[at], a[at]))[(len(at) - 1) // 2]]
                out.append({"side": part, "n": len(at), "a": int(a[middle]), "b": int(b[middle])})
        yield from pa.Table.from_pylist(out, pa.schema([(c, pa.int64()) for c in ("side", "n", "a", "b")])).to_batches()

    return run


def weighted_median(parts: list[tuple[Key, int]]) -> Key:
    """The median of keys that count as often as their weight says."""
    half, seen = sum(n for _, n in parts) / 2, 0
    for key, n in sorted(parts):
        seen += n
        if seen >= half:
            return key
    raise ValueError("there are no keys")


def nth_key(keys: DataFrame, n: int) -> Key:
    """The ``n``-th smallest (a, b) of ``keys``, counted from 1, without sorting them.

    Every round compares the keys that are left with a pivot, the median of the
    partitions' medians weighted by their sizes. At least a quarter of the keys
    lies on either side of it, so each round discards a quarter or more. Only one
    median per partition and side reaches the driver.
    """
    low, high, pivot, saved = None, None, LEAST, None
    while True:
        parts = {side: [] for side in (-1, 0, 1)}
        for side, size, a, b in keys.mapInArrow(_split(low, high, pivot), "side long, n long, a long, b long").collect():
            parts[side].append(((a, b), size))
        below, same, above = (sum(size for _, size in parts[side]) for side in (-1, 0, 1))
        if n > below + same + above:
            raise ValueError("there are fewer keys")
        if below < n <= below + same:
            return pivot
        if n <= below:
            high, pivot, rest = pivot, weighted_median(parts[-1]), below
        else:
            low, pivot, rest, n = pivot, weighted_median(parts[1]), above, n - below - same
        saved = saved or below + same + above
        if rest * 16 < saved:  # later rounds read little more than what is left
            keys, saved = checkpointed(keys.where(F.col("a").between((low or LEAST)[0], high[0] if high else -LEAST[0] - 1))), rest


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, id_col: str = "doc_id",
             text_col: str = "text", target_text: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) for every row of ``docs``; ``rank`` counts the drawn ones from 1.

    The score is the weight plus Gumbel noise from a hash of seed and id, so the
    highest scores are a draw without replacement by importance. ``percent`` of
    the rows with ``least_words`` words are drawn, rounded down; ties go to the smaller id.
    Ids are whole numbers. A row with a null id comes first among ties and is hashed
    as if its id were empty; rows that repeat an id are drawn one by one. Null and
    empty texts have no features, weight 0 and no rank. An empty target is a flat one.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weigh(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + F.floor(-1000.0 * F.log(-F.log(chance))))
    scored = saved(scored, "resample")
    able = F.col("n_words") >= least_words
    order = [(-F.col("score")).alias("a"), F.coalesce("id", F.lit(LEAST[1])).alias("b")]
    draws = scored.where(able).count() * percent // 100
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    none = F.lit(None).cast("long").alias("rank")
    if not draws:
        return scored.select(*columns, none)
    a, b = nth_key(scored.where(able).select(*order), draws)
    wins = able & ((order[0] < a) | (order[0] == a) & (order[1] <= b))
    ranked = with_position(scored.where(wins), [F.desc("score"), F.asc_nulls_first("id")], "rank")
    # rows that repeat the last id and score may be one too many
    won = ranked.select(*columns, F.when(F.col("rank") <= draws, F.col("rank")).alias("rank"))
    return scored.where(~wins).select(*columns, none).unionByName(won)
