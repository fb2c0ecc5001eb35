"""Passages that documents copy from earlier ones, by relative Lempel-Ziv parsing.

A document is parsed into factors, runs of words that an earlier document also
holds, and literal words between them. Every document is reference text for the
later ones. Each window of words picks the block of BLOCK words in it with the
smallest hash, so equal windows pick equal blocks, wherever they stand. The windows
that pick one block form a stretch. Stretches are indexed by their block:

- A stretch that stands as a whole in an earlier document belongs to a factor.
- Where one block has different stretches, a factor may end inside them. Only
  there the windows are looked up one by one, for the first holder of each stretch.
- A block that no other document holds cannot be part of a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.spread import per_salt, salt_mask, salt_of
from quarry.llm.words import Words, code_words, column_of, spans, split_words, steps
from quarry.session import saved

#: Words of a reference block, and of the shortest copied run.
BLOCK, WINDOW = 10, 50
STEP = 2 << 20
#: An odd number, whose powers weigh the words of a run, and its inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Runs:
    """64-bit hashes of any runs of some values, from running sums: runs of equal values have equal hashes."""

    def __init__(self, values: np.ndarray):
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(BASE, len(values)), out=self.total[1:])
        self.back = _powers(INVERSE, len(values) + 1)

    def marks(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.total[start + length] - self.total[start]) * self.back[start]


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def least_of_runs(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` neighbouring values."""
    width = 1
    while width * 2 <= length:
        values, width = np.minimum(values[:-width], values[width:]), width * 2
    return np.minimum(values[:len(values) - length + width], values[length - width:])


def word_hashes(words: Words) -> np.ndarray:
    """Two 64-bit hashes of every word."""
    found = b"".join(map(xxhash.xxh3_128_digest, words.vocabulary.cast(pa.binary()).to_pylist()))
    return np.frombuffer(found, np.uint64).reshape(-1, 2)[words.codes]


def stretches(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Text, place, number of windows, block and hash of every stretch."""
    words = code_words(texts, lower=False)
    block = min(BLOCK, window)
    runs = Runs(word_hashes(words)[:, 0])
    if len(words.codes) < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    marks = runs.marks(np.arange(len(words.codes) - block + 1), block) * np.uint64(BASE)
    picked = least_of_runs(marks ^ marks >> np.uint64(29), window - block + 1)
    owner = np.repeat(np.arange(len(texts)), words.counts)[:len(picked)]
    whole = np.flatnonzero(np.arange(len(picked)) + window <= words.bounds[owner + 1])  # others run into the next text
    first = np.flatnonzero(_changes(owner[whole], picked[whole]))
    size, at = np.diff(np.append(first, len(whole))), whole[first]
    return owner[at], at - words.bounds[owner[at]], size, picked[at], runs.marks(at, size + window - 1) ^ size.astype(np.uint64)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def judged_stretches(rows: DataFrame, window: int) -> DataFrame:
    """(id, copy, place, size, source, mixed) of the stretches whose block several documents hold.

    ``source`` is the first document that holds the whole stretch, ``mixed`` tells
    whether the block also stands in other stretches.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text", STEP):
            owner, place, size, block, stretch = stretches(column_of(batch, "text"), window)
            at = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(at), batch["copy"].take(at), pa.array(place, pa.int32()), pa.array(size, pa.int32()),
                 pa.array(block.view(np.int64)), pa.array(stretch.view(np.int64))], ["id", "copy", "place", "size", "block", "stretch"])

    kind = rows.schema["id"].dataType.simpleString()
    found = saved(rows.mapInArrow(index, f"id {kind}, copy int, place int, size int, block long, stretch long"), "stretches")
    found = found.withColumn("salt", salt_of("id"))
    blocks = found.groupBy("block").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min("stretch").alias("least"),
                                        F.max("stretch").alias("most"), salt_mask("salt").alias("mask"))
    blocks = blocks.where("first < last").select("block", F.expr("least < most").alias("mixed"), "mask")
    shared = saved(found.join(per_salt(blocks, "mask", "salt"), ["block", "salt"]), "shared_stretches")
    first = shared.groupBy("block", "stretch").agg(F.min("id").alias("source"), salt_mask("salt").alias("mask"))
    return saved(shared.join(per_salt(first, "mask", "salt"), ["block", "stretch", "salt"])
                 .select("id", "copy", "place", "size", "source", "mixed"), "judged_stretches")


def copied_windows(rows: DataFrame, unsettled: DataFrame, window: int) -> DataFrame:
    """(id, copy, place, size, source) of the single windows in ``unsettled`` stretches that an earlier document holds."""
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text", STEP):
            words = code_words(column_of(batch, "text"), lower=False)
            places = batch["places"]
            start, size = (places.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            owner = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy())
            place, owner = spans(start, size), np.repeat(owner, size)
            hashes, at = word_hashes(words), words.bounds[owner] + place
            mark, check = (Runs(hashes[:, k]).marks(at, window) for k in (0, 1))
            at = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(at), batch["copy"].take(at), pa.array(place, pa.int32()), pa.array(mark.view(np.int64)),
                 pa.array((check >> np.uint64(32)).astype(np.uint32).view(np.int32))], ["id", "copy", "place", "mark", "check"])

    wanted = unsettled.groupBy("id", "copy").agg(F.collect_list(F.struct("place", "size")).alias("places"))
    found = saved(rows.join(wanted, ["id", "copy"]).mapInArrow(cut, f"id {kind}, copy int, place int, mark long, check int"), "windows")
    found = found.withColumn("salt", salt_of("id"))
    first = (found.groupBy("mark", "check").agg(F.min("id").alias("source"), F.max("id").alias("last"), salt_mask("salt").alias("mask"))
             .where("source < last").drop("last"))
    return (found.join(per_salt(first, "mask", "salt"), ["mark", "check", "salt"]).where("source < id")
            .select("id", "copy", "place", F.lit(1).alias("size"), "source"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, factors, text) for every row: its text without the passages that an earlier document holds.

    Words are runs of characters other than ASCII white space. A word goes if it
    lies in a run of ``window`` words that also stands in a document with a
    smaller id; texts are compared as they came, not as they are left. ``text``
    holds the words that stay, joined by single spaces. ``factors`` lists start, end (in words) and
    ``source`` of the copied runs: each goes on while the next window's first document
    stays the same, and windows across the border of two factors are looked up like all others.
    Words are compared by a 96-bit hash of the window. Null texts are empty. Rows
    with a null id stay whole and are no source; rows that repeat an id do not
    count as earlier than one another.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("copy", F.hash("text"))
    kind = rows.schema["id"].dataType.simpleString()
    named = rows.where("id IS NOT NULL")
    judged = judged_stretches(named, window)
    whole = judged.where("source < id").drop("mixed")
    single = copied_windows(named, judged.where("source = id AND mixed"), window)
    copied = whole.unionByName(single).groupBy("id", "copy").agg(F.collect_list(F.struct("place", "size", "source")).alias("copied"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text", STEP):
            bounds, words = split_words(column_of(batch, "text"), lower=False)
            lists = batch["copied"]
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            doc, parts = np.repeat(np.arange(len(batch)), counts), lists.flatten()
            place, size, source = (parts.field(k) for k in range(3))
            order = np.lexsort((place.to_numpy(), doc))
            place, size, doc = place.to_numpy()[order].astype(np.int64), size.to_numpy()[order].astype(np.int64), doc[order]
            source = source.take(pa.array(order))
            origin = source.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            # a factor goes on while the next window stands in the same document
            starts = np.flatnonzero(_changes(doc, origin, place - np.cumsum(size) + size))
            ends = np.append(starts[1:], len(place))[:len(starts)] - 1
            owner, start, end = doc[starts], place[starts], place[ends] + size[ends] + window - 1
            after = owner[1:] == owner[:-1]
            start[1:][after] = np.maximum(start[1:], end[:-1])[after]
            edges = np.bincount(bounds[owner] + start, minlength=len(words) + 1) - np.bincount(bounds[owner] + end, minlength=len(words) + 1)
            stays = np.cumsum(edges)[:len(words)] == 0
            left = np.concatenate([[0], np.cumsum(stays)])[bounds]
            kept = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(stays)))
            factors = pa.StructArray.from_arrays([pa.array(start), pa.array(end), source.take(pa.array(starts))], ["start", "end", "source"])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(bounds)), pa.array(np.diff(bounds) - np.diff(left)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)), pa.int32()), factors),
                 pc.binary_join(kept, " ")], ["id", "n_words", "n_removed", "factors", "text"])

    parsed = rows.join(copied, ["id", "copy"], "left").mapInArrow(
        parse, f"id {kind}, n_words long, n_removed long, factors array<struct<start: long, end: long, source: {kind}>>, text string")
    return parsed.withColumnRenamed("id", id_col)
