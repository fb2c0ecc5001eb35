"""Benchmark items inside documents, also with other numbers, names or units than in the benchmark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.labels import hashed
from quarry.llm.spread import row_key
from quarry.llm.words import code_words, column_of, steps
from quarry.operators.joins import join_lookup

#: Words of a window, and the share of an item's words that must lie in windows which a document holds.
WINDOW, SHARE = 5, 0.8
#: So many words of an item without a break are a leak, whatever their share.
RUN = 16
#: Windows of benchmark items that are looked up in one pass over the documents (8 bytes each).
PASS_WINDOWS = 4_000_000
NUMBER = r"^[$€£]?[0-9][0-9.,:/%-]*\p{L}{0,2}$"
#: Common units of measure and money, as they follow a number.
UNIT = (r"^(?:mm|cm|m|km|in|inch|inches|ft|feet|yd|yards?|mi|miles?|g|mg|kg|oz|lbs?|pounds?|tons?|ml|cl|l|litres?|liters?|gallons?"
        r"|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|mph|kmh|km/h|°c|°f|percent|%|cents?|dollars?|euros?|usd|eur)$")
#: Kinds of slots; 0 is an ordinary word.
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = 1, 2, 3


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds, words and slot values of each text: a slot's word is the mark of its kind, another word has value 0.

    Words count without case and outer marks. A name is a capitalised word that
    does not begin a sentence. A unit is one only right after a number.
    """
    words = code_words(texts, lower=False)
    core = pc.replace_substring_regex(words.vocabulary, r"^[^\p{L}\p{N}$€£°%]+|[^\p{L}\p{N}%]+$", "")
    low = pc.utf8_lower(core)
    match = lambda column, pattern: pc.match_substring_regex(column, pattern).to_numpy(zero_copy_only=False)[words.codes]
    number, unit, name = match(core, NUMBER), match(low, UNIT), match(core, r"^\p{Lu}[\p{Ll}'’-]+$")
    stop = match(words.vocabulary, r"[.!?:][^\p{L}\p{N}]*$")
    first = np.zeros(len(words.codes), bool)
    first[words.bounds[:-1][words.counts > 0]] = True
    after = lambda flag: np.concatenate([[False], flag[:-1]]) & ~first if len(flag) else flag
    kind = np.where(number, NUMBER_SLOT, np.where(unit & after(number), UNIT_SLOT, np.where(name & ~first & ~after(stop), NAME_SLOT, 0)))
    value = hashed(low, 1)[words.codes].astype(np.uint64) << np.uint64(32) | hashed(low, 2)[words.codes]
    return words.bounds, np.where(kind > 0, kind.astype(np.uint64), value), np.where(kind > 0, value | np.uint64(1), np.uint64(0))


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, position, mark and slot values of every template window that holds an ordinary word."""
    bounds, words, slots = templates(texts)
    counts = np.maximum(np.diff(bounds) - WINDOW + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    at = bounds[owner] + place
    mark = np.zeros(len(at), np.uint64)
    for k in range(WINDOW):
        mark = (mark ^ words[at + k]) * np.uint64(0x9E3779B97F4A7C15)
        mark ^= mark >> np.uint64(29)
    plain = np.concatenate([[0], np.cumsum(slots == 0)])
    told = plain[at + WINDOW] > plain[at]  # slots alone stand for any list of numbers or names
    return owner[told], place[told], mark[told], at[told], slots


def _rows(ids: pa.Array, owner: np.ndarray, place: np.ndarray, mark: np.ndarray, at: np.ndarray, slots: np.ndarray) -> pa.RecordBatch:
    values = slots[at[:, None] + np.arange(WINDOW)].view(np.int64).ravel()
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * WINDOW, pa.int32()), pa.array(values))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), pa.array(place, pa.int64()), pa.array(mark.view(np.int64)), lists],
                                      ["id", "place", "mark", "slots"])


def item_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, item_place, mark, item_slots, item_words) of every benchmark item; ``item_words`` counts those that lie in a window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            owner, place, mark, at, slots = windows(column_of(batch, "text"))
            found = _rows(batch["id"], owner, place, mark, at, slots)
            words, size = np.unique(at[:, None] + np.arange(WINDOW)), np.zeros(len(batch), np.int64)
            if len(at):
                np.add.at(size, owner[np.searchsorted(at, words, side="right") - 1], 1)
            size = size[owner]
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(size, pa.int64())], ["item", "item_place", "mark", "item_slots", "item_words"])

    plain = items.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL").distinct()
    return plain.mapInArrow(run, f"item {plain.schema['id'].dataType.simpleString()}, item_place long, mark long, "
                                 "item_slots array<long>, item_words long")


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """(id, item, share) for each document that holds ``SHARE`` of an item's words, or ``RUN`` of them without a break.

    Words count if they lie in template windows that the document holds, so an
    item is found despite a changed word, and a long part of one is found alone.

    Numbers, names and units become typed slots, so an item with other values
    in them is found too. Along one alignment of item and document, each value of
    the item must stand for one value of the document and the reverse; an
    alignment that breaks this doesn't count. Null texts hold nothing; rows with a null id are left out; items
    of fewer than ``WINDOW`` words, or of slots alone, are too short to tell. Rows that repeat an id count as one document.
    """
    known = item_windows(items, item_col, item_text)
    passes = known.count() // PASS_WINDOWS + 1
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    found = None
    for k in range(passes):
        part = known.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k)
        hits = join_lookup(_hits(plain, part), part, "mark")
        found = hits if found is None else found.unionByName(hits)
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda s: s["slots"] != 0)
    lined = (found.groupBy("id", "item", (F.col("place") - F.col("item_place")).alias("shift"))
             .agg(F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
                  F.first("item_words").alias("n")))
    one_to_one = ((F.size(F.array_distinct("pairs.slots")) == F.size("pairs")) & (F.size(F.array_distinct("pairs.item_slots")) == F.size("pairs")))
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p, p + WINDOW - 1)))
    whole_run = F.exists("places", lambda p: F.size(F.array_intersect("places", F.sequence(p, p + RUN - WINDOW))) > RUN - WINDOW)
    aligned = lined.where(one_to_one).select("id", "item", "n", covered.alias("words"), whole_run.alias("run"))
    share = F.size(F.array_distinct(F.flatten(F.collect_set("words")))) / F.first("n")
    return (aligned.groupBy("id", "item").agg(share.alias("share"), F.bool_or("run").alias("run")).where((F.col("share") >= SHARE) | F.col("run"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "share"))


def _hits(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(id, place, mark, slots) of the documents' windows whose mark is known."""
    marks = np.unique(np.array([r[0] for r in known.select("mark").distinct().collect()], np.int64).view(np.uint64))  # PASS_WINDOWS at most
    table = np.zeros(1 << 20, bool)
    table[(marks & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            owner, place, mark, at, slots = windows(column_of(batch, "text"))
            maybe = np.flatnonzero(table[(mark & np.uint64((1 << 20) - 1)).astype(np.int64)])
            hit = maybe[np.isin(mark[maybe], marks)]
            yield _rows(batch["id"], owner[hit], place[hit], mark[hit], at[hit], slots)

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, place long, mark long, slots array<long>")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, without the rows whose text holds a benchmark item; ids may repeat or be null."""
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    bad = find_items(rows, items, "row", "text").select("row").distinct()
    return docs.join(bad, row_key(id_col, text_col) == F.col("row"), "left_anti")
