"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.spread import per_salt, row_key, salt_mask, salt_of
from quarry.llm.words import column_of, split_words, steps
from quarry.session import checkpointed

SEED = 42
BITS = 64


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint): the 64-bit SimHash of each whole text, as a signed long.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. Every run of ``shingle_words`` words, repeats included, is
    hashed with XXH64; bit i of the fingerprint is set if it is set in over half
    of the hashes. A shorter text is one shingle. Null and wordless texts have
    fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text", 2 << 20):
            marks = text_fingerprints(column_of(batch, "text"), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def text_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The unsigned fingerprint of each text."""
    bounds, words = split_words(texts)
    counts = np.diff(bounds)
    # all words stand in one buffer with a space after each, so a shingle is a slice of it
    buffer = b" ".join(words.cast(pa.binary()).to_pylist())
    starts = np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False) + 1, dtype=np.int64)])
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    ends = np.cumsum(shingles)
    owner = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(int(shingles.sum())) - (ends - shingles)[owner] + bounds[:-1][owner]
    last = np.minimum(first + shingle_words, bounds[1:][owner])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(buffer[s:e], SEED) for s, e in zip(starts[first].tolist(), (starts[last] - 1).tolist())),
                         np.uint64, len(first))
    marks = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, (ends - shingles)[full], axis=0, dtype=np.int32)
        marks[full] = np.packbits(2 * ones > shingles[full, None], axis=1).view(">u8").ravel()
    return marks


def near_links(marks: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``max_bits`` (1 or 2) apart; ``marks`` holds distinct ones.

    A fingerprint is two segments of 32 bits. For each segment, all values at
    most one bit away are enumerated while the other segment stays, and each
    result is an entry of the lookup table. Two fingerprints at most two bits
    apart share an entry: one bit of the difference is flipped on either side.
    The fingerprints of an entry are matched with its smallest one and the
    whole distance is verified. An entry has 65 possible owners, so no group of
    matches grows with the data, and any two owners are joined through the smallest.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    flips = [0] + [1 << i if i < 63 else -(1 << 63) for i in range(BITS)]
    mark = F.col("fingerprint")
    table = marks.select(mark.alias("a"), F.explode(F.array(*[mark.bitwiseXOR(F.lit(x)) for x in flips])).alias("entry"))
    if max_bits == 1:  # one of two such neighbours is itself the shared entry
        pairs = table.join(marks.select(mark.alias("b")), F.col("entry") == F.col("b"))
    else:
        pairs = table.withColumn("b", F.min("a").over(Window.partitionBy("entry")))
    return pairs.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id): documents reachable over links of near fingerprints share a component.

    The component is named by its smallest id. Rows that repeat an id, texts
    without words and null texts are linked like any others; a row with a null
    id gets the component of its fingerprint, null if no other row has an id.
    """
    rows = checkpointed(fingerprints(docs, shingle_words, id_col, text_col)
                        .select(F.col(id_col).alias("id"), "fingerprint", salt_of(id_col).alias("salt")))
    classes = checkpointed(rows.groupBy("fingerprint").agg(F.min("id").alias("rep"), salt_mask("salt").alias("mask")))
    named = classes.where("rep IS NOT NULL")
    links = near_links(named.select("fingerprint"), max_bits).distinct()
    for end in ("a", "b"):
        links = links.join(named.select(F.col("fingerprint").alias(end), F.col("rep").alias(f"rep_{end}")), end)
    groups = connected_components(links, "rep_a", "rep_b")
    found = (classes.join(groups, F.col("rep") == F.col("node"), "left")
             .select("fingerprint", "mask", F.coalesce("component", "rep").alias("component_id")))
    return (rows.join(per_salt(found, "mask", "salt"), ["fingerprint", "salt"])
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns and one document of each group: the one with the smallest id, null first.

    Rows that repeat an id are told apart by a hash of their text; rows that repeat
    both are one document. Null texts count as empty.
    """
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    groups = near_duplicates(rows, shingle_words, max_bits, "row", "text")
    kept = groups.where("row = component_id").select("row").distinct()
    return docs.join(kept, row_key(id_col, text_col) == F.col("row"), "left_semi")


def hex_fingerprint(mark: str = "fingerprint") -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(mark), 16, "0"))
