"""Bounded samples of labelled documents, and measures of a classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is in one of ``folds`` folds dealt by the CRC-32 of its id's digits; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: tuple[int, int], text_bytes: int, id_col: str = "doc_id",
                    text_col: str = "text") -> tuple[list[str], np.ndarray, float]:
    """Distinct texts of at most ``rows`` documents of class 0 and 1, their 0/1 labels, and the share of class 1 in all labels.

    The documents are picked by a hash of their id. Texts over ``text_bytes``
    bytes are left out, which bounds what reaches the driver by
    sum(rows) * text_bytes. A text with both labels counts with its first.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label).alias("y"))
    share = known.agg(F.avg("y")).first()[0]
    picked = None
    for y in (0, 1):
        part = known.where(F.col("y") == y).orderBy(F.xxhash64("_id"), "_id").limit(rows[y])
        picked = part if picked is None else picked.unionByName(part)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = (docs.join(F.broadcast(picked), F.col(id_col) == F.col("_id")).where(F.octet_length(text) <= text_bytes)  # sum(rows) ids
             .select("_id", "y", text.alias("text")).collect())
    first = {}
    for row in sorted(found, key=lambda r: (xxhash.xxh64_intdigest(str(r["_id"])), r["y"])):
        first.setdefault(row["text"], row["y"])
    return list(first), np.array(list(first.values()), np.float64), 0.5 if share is None else float(share)


def sampled_texts(docs: DataFrame, rows: int, text_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> list[str]:
    """The texts of at most ``rows`` documents, picked by a hash of their id, without those over ``text_bytes`` bytes."""
    picked = docs.select(F.col(id_col).alias("_id")).where("_id IS NOT NULL").orderBy(F.xxhash64("_id"), "_id").limit(rows)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = (docs.join(F.broadcast(picked), F.col(id_col) == F.col("_id")).where(F.octet_length(text) <= text_bytes)  # rows ids
             .select("_id", text.alias("text")).collect())
    return [r["text"] for r in sorted(found, key=lambda r: (str(r["_id"]), r["text"]))]


def hashed(values: pa.Array, seed: int) -> np.ndarray:
    """A 32-bit hash of each string, computed once per distinct one."""
    coded = pc.fill_null(values, "").dictionary_encode()
    digest = xxhash.xxh32_intdigest
    marks = np.fromiter((digest(v, seed) for v in coded.dictionary.to_pylist()), np.uint32, len(coded.dictionary))
    return marks[coded.indices.to_numpy()] if len(values) else np.zeros(0, np.uint32)
