"""Joins on keys of which one may hold a large share of all rows.

Each row gets a salt from its id. A summary of the rows of a key remembers
which salts occur, as a bit mask, and is repeated once for each of them. A key
with many rows is so dealt over up to 64 tasks; a key with one row stays one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 64


def salt_of(row_id: str | Column) -> Column:
    """Salt 0 to 63 of a row, from its id."""
    return F.pmod(F.xxhash64(row_id), F.lit(SALTS)).cast("int")


def salt_mask(salt: str | Column) -> Column:
    """Aggregate: bit s is set if a row of the group has salt s."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col(salt) if isinstance(salt, str) else salt))


def per_salt(summary: DataFrame, mask: str, salt: str) -> DataFrame:
    """One copy of each summary row per salt in its ``mask``."""
    bits = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.getbit(F.col(mask), s) == 1)
    return summary.withColumn(salt, F.explode(bits)).drop(mask)


def row_key(id_col: str, text_col: str) -> Column:
    """What tells a document's row from others, even if ids repeat or are null: the id and a hash of the text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text"))
