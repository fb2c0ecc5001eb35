"""Exact de-duplication of whole texts, safe for texts that a large share of all rows repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.spread import per_salt, salt_mask, salt_of


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256): for each row, the row that stays for its text.

    Texts are equal when identical; null counts as empty. Of equal texts the
    row with the largest id stays. Texts meet in three stages, each comparing
    digest and full content: inside a task, then per digest and salt, then over
    the winners of the salts, of which a text has 64 at most. Only ids and
    digests are joined back. Rows that repeat an id and a text are copies of
    one document: they count in the size and are all marked as kept if their
    id stays. A row with a null id stays only if no equal text has an id.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("salt", salt_of("id"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    # Spark merges equal (digest, salt, text) inside each task before this first shuffle
    winners = (rows.select("id", "salt", "text", digest).groupBy("digest", "salt", "text")
               .agg(F.max("id").alias("id"), F.count("*").alias("n")))
    classes = (winners.groupBy("digest", "text")
               .agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"), salt_mask("salt").alias("mask"))
               .select("digest", F.xxhash64("text").alias("check"), "keep_id", "group_size", "mask"))
    # the second, unrelated hash tells apart texts that would share a digest
    marked = rows.select("id", "salt", digest, F.xxhash64("text").alias("check"))
    return (marked.join(per_salt(classes, "mask", "salt"), ["digest", "check", "salt"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, with all its columns: the one with the largest id.

    The stages are those of ``exact_duplicates``, but whole rows travel with
    their text, so nothing is joined back. Of rows that repeat an id and a text
    one stays; a row with a null id stays only if no equal text has an id. If
    null and empty texts meet, the row that stays keeps the form it had.
    """
    others = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # the id is wrapped because max_by skips rows whose order is null
    rows = docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), salt_of(id_col).alias("salt"), text.alias("text"),
                       F.struct(F.col(id_col).alias("id")).alias("rank"),
                       F.struct(F.col(text_col).isNull().alias("null_text"), F.struct(*others).alias("others")).alias("row"))
    winners = rows.groupBy("digest", "salt", "text").agg(F.max_by("row", "rank").alias("row"), F.max("rank").alias("rank"))
    kept = winners.groupBy("digest", "text").agg(F.max_by("row", "rank").alias("row"))
    same_text = F.when(~F.col("row.null_text"), F.col("text")).cast(docs.schema[text_col].dataType).alias(text_col)
    return kept.select(*[same_text if c == text_col else F.col("row.others")[c].alias(c) for c in docs.columns])
