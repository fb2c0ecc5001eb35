"""Word counts, first-letter histograms and key terms over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.evaluation import with_columns_once
from quarry.functions.text import drop_last, initials_text, normalize_text, word_initials
from quarry.operators.joins import join_lookup
from quarry.session import partitions_for, saved

#: Lines whose words one task counts, and scored words that it ranks, about.
TASK_LINES, TASK_WORDS = 250_000, 2_000_000
#: Lines of one document that are counted together.
STRETCH = 1000


def line_initials(lines: DataFrame, value_col: str = "value", skip_last: int = 5,
                  keep: list[str] | None = None) -> DataFrame:
    """One row per counted word: its first letter (``letter``).

    Each line is normalised to lower-case ASCII letters and spaces, split
    into words at runs of spaces, and loses its last ``skip_last`` words.
    Only first letters are exploded, never whole words.
    """
    keep = keep or []
    split = lines.select(*keep, word_initials(normalize_text(F.col(value_col))).alias("_initials"))
    return split.select(*keep, F.explode(drop_last(F.col("_initials"), skip_last)).alias("letter"))


# The letters words are counted by (normalised text holds only these).
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def initial_letter_counts(lines: DataFrame, value_col: str = "value", skip_last: int = 5,
                          by: list[str] | None = None) -> DataFrame:
    """Words per first letter (optionally per ``by`` keys), dropping each
    line's last ``skip_last`` words.

    Two plans, both aggregating partially inside every task so that a
    document holding a large share of the lines costs no more than others:

    * every word counted (``skip_last == 0``): each line becomes the string
      of its words' initials and a letter's count is the string's length
      minus its length without that letter; 26 sums, no row per word;
    * last words dropped: only the kept initials are exploded, which on
      short lines leaves few rows (measured 2.1 s against 4.3 s for the
      string plan at sf0.1, while the string plan wins 2.9 s against 7.6 s
      when every word counts).
    """
    by = by or []
    if skip_last > 0:
        initials = line_initials(lines, value_col, skip_last, keep=by)
        return initials.groupBy(*by, "letter").agg(F.count(F.lit(1)).alias("n"))
    initials = with_columns_once(lines.select(*by, value_col), {
        "_init": initials_text(normalize_text(F.col(value_col)))}).drop(value_col)
    initials = initials.where(F.length("_init") > 0)
    length = F.length("_init")
    sums = initials.groupBy(*by).agg(*[
        F.sum(length - F.length(F.translate("_init", x, ""))).alias(f"_{x}") for x in LETTERS])
    rows = sums.select(*by, F.explode(F.array(*[
        F.struct(F.lit(x).alias("letter"), F.col(f"_{x}").cast("long").alias("n")) for x in LETTERS
    ])).alias("_c")).select(*by, "_c.letter", "_c.n")
    return rows.where(F.col("n") > 0)


def word_counts(lines: DataFrame, by: list[str], value_col: str = "value") -> DataFrame:
    """(by, word, n): how often each word of the normalised lines occurs per ``by``."""
    found = lines.select(*by, F.explode(F.split(normalize_text(value_col), " ")).alias("word")).where("word != ''")
    return found.groupBy(*by, "word").agg(F.count("*").alias("n"))


def dealt_lines(lines: DataFrame, doc: str = "doc_id", line_no: str = "line_no") -> DataFrame:
    """Lines in partitions of bounded size, a document's neighbouring lines together, so that counting their words takes bounded memory."""
    return lines.repartition(partitions_for(lines.sparkSession, lines.count(), TASK_LINES), doc, F.floor(F.col(line_no) / STRETCH))


def key_terms(counts: DataFrame, doc: str = "doc_id", top: int = 10) -> DataFrame:
    """(doc, rank, word, n, n_docs, score): the words of ``word_counts`` that best tell each document apart.

    The score is the word's count times the logarithm of how rare documents with
    it are. Words that every document holds score 0 and are left out before the
    join. Whole documents are dealt to more tasks as the words grow in number, so that each sorts a bounded part.
    """
    counts = saved(counts, "word_counts")
    n_all, rows = counts.agg(F.count_distinct(doc), F.count("*")).first()
    spread = counts.groupBy("word").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") < n_all)
    score = F.round(F.col("n") * F.log(F.lit(n_all) / F.col("n_docs")), 6)
    scored = join_lookup(counts, spread, "word").withColumn("score", score).where("score > 0")
    scored = scored.repartition(partitions_for(counts.sparkSession, rows, TASK_WORDS), doc)
    rank = F.row_number().over(Window.partitionBy(doc).orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select(doc, "rank", "word", "n", "n_docs", "score")
