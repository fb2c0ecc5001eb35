"""Jobs over text: ``corpus_lines`` (one row per line) and ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import normalize_text
from quarry.operators.text import dealt_lines, initial_letter_counts, key_terms, word_counts
from quarry.plans._io import output, table
from quarry.session import checkpointed
from quarry.sources.sinks import write_sorted_lines
from quarry.sources.text_lines import split_document_lines


def letter_histogram_report(spark: SparkSession, folder: str, out: str | None = None,
                            overwrite: bool = False) -> DataFrame:
    """Words per first letter without each line's last five; written sorted."""
    counts = checkpointed(initial_letter_counts(table(spark, folder, "corpus_lines"), skip_last=5))
    lines = counts.withColumn("_line", F.concat_ws("\t", "letter", F.col("n").cast("string")))
    write_sorted_lines(lines, "_line", ["letter"], output(spark, "letter_histogram_report", out),
                       "overwrite" if overwrite else "error")
    return counts


def initial_letter_counts_all_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words per first letter, every word counted."""
    return initial_letter_counts(table(spark, folder, "corpus_lines"), skip_last=0)


def letter_histogram_by_doc(spark: SparkSession, folder: str) -> DataFrame:
    """Words per (document, first letter) without each line's last five."""
    return initial_letter_counts(table(spark, folder, "corpus_lines"), skip_last=5, by=["doc_id"])


def normalize_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line reduced to lower-case ASCII letters and spaces."""
    lines = table(spark, folder, "corpus_lines")
    return lines.select("line_id", normalize_text("value").alias("normalized"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of each document text."""
    return split_document_lines(table(spark, folder, "documents").select("doc_id", "text"))


def document_letter_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """First-letter histogram over the lines of the documents."""
    return initial_letter_counts(document_lines(spark, folder), skip_last=5)


def corpus_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word occurs in the corpus, and in how many documents."""
    per_doc = word_counts(table(spark, folder, "corpus_lines"), ["doc_id"])
    return per_doc.groupBy("word").agg(F.sum("n").alias("n"), F.count("*").alias("n_docs"))


def document_key_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that best tell each document apart from the rest of the corpus."""
    return key_terms(word_counts(dealt_lines(table(spark, folder, "corpus_lines")), ["doc_id"]))
