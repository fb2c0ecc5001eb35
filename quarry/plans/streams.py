"""Streaming jobs run to completion over a table folder.

Each job streams the table's files (``availableNow``), at most
``files_per_batch`` in one micro-batch and the oldest first, keeps its progress
in a checkpoint folder and returns the final result once every file has
been processed. Passing the same ``out`` again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans._io import output
from quarry.session import table_path
from quarry.streaming.jobs import (
    bank_ingest_results, latest_totals, stream_bank_ingest, stream_campus_counts,
    stream_letter_histogram,
)


def bank_lines_stream_ingest(spark: SparkSession, folder: str, out: str | None = None,
                             files_per_batch: int = 16) -> DataFrame:
    """Per arrival day: valid, rejected and skipped lines of the streamed call lines."""
    path = output(spark, "bank_lines_stream_ingest", out)
    stream_bank_ingest(spark, table_path(folder, "bank_lines"), path, path + "/_checkpoint",
                             max_files=files_per_batch)
    return bank_ingest_results(spark, path)[0]


def campus_counts_stream(spark: SparkSession, folder: str, out: str | None = None,
                             files_per_batch: int = 16) -> DataFrame:
    """Running records per (arrival date, campus letter) over streamed record lines."""
    path = output(spark, "campus_counts_stream", out)
    stream_campus_counts(spark, table_path(folder, "roll_lines"), path, path + "/_checkpoint",
                             max_files=files_per_batch)
    return latest_totals(spark, path, "arrival_date date, campus string, n bigint") \
        .withColumnRenamed("n", "n_records")


def letter_histogram_stream(spark: SparkSession, folder: str, out: str | None = None,
                             files_per_batch: int = 16) -> DataFrame:
    """First-letter histogram kept up to date over the streamed corpus."""
    path = output(spark, "letter_histogram_stream", out)
    stream_letter_histogram(spark, table_path(folder, "corpus_lines"), path, path + "/_checkpoint",
                             max_files=files_per_batch)
    return latest_totals(spark, path, "letter string, n bigint")
