"""Input and output locations shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import read_table, run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def output(spark: SparkSession, job: str, out: str | None) -> str:
    """The output folder of a job: ``out`` if given, else a fresh run folder."""
    return out if out else run_dir(spark, job)
