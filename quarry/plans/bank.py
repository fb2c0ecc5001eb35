"""Jobs over the raw call files ``bank_lines``.

Every job classifies lines with the same strict rules (see
``quarry.sources.bank.classify_call_lines``); valid rows are used with
repeated lines included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import trimmed_decimal_text
from quarry.operators.calls import CATEGORY_COLUMNS, norm_category
from quarry.operators.drift import mix_drift
from quarry.operators.joins import join_lookup
from quarry.operators.ordering import with_position
from quarry.operators.stats import counts_with_marginals, group_summary, relative_frequency
from quarry.plans._io import output, table
from quarry.session import checkpointed, run_dir
from quarry.sources.bank import classify_call_lines, column_types, read_delimited, typed_calls, write_call_tables
from quarry.sources.incremental import TARGET_SCHEMA, IncrementalCallLoader
from quarry.sources.sinks import write_by_bucket, write_sorted_lines

LINES = "bank_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, LINES)


def valid_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid lines (repeated lines included)."""
    return typed_calls(classify_call_lines(_lines(spark, folder)))


def bank_lines_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse call files into typed rows and quarantine invalid lines.

    ``<out>/rows`` gets the typed rows, ``<out>/rejects`` the rejected lines
    (line_id, file_name, value). Blank and header lines are skipped. Returns
    the typed rows, read back from the written table.
    """
    path = output(spark, "bank_lines_ingest", out)
    write_call_tables(_lines(spark, folder), f"{path}/rows", f"{path}/rejects")
    return spark.read.schema(TARGET_SCHEMA).parquet(f"{path}/rows")


def bank_lines_incremental_load(spark: SparkSession, folder: str, state: str | None = None,
                                lines_per_batch: int = 1_000_000) -> DataFrame:
    """Load call files in batches, resumable after a stop or crash.

    ``state`` is the loader's durable folder; a new run on the same folder
    loads only the files not yet committed. Returns the target table.
    """
    loader = IncrementalCallLoader(spark, state or run_dir(spark, "bank_lines_incremental_load"))
    loader.run(table(spark, folder, LINES), lines_per_batch)
    return loader.target()


def age_balance_report(spark: SparkSession, folder: str, out: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """Per age: max, min and truncated mean balance, written as report lines."""
    calls = valid_calls(spark, folder).where(F.col("age").isNotNull() & F.col("balance").isNotNull())
    summary = group_summary(calls, ["age"], "balance")
    line = F.format_string("Age = %d , MaxBalance =  %d , MinBalance = %d , AvgBalance = %d",
                           "age", "max_balance", "min_balance", "avg_balance")
    res = checkpointed(summary.select("age", "max_balance", "min_balance", "avg_balance",
                                      "n_rows", line.alias("line")))
    text = res.withColumn("_out", F.concat_ws("\t", F.col("age").cast("string"), "line"))
    write_sorted_lines(text, "_out", ["age"], output(spark, "age_balance_report", out),
                       "overwrite" if overwrite else "error")
    return res


def _or_empty(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def job_bucket_split(spark: SparkSession, folder: str, out: str | None = None,
                     catch_all: int = 11) -> DataFrame:
    """Route each valid line to the folder of its job's bucket (catch-all 11)."""
    calls = valid_calls(spark, folder).select("line_id", "job", "age", "balance")
    routes = table(spark, folder, "job_routes").select(F.col("job").alias("_route"),
                                                       F.col("bucket").alias("_bucket"))
    routed = join_lookup(calls, routes, F.col("job") == F.col("_route"), "left")
    line = F.concat(_or_empty("job"), F.lit("\tAge = "), _or_empty("age"), F.lit(" Balance = "),
                    _or_empty("balance"))
    res = routed.select("line_id", "job", F.coalesce("_bucket", F.lit(catch_all)).cast("int").alias("bucket"),
                        line.alias("line"))
    write_by_bucket(res, "bucket", "line", output(spark, "job_bucket_split", out))
    return res


def job_share_within_age_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Share of each job within its age in truncated percent, written sorted."""
    calls = valid_calls(spark, folder).where(F.col("age").isNotNull() & F.col("job").isNotNull())
    freq = relative_frequency(calls.select("age", "job"), "age", "job")
    pct_text = trimmed_decimal_text(F.col("bp"), 2)
    line = F.concat(F.col("age").cast("string"), F.lit(" "), F.col("job"), F.lit("\t"), pct_text)
    res = checkpointed(freq.select("age", "job", "n", "total", "pct", pct_text.alias("pct_text"),
                                   line.alias("line")))
    write_sorted_lines(res, "line", ["age", "job"], output(spark, "job_share_within_age_report", out))
    return res


def age_job_counts_with_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per (age, job) plus one total row per age, totals first.

    One grouping-sets aggregation gives both levels; rows are numbered in
    numeric age order with the age's total first, then jobs, by a global
    position (range partitioning, no single-partition sort).
    """
    calls = valid_calls(spark, folder).where(F.col("age").isNotNull() & F.col("job").isNotNull())
    counts = counts_with_marginals(calls.select("age", "job"), "age", "job")
    ranked = with_position(counts, ["age", F.desc("is_total"), "job"], "pos")
    return ranked.select("pos", "age", "job", "is_total", "n")


def bank_file_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, valid, rejected, blank, header, repeated, first arrival.

    Every copy of a line after the first in its file is a repeat. Copies meet
    by the SHA-256 digest of the line, so the shuffle carries no text.
    """
    cls = (classify_call_lines(_lines(spark, folder))
           .groupBy("file_name", "status", F.unhex(F.sha2("value", 256)).alias("_digest"))
           .agg(F.count(F.lit(1)).alias("_c"), F.min("arrived_at").alias("_first")))

    def per(status: str):
        return F.sum(F.when(F.col("status") == status, F.col("_c")).otherwise(0))

    return cls.groupBy("file_name").agg(
        F.sum("_c").cast("long").alias("n_lines"),
        per("valid").cast("long").alias("n_valid"),
        per("rejected").cast("long").alias("n_rejected"),
        per("blank").cast("long").alias("n_blank"),
        per("header").cast("long").alias("n_header"),
        F.sum(F.col("_c") - 1).cast("long").alias("n_repeated"),
        F.min("_first").alias("first_arrival"),
    )


def read_delimited_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Positional split of call lines (quotes removed, headers dropped)."""
    return read_delimited(_lines(spark, folder))


def job_route_bucket_counts(spark: SparkSession, folder: str, catch_all: int = 11) -> DataFrame:
    """Call lines per output bucket and job, and routes without lines, to check a route table before a split."""
    jobs = valid_calls(spark, folder).groupBy("job").agg(F.count("*").alias("n_lines"))
    routes = table(spark, folder, "job_routes").select(F.col("job").alias("_route"), F.col("bucket").alias("_bucket"))
    both = jobs.join(routes, F.col("job") == F.col("_route"), "full")
    return both.select(F.coalesce("_bucket", F.lit(catch_all)).cast("int").alias("bucket"), F.coalesce("job", "_route").alias("job"),
                       F.col("_route").isNotNull().alias("has_route"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"))


def call_file_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per call file and column, the type its values suggest, to find number columns that would load as text."""
    return column_types(_lines(spark, folder))


def call_file_mix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each call file's mix of clients and outcomes departs from all earlier files, to catch unusual deliveries."""
    rows = valid_calls(spark, folder).select("file_name", *[norm_category(c).alias(c) for c in CATEGORY_COLUMNS])
    files = _lines(spark, folder).groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return mix_drift(rows, files, "file_name", "arrived_at", CATEGORY_COLUMNS)
