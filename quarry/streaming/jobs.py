"""Streaming jobs over line tables delivered as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.formatting import utc_date
from quarry.functions.records import roll_campus
from quarry.operators.text import line_initials
from quarry.sources.bank import CALL_FIELDS, classify_call_lines, typed_calls
from quarry.sources.packed_records import read_packed_records

_TYPED_COLUMNS = ["line_id", "file_name"] + [n for n, _ in CALL_FIELDS]


def _source(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one file.

    The file source watches folders, so a single file is streamed as its
    folder filtered to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", str(p.getName())).parquet(str(p.getParent()))


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def stream_bank_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Ingest call lines as a stream.

    Each micro-batch is classified once; its valid typed rows are appended
    to ``<out>/typed`` and its per-day line counts to ``<out>/counts``, both
    under a ``batch=<id>`` folder written in overwrite mode, so a batch
    replayed after a crash replaces its own output instead of adding to it.
    """
    lines = _source(spark, source, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cls = classify_call_lines(batch).persist()
        try:
            typed_calls(cls).select(*_TYPED_COLUMNS).write.mode("overwrite") \
                .parquet(f"{out}/typed/batch={batch_id}")
            status = F.col("status")
            counts = cls.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
                F.count_if(status == "valid").alias("valid_lines"),
                F.count_if(status == "rejected").alias("rejected_lines"),
                F.count_if(status.isin("blank", "header")).alias("skipped_lines"))
            counts.write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")
        finally:
            cls.unpersist()

    query = (lines.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query, wait)


def bank_ingest_results(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(per-day counts summed over batches, typed rows) of a stream ingest."""
    counts = spark.read.parquet(f"{out}/counts").groupBy("arrival_date").agg(
        F.sum("valid_lines").cast("long").alias("valid_lines"),
        F.sum("rejected_lines").cast("long").alias("rejected_lines"),
        F.sum("skipped_lines").cast("long").alias("skipped_lines"))
    typed = spark.read.parquet(f"{out}/typed").select(*_TYPED_COLUMNS)
    return counts, typed


def stream_running_counts(spark: SparkSession, rows: DataFrame, keys: list, out: str,
                          checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Running row counts per key, kept in the checkpointed state store.

    Every micro-batch writes the complete current totals to
    ``<out>/totals/batch=<id>``; ``latest_totals`` reads the newest one.
    """
    totals = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/totals/batch={batch_id}")

    query = (totals.writeStream.outputMode("complete").foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query, wait)


def latest_totals(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The totals written by the newest completed micro-batch."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{out}/totals")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    if fs.exists(root):
        for st in fs.listStatus(root):
            name = str(st.getPath().getName())
            if name.startswith("batch=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append(int(name.split("=", 1)[1]))
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/totals/batch={max(done)}")


def stream_letter_histogram(spark: SparkSession, source: str, out: str, checkpoint: str,
                            skip_last: int = 5, max_files: int | None = None,
                            wait: bool = True) -> StreamingQuery:
    """First-letter word counts, without each line's last words, over a stream."""
    lines = _source(spark, source, max_files)
    return stream_running_counts(spark, line_initials(lines, "value", skip_last), ["letter"],
                                 out, checkpoint, wait)


def stream_campus_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Records per (arrival date, campus letter) over a stream of record lines."""
    lines = _source(spark, source, max_files)
    recs = read_packed_records(lines.withColumn("_day", utc_date("arrived_at")),
                               value_col="value", id_col="_day")
    rows = recs.select(F.col("_day").alias("arrival_date"), roll_campus("roll").alias("campus"))
    return stream_running_counts(spark, rows, ["arrival_date", "campus"], out, checkpoint, wait)
