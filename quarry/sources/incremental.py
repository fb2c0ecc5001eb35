"""Restartable loading of raw call files in batches.

A batch parses some files and writes their typed rows, rejected lines and names
into a folder of its own. The batch counts once an empty marker file named after
it exists, which is created last. Readers and restarts look only at marked
batches, so a file is wholly there or not at all, and a folder that a killed run
left behind is never read. Nothing is deleted or moved.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import with_running_total
from quarry.session import saved
from quarry.sources.bank import CALL_FIELDS, classify_call_lines, write_classified

TARGET_SCHEMA = "line_id bigint, file_name string, " + ", ".join(f"{n} {t}" for n, t in CALL_FIELDS)
REJECT_SCHEMA = "line_id bigint, file_name string, value string"
FILE_SCHEMA = "file_name string"
#: Batches of one run at most; another run loads the rest.
MOST_BATCHES = 100_000


class IncrementalCallLoader:
    """Loads call files into the folder ``state_dir``, each file once over any number of runs."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.state).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def batches(self) -> list[str]:
        """Names of the committed batches."""
        folder = self._path(f"{self.state}/committed")
        if not self._fs.exists(folder):
            return []
        return sorted(str(f.getPath().getName()) for f in self._fs.listStatus(folder))

    def _read(self, part: str, schema: str) -> DataFrame:
        paths = [f"{self.state}/batches/{b}/{part}" for b in self.batches()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def pending(self, lines: DataFrame, lines_per_batch: int) -> DataFrame:
        """(file_name, batch) of the files that no committed batch holds, by arrival, in batches of about equal size."""
        files = lines.groupBy("file_name").agg(F.min("arrived_at").alias("first"), F.count("*").alias("n"))
        new = files.join(self._read("files", FILE_SCHEMA), "file_name", "left_anti")
        placed = with_running_total(new, ["first", "file_name"], "n")
        return placed.select("file_name", F.floor(F.col("total_before") / lines_per_batch).alias("batch"))

    def load_batch(self, lines: DataFrame, files: DataFrame) -> None:
        """Write ``lines``, those of ``files`` (file_name), as one batch, then commit it.

        The lines are dealt evenly to all cores and parsed once; a batch is small enough to be kept for both tables.
        """
        name = uuid.uuid4().hex
        folder = f"{self.state}/batches/{name}"
        found = classify_call_lines(lines.repartition(self.spark.sparkContext.defaultParallelism)).persist()
        try:
            write_classified(found, f"{folder}/rows", f"{folder}/rejects")
        finally:
            found.unpersist()
        files.select("file_name").write.parquet(f"{folder}/files")
        self.commit(name)

    def commit(self, name: str) -> None:
        """Make a written batch count; an error leaves it uncommitted, and its files pending."""
        if not self._fs.createNewFile(self._path(f"{self.state}/committed/{name}")):
            raise OSError(f"batch {name} could not be committed")

    def run(self, lines: DataFrame, lines_per_batch: int = 1_000_000, max_batches: int | None = None) -> int:
        """Load pending files in batches; returns the number of batches run.

        The lines are first dealt to one folder per batch, so that they are read a
        fixed number of times, however many batches there are.
        """
        todo = saved(self.pending(lines, lines_per_batch), "pending_files")
        numbers = [r["batch"] for r in todo.select("batch").distinct().orderBy("batch").limit(max_batches or MOST_BATCHES).collect()]
        if not numbers:
            return 0
        dealt = f"{self.state}/dealt/{uuid.uuid4().hex}"
        now = todo.where(F.col("batch") <= numbers[-1])
        lines.join(now, "file_name").write.partitionBy("batch").parquet(dealt)
        for number in numbers:
            part = self.spark.read.schema(lines.schema).parquet(f"{dealt}/batch={number}")
            self.load_batch(part, now.where(F.col("batch") == number).select("file_name"))
        return len(numbers)

    def target(self) -> DataFrame:
        """The typed rows of all committed files."""
        return self._read("rows", TARGET_SCHEMA)

    def quarantine(self) -> DataFrame:
        """The rejected lines of all committed files."""
        return self._read("rejects", REJECT_SCHEMA)
