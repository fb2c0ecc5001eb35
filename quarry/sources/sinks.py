"""Writers: text lines, key/value files, routed folders and relation files.

Every writer takes its output path as an argument and uses Spark's save
modes: ``error`` (the default) refuses an existing path and ``overwrite``
replaces only that path. No writer deletes anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, line_col: str, path: str, mode: str = "error") -> None:
    """Write one text line per row."""
    df.select(F.col(line_col).alias("value")).write.mode(mode).text(path)


def write_sorted_lines(df: DataFrame, line_col: str, sort_cols: list, path: str,
                       mode: str = "error", files: int | None = None) -> None:
    """Write lines sorted within and across files.

    Rows are range-partitioned on ``sort_cols`` and sorted inside each
    partition, so reading the part files in name order gives one total
    order without funnelling the data through a single task.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    ranged.select(F.col(line_col).alias("value")).write.mode(mode).text(path)


def write_key_value(df: DataFrame, key: str, value: str, path: str, mode: str = "error",
                    files: int | None = None) -> None:
    """Write ``key<TAB>value`` lines, key-sorted within and across files."""
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
    write_sorted_lines(df.withColumn("_line", line), "_line", [key], path, mode, files)


def write_by_bucket(df: DataFrame, bucket_col: str, line_col: str, path: str,
                    mode: str = "error") -> None:
    """Write each row's line into the folder ``<bucket_col>=<bucket>``.

    The data keeps its current partitioning: every task writes its rows to
    the folders they belong to, so a hot bucket never limits parallelism.
    """
    (df.select(F.col(bucket_col), F.col(line_col).alias("value"))
     .write.mode(mode).partitionBy(bucket_col).text(path))


def write_table(df: DataFrame, path: str, mode: str = "error", partition_by=None) -> None:
    """Write a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def read_lines(spark, path: str) -> DataFrame:
    """Read back text lines written by these writers (``value`` column)."""
    return spark.read.text(path)
