"""Global order without a single-partition window.

A position (or running total) over the whole table is computed by range
partitioning on the order keys, numbering rows inside each range, and
adding the total of all earlier ranges. The per-range totals are one row
per partition, so broadcasting them has a fixed bound. The ranged data is
checkpointed to the shared folder so that both of its uses see the same
partitions even if tasks are re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shared_dir


def range_partition(df: DataFrame, order_cols: list, partitions: int | None,
            keep: str = "checkpoint") -> DataFrame:
    """Range-partition and tag rows with their partition number.

    ``keep="checkpoint"`` saves the result in the shared folder (for frames
    handed back to callers); ``keep="persist"`` caches it, for callers that
    consume it fully and then release it with ``unpersist``. A lost cached
    block is recomputed through the same physical plan, so its range bounds
    and partition numbers do not change.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
              .withColumn("_part", F.spark_partition_id()))
    if keep == "persist":
        return ranged.persist()
    shared_dir(spark)
    return ranged.checkpoint(eager=True)


def _offsets(ranged: DataFrame, weight) -> DataFrame:
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_part_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_part", F.coalesce(F.sum("_part_total").over(before), F.lit(0))
                         .cast("long").alias("_offset"))


def with_position(df: DataFrame, order_cols: list, name: str = "pos",
                  partitions: int | None = None, start: int = 1) -> DataFrame:
    """Add a position, counted from ``start``, in the total order ``order_cols``.

    ``order_cols`` should make the order total (end with a unique key);
    ties are otherwise numbered in an arbitrary order. The rows are shuffled
    once: each range is sorted and numbered where it lies, and the sizes of
    the earlier ranges are added.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    # the generated id holds the partition number above its 33 low bits, which count the rows
    ranged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint(eager=True))
    part = F.shiftright("_at", 33)
    offsets = _offsets(ranged.select(part.alias("_part")), F.lit(1))
    row = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    out = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")  # one row per partition
    return out.withColumn(name, (F.col("_offset") + row + start).cast("long")).drop("_part", "_offset", "_at")


def with_running_total(df: DataFrame, order_cols: list, weight: str,
                       before: str = "total_before", through: str = "total_through",
                       partitions: int | None = None) -> DataFrame:
    """Add the sum of ``weight`` over all earlier rows and through this row.

    Rows must be unique in ``order_cols``.
    """
    return running_total_of(range_partition(df, order_cols, partitions), order_cols, weight, before, through)


def running_total_of(ranged: DataFrame, order_cols: list, weight: str,
                     before: str = "total_before", through: str = "total_through") -> DataFrame:
    """Running totals over rows already range-partitioned by ``range_partition``."""
    offsets = _offsets(ranged, F.col(weight))
    frame = (Window.partitionBy("_part").orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = ranged.join(F.broadcast(offsets), "_part")  # one row per partition
    thru = (F.col("_offset") + F.sum(weight).over(frame)).cast("long")
    return (out.withColumn(through, thru)
            .withColumn(before, (F.col(through) - F.col(weight)).cast("long"))
            .drop("_part", "_offset"))
