"""Dated versions of values that change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import range_partition
from quarry.session import saved


def dated_versions(events: DataFrame, keys: list[str], value: str, at: str, tie: list[str]) -> DataFrame:
    """(keys, version, value, valid_from, valid_to): the spans of time in which each key held one value.

    Events count in order of ``at``, in whatever order they were delivered. Of a
    key's events at the same moment only the last by ``tie`` counts, and one that
    repeats the value before it starts no version. The latest version has no ``valid_to``.

    Rows are cut into ranges of (keys, at), so that a key with any number of
    events is shared by many tasks. What a range must know of its neighbours is
    one row per range.
    """
    order, key = [*keys, at], F.struct(*keys)
    latest = events.groupBy(*order).agg(F.max_by(value, F.struct(*tie)).alias(value))
    ranged = range_partition(latest, order, None)
    inside, ranges = Window.partitionBy("_part").orderBy(*order), Window.orderBy("_part")
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)

    held = F.struct(key.alias("key"), F.col(value).alias("value"))
    ends = ranged.groupBy("_part").agg(F.max_by(held, F.struct(*order)).alias("_end"))
    ends = ends.select("_part", F.lag("_end").over(ranges).alias("_end"))
    before = F.coalesce(F.lag(held).over(inside), "_end")
    starts = (ranged.join(F.broadcast(ends), "_part").withColumn("_before", before)
              .where(~F.col("_before").eqNullSafe(held))
              .withColumn("_new", ~F.col("_before.key").eqNullSafe(key))
              .withColumn("_row", F.row_number().over(inside)).drop("_before", "_end"))
    starts = saved(starts, "versions")

    begun = F.struct(key.alias("key"), F.col(at).alias("at"))
    ends = starts.groupBy("_part").agg(F.count("*").alias("_n"), F.max(F.when(F.col("_new"), F.col("_row"))).alias("_last"),
                                       F.min_by(begun, F.struct(*order)).alias("_head"))
    ends = ends.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ends = ends.select("_part", "_offset", F.max(F.col("_offset") + F.col("_last")).over(earlier).alias("_first"),
                       F.lead("_head").over(ranges).alias("_head"))
    place = F.col("_offset") + F.col("_row")
    first = F.greatest(F.max(F.when(F.col("_new"), place)).over(inside), "_first")
    return (starts.join(F.broadcast(ends), "_part")
            .withColumn("version", (place - first + 1).cast("int"))
            .withColumn("_next", F.coalesce(F.lead(begun).over(inside), "_head"))
            .select(*keys, "version", value, F.col(at).alias("valid_from"),
                    F.when(F.col("_next.key") == key, F.col("_next.at")).alias("valid_to")))


def as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The versions of ``dated_versions`` that held at ``moment``."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
