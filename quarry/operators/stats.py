"""Grouped statistics: summaries, shares, running extremes and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_summary(df: DataFrame, keys: list, value: str) -> DataFrame:
    """Max, min, truncated mean and row count of ``value`` per group, one pass."""
    agg = df.groupBy(*keys).agg(
        F.max(value).alias(f"max_{value}"),
        F.min(value).alias(f"min_{value}"),
        F.sum(F.col(value).cast("long")).alias("_sum"),
        F.count(value).alias("n_rows"),
    )
    return (agg.withColumn(f"avg_{value}", F.expr("_sum div n_rows"))
            .drop("_sum"))


def relative_frequency(df: DataFrame, outer: str, inner: str) -> DataFrame:
    """Count per (outer, inner), the outer total, and the share in basis points.

    ``bp = floor(10000 * n / total)`` in integers; ``pct = bp / 100``. The
    window runs over the already aggregated counts, one small partition per
    outer value.
    """
    counts = df.groupBy(outer, inner).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(outer))
    return (counts.withColumn("total", total)
            .withColumn("bp", F.expr("(n * 10000) div total"))
            .withColumn("pct", F.col("bp") / F.lit(100.0)))


def counts_with_marginals(df: DataFrame, outer: str, inner: str) -> DataFrame:
    """Counts per (outer, inner) plus an (outer, total) row, flagged ``is_total``."""
    return (df.groupingSets([[outer, inner], [outer]], outer, inner)
            .agg(F.count(F.lit(1)).alias("n"), F.grouping(inner).alias("_g"))
            .withColumn("is_total", F.col("_g") == 1).drop("_g"))


def running_extreme_summary(df: DataFrame, key: str, value: str, order_by: str,
                            chunks: int | None = None) -> DataFrame:
    """Per key: max, min, and the truncated mean of the rows that count.

    A row counts when it is the first of its key in ``order_by`` order, or
    its value is strictly above every earlier value of the key, or strictly
    below every earlier one. Exact copies of a row never count twice, as a
    copy equals its earlier twin.

    The prefix extremes are computed as a parallel scan so that a key holding
    a large share of the rows is spread over many tasks: rows are cut into
    ``chunks`` ranges of ``order_by``; each (key, chunk) is scanned with a
    window, and the extremes of all earlier chunks of the key come from a
    small per-chunk summary. By default there are four chunks per shuffle
    partition (at least 64), so a hot key is cut into pieces about the size
    of a partition's share of the data.
    """
    if chunks is None:
        chunks = max(64, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    lo, hi = df.agg(F.min(order_by), F.max(order_by)).first()
    if lo is None or hi == lo:
        chunk = F.lit(0)
    else:
        width = (float(hi) - float(lo)) / chunks
        chunk = F.least(F.floor((F.col(order_by) - F.lit(lo)) / F.lit(width)), F.lit(chunks - 1))
    rows = df.withColumn("_chunk", chunk.cast("int"))
    within = (Window.partitionBy(key, "_chunk").orderBy(order_by)
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = (rows.withColumn("_pmax", F.max(value).over(within))
            .withColumn("_pmin", F.min(value).over(within)))
    per_chunk = rows.groupBy(key, "_chunk").agg(F.max(value).alias("_cmax"),
                                                F.min(value).alias("_cmin"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(key, "_chunk", F.max("_cmax").over(earlier).alias("_emax"),
                                 F.min("_cmin").over(earlier).alias("_emin"))
    rows = rows.join(per_chunk, [key, "_chunk"])
    prev_max = F.greatest("_pmax", "_emax")
    prev_min = F.least("_pmin", "_emin")
    counts = (prev_max.isNull() | (F.col(value) > prev_max) | (F.col(value) < prev_min))
    out = rows.groupBy(key).agg(
        F.max(value).alias(f"max_{value}"),
        F.min(value).alias(f"min_{value}"),
        F.count(F.when(counts, F.lit(1))).alias("n_counted"),
        F.sum(F.when(counts, F.col(value).cast("long"))).alias("_sum"),
    )
    return out.withColumn(f"avg_{value}", F.expr("_sum div n_counted")).drop("_sum")


def sentinel_profile(df: DataFrame, cols: list[str], sentinel: str = "unknown",
                     normalize=None) -> DataFrame:
    """Per column: rows equal to ``sentinel`` (after ``normalize``) and nulls.

    One aggregation pass computes every count; the result is unpivoted to
    one row per column, including columns whose counts are zero.
    """
    norm = normalize or (lambda c: F.lower(F.trim(c)))
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.coalesce(norm(F.col(c)) == sentinel, F.lit(False))).alias(f"u_{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"z_{c}"))
    aggs.append(F.count(F.lit(1)).alias("_n"))
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"u_{c}").alias("unknown_count"),
                 F.col(f"z_{c}").alias("null_count")) for c in cols]))
    return wide.select(stacked.alias("s"), "_n").select("s.*", F.col("_n").alias("n_rows"))


def group_count(df: DataFrame, keys: list) -> DataFrame:
    """Rows per group: ``keys..., n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def group_min(df: DataFrame, keys: list, value: str) -> DataFrame:
    """Lowest ``value`` per group."""
    return df.groupBy(*keys).agg(F.min(value).alias(f"min_{value}"))


def group_max(df: DataFrame, keys: list, value: str) -> DataFrame:
    """Highest ``value`` per group."""
    return df.groupBy(*keys).agg(F.max(value).alias(f"max_{value}"))


def group_avg(df: DataFrame, keys: list, value: str) -> DataFrame:
    """Mean of ``value`` per group (not truncated)."""
    return df.groupBy(*keys).agg(F.avg(value).alias(f"avg_{value}"))


def segment_counts(df: DataFrame, predicate: Column, key) -> DataFrame:
    """Rows meeting ``predicate`` per ``key``; the filter runs before the shuffle."""
    return df.where(predicate).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
