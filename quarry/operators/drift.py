"""How far the mix of values in each delivery departs from earlier deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import with_running_total
from quarry.session import saved


def mix_drift(rows: DataFrame, deliveries: DataFrame, name: str, at: str, columns: list[str]) -> DataFrame:
    """(name, column_name, n_rows, n_before, drift) for every delivery with rows.

    ``deliveries`` holds each delivery's ``name`` and moment ``at``, which order
    them. ``drift`` is half the summed difference between the shares of a
    column's values in the delivery and in all earlier ones: 0 for equal shares,
    1 for no value in common, null for the first delivery. A null is a value of its own.

    Rows are counted per delivery and value first. Both sets of shares add up to
    one, so the differences above zero are half of all differences, and values
    that a delivery lacks need no rows.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = rows.select(name, cells.alias("_c")).select(name, "_c.*").groupBy(name, "column_name", "value").agg(F.count("*").alias("n"))
    counts = saved(counts, "mix")
    sizes = counts.where(F.col("column_name") == columns[0]).groupBy(name).agg(F.sum("n").alias("n_rows"))
    placed = with_running_total(deliveries.join(sizes, name), [at, name], "n_rows", "n_before")
    earlier = Window.partitionBy("column_name", "value").orderBy(at, name).rowsBetween(Window.unboundedPreceding, -1)  # a row per delivery
    seen = counts.join(placed, name).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    above = F.greatest(F.col("n") / F.col("n_rows") - F.try_divide("before", "n_before"), F.lit(0.0))
    return (seen.groupBy(name, "column_name", "n_rows", "n_before").agg(F.sum(above).alias("drift"))
            .withColumn("drift", F.when(F.col("n_before") > 0, F.least("drift", F.lit(1.0)))))
