"""Shards cut from a Hilbert curve through document metadata, so that files can be skipped by several columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import with_position, with_running_total

#: Bits per dimension: 16 steps each, so a curve over three dimensions has 4096 cells.
CELL_BITS = 4
MAX_DIMENSIONS = 4


def assign_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int = 16, id_col: str = "doc_id",
                  carry: list[str] = ()) -> DataFrame:
    """(id, columns of ``dimensions`` and ``carry``, curve, shard, slot) for every row, in shards of equal row counts.

    Each dimension, a number or a string, is cut into 16 steps of about equal
    row counts. The steps of a row name a cell; cells are ordered along a
    Hilbert curve, so neighbours on the curve are close in every dimension. Rows
    are sorted by curve position, then id, and cut into ``shards`` runs whose
    row counts differ by one at most. ``slot`` counts a shard's rows from 0.
    Nulls take the lowest step; rows that repeat an id each get a slot.
    """
    if not 1 <= len(dimensions) <= MAX_DIMENSIONS:
        raise ValueError(f"1 to {MAX_DIMENSIONS} dimensions are supported")
    rows = docs.select(F.col(id_col).alias("_id"), *[c.alias(n) for n, c in dimensions.items()], *carry)
    kinds = dict(rows.dtypes)
    keys = {n: F.col(f"`{n}`") if kinds[n] == "string" else F.col(f"`{n}`").cast("double") for n in dimensions}
    numbers = [n for n in dimensions if kinds[n] != "string"]
    shares = [i / (1 << CELL_BITS) for i in range(1, 1 << CELL_BITS)]
    # 15 cut points per dimension and the row count are all that reaches the driver
    found = rows.agg(F.count("*"), *[F.percentile_approx(keys[n], shares, 1000) for n in numbers]).first()
    total, cuts = found[0], {n: sorted(set(c or [])) for n, c in zip(numbers, found[1:])}
    cell = F.lit(0).cast("long")
    for name, key in keys.items():
        points = cuts[name] if name in cuts else _string_cuts(rows, name)
        step = sum(((key > F.lit(p)).cast("long") for p in points), F.lit(0).cast("long"))
        cell = cell * (1 << CELL_BITS) + F.coalesce(step, F.lit(0))
    curve = hilbert_cells(docs, len(dimensions))
    placed = rows.withColumn("_cell", cell).join(F.broadcast(curve), "_cell").drop("_cell")  # 16 ** dimensions rows
    ranked = with_position(placed, ["curve", "_id"], "_pos", start=0)
    shard = F.expr(f"_pos * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("_pos") - first).cast("long"))
            .drop("_pos").withColumnRenamed("_id", id_col))


def hilbert_cells(like: DataFrame, dimensions: int, bits: int = CELL_BITS) -> DataFrame:
    """(_cell, curve): the place of every grid cell on the Hilbert curve.

    A cell number holds the coordinates one after the other, ``bits`` bits each.
    The coordinates are turned and mirrored from the largest quadrant down to
    the smallest, Gray-coded, and their bits interleaved.
    """
    axes = [f"x{i}" for i in range(dimensions)]
    cells = like.sparkSession.range(1 << bits * dimensions).withColumnRenamed("id", "_cell")
    cells = cells.withColumns({x: F.shiftright("_cell", bits * (dimensions - 1 - i)).bitwiseAND(F.lit((1 << bits) - 1))
                               for i, x in enumerate(axes)})
    x0 = F.col("x0")
    for level in range(bits - 1, 0, -1):
        below = F.lit((1 << level) - 1)
        for x in axes:
            far = F.getbit(x, F.lit(level)) == 1
            swap = x0.bitwiseXOR(F.col(x)).bitwiseAND(below)
            cells = cells.withColumns({"_far": far, "_swap": swap})
            cells = cells.withColumn("x0", x0.bitwiseXOR(F.when(F.col("_far"), below).otherwise(F.col("_swap"))))
            if x != "x0":
                cells = cells.withColumn(x, F.when(F.col("_far"), F.col(x)).otherwise(F.col(x).bitwiseXOR(F.col("_swap"))))
    for before, x in zip(axes, axes[1:]):
        cells = cells.withColumn(x, F.col(x).bitwiseXOR(F.col(before)))
    turn = F.lit(0).cast("long")
    for level in range(1, bits):
        turn = turn.bitwiseXOR(F.getbit(axes[-1], F.lit(level)) * ((1 << level) - 1))
    cells = cells.withColumn("_turn", turn).withColumns({x: F.col(x).bitwiseXOR(F.col("_turn")) for x in axes})
    curve = F.lit(0).cast("long")
    for level in range(bits - 1, -1, -1):
        for x in axes:
            curve = curve * 2 + F.getbit(x, F.lit(level))
    return cells.select("_cell", curve.alias("curve"))


def _string_cuts(rows: DataFrame, name: str) -> list[str]:
    """The last strings of the steps but the highest, by the ranks of whole strings among all rows."""
    values = rows.where(F.col(f"`{name}`").isNotNull()).groupBy(F.col(f"`{name}`").alias("value")).agg(F.count("*").alias("n"))
    ranked = with_running_total(values, ["value"], "n")
    total = ranked.agg(F.max("total_through")).first()[0]
    if not total:
        return []
    step = F.expr(f"total_before * {1 << CELL_BITS} div {total}")
    return sorted(r[1] for r in ranked.groupBy(step).agg(F.max("value")).collect())[:-1]


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write whole rows to one folder per shard, in slot order; large shards become several files.

    Ids must be unique. Columns named ``shard`` or ``slot`` in ``docs`` give way to the assigned ones.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.drop("shard", "slot").join(assigned.select(id_col, "shard", "slot"), id_col)
    (rows.repartitionByRange(partitions, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
