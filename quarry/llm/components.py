"""Connected components of a link table, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.spread import per_salt, salt_mask, salt_of
from quarry.session import checkpointed


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its smallest node.

    Rounds of two steps rewire the links until every node hangs on the smallest
    node of its component: first each node's larger neighbours move to its
    smallest neighbour, then its smaller ones do. The number of rounds grows
    with the logarithm of the longest path. Links from a node to itself and
    links with a null end are ignored.
    """
    x, y = F.col(a), F.col(b)
    now = checkpointed(links.where(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).distinct())
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (_with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
                  .distinct())
        known = _with_least(larger)
        now = checkpointed(known.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                           .unionByName(known.select("u", F.col("m").alias("v"))).distinct())
    roots = now.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """Count and order-free digest of the links; both stay once no link moves."""
    mixed = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (u, v) with m, the smallest v of its u."""
    salted = links.withColumn("s", salt_of("v"))
    least = salted.groupBy("u").agg(F.min("v").alias("m"), salt_mask("s").alias("mask"))
    return salted.join(per_salt(least, "mask", "s"), ["u", "s"]).drop("s")
