"""Joins of a large table against a compact derived one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import saved


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` to a derived lookup table that is expected to be compact.

    The lookup is written to the shared folder and read back, so the planner
    knows its size in bytes. Spark then broadcasts it below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides above.
    """
    return big.join(saved(lookup, "lookup"), on, how)
