"""Evaluate costly per-row expressions exactly once.

When a filter on a derived column is pushed below the projection that
defines it, Catalyst substitutes the defining expression into the filter,
once per reference. For a parsed array referenced by many conditions that
means re-running a regular expression many times per row. Producing the
columns through a one-element ``inline`` generator fixes the evaluation
point: predicates above it cannot be pushed below a generator's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each computed once per row."""
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    keep = [F.col(c) for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(packed))
