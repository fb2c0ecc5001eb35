"""Call-record helpers: de-duplication and category normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ten category (string) columns of a call record, in table order.
CATEGORY_COLUMNS = ["job", "marital", "education", "credit_default", "housing", "loan",
                    "contact", "month", "poutcome", "y"]
# The seven numeric columns packed into a call's feature vector.
SEVEN_FEATURES = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]


def norm_category(c) -> Column:
    """A category value compared without case or surrounding spaces."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def all_present(cols: list[str]) -> Column:
    """True when none of ``cols`` is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def distinct_calls(calls: DataFrame, cols: list[str] | None = None,
                   id_col: str = "call_id") -> DataFrame:
    """One row per call id, keeping only ``cols`` (all columns by default).

    Repeated deliveries of a call are exact copies of the whole row, so the
    distinct projected rows are exactly one row per id. Projecting first
    keeps the shuffle narrow, and ``distinct`` is a hash aggregation with
    map-side combining (no per-column ``first`` buffers, which would force a
    sort-based aggregate for string columns).
    """
    if cols is not None:
        calls = calls.select(id_col, *[c for c in cols if c != id_col])
    return calls.distinct()


def dedup_with_copies(calls: DataFrame, id_col: str = "call_id",
                      count_col: str = "n_copies") -> DataFrame:
    """One row per id with its columns unchanged and the number of copies.

    Copies are whole-row duplicates, so grouping on every column gives one
    group per id; the count is combined inside each task before the shuffle.
    """
    return calls.groupBy(*calls.columns).agg(F.count(F.lit(1)).alias(count_col))
