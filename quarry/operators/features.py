"""Feature preparation: binning, category indexes, baskets, vectors."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import range_partition, running_total_of


def equal_width_bins(df: DataFrame, bins: dict[str, int], measured: DataFrame | None = None) -> DataFrame:
    """Add ``<col>_bin`` for each column of ``bins``: equal intervals between its min and max.

    Cuts are ``lo + i * (hi - lo) / bins``; the bin is the number of cuts the
    value is strictly greater than, so intervals are right-closed and a
    constant column is all bin 0. Nulls get a null bin. One aggregate over
    ``measured`` (``df`` by default) finds the limits of all columns. Repeated
    rows do not change them, so it may be the table before de-duplication.
    """
    limits = (df if measured is None else measured).agg(
        *[F.min(c).cast("double").alias(f"{c}_lo") for c in bins],
        *[F.max(c).cast("double").alias(f"{c}_hi") for c in bins]).first()
    added = {}
    for c, n in bins.items():
        lo, hi = limits[f"{c}_lo"], limits[f"{c}_hi"]
        cuts = [] if lo is None else [lo + i * (hi - lo) / n for i in range(1, n)]
        x = F.col(c).cast("double")
        greater = sum((F.when(x > F.lit(cut), F.lit(1)).otherwise(F.lit(0)) for cut in cuts), F.lit(0))
        added[f"{c}_bin"] = F.when(x.isNotNull(), greater.cast("int"))
    return df.withColumns(added)


def equal_frequency_cuts(df: DataFrame, cols: list[str], bins: int) -> dict[str, list]:
    """Cut values (lower bounds of bins 1..bins-1) per numeric column.

    Near-equal bins that keep ties together: distinct values are taken in
    ascending order with their row counts. With R rows and B bins left, a
    bin aims at R / B rows; it always takes its next value, then keeps
    taking values while that brings its size at least as close to the aim
    (ties take the value). With a = rows below value v and b = rows through
    v, a bin that starts after C0 rows takes v exactly when
    ``B * (a + b) <= 2 * (B * C0 + R)``; the left side grows with v, so each
    cut is the least value past the bin's first one that fails the test.

    All columns are handled together: one running total over the
    (column, value) counts, then one small aggregate per cut. Only the cut
    values - at most ``bins - 1`` per column - reach the driver.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_v")) for c in cols
    ])).alias("_cell")).select("_cell.*").where(F.col("_v").isNotNull())
    values = cells.groupBy("_col", "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranged = range_partition(values, ["_col", "_v"], None, keep="persist")
    cum = running_total_of(ranged, ["_col", "_v"], "_c", "_ga", "_gb")
    # one row per column: its rows before the first value
    bases = cum.groupBy("_col").agg(F.min("_ga").alias("_base"))
    cum = cum.join(F.broadcast(bases), "_col").select(
        "_col", "_v", (F.col("_ga") - F.col("_base")).alias("_a"),
        (F.col("_gb") - F.col("_base")).alias("_b")).persist()
    try:
        return _search_cuts(cum, cols, bins)
    finally:
        cum.unpersist()
        ranged.unpersist()


def _search_cuts(cum: DataFrame, cols: list[str], bins: int) -> dict[str, list]:
    state = {r["_col"]: {"total": r["_n"], "start": 0, "open": True}
             for r in cum.groupBy("_col").agg(F.max("_b").alias("_n")).collect()}
    cuts: dict[str, list] = {c: [] for c in cols}
    for left in range(bins, 1, -1):
        live = [(c, st["start"], st["total"] - st["start"]) for c, st in state.items()
                if st["open"] and st["total"] - st["start"] > 0]
        if not live:
            break
        # per-column start and remaining rows as literal maps (a few entries)
        c0 = F.create_map(*[x for c, start, _ in live for x in (F.lit(c), F.lit(start))])
        rest = F.create_map(*[x for c, _, r in live for x in (F.lit(c), F.lit(r))])
        start_rows, left_rows = c0[F.col("_col")], rest[F.col("_col")]
        past_aim = (F.lit(left) * (F.col("_a") + F.col("_b"))
                    > F.lit(2) * (F.lit(left) * start_rows + left_rows))
        found = (cum.where(F.col("_col").isin([c for c, _, _ in live]))
                 .where((F.col("_a") > start_rows) & past_aim)
                 .groupBy("_col").agg(F.min_by(F.struct("_v", "_a"), F.col("_v")).alias("_m"))
                 .collect())
        hit = {r["_col"]: r["_m"] for r in found}
        for c, _, _ in live:
            if c in hit:
                cuts[c].append(hit[c]["_v"])
                state[c]["start"] = hit[c]["_a"]
            else:
                state[c]["open"] = False
    return cuts


def bins_from_cuts(col: str, cuts: list, out: str):
    """Bin number = number of cut values the value reaches (value >= cut)."""
    x = F.col(col)
    expr = F.lit(0)
    for c in cuts:
        expr = expr + F.when(x >= F.lit(c), F.lit(1)).otherwise(F.lit(0))
    return F.when(x.isNotNull(), expr.cast("int")).alias(out)


def equal_frequency_bins(df: DataFrame, cols, bins: int) -> DataFrame:
    """Add ``<col>_bin`` for each column: near-equal-frequency bins that
    never split equal values (see ``equal_frequency_cuts``)."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    cuts = equal_frequency_cuts(df, cols, bins)
    return df.withColumns({f"{c}_bin": bins_from_cuts(c, cuts[c], f"{c}_bin") for c in cols})


def index_categories(df: DataFrame, cols: list[str], normalize=None) -> DataFrame:
    """Per (column, value): its row count and index by falling count.

    Index 0 is the commonest value; ties go to the smaller value in code
    point order. Nulls are left out. The unpivot feeds a partial
    aggregation, so only (column, value) counts are shuffled.
    """
    norm = normalize or (lambda c: F.lower(F.trim(c)))
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), norm(F.col(c)).alias("value")) for c in cols
    ])).alias("cell")).select("cell.*").where(F.col("value").isNotNull())
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    idx = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("n"), "value")) - 1
    return counts.withColumn("idx", idx.cast("int"))


def select_numeric(df: DataFrame, positions: list[int], names: list[str] | None = None) -> DataFrame:
    """Columns at 0-based ``positions``, cast to double."""
    cols = [df.columns[p] for p in positions]
    names = names or cols
    return df.select(*[F.col(c).cast("double").alias(n) for c, n in zip(cols, names)])


def assemble_features(df: DataFrame, cols: list[str], out: str = "features",
                      keep: list[str] | None = None) -> DataFrame:
    """Pack columns, unscaled, into an ``array<double>`` feature vector."""
    keep = keep or []
    return df.select(*keep, F.array(*[F.col(c).cast("double") for c in cols]).alias(out))


def tagged_items(cols: list[tuple[str, object]]):
    """An array of 'name=value' items in column order; null cells give no item.

    ``cols`` pairs each item name with the Column holding its value.
    """
    return F.array_compact(F.array(*[F.concat(F.lit(f"{name}="), c.cast("string")) for name, c in cols]))


def tagged_cells(cols: list[tuple[str, object]]):
    """Like ``tagged_items`` but keeping a null in place of a missing cell."""
    return F.array(*[F.concat(F.lit(f"{name}="), c.cast("string")) for name, c in cols])


def drop_column_ranges(df: DataFrame, *specs: str, offset: int = 0) -> DataFrame:
    """Drop columns by 1-based position ranges, renumbering after each step.

    Each spec is a comma list of positions and ranges such as ``"10,12-14"``.
    ``offset`` leaves that many leading columns (such as an id) out of the
    numbering.
    """
    cols = list(df.columns)
    fixed, numbered = cols[:offset], cols[offset:]
    for spec in specs:
        drop = set()
        for part in spec.split(","):
            part = part.strip()
            if "-" in part:
                lo, hi = (int(x) for x in part.split("-"))
                drop.update(range(lo, hi + 1))
            elif part:
                drop.add(int(part))
        numbered = [c for i, c in enumerate(numbered, start=1) if i not in drop]
    return df.select(*fixed, *numbered)


def rounded_min_count(min_support, n: int) -> int:
    """``floor(min_support * n + 0.5)`` computed exactly."""
    return int((Fraction(str(min_support)) * n + Fraction(1, 2)) // 1)
