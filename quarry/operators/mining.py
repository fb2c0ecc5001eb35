"""Itemsets and association rules over baskets (``array<string>`` of items).

Baskets hold at most one item per column, as ``column=value`` strings, so
equal values in two columns stay two items. Counting jobs explode only the
candidate itemsets each basket holds and aggregate them partially inside
each task; frequent itemsets come from MLlib's parallel FP-growth; rules
are derived from the itemsets with equi-joins, never from basket pairs.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.features import rounded_min_count
from quarry.session import partitions_for, saved, shared_dir

RULE_COLUMNS = ["antecedent", "consequent", "a", "b", "ab", "confidence", "lift",
                "leverage", "conviction"]
#: Baskets in one partition for FP-growth, about, and equal ones that stay together.
TASK_BASKETS, PACK = 250_000, 1000


def weighted(baskets: DataFrame, *cols) -> DataFrame:
    """Identical baskets collapsed to one row with their count ``_w``.

    Baskets draw on a few small-domain columns, so they repeat heavily: the
    candidate itemsets of a basket are exploded once per distinct basket
    rather than once per row, and the collapse itself is a partial
    aggregation inside each task before its shuffle.
    """
    return baskets.groupBy(*cols).agg(F.count(F.lit(1)).alias("_w"))


def item_counts(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """Number of baskets holding each item: ``item, n``."""
    w = weighted(baskets, items_col)
    return (w.select(F.explode(F.array_distinct(items_col)).alias("item"), "_w")
            .groupBy("item").agg(F.sum("_w").cast("long").alias("n")))


def _pairs(items: Column) -> Column:
    """Every pair (x_i, x_j), i < j, of an array as structs ``a, b``."""
    return F.flatten(F.transform(items, lambda x, i: F.transform(
        F.slice(items, i + 2, F.greatest(F.size(items), F.lit(1))),
        lambda y: F.struct(x.alias("a"), y.alias("b")))))


def item_pair_counts(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """Baskets holding each ordered pair of items: ``item_a, item_b, n``.

    Items keep basket (column) order, so ``item_a`` comes from the earlier
    column. Pairs are generated inside each basket; no self-join.
    """
    w = weighted(baskets, items_col)
    return (w.select(F.explode(_pairs(F.col(items_col))).alias("p"), "_w")
            .groupBy(F.col("p.a").alias("item_a"), F.col("p.b").alias("item_b"))
            .agg(F.sum("_w").cast("long").alias("n")))


def run_shapes(columns: int) -> list[tuple[int, int, int]]:
    """Every (i, j, k) with 1 <= i < j < k <= columns."""
    return list(combinations(range(1, columns + 1), 3))


def _shape(first: int, start: int, length: int, i: int = 0, j: int = 0, k: int = 0) -> Column:
    """One candidate shape over a basket's column slots (1-based).

    The itemset is the item in slot ``first`` plus the ``length`` items from
    slot ``start``; ``req`` is the bit mask of the slots that must be present.
    """
    slots = [first] + list(range(start, start + length))
    req = sum(1 << (p - 1) for p in slots)
    return F.struct(F.lit(first).alias("a"), F.lit(start).alias("s"), F.lit(length).alias("n"),
                    F.lit(req).alias("req"), F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k"))


def single_shapes(columns: int) -> list[Column]:
    return [_shape(p, 1, 0) for p in range(1, columns + 1)]


def pair_shapes(columns: int) -> list[Column]:
    return [_shape(p, q, 1) for p, q in combinations(range(1, columns + 1), 2)]


def item_run_shapes(columns: int) -> list[Column]:
    return [_shape(i, j, k - j + 1, i, j, k) for i, j, k in run_shapes(columns)]


def presence_mask(cells: Column, columns: int) -> Column:
    """Bit p-1 set when slot p of the basket holds an item."""
    return sum((F.when(F.get(cells, p).isNotNull(), F.lit(1 << p)).otherwise(F.lit(0))
                for p in range(columns)), F.lit(0))


def shaped_itemsets(df: DataFrame, cells_col: str, columns: int, shapes: list[Column],
                    keep: list[str]) -> DataFrame:
    """One row per (row of ``df``, shape present in it) with the shape's items.

    Shapes are a literal array exploded per row; a shape is present when the
    row's presence mask covers the shape's slots. Only plain expressions
    are used (no lambda functions), so the work stays in generated code.
    """
    cells = F.col(cells_col)
    rows = df.select(*keep, cells_col, presence_mask(cells, columns).alias("_mask"),
                     F.explode(F.array(*shapes)).alias("_s"))
    rows = rows.where(F.col("_mask").bitwiseAND(F.col("_s.req")) == F.col("_s.req"))
    items = F.concat(F.array(F.get(cells, F.col("_s.a") - 1)),
                     F.slice(cells, F.col("_s.s"), F.col("_s.n")))
    return rows.select(*keep, F.col("_s.i").alias("_i"), F.col("_s.j").alias("_j"),
                       F.col("_s.k").alias("_k"), items.alias("items"))


def item_pair_counts_from_cells(cells: DataFrame, cells_col: str = "cells",
                                columns: int = 9) -> DataFrame:
    """Baskets holding each pair of items from two column slots: ``item_a, item_b, n``."""
    w = weighted(cells, cells_col)
    pairs = shaped_itemsets(w, cells_col, columns, pair_shapes(columns), ["_w"])
    return (pairs.groupBy(F.get(F.col("items"), 0).alias("item_a"),
                          F.get(F.col("items"), 1).alias("item_b"))
            .agg(F.sum("_w").cast("long").alias("n")))


def item_run_counts(cells: DataFrame, cells_col: str = "cells", columns: int = 9) -> DataFrame:
    """Support of each item-plus-contiguous-run itemset: ``i, j, k, items, n``.

    ``cells`` keeps one slot per column (null where the cell is missing).
    For columns i < j < k a basket holds the itemset of its item in column i
    and its items in columns j..k when all those cells are present.
    """
    w = weighted(cells, cells_col)
    runs = shaped_itemsets(w, cells_col, columns, item_run_shapes(columns), ["_w"])
    return (runs.groupBy(F.col("_i").cast("int").alias("i"), F.col("_j").cast("int").alias("j"),
                         F.col("_k").cast("int").alias("k"), "items")
            .agg(F.sum("_w").cast("long").alias("n")))


def chunk_pruned_counts(cells: DataFrame, min_count: int, chunk: Column, chunks: int = 5,
                        cells_col: str = "cells", columns: int = 9) -> DataFrame:
    """Candidate counts kept per chunk when above ``min_count / chunks``, summed.

    Candidates are single items, column pairs and item-plus-run itemsets.
    This is the first pass of a partitioned (SON-style) itemset search: a
    candidate survives a chunk when its local count is strictly greater than
    the chunk's share of the threshold. ``n_lower`` sums the surviving chunk
    counts, a lower bound on the true support, exact when it survives in
    every chunk.
    """
    # one row per distinct basket with its count in every chunk, so each
    # basket's candidates are exploded once, not once per chunk
    tagged = cells.select(chunk.alias("_chunk"), cells_col)
    weights = [f"_w{c}" for c in range(chunks)]
    per_chunk = tagged.groupBy(cells_col).agg(*[
        F.count_if(F.col("_chunk") == c).alias(f"_w{c}") for c in range(chunks)])
    shapes = single_shapes(columns) + pair_shapes(columns) + item_run_shapes(columns)
    cands = shaped_itemsets(per_chunk, cells_col, columns, shapes, weights)
    local = cands.groupBy("items").agg(*[F.sum(f"_w{c}").alias(f"_n{c}") for c in range(chunks)])
    kept = sum((F.when(F.col(f"_n{c}") * F.lit(chunks) > F.lit(min_count), F.col(f"_n{c}"))
                .otherwise(F.lit(0)) for c in range(chunks)), F.lit(0))
    out = local.select("items", kept.cast("long").alias("n_lower"))
    return (out.where(F.col("n_lower") > 0)
            .select("items", F.size("items").cast("int").alias("size"), "n_lower"))


def dealt_baskets(distinct: DataFrame, total: int, items_col: str = "items") -> DataFrame:
    """The ``total`` baskets that ``weighted`` collapsed, one row each, in partitions of bounded size.

    Copies are dealt in small packs, so a basket that most rows hold is spread like all others.
    """
    tasks = partitions_for(distinct.sparkSession, total, TASK_BASKETS)
    packs = distinct.select(items_col, "_w", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_w") - 1, F.lit(PACK).cast("long"))).alias("_at"))
    size = F.least(F.col("_w") - F.col("_at"), F.lit(PACK)).cast("int")
    return (packs.select(items_col, size.alias("_size")).repartition(tasks)
            .select(F.explode(F.array_repeat(items_col, F.col("_size"))).alias(items_col)))


def frequent_itemsets(baskets: DataFrame, min_count: int, items_col: str = "items",
                      partitions: int | None = None) -> DataFrame:
    """Every itemset held by at least ``min_count`` baskets: ``items, size, n``.

    Uses MLlib's FP-growth. It keeps itemsets whose count reaches
    ``ceil(min_support * N)``, so the support passed is ``(min_count - 0.5) / N``,
    which admits exactly the counts >= ``min_count``. Items are sorted.
    FP-growth keeps each partition of its baskets in memory, so they are dealt to more partitions as they grow in number.
    """
    from pyspark.ml.fpm import FPGrowth

    distinct = saved(weighted(baskets.select(F.array_distinct(F.col(items_col)).alias("items")), "items"), "distinct_baskets")
    n = distinct.agg(F.sum("_w")).first()[0] or 0
    if n == 0 or min_count > n:
        return baskets.sparkSession.createDataFrame([], "items array<string>, size int, n bigint")
    support = max(min_count - 0.5, 0.0) / n
    fp = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(dealt_baskets(distinct, n))
    sets = model.freqItemsets
    return sets.select(F.array_sort("items").alias("items"),
                       F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("long").alias("n"))


def itemset_level_sizes(itemsets: DataFrame) -> DataFrame:
    """Number of itemsets of each size: ``size, n_itemsets``."""
    return itemsets.groupBy("size").agg(F.count(F.lit(1)).alias("n_itemsets"))


def association_rules(itemsets: DataFrame, total: int, upper: int | None = None) -> DataFrame:
    """Every split of each itemset (2+ items) into two non-empty sides.

    Each split is a bit mask 1 .. 2^k - 2 over the sorted items; the counts
    of both sides come from equi-joins to the itemset table (every subset of
    a frequent set is itself frequent). Metrics: confidence = ab/a,
    lift = ab*N/(a*b), leverage = ab/N - (a/N)(b/N), and
    conviction = a*(N-b)/N/(a-ab+1). With ``upper`` only rules that hold for at
    most that many baskets are made; each side alone may be more frequent.
    """
    sets = itemsets.where(F.col("size") >= 2)
    if upper is not None:
        sets = sets.where(F.col("n") <= upper)
    # 64-bit masks: every split of every itemset, with no size cap
    masks = F.sequence(F.lit(1).cast("long"), F.pow(F.lit(2), F.col("size")).cast("long") - 2)
    splits = sets.select(F.col("items"), F.col("n").alias("ab"), F.explode(masks).alias("_m"))

    def side(bit: int) -> Column:
        return F.filter(F.col("items"), lambda x, i: (
            F.col("_m").bitwiseAND(F.pow(F.lit(2), i).cast("long")) != 0) == F.lit(bit == 1))

    splits = splits.select(side(1).alias("antecedent"), side(0).alias("consequent"), "ab")
    counts = itemsets.select(F.col("items"), F.col("n"))
    rules = (splits.join(counts.withColumnsRenamed({"items": "antecedent", "n": "a"}), "antecedent")
             .join(counts.withColumnsRenamed({"items": "consequent", "n": "b"}), "consequent"))
    a, b, ab, n = (F.col("a").cast("double"), F.col("b").cast("double"),
                   F.col("ab").cast("double"), F.lit(float(total)))
    return rules.select(
        "antecedent", "consequent", "a", "b", "ab",
        (ab / a).alias("confidence"),
        (ab * n / (a * b)).alias("lift"),
        (ab / n - (a / n) * (b / n)).alias("leverage"),
        (a * (n - b) / n / (a - ab + F.lit(1.0))).alias("conviction"),
    )


def _rank_order(metric: str) -> list:
    return [F.desc(metric), F.desc("ab"), F.array_join("antecedent", ", "),
            F.array_join("consequent", ", ")]


def top_rules(rules: DataFrame, metric: str, minimum: float, n: int = 100) -> DataFrame:
    """The best ``n`` rules with ``metric >= minimum``, ranked from 1.

    Ties fall to the larger joint count, then the antecedent and consequent
    text. The ordering is a distributed top-k; the window numbers only the
    ``n`` rows that remain.
    """
    order = _rank_order(metric)
    top = rules.where(F.col(metric) >= minimum).orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *RULE_COLUMNS)


def top_rules_by_confidence(rules: DataFrame, minimum: float = 0.8, n: int = 100) -> DataFrame:
    return top_rules(rules, "confidence", minimum, n)


def top_rules_by_lift(rules: DataFrame, minimum: float = 1.2, n: int = 100) -> DataFrame:
    return top_rules(rules, "lift", minimum, n)


def rules_for_target(rules: DataFrame, attribute: str) -> DataFrame:
    """Rules whose consequent names ``attribute`` (an item ``attribute=...``)."""
    prefix = f"{attribute}="
    return rules.where(F.exists("consequent", lambda x: x.startswith(prefix)))


def support_steps(n_baskets: int, steps: int = 20, lowest: float = 0.1, first: int = 1) -> list[tuple[int, float, int]]:
    """(cycle, support, min_count) for supports 1 - c/steps down to ``lowest``, from cycle ``first`` on.

    Supports are exact fractions ``(steps - c) / steps``; the minimum count
    is rounded half up in exact arithmetic.
    """
    out = []
    c = first
    while True:
        num = steps - c
        support = num / steps
        min_count = (2 * num * n_baskets + steps) // (2 * steps)
        out.append((c, support, min_count))
        if Fraction(num, steps) <= Fraction(str(lowest)) or num <= 0:
            break
        c += 1
    return out


def search_support(baskets: DataFrame, metric: str, minimum: float, n: int = 100,
                   steps: int = 20, lowest: float = 0.1, items_col: str = "items",
                   upper: float = 1.0, first: int = 1) -> DataFrame:
    """Lower the support step by step until ``n`` rules reach ``metric >= minimum``.

    The itemsets are mined once, at the lowest support; a rule exists at a
    step exactly when its joint count reaches that step's minimum count (all
    its subsets have larger counts). The qualifying rules are counted per
    step against a small table of steps, the first step with ``n`` rules (or
    the last step) is chosen, and its best ``n`` rules are returned with
    ``min_support`` and ``cycles``. Rules that hold for a larger share than
    ``upper`` of all baskets do not count; ``first`` is the step to begin with.
    """
    spark = baskets.sparkSession
    shared_dir(spark)
    total = baskets.count()
    plan = support_steps(total, steps, lowest, first)
    last_min = plan[-1][2]
    itemsets = frequent_itemsets(baskets, max(last_min, 1), items_col)
    most = rounded_min_count(upper, total)
    rules = association_rules(itemsets, total, most).where(F.col(metric) >= minimum).persist()
    try:
        step_df = spark.createDataFrame(plan, "cycles int, min_support double, min_count long")
        # step_df: one row per support step
        per_step = (rules.select("ab").join(F.broadcast(step_df), F.col("ab") >= F.col("min_count"))
                    .groupBy("cycles").agg(F.count(F.lit(1)).alias("_rules")))
        counts = {r["cycles"]: r["_rules"] for r in per_step.collect()}
        chosen = plan[-1]
        for step in plan:
            if counts.get(step[0], 0) >= n:
                chosen = step
                break
        cycle, support, min_count = chosen
        picked = rules.where(F.col("ab") >= F.lit(min_count))
        out = top_rules(picked, metric, minimum, n)
        out = out.withColumn("min_support", F.lit(support)).withColumn("cycles", F.lit(cycle))
        return out.checkpoint(eager=True)
    finally:
        rules.unpersist()


def itemset_supports(itemsets: DataFrame, cells: DataFrame, names: list[str], cells_col: str = "cells") -> DataFrame:
    """Baskets holding each given itemset: ``items, n``, for itemsets that occur; items are sorted.

    ``cells`` keeps one slot per column of ``names``. Equal baskets are collapsed.
    Each is cut to the combinations of columns that the itemsets use, and what
    is left meets the itemsets by equality, so no basket is compared with every itemset.
    """
    wanted = saved(itemsets.select(F.array_sort("items").alias("items")).distinct(), "itemsets")
    used = F.transform("items", lambda x: F.substring_index(x, "=", 1))
    shape = sum((F.array_contains(used, name).cast("int") * (1 << p) for p, name in enumerate(names)), F.lit(0))
    shapes = [r[0] for r in wanted.select(shape).distinct().collect()]  # 2 ** len(names) at most
    if not shapes:
        return wanted.select("items", F.lit(0).cast("long").alias("n"))
    rows = (weighted(cells, cells_col).withColumn("_mask", presence_mask(F.col(cells_col), len(names)))
            .withColumn("_shape", F.explode(F.array(*map(F.lit, shapes)))).where(F.col("_mask").bitwiseAND(F.col("_shape")) == F.col("_shape")))
    part = F.array_compact(F.array(*[F.when(F.col("_shape").bitwiseAND(F.lit(1 << p)) != 0, F.get(cells_col, p)) for p in range(len(names))]))
    return (rows.select(F.array_sort(part).alias("items"), "_w").groupBy("items").agg(F.sum("_w").cast("long").alias("n"))
            .join(wanted, "items", "left_semi"))


def retested_rules(rules: DataFrame, cells: DataFrame, names: list[str], total: int) -> DataFrame:
    """How rules (antecedent, consequent, confidence) hold in other baskets.

    One row per rule: its ``old_confidence``, the counts ``a``, ``b`` and ``ab`` of the
    baskets holding either side and both, and ``new_confidence`` and ``new_lift``, null where a divisor is 0.
    """
    sides = rules.select(F.array_sort("antecedent").alias("antecedent"), F.array_sort("consequent").alias("consequent"),
                         F.col("confidence").alias("old_confidence"))
    sides = saved(sides.withColumn("whole", F.array_sort(F.concat("antecedent", "consequent"))), "rules")
    every = sides.select(F.explode(F.array("antecedent", "consequent", "whole")).alias("items"))
    counts = saved(itemset_supports(every, cells, names), "itemset_supports")
    for side, name in (("antecedent", "a"), ("consequent", "b"), ("whole", "ab")):
        sides = sides.join(counts.select(F.col("items").alias(side), F.col("n").alias(name)), side, "left")
    a, b, ab = (F.coalesce(c, F.lit(0)) for c in ("a", "b", "ab"))
    sides = sides.select("antecedent", "consequent", "old_confidence", a.alias("a"), b.alias("b"), ab.alias("ab"))
    a, b, ab = (F.col(c).cast("double") for c in ("a", "b", "ab"))
    return sides.select("*", F.when(a > 0, ab / a).alias("new_confidence"), F.when((a > 0) & (b > 0), ab * total / (a * b)).alias("new_lift"))
