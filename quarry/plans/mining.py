"""Itemset and rule jobs over call baskets.

A call's basket tags each of nine prepared columns with its name
(``job=admin.``), so equal values in two columns stay two items. Age and
balance enter as their equal-frequency bin numbers; the other cells are
trimmed and lower-cased; a null cell gives no item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.calls import distinct_calls, norm_category
from quarry.operators.features import bins_from_cuts, equal_frequency_cuts, rounded_min_count, tagged_cells, tagged_items
from quarry.operators import mining as m
from quarry.plans._io import output, table
from quarry.plans.bank import valid_calls
from quarry.plans.calls import ARFF_COLUMNS, binned_calls, equal_width_bins
from quarry.session import checkpointed
from quarry.sources.sinks import write_lines

BASKET_COLUMNS = ["age", "job", "marital", "education", "credit_default", "balance", "housing",
                  "loan", "y"]
BINNED = {"age": "age_bin", "balance": "balance_bin"}
MIN_SUPPORT = 0.1


def _cells(spark: SparkSession, folder: str) -> list[tuple[str, object]]:
    return [(c, F.col(BINNED[c]) if c in BINNED else norm_category(c)) for c in BASKET_COLUMNS]


def baskets(spark: SparkSession, folder: str) -> DataFrame:
    """call_id, items (present cells) and cells (one slot per column), as a per-row view of the saved binned calls."""
    calls = binned_calls(spark, folder, BASKET_COLUMNS)
    cols = _cells(spark, folder)
    return calls.select("call_id", tagged_items(cols).alias("items"),
                        tagged_cells(cols).alias("cells"))


def call_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One basket of 'column=value' items per distinct call."""
    return baskets(spark, folder).select("call_id", "items")


def item_supports(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets holding each item."""
    return m.item_counts(baskets(spark, folder))


def item_pair_supports(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets holding each pair of items from two columns."""
    return m.item_pair_counts_from_cells(baskets(spark, folder), "cells", len(BASKET_COLUMNS))


def item_run_supports(spark: SparkSession, folder: str) -> DataFrame:
    """Support of each item-plus-contiguous-run itemset."""
    return m.item_run_counts(baskets(spark, folder), "cells", len(BASKET_COLUMNS))


def chunk_pruned_itemset_job(spark: SparkSession, folder: str, out: str | None = None,
                             chunks: int = 5) -> DataFrame:
    """Chunk-pruned candidate counts (a support lower bound), written as text."""
    b = baskets(spark, folder)
    min_count = rounded_min_count(MIN_SUPPORT, b.count())
    res = checkpointed(m.chunk_pruned_counts(b, min_count, F.pmod(F.col("call_id"), F.lit(chunks)),
                                             chunks, "cells", len(BASKET_COLUMNS)))
    text = res.withColumn("_line", F.concat_ws("\t", F.array_join("items", ", "),
                                               F.col("n_lower").cast("string")))
    write_lines(text, "_line", output(spark, "chunk_pruned_itemset_job", out))
    return res


def _itemsets(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT):
    b = baskets(spark, folder).select("items")
    total = b.count()
    sets = m.frequent_itemsets(b, rounded_min_count(min_support, total))
    return checkpointed(sets), total


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Itemsets in at least floor(0.1 N + 0.5) baskets, with exact counts."""
    return _itemsets(spark, folder)[0]


def itemset_level_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Number of frequent itemsets of each size."""
    return m.itemset_level_sizes(_itemsets(spark, folder)[0])


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """All rules of the frequent itemsets with their four metrics."""
    sets, total = _itemsets(spark, folder)
    return m.association_rules(sets, total)


def subscription_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules whose consequent names the target column y."""
    return m.rules_for_target(association_rules(spark, folder), "y")


def top_rules_by_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Best 100 rules with confidence at least 0.8."""
    return m.top_rules_by_confidence(association_rules(spark, folder), 0.8, 100)


def top_rules_by_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Best 100 rules with lift at least 1.2."""
    return m.top_rules_by_lift(association_rules(spark, folder), 1.2, 100)


def apriori_high_confidence_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Support lowered in steps of 0.05 until 100 rules reach confidence 0.8."""
    b = baskets(spark, folder).select("items")
    return m.search_support(b, "confidence", 0.8, 100, 20, 0.1)


def apriori_high_lift_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Support lowered in steps of 0.05 until 100 rules reach lift 1.2."""
    b = baskets(spark, folder).select("items")
    return m.search_support(b, "lift", 1.2, 100, 20, 0.1)


def subscription_rules_on_new_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The subscription rules of the known calls, tested on the valid lines of the delivered call files.

    Age and balance keep the bins found in the known calls.
    """
    known = checkpointed(distinct_calls(table(spark, folder, "marketing_calls"), BASKET_COLUMNS))
    cuts = equal_frequency_cuts(known, list(BINNED), 3)
    cells = [(c, bins_from_cuts(c, cuts[c], c) if c in cuts else norm_category(c)) for c in BASKET_COLUMNS]
    baskets_ = known.select(tagged_items(cells).alias("items"))
    total = baskets_.count()
    itemsets = checkpointed(m.frequent_itemsets(baskets_, rounded_min_count(MIN_SUPPORT, total)))
    rules = m.rules_for_target(m.association_rules(itemsets, total), "y")
    new = checkpointed(valid_calls(spark, folder).select(tagged_cells(cells).alias("cells")))
    return m.retested_rules(rules, new, BASKET_COLUMNS, new.count())


def apriori_bounded_support_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 most confident rules among those that hold for at most a quarter of all calls.

    The support is lowered from 0.225 in steps of 0.025 until 30 rules reach confidence 0.8.
    """
    calls = distinct_calls(table(spark, folder, "marketing_calls"), ARFF_COLUMNS).join(equal_width_bins(spark, folder), "call_id")
    items = tagged_items([(c, F.col(BINNED[c]) if c in BINNED else norm_category(c)) for c in ARFF_COLUMNS])
    found = checkpointed(calls.select(items.alias("items")))
    return m.search_support(found, "confidence", 0.8, 30, steps=40, lowest=0.05, upper=0.25, first=31)
