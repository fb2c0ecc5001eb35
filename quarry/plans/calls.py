"""Jobs over the typed call table ``marketing_calls``.

A call id delivered more than once is an exact copy, so every job that
counts calls first keeps one row per call id, projecting only the columns
it needs so the de-duplicating shuffle stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.formatting import vector_text
from quarry.operators.calls import (
    CATEGORY_COLUMNS, SEVEN_FEATURES, all_present, dedup_with_copies, distinct_calls, norm_category,
)
from quarry.operators.features import (
    drop_column_ranges as drop_ranges, equal_frequency_bins as freq_bins,
    equal_width_bins as width_bins, index_categories, assemble_features,
)
from quarry.operators.joins import join_lookup
from quarry.operators.ordering import with_running_total
from quarry.operators.propensity import fit_propensity, held_out_ranking, score_propensity
from quarry.operators.stats import running_extreme_summary, sentinel_profile
from quarry.plans._io import output, table
from quarry.session import checkpointed
from quarry.sources.arff import arff_lines, write_arff
from quarry.sources.sinks import write_key_value, write_lines, write_table
from quarry.sources.text_lines import read_csv_inferred, write_csv

CALLS = "marketing_calls"


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, CALLS)


def job_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised job: distinct calls and min, max and mean balance."""
    calls = distinct_calls(_calls(spark, folder), ["job", "balance"])
    return (calls.groupBy(norm_category("job").alias("job"))
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.min("balance").alias("min_balance"),
                 F.max("balance").alias("max_balance"),
                 F.avg("balance").alias("avg_balance")))


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls to single clients, or to married clients with known education.

    AND binds tighter than OR, so single clients with unknown education
    count. The filter runs before the de-duplicating shuffle.
    """
    calls = _calls(spark, folder).select("call_id", "marital", "education")
    marital, education = norm_category("marital"), norm_category("education")
    qualifies = (marital == "single") | ((marital == "married") & education.isNotNull()
                                         & (education != "unknown"))
    picked = distinct_calls(calls.where(qualifies), ["marital"])
    return picked.groupBy(norm_category("marital").alias("marital")).agg(
        F.count(F.lit(1)).alias("n"))


def unknown_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per category column: 'unknown' placeholders, nulls and distinct calls."""
    calls = distinct_calls(_calls(spark, folder), CATEGORY_COLUMNS)
    prof = sentinel_profile(calls, CATEGORY_COLUMNS, "unknown", norm_category)
    return prof.withColumnRenamed("n_rows", "n_calls")


def seven_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One unscaled vector of the seven numeric columns per complete call."""
    calls = _calls(spark, folder)
    complete = calls.where(all_present(SEVEN_FEATURES))
    calls = distinct_calls(complete, SEVEN_FEATURES)
    return assemble_features(calls, SEVEN_FEATURES, "features", keep=["call_id"])


def category_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Index of each normalised category value, 0 for the commonest."""
    calls = distinct_calls(_calls(spark, folder), CATEGORY_COLUMNS)
    return index_categories(calls, CATEGORY_COLUMNS, norm_category)


def five_feature_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """'(age,balance,job idx,marital idx,education idx)' per complete call; written as text."""
    categories = ["job", "marital", "education"]
    cols = ["age", "balance", *categories]
    raw = _calls(spark, folder)
    calls = distinct_calls(raw.where(all_present(cols)), cols)
    idx = index_categories(distinct_calls(raw, categories), categories, norm_category).persist()
    try:
        for c in categories:
            look = idx.where(F.col("column_name") == c).select(
                F.col("value").alias(f"_{c}_v"), F.col("idx").alias(f"{c}_idx"))
            calls = join_lookup(calls.withColumn(f"_{c}_k", norm_category(c)), look,
                               F.col(f"_{c}_k") == F.col(f"_{c}_v"), "inner")
    finally:
        idx.unpersist()
    res = calls.select("call_id", vector_text(
        ["age", "balance", "job_idx", "marital_idx", "education_idx"], "()").alias("line"))
    write_lines(res, "line", output(spark, "five_feature_export", out))
    return res


def seven_feature_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """'[a,b,...]' text line of each call's seven numbers; written as text."""
    vec = seven_feature_vectors(spark, folder)
    res = vec.select("call_id", vector_text([F.col("features")[i] for i in range(7)], "[]")
                     .alias("line"))
    write_lines(res, "line", output(spark, "seven_feature_export", out))
    return res


def calls_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per call id with the number of delivered copies; written as a table."""
    res = dedup_with_copies(_calls(spark, folder))
    path = output(spark, "calls_dedup", out)
    write_table(res, path)
    return spark.read.parquet(path)


def calls_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` calls by call id, numbered from 1.

    The smallest distinct ids come from a top-k over the id column alone;
    their rows are fetched with a broadcast semi-join of at most ``n`` ids.
    """
    calls = _calls(spark, folder)
    ids = calls.select("call_id").distinct().orderBy("call_id").limit(n)
    rows = (calls.select("call_id", "age", "job", "balance")
            .join(F.broadcast(ids), "call_id", "left_semi")  # at most n ids
            .dropDuplicates(["call_id"]))
    pos = F.row_number().over(Window.orderBy("call_id")).cast("int")
    return rows.select(pos.alias("pos"), "call_id", "age", "job", "balance")


def age_balance_running_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per age: max, min, and the truncated mean of first and record-setting balances."""
    calls = _calls(spark, folder).select("call_id", "age", "balance") \
        .where(F.col("age").isNotNull() & F.col("balance").isNotNull())
    res = running_extreme_summary(calls, "age", "balance", "call_id")
    return res.select("age", "max_balance", "min_balance", "n_counted", "avg_balance")


def approx_balance_quantiles_by_job(spark: SparkSession, folder: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of balance per normalised job."""
    calls = distinct_calls(_calls(spark, folder).where(F.col("balance").isNotNull()),
                           ["job", "balance"])
    q = F.percentile_approx("balance", [0.25, 0.5, 0.75], accuracy)
    res = calls.groupBy(norm_category("job").alias("job")).agg(q.alias("q"))
    return res.select("job", *[F.col("q")[i].cast("int").alias(name)
                               for i, name in enumerate(["q25", "q50", "q75"])])


def job_counts_key_value_output(spark: SparkSession, folder: str, out: str | None = None,
                                overwrite: bool = False) -> DataFrame:
    """Calls per job as sorted 'key<TAB>value' files, read back."""
    calls = distinct_calls(_calls(spark, folder).where(F.col("job").isNotNull()), ["job"])
    counts = calls.groupBy(norm_category("job").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("value", F.col("n").cast("string"))
    path = output(spark, "job_counts_key_value_output", out)
    write_key_value(counts, "key", "value", path, "overwrite" if overwrite else "error")
    back = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    return back.select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"),
                       F.col("value").alias("line"))


def drop_column_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 call columns cut to 11 by '10,12-14' then '11-12'."""
    return drop_ranges(_calls(spark, folder), "10,12-14", "11-12", offset=1)


ARFF_COLUMNS = ["age", "job", "marital", "education", "credit_default", "balance", "housing",
                "loan", "contact", "month", "y"]
ARFF_NUMERIC = {"age", "balance"}


def nominal_arff_export(spark: SparkSession, folder: str, out: str | None = None,
                        relation: str = "calls") -> DataFrame:
    """The eleven prepared call columns as a relation file, header first.

    Strings are trimmed and lower-cased; domains list values in order of
    first appearance by call id; data lines follow in call id order.
    """
    calls = distinct_calls(_calls(spark, folder), ARFF_COLUMNS)
    prepared = calls.select("call_id", *[
        (F.col(c) if c in ARFF_NUMERIC else norm_category(c)).alias(c) for c in ARFF_COLUMNS])
    lines = arff_lines(prepared, relation, "call_id", ARFF_NUMERIC, {"credit_default": "default"})
    write_arff(lines, output(spark, "nominal_arff_export", out))
    return lines


def equal_width_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Age in three and balance in five equal-width bins per call."""
    calls = _calls(spark, folder)
    binned = width_bins(distinct_calls(calls, ["age", "balance"]), {"age": 3, "balance": 5}, measured=calls)
    return binned.select("call_id", "age_bin", "balance_bin")


def binned_calls(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    """Distinct calls with equal-frequency bins (3) of age and balance."""
    calls = distinct_calls(_calls(spark, folder), sorted(set(["age", "balance"] + cols)))
    return freq_bins(checkpointed(calls), ["age", "balance"], 3)


def equal_frequency_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Age and balance in three near-equal bins that never split equal values."""
    return binned_calls(spark, folder, []).select("call_id", "age_bin", "balance_bin")


def calls_csv_export_reload(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All calls written as ';'-separated text with a header and read back with inferred column types."""
    path = output(spark, "calls_csv_export_reload", out)
    calls = table(spark, folder, "marketing_calls")
    write_csv(calls, path)
    return read_csv_inferred(spark, path, known=dict(calls.dtypes))


def subscription_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per value of each category: calls, subscriptions, their rate, and the rate against that of all calls."""
    columns = ["job", "marital", "education", "credit_default", "housing", "loan", "contact", "month", "poutcome"]
    calls = table(spark, folder, "marketing_calls").select("call_id", *columns, "y").dropDuplicates(["call_id"])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), norm_category(c).alias("value")) for c in columns])
    counts = (calls.select(F.inline(cells), (norm_category("y") == "yes").alias("_yes"))
              .groupBy("column_name", "value").agg(F.count("*").alias("n_calls"), F.count_if("_yes").alias("n_subscribed")))
    # every call has one value per column, so any one column's counts are those of all calls
    one = Window.partitionBy("column_name")
    base = F.sum("n_subscribed").over(one) / F.sum("n_calls").over(one)
    rate = F.col("n_subscribed") / F.col("n_calls")
    return counts.select("*", rate.alias("rate"), F.when(base > 0, rate / base).alias("lift"))


def contact_yield_by_attempt(spark: SparkSession, folder: str) -> DataFrame:
    """How many clients each further contact of a campaign wins, to decide after how many contacts to stop calling."""
    calls = distinct_calls(_calls(spark, folder), ["campaign", "y"])
    won = F.coalesce(norm_category("y") == "yes", F.lit(False))
    counts = checkpointed(calls.groupBy(F.col("campaign").alias("attempt")).agg(F.count("*").alias("n"), F.count_if(won).alias("n_won")))
    n, n_won = counts.agg(F.sum("n"), F.sum("n_won")).first()
    ranked = with_running_total(with_running_total(counts, ["attempt"], "n"), ["attempt"], "n_won", "won_before", "won_through")
    reached = F.lit(n or 0) - F.col("total_before")
    return ranked.select("attempt", reached.alias("n_reached"), "n_won", (F.col("n_won") / reached).alias("win_rate"),
                         (F.col("won_through") / F.lit(n_won or None).cast("double")).alias("won_so_far"))


def subscription_propensity_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each call's estimated probability of a subscription, learned from four fifths of the calls.

    Calls whose id is divisible by 5 are held out. The duration is left out, as it
    is known only after the call. ``<out>/model`` gets the fitted model and
    ``<out>/quality`` its ranking quality on the held-out calls.
    """
    path = output(spark, "subscription_propensity_model", out)
    columns = [c for c in CATEGORY_COLUMNS + SEVEN_FEATURES if c != "duration"]
    calls = distinct_calls(_calls(spark, folder), columns)
    prepared = calls.select("call_id", *[norm_category(c).alias(c) for c in CATEGORY_COLUMNS if c != "y"],
                            *[c for c in columns if c not in CATEGORY_COLUMNS],
                            F.coalesce(norm_category("y") == "yes", F.lit(False)).alias("subscribed"),
                            (F.col("call_id") % 5 == 0).alias("held_out"))
    # fitting adds up numbers in the order of the rows, so each call gets a fixed place
    places = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepared = checkpointed(prepared.repartition(places, "call_id").sortWithinPartitions("call_id"))
    categories = [c for c in CATEGORY_COLUMNS if c != "y"]
    numbers = [c for c in SEVEN_FEATURES if c != "duration"]
    model = fit_propensity(prepared.where("NOT held_out"), categories, numbers, "subscribed")
    scored = checkpointed(score_propensity(prepared, model, "subscribed").select("call_id", "held_out", "subscribed", "score"))
    if model is not None:
        model.write().save(f"{path}/model")
    write_table(held_out_ranking(scored.where("held_out"), "subscribed", "score"), f"{path}/quality")
    return scored
