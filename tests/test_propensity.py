"""The subscription model: what its scores may depend on, and how well they rank held-out calls."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.propensity import fit_propensity, held_out_ranking, score_propensity
from quarry.plans.calls import subscription_propensity_model


def scores(spark, calls, folder):
    calls.write.parquet(f"{folder}/marketing_calls.parquet")
    return {r.call_id: r for r in subscription_propensity_model(spark, folder, f"{folder}/out").collect()}


def test_scores_of_held_out_calls(spark, data_root, scratch):
    calls = spark.read.parquet(os.path.join(data_root, "sf0.1", "marketing_calls.parquet"))
    got = scores(spark, calls, scratch + "/a")
    assert len(got) == calls.select("call_id").distinct().count() and all(0 <= r.score <= 1 for r in got.values())
    quality = spark.read.parquet(scratch + "/a/out/quality").first()
    assert quality.n_rows == sum(r.held_out for r in got.values()) == sum(i % 5 == 0 for i in got)
    assert quality.n_true >= 100 and quality.ranking >= 0.6 and abs(quality.mean_score - quality.share) < 0.05
    # what is unknown before the call, and how text is written, changes nothing
    held_out = F.col("call_id") % 5 == 0
    changed = calls.withColumns({"duration": F.col("duration") * 3 + 1, "y": F.when(held_out, "no").otherwise(F.upper("y")),
                                 "job": F.concat(F.lit(" "), F.upper("job"))})
    other = scores(spark, changed, scratch + "/b")
    assert all(other[i].score == pytest.approx(r.score, abs=1e-9) for i, r in got.items())


def test_calls_of_one_class_or_none(spark, scratch):
    rows = spark.createDataFrame([(1, None, 2.0, True), (2, "b", None, True)], "id int, kind string, size double, wanted boolean")
    model = fit_propensity(rows, ["kind"], ["size"], "wanted")
    assert model is None and {r.score for r in score_propensity(rows, model, "wanted").collect()} == {0.5}
    assert held_out_ranking(rows.withColumn("score", F.lit(0.5)), "wanted", "score").first().ranking is None
    assert held_out_ranking(rows.limit(0).withColumn("score", F.lit(0.5)), "wanted", "score").first().n_rows == 0


def test_missing_and_new_values(spark):
    made = [(i, "ab"[i % 2] if i % 7 else None, float(i % 10) if i % 5 else None, i % 2 == 1) for i in range(200)]
    rows = spark.createDataFrame(made, "id int, kind string, size double, wanted boolean")
    model = fit_propensity(rows, ["kind"], ["size"], "wanted")
    new = spark.createDataFrame([(1, "b", 3.0, None), (2, "a", 4.0, None), (3, "unseen", None, None)], rows.schema)
    b, a, unseen = (r.score for r in score_propensity(new, model, "wanted").orderBy("id").collect())
    assert a < 0.1 < unseen < 0.9 < b
