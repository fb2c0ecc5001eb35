"""Invariants across jobs: plans stay on the JVM, results do not depend on
partitioning, and the mining and clustering jobs agree with each other."""

from __future__ import annotations

import math
import os

import pytest

from jobs import job
from quarry.operators import clustering as k
from quarry.plans import clustering as clustering_plans
from quarry.plans.sql import reference_sql

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")
NO_SQL = ["sample_centers", "kmeans_lloyd_five_features", "kmeans_seven_features_cost",
          "cluster_job_shares", "approx_balance_quantiles_by_job",
          "approx_distinct_students_by_campus", "nominal_arff_export", "subscription_propensity_model"]


@pytest.mark.parametrize("name", sorted(reference_sql()) + NO_SQL)
def test_no_python_evaluation_in_plans(spark, data_root, name):
    df = job(name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["records_sorted_by_roll", "age_balance_running_extremes",
                                  "equal_frequency_bins", "job_share_within_age_report",
                                  "age_job_counts_with_totals", "item_run_supports"])
def test_results_do_not_depend_on_partition_count(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(str, job(name)(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_counting_jobs_agree_with_frequent_itemsets(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sets = {tuple(r["items"]): r["n"] for r in job("frequent_itemsets")(spark, folder).collect()}
    singles = {(r["item"],): r["n"] for r in job("item_supports")(spark, folder).collect()}
    pairs = {tuple(sorted((r["item_a"], r["item_b"]))): r["n"]
             for r in job("item_pair_supports")(spark, folder).collect()}
    runs = {tuple(sorted(r["items"])): r["n"] for r in job("item_run_supports")(spark, folder).collect()}
    min_count = min(sets.values())
    for source in (singles, pairs, runs):
        for items, n in source.items():
            if n >= min_count:
                assert sets[items] == n
            else:
                assert items not in sets
    bound = {tuple(sorted(r["items"])): r["n_lower"]
             for r in job("chunk_pruned_itemset_job")(spark, folder).collect()}
    everything = {**singles, **pairs, **runs}
    assert all(n <= everything[items] for items, n in bound.items())


def test_lift_is_symmetric(spark, data_root):
    rules = job("association_rules")(spark, os.path.join(data_root, "sf0.01")).collect()
    lift = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["lift"] for r in rules}
    for (a, c), value in lift.items():
        assert math.isclose(value, lift[(c, a)], rel_tol=1e-12)


def test_lloyd_cost_never_rises(spark, data_root):
    points = clustering_plans.points(spark, os.path.join(data_root, "sf0.01"), "five")
    centers = [list(r["center"]) for r in k.sample_centers(points, 6, "line_id", 3).collect()]
    costs = []
    for _ in range(6):
        costs.append(k.clustering_cost(points, centers).first()["cost"])
        centers = [row[2] for row in k.update_centers(points, centers)]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


@pytest.fixture(scope="module")
def empty_folder(spark, data_root):
    """Every input table with its schema and no rows (the two fixed route
    tables keep their rows), written as Parquet folders."""
    import tempfile

    out = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(data_root, "sf0.001")
    for name in ("marketing_calls", "bank_lines", "roll_lines", "corpus_lines", "point_lines",
                 "arff_lines", "documents", "job_routes", "campus_codes"):
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if name not in ("job_routes", "campus_codes"):
            df = df.limit(0)
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


# jobs whose result has fixed rows even without input: one row per profiled
# column, the relation header, the single cost row, and one row per route
FIXED_ROWS = {"unknown_value_profile": 10, "nominal_arff_export": 15, "clustering_cost": 1,
              "job_route_bucket_counts": 12}


@pytest.mark.parametrize("name", sorted(reference_sql()) + NO_SQL)
def test_jobs_accept_empty_tables(spark, empty_folder, name):
    assert job(name)(spark, empty_folder).count() == FIXED_ROWS.get(name, 0)
