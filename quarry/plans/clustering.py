"""Clustering jobs over vector lines (``point_lines``) and call features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import clustering as k
from quarry.operators.calls import SEVEN_FEATURES, all_present, distinct_calls, norm_category
from quarry.plans._io import output, table
from quarry.session import checkpointed, run_dir
from quarry.sources.sinks import write_table
from quarry.sources.vectors import parse_vectors

log = logging.getLogger(__name__)

K = 6
SEED = 42


def read_vectors(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid vectors of the point lines; invalid lines go to a quarantine table."""
    parsed = parse_vectors(table(spark, folder, "point_lines"))
    bad = parsed.where(~F.col("valid") & F.col("value").isNotNull() & (F.trim("value") != ""))
    write_table(bad.select("line_id", "set_name", "value"),
                output(spark, "read_vectors", out) + "/quarantine")
    return parsed.where("valid").select("line_id", "set_name", "features")


def points(spark: SparkSession, folder: str, set_name: str) -> DataFrame:
    """Valid vectors of one set (no quarantine written)."""
    parsed = parse_vectors(table(spark, folder, "point_lines"))
    return parsed.where(F.col("valid") & (F.col("set_name") == set_name)).select("line_id", "features")


def _first_centers(pts: DataFrame, k: int = K) -> list[list[float]]:
    """Features of the k points with the smallest line_id (a top-k)."""
    return [list(r["features"]) for r in pts.orderBy("line_id").limit(k).collect()]


def sample_centers(spark: SparkSession, folder: str, k_: int = K, seed: int = SEED) -> DataFrame:
    """k distinct seven-feature points chosen by a seeded hash."""
    return k.sample_centers(points(spark, folder, "seven"), k_, "line_id", seed)


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of the six first points for every seven-feature point."""
    pts = points(spark, folder, "seven")
    centers = _first_centers(pts)
    return k.assign_clusters(pts, centers).select("line_id", "cluster", "sq_distance")


def update_centers(spark: SparkSession, folder: str) -> DataFrame:
    """One Lloyd update from the six first points."""
    pts = points(spark, folder, "seven")
    centers = _first_centers(pts)
    return k.centers_frame(spark, k.update_centers(pts, centers))


def clustering_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Within-set squared error against the six first points."""
    pts = points(spark, folder, "seven")
    return k.clustering_cost(pts, _first_centers(pts))


def kmeans_lloyd_five_features(spark: SparkSession, folder: str, k_: int = K, tol: float = 1e-4,
                               max_iter: int = 100, seed: int = SEED,
                               out: str | None = None) -> DataFrame:
    """Lloyd's k-means on the five-number vectors from seeded sampled centres.

    The movement of every round is logged and written to ``<out>/rounds``.
    """
    pts = points(spark, folder, "five")
    start = [list(r["center"]) for r in k.sample_centers(pts, k_, "line_id", seed).collect()]
    rows, history = k.kmeans_lloyd(pts, start, tol, max_iter)
    for rnd, moved in history:
        log.info("lloyd round %d: movement %.6g", rnd, moved)
    write_table(spark.createDataFrame(history, "round int, movement double"),
                output(spark, "kmeans_lloyd_five_features", out) + "/rounds")
    return spark.createDataFrame(
        rows, "cluster int, center array<double>, size bigint, rounds int, last_movement double")


def _seven_vectors(spark: SparkSession, folder: str) -> DataFrame:
    calls = table(spark, folder, "marketing_calls")
    complete = calls.where(all_present(SEVEN_FEATURES))
    calls = distinct_calls(complete, SEVEN_FEATURES + ["job"])
    return calls.select("call_id", norm_category("job").alias("job"),
                        F.array(*[F.col(c).cast("double") for c in SEVEN_FEATURES]).alias("features"))


def _fit_seven(spark: SparkSession, folder: str, out: str | None):
    # the seeded start of k-means depends on where rows lie, so each call gets a fixed place
    places = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vecs = checkpointed(_seven_vectors(spark, folder).repartition(places, "call_id").sortWithinPartitions("call_id"))
    model_path = (out or run_dir(spark, "kmeans_seven_features_cost")) + "/model"
    centers = k.kmeans_fit(vecs, K, 20, SEED, model_path=model_path)
    return vecs, centers


def kmeans_seven_features_cost(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """MLlib k-means (k=6, 20 rounds) on seven call columns: centres, sizes, cost."""
    vecs, centers = _fit_seven(spark, folder, out)
    assigned = k.assign_clusters(vecs, centers)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                            F.sum("sq_distance").alias("_cost"))
    stats = {r["cluster"]: (r["size"], r["_cost"]) for r in sizes.collect()}
    cost = float(sum(v[1] for v in stats.values()))
    rows = [(i, c, int(stats.get(i, (0, 0.0))[0]), cost) for i, c in enumerate(centers)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, size bigint, cost double")


def cluster_job_shares(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Share of each job among the calls of each fitted cluster.

    ``model`` is the model folder that ``kmeans_seven_features_cost`` saved;
    without it the same fit is made again.
    """
    if model:
        vecs, centers = _seven_vectors(spark, folder), k.saved_centers(model)
    else:
        vecs, centers = _fit_seven(spark, folder, None)
    assigned = k.assign_clusters(vecs, centers)
    counts = assigned.groupBy("cluster", "job").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("cluster"))
    return counts.withColumn("share", F.col("n") / total)
