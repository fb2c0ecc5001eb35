"""k-means over ``array<double>`` feature columns.

Centres are model-sized (k short vectors), so they live on the driver and
enter each plan as literal arrays: assigning points is a per-row expression
with no shuffle, and one Lloyd update is a partial aggregation per cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



def sample_centers(points: DataFrame, k: int, id_col: str = "line_id", seed: int = 0,
                   features_col: str = "features") -> DataFrame:
    """Exactly min(k, n) distinct points, repeatably for ``seed``.

    Points are ordered by a seeded hash of their id (ties by id) and the
    first k are taken: a distributed top-k, without replacement, in which
    every point can be chosen.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    top = (points.select(id_col, features_col, key.alias("_h"))
           .orderBy("_h", id_col).limit(k))
    rows = top.collect()
    spark = points.sparkSession
    data = [(i, r[id_col], list(r[features_col])) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, f"cluster int, {id_col} bigint, center array<double>")


def _sq_distance(features: Column, center: list[float]) -> Column:
    """Squared Euclidean distance, summed over dimensions from the first.

    Written per dimension (the centre's length is known) so it compiles to
    plain arithmetic rather than an interpreted array lambda.
    """
    total = None
    for d, v in enumerate(center):
        diff = F.get(features, d) - F.lit(float(v))
        term = diff * diff
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def nearest_center(features: Column, centers: list[list[float]]) -> Column:
    """Struct (sq_distance, cluster) of the nearest centre; lowest index on ties."""
    if not centers:
        return F.struct(F.lit(None).cast("double").alias("sq_distance"),
                        F.lit(None).cast("int").alias("cluster"))
    options = [F.struct(_sq_distance(features, c).alias("sq_distance"), F.lit(i).alias("cluster"))
               for i, c in enumerate(centers)]
    return F.array_min(F.array(*options))


def assign_clusters(points: DataFrame, centers: list[list[float]],
                    features_col: str = "features") -> DataFrame:
    """Add ``cluster`` and ``sq_distance`` of each point's nearest centre."""
    best = nearest_center(F.col(features_col), centers)
    return (points.withColumn("_best", best)
            .withColumn("cluster", F.col("_best.cluster").cast("int"))
            .withColumn("sq_distance", F.col("_best.sq_distance"))
            .drop("_best"))


def cluster_means(assigned: DataFrame, dims: int, features_col: str = "features") -> dict:
    """Per cluster: (size, mean vector), from one partial aggregation."""
    agg = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.avg(F.get(F.col(features_col), d)).alias(f"m{d}") for d in range(dims)])
    return {r["cluster"]: (r["size"], [r[f"m{d}"] for d in range(dims)]) for r in agg.collect()}


def _movement(a: list[float], b: list[float]) -> float:
    return float(sum((x - y) * (x - y) for x, y in zip(a, b)))


def update_centers(points: DataFrame, centers: list[list[float]],
                   features_col: str = "features") -> list[tuple[int, int, list[float], float]]:
    """One Lloyd update: (cluster, size, new centre, squared movement).

    An empty cluster keeps its centre.
    """
    dims = len(centers[0]) if centers else 0
    means = cluster_means(assign_clusters(points, centers, features_col), dims, features_col)
    out = []
    for i, old in enumerate(centers):
        size, mean = means.get(i, (0, None))
        new = [float(v) for v in mean] if size and mean is not None else list(old)
        out.append((i, int(size or 0), new, _movement(old, new)))
    return out


def centers_frame(spark: SparkSession, rows: list[tuple[int, int, list[float], float]]) -> DataFrame:
    return spark.createDataFrame(rows, "cluster int, size bigint, center array<double>, movement double")


def clustering_cost(points: DataFrame, centers: list[list[float]],
                    features_col: str = "features") -> DataFrame:
    """Points and their summed squared distance to the nearest centre."""
    assigned = assign_clusters(points, centers, features_col)
    return assigned.agg(F.count(F.lit(1)).alias("n_points"),
                        F.sum("sq_distance").alias("cost"))


def kmeans_lloyd(points: DataFrame, centers: list[list[float]], tol: float = 1e-4,
                 max_iter: int = 100, features_col: str = "features"):
    """Lloyd's algorithm from given centres.

    Runs at least one round and at most ``max_iter``; stops when a round's
    summed squared movement is at most ``tol``. Points are persisted for the
    rounds and released afterwards. Returns (rows, history) where rows are
    (cluster, centre, size, rounds, last_movement) and history lists
    (round, movement) for every round.
    """
    pts = points.select(features_col).persist()
    try:
        current = [list(c) for c in centers]
        history = []
        rounds = 0
        sizes = [0] * len(current)
        while True:
            rounds += 1
            step = update_centers(pts, current, features_col)
            movement = float(sum(s[3] for s in step))
            history.append((rounds, movement))
            current = [s[2] for s in step]
            sizes = [s[1] for s in step]
            if movement <= tol or rounds >= max_iter:
                break
        # each centre is the mean of the points of the last assignment, and
        # the sizes are those of that assignment
        rows = [(i, current[i], sizes[i], rounds, movement) for i in range(len(current))]
        return rows, history
    finally:
        pts.unpersist()


def kmeans_fit(points: DataFrame, k: int = 6, max_iter: int = 20, seed: int = 0,
               features_col: str = "features", model_path: str | None = None):
    """Fit MLlib k-means on unscaled features; returns the centres (k lists).

    The fitted model is saved to ``model_path`` when given. Without points
    there is nothing to fit and no centre is returned.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = points.select(array_to_vector(F.col(features_col)).alias("fv"))
    if data.limit(1).count() == 0:
        return []
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="fv").fit(data)
    if model_path:
        model.write().save(model_path)
    return [[float(x) for x in c] for c in model.clusterCenters()]


def saved_centers(model_path: str) -> list[list[float]]:
    """The centres of a model that ``kmeans_fit`` saved."""
    from pyspark.ml.clustering import KMeansModel

    return [[float(x) for x in c] for c in KMeansModel.load(model_path).clusterCenters()]
