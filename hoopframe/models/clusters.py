"""K-means clustering on a small set of standardized features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.numeric import double_sql
from hoopframe.operators.scaling import Scaler
from hoopframe.session import run_concurrently
from hoopframe.sources.scratch import materialize

# K-means converges to a local optimum, so run it with several seeds and keep the best result.
SEEDS = range(6)
DISTANCE_TOLERANCE = 1e-9


def cluster(df: DataFrame, feature_cols: Sequence[str], n_clusters: int) -> DataFrame:
    """Add ``cluster_no`` and the ``distance`` to the cluster mean in z-score space.

    Returns fewer than ``n_clusters`` clusters only if there are too few distinct points.
    """
    materialized = materialize(df)
    points = Scaler.fit(materialized, feature_cols).with_point(materialized)
    centroids = (
        [[0.0] * len(feature_cols)]
        if materialized.isEmpty()
        else _fit_centroids(points, n_clusters)
    )
    while True:
        clustered, means = _assign_clusters(points, centroids)
        if len(means) == n_clusters:
            break
        # Too few clusters: seed another with the point farthest from its cluster mean.
        candidates = clustered.filter(F.col("distance") > DISTANCE_TOLERANCE)
        farthest = candidates.orderBy(F.desc("distance"), "point").first()
        if farthest is None:
            break
        centroids = [*means, farthest.point]
    return clustered.drop("point")


def _fit_centroids(points: DataFrame, n_clusters: int) -> list[list[float]]:
    vectors = points.select(array_to_vector(F.col("point")).alias("features"))
    models = run_concurrently(
        points.sparkSession,
        lambda seed: KMeans(k=n_clusters, seed=seed, maxIter=100, tol=0.02).fit(
            vectors
        ),
        SEEDS,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _assign_clusters(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> tuple[DataFrame, list[list[float]]]:
    """Assign each point to its nearest centroid and compute its distance to the cluster mean."""
    nearest_cluster = F.expr(
        "int(array_position(to_centres, array_min(to_centres))) - 1"
    )
    assigned = points.withColumn("to_centres", _centroid_distances(centroids)).select(
        *points.columns, nearest_cluster.alias("cluster_no")
    )
    mean = F.array([F.avg(F.col("point")[axis]) for axis in range(len(centroids[0]))])
    means = dict(sorted(assigned.groupBy("cluster_no").agg(mean).collect()))
    distances = _centroid_distances(
        [means.get(index, centroid) for index, centroid in enumerate(centroids)]
    )
    return assigned.withColumn("distance", distances[F.col("cluster_no")]), list(
        means.values()
    )


def _centroid_distances(centroids: Sequence[Sequence[float]]) -> Column:
    def build_distance_sql(centroid: Sequence[float]) -> str:
        squared_diffs = (
            f"pow(point[{axis}] - {double_sql(coord)}, 2)"
            for axis, coord in enumerate(centroid)
        )
        return f"sqrt({' + '.join(squared_diffs)})"

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids))})")
