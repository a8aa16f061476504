"""K-means that assigns rows to their nearest cluster mean and leaves no cluster empty.

MLlib provides the initial fit but guarantees neither property, so additional iterations enforce both.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.operators.evaluation import repartition_deterministically

_MAX_ITERATIONS = 200


def k_means(
    vectors: DataFrame, num_clusters: int, tolerance: float = 0.002
) -> tuple[DataFrame, np.ndarray]:
    """Cluster materialised rows by ``vector`` until the fraction closer to another centroid is at most ``tolerance``.

    Returns the rows with their ``cluster_no`` and ``distance`` to its centroid, and the centroids. There are fewer
    than ``num_clusters`` clusters only if there are fewer distinct vectors. The result is deterministic.
    """
    row_count = vectors.count()
    if row_count == 0:
        return vectors.withColumns(
            {"cluster_no": F.lit(0), "distance": F.lit(0.0)}
        ), np.empty((0, 0))

    centroids = _fit_centres(vectors, num_clusters, row_count)
    for _ in range(_MAX_ITERATIONS):
        assignments = vectors.withColumn("cluster_no", _nearest_centroid(centroids))
        means = _cluster_means(assignments, centroids.shape)
        empty_mask = np.isnan(means).any(axis=1)
        if empty_mask.any():
            centroids = _reseed_empty_cluster(vectors, centroids, empty_mask)
        elif (
            assignments.filter(F.col("cluster_no") != _nearest_centroid(means)).count()
            > tolerance * row_count
        ):
            centroids = means
        else:
            return (
                assignments.withColumn(
                    "distance", _centroid_distances(means)[F.col("cluster_no")]
                ),
                means,
            )
    raise RuntimeError(f"The groups did not settle in {_MAX_ITERATIONS} passes")


def _fit_centres(vectors: DataFrame, num_clusters: int, row_count: int) -> np.ndarray:
    """Fit initial centroids with MLlib. If it finds too few, pad with duplicates, which become empty clusters."""
    estimator = KMeans(k=num_clusters, maxIter=_MAX_ITERATIONS, tol=1e-4, seed=0)
    features = repartition_deterministically(vectors, row_count).select(
        array_to_vector("vector").alias("features")
    )
    centroids = np.array(estimator.fit(features).clusterCenters())
    return np.resize(centroids, (num_clusters, centroids.shape[1]))


def _centroid_distances(centroids: np.ndarray) -> Column:
    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("vector", centroid, lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(F.array(*map(F.lit, centroids)), euclidean_distance)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    indexed_distances = F.transform(
        _centroid_distances(centroids),
        lambda distance, index: F.struct(distance, index.alias("number")),
    )
    return F.array_min(indexed_distances)["number"]


def _cluster_means(assignments: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Compute each cluster's mean vector, with NaN for empty clusters."""
    exploded = assignments.select(
        "cluster_no", F.posexplode("vector").alias("axis", "value")
    )
    means = np.full(shape, np.nan)
    for cluster_no, axis, mean in (
        exploded.groupBy("cluster_no", "axis").avg("value").collect()
    ):
        means[cluster_no, axis] = mean
    return means


def _reseed_empty_cluster(
    vectors: DataFrame, centroids: np.ndarray, empty_mask: np.ndarray
) -> np.ndarray:
    """Reseed one empty cluster at the farthest vector, or drop all empty clusters if every vector is at a centroid."""
    distances = vectors.select(
        F.array_min(_centroid_distances(centroids)).alias("gap"), "vector"
    )
    max_distance, farthest_vector = distances.orderBy(F.desc("gap"), "vector").first()
    if max_distance < 1e-12:
        return centroids[~empty_mask]
    reseeded = centroids.copy()
    reseeded[empty_mask.argmax()] = farthest_vector
    return reseeded
