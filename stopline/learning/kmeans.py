"""Deterministic MLlib k-means over all points, independent of input partitioning and order.

MLlib samples its initial centers per partition, so the distinct points are first repartitioned and
sorted deterministically. A single run can converge to a poor local optimum, so several seeds are
fitted in parallel and the lowest-cost model is kept.
"""

import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    get,
    sqrt,
    struct,
    var_pop,
)

from stopline.sources.workspace import cached

log = logging.getLogger(__name__)

NUM_RESTARTS = 6
MAX_ITERATIONS = 200
# A run has converged when no center moves by this fraction of the points' standard deviation.
TOLERANCE = 1e-2
POINTS_PER_PARTITION = 100_000
# Round centers to this many decimals to mask floating-point differences from summation order.
DECIMALS = 9


@dataclass(frozen=True)
class Clusters:
    """Non-empty clusters: their centers in ascending order and the means of their assigned rows."""

    columns: Sequence[str]
    centers: np.ndarray
    means: np.ndarray

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `cluster`, the nearest center's zero-based index, and `squared_distance` to it."""
        return _assign_clusters(df, self.columns, self.centers)

    def distance_to_mean(self) -> Column:
        """Return the Euclidean distance from an assigned row to its cluster mean."""
        return sqrt(get(_squared_distances(self.columns, self.means), col("cluster")))


def fit_clusters(df: DataFrame, columns: Sequence[str], k: int) -> Clusters:
    """Fit k clusters on the numeric `columns`, or one per distinct point if there are fewer."""
    with cached(df.groupBy(*columns).agg(count("*").alias("weight"))) as points:
        num_points, variance = points.agg(
            count("*"), sum(map(var_pop, columns))
        ).first()
        if num_points <= k:
            centers = np.array(sorted(points.select(*columns).collect())).reshape(
                -1, len(columns)
            )
            return Clusters(columns, centers, centers)
        features_df = (
            points.repartition(math.ceil(num_points / POINTS_PER_PARTITION), *columns)
            .sortWithinPartitions(*columns)
            .select(array_to_vector(array(*columns)).alias("features"), "weight")
        )
        model = _fit_best_model(
            features_df, k, TOLERANCE * round(variance**0.5, DECIMALS)
        )
        return _fill_empty_clusters(
            points, columns, np.round(model.clusterCenters(), DECIMALS), k
        )


def _fit_best_model(points: DataFrame, k: int, tolerance: float) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        params = {"k": k, "seed": seed, "tol": tolerance, "maxIter": MAX_ITERATIONS}
        return KMeans(weightCol="weight", **params).fit(points)

    with cached(points), ThreadPoolExecutor(NUM_RESTARTS) as pool:
        models = list(
            pool.map(
                inheritable_thread_target(points.sparkSession)(fit), range(NUM_RESTARTS)
            )
        )
    best_model = min(models, key=lambda model: np.float32(model.summary.trainingCost))
    if best_model.summary.numIter == MAX_ITERATIONS:
        log.warning("the centers were still moving after %d passes", MAX_ITERATIONS)
    return best_model


def _fill_empty_clusters(
    points: DataFrame, columns: Sequence[str], centers: np.ndarray, k: int
) -> Clusters:
    """Return k clusters with their means, reseeding each empty one with the farthest point."""
    weight = col("weight")
    mean_exprs = [F.sum(weight * col(name)) / F.sum(weight) for name in columns]
    while True:
        centers = np.array(sorted(centers.tolist()))
        assigned_df = _assign_clusters(points, columns, centers)
        cluster_means = np.array(
            sorted(assigned_df.groupBy("cluster").agg(*mean_exprs).collect())
        )
        if len(cluster_means) == k:
            return Clusters(columns, centers, cluster_means[:, 1:])
        (farthest,) = assigned_df.agg(
            F.max(struct("squared_distance", *columns))
        ).first()
        centers = np.vstack([centers[cluster_means[:, 0].astype(int)], farthest[1:]])


def _assign_clusters(
    df: DataFrame, columns: Sequence[str], centers: np.ndarray
) -> DataFrame:
    nearest_index = array_position("gaps", col("squared_distance")).cast("int") - 1
    return (
        df.withColumn("gaps", _squared_distances(columns, centers))
        .withColumn("squared_distance", array_min("gaps"))
        .withColumn("cluster", nearest_index)
        .drop("gaps")
    )


def _squared_distances(columns: Sequence[str], centers: np.ndarray) -> Column:
    """Return an array column of the row's squared distance to each center."""
    distances = [
        " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)" for name, value in zip(columns, center)
        )
        for center in centers.tolist()
    ]
    return expr(f"array({', '.join(distances)})").cast("array<double>")
