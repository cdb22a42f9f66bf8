"""Patrol planning: cluster locations that can share a schedule, and choose base positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit

from stopline.functions.dates import HOURS_OF_DAY, WINDOW_HOURS
from stopline.learning.kmeans import fit_clusters
from stopline.operators.cleaning import drop_null_timestamps
from stopline.operators.features import with_time_slot
from stopline.schemas import POSITION
from stopline.sources.workspace import materialize

NUM_PROFILE_CLUSTERS = 4
MIN_PROFILE_RECORDS = 30
NUM_PATROL_BASES = 12


def cluster_daily_profiles(
    records: DataFrame,
    num_clusters: int = NUM_PROFILE_CLUSTERS,
    min_records: int = MIN_PROFILE_RECORDS,
) -> DataFrame:
    """Cluster locations with at least `min_records` records by their time-of-day distribution.

    `distance` is the Euclidean distance from a location's profile to its cluster's mean profile.
    """
    shares = {
        f"share_{start}": count_if(col("hour_window") == start) / count("*")
        for start in HOURS_OF_DAY[::WINDOW_HOURS]
    }
    profiles = materialize(
        with_time_slot(drop_null_timestamps(records))
        .filter(col("location").isNotNull())
        .groupBy("location")
        .agg(
            count("*").alias("total"),
            *[share.alias(name) for name, share in shares.items()],
        )
        .filter(col("total") >= min_records)
    )
    clusters = fit_clusters(profiles, list(shares), num_clusters)
    return clusters.assign(profiles).select(
        "location",
        "total",
        col("cluster").alias("cluster_id"),
        clusters.distance_to_mean().alias("distance"),
    )


def locate_patrol_bases(
    points: DataFrame, num_bases: int = NUM_PATROL_BASES
) -> DataFrame:
    """Return violation cluster centers as bases, numbered south to north, with their totals."""
    clusters = fit_clusters(points, POSITION.names, num_bases)
    cluster_totals = (
        clusters.assign(points)
        .groupBy("cluster")
        .agg(
            count("*").alias("total"),
            F.sum("squared_distance").alias("squared_distance"),
        )
    )
    position_cols = [
        get(lit(values).cast("array<double>"), col("cluster")).alias(name)
        for name, values in zip(POSITION.names, clusters.centers.T.tolist())
    ]
    base_no = (col("cluster") + 1).alias("base_no")
    return cluster_totals.select(base_no, *position_cols, "total", "squared_distance")
