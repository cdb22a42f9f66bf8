"""Reconcile locations and incidents between the feed and the detector."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from stopline.functions.labels import location_key
from stopline.functions.numbers import most_frequent
from stopline.operators.combining import (
    DETECTOR_ORIGIN,
    FEED_ORIGIN,
    build_origin_aggregates,
)
from stopline.operators.counts import count_by
from stopline.operators.maps import CELL_COLUMNS, grid_cell_columns
from stopline.operators.matching import match_to_feed


def compute_source_coverage(combined: DataFrame) -> DataFrame:
    """Count each source's records per normalized location and pick its most common spelling."""
    spelling_counts = combined.groupBy("location").agg(
        count("*").alias("total"), *build_origin_aggregates()
    )
    return spelling_counts.groupBy(_normalized_location()).agg(
        F.sum("feed_total").alias("feed_total"),
        F.sum("detector_total").alias("detector_total"),
        count("location").alias("spellings"),
        most_frequent("location", "total").alias("usual_spelling"),
    )


def compute_overcount(combined: DataFrame) -> DataFrame:
    """Compare reported row counts with deduplicated incident counts per source and type.

    `repeats` counts duplicates by id, timestamp and location. `also_in_feed` counts detector
    records that match a feed record. `incidents` is the total minus both.
    """
    group_cols = ("origin", "violation_type")
    detector_df, feed_df = (
        combined.filter(col("origin") == origin)
        for origin in (DETECTOR_ORIGIN, FEED_ORIGIN)
    )
    matched_df = match_to_feed(detector_df, feed_df).select(
        lit(DETECTOR_ORIGIN).alias("origin"), "violation_type", "matches"
    )
    record_counts = count_by(combined, *group_cols, "violation_id", "ts", "location")
    duplicate_count = when(col("violation_id").isNotNull(), col("total") - 1).otherwise(
        0
    )
    return (
        record_counts.unionByName(matched_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.sum("total").alias("total"),
            F.sum(duplicate_count).alias("repeats"),
            count("matches").alias("also_in_feed"),
        )
        .withColumn("incidents", col("total") - col("repeats") - col("also_in_feed"))
    )


def geocode_to_cells(records: DataFrame, points: DataFrame) -> DataFrame:
    """Geocode records without coordinates by location name and count them per grid cell and type.

    Each location maps to the cell with the most of its `points`, so GPS outliers don't shift it.
    Records whose location has no points are counted under a null cell.
    """
    cell_counts = count_by(
        count_by(points, "location", *grid_cell_columns()),
        _normalized_location(),
        *CELL_COLUMNS
    )
    cell_lookup = (
        cell_counts.withColumn("cell", struct(*CELL_COLUMNS))
        .groupBy("location_key")
        .agg(most_frequent("cell", "total").alias("cell"))
        .select("location_key", "cell.*")
    )
    totals = count_by(
        count_by(records, "location", "violation_type"),
        _normalized_location(),
        "violation_type",
    )
    return count_by(
        totals.join(cell_lookup, "location_key", "left"),
        *CELL_COLUMNS,
        "violation_type"
    )


def _normalized_location() -> Column:
    """Return the location key. Apply after aggregating by spelling to avoid a per-record cost."""
    return location_key(col("location")).alias("location_key")
