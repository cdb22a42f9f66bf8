"""Jobs that publish the standard reports.

Each report job aggregates the records in a single pass into two count tables, one by time and type
and one by location, and derives all of its reports from those.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, grouping

from stopline.operators import counts
from stopline.operators.cleaning import drop_null_timestamps
from stopline.operators.combining import union_sources
from stopline.operators.features import with_date_and_hour
from stopline.operators.hotspots import filter_above_mean
from stopline.sources.detector_store import read_store
from stopline.sources.parquet import rebalance_by_partition, overwrite, overwrite_tables
from stopline.sources.tables import read_cleaned
from stopline.sources.workspace import materialize


def read_combined(spark: SparkSession, cleaned_path: str, store_path: str) -> DataFrame:
    """Union the cleaned table with the detector store, treating a missing store as empty."""
    return union_sources(
        read_cleaned(spark, cleaned_path), read_store(spark, store_path)
    )


def publish_core_reports(
    spark: SparkSession,
    cleaned_path: str,
    store_path: str,
    output_path: str,
    places: int = counts.TOP_LOCATIONS,
) -> dict[str, DataFrame]:
    """Overwrite the six reports by hour, weekday, type and location, using both sources."""
    time_counts, location_counts = _aggregate_time_and_location_counts(
        read_combined(spark, cleaned_path, store_path)
    )
    reports = {
        "agg_by_hour": counts.by_hour(time_counts),
        "agg_by_dow": counts.by_weekday(time_counts),
        "agg_by_type": counts.by_type(time_counts),
        "xtab_type_by_hour": counts.type_by_hour(time_counts),
        "agg_by_location": counts.sort_by_total_desc(location_counts, "location"),
        "top_locations": counts.sort_by_total_desc(location_counts, "location").limit(
            places
        ),
    }
    return overwrite_tables(reports, output_path)


def publish_hotspot_reports(
    spark: SparkSession, cleaned_path: str, output_path: str
) -> dict[str, DataFrame]:
    """Overwrite the five time-pattern and hotspot reports, using timestamped feed records."""
    time_counts, location_counts = _aggregate_time_and_location_counts(
        drop_null_timestamps(read_cleaned(spark, cleaned_path))
    )
    reports = {
        "violations_by_3hr_window": counts.count_by_hour_window(time_counts),
        "violations_by_daytype": counts.by_day_type(time_counts),
        "type_vs_timewindow": counts.by_type_and_window(time_counts),
        "violations_by_location": counts.sort_by_total_desc(
            location_counts, "location"
        ),
        "hotspots": counts.sort_by_total_desc(
            filter_above_mean(location_counts).drop("mean_total"), "location"
        ),
    }
    return overwrite_tables(reports, output_path)


def publish_count_cube(
    spark: SparkSession, cleaned_path: str, store_path: str, cube_path: str
) -> DataFrame:
    """Overwrite the count cube, from which all reports and dashboard slices can be derived."""
    return write_count_cube(read_combined(spark, cleaned_path, store_path), cube_path)


def write_count_cube(records: DataFrame, cube_path: str) -> DataFrame:
    """Write the cube partitioned by date, so that date filters benefit from partition pruning."""
    cube = rebalance_by_partition(counts.build_count_cube(records), "event_date")
    return overwrite(cube, cube_path, partition="event_date")


def _aggregate_time_and_location_counts(
    records: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    time_keys = list(counts.TIME_COUNT_KEYS)
    location_keys = ["location"]
    totals = materialize(
        with_date_and_hour(records)
        .groupingSets([time_keys, location_keys], *time_keys, *location_keys)
        .agg(count("*").alias("total"), (grouping("location") == 0).alias("by_place"))
    )
    return (
        totals.filter(~col("by_place")).select(*time_keys, "total"),
        totals.filter("by_place").select(*location_keys, "total"),
    )
