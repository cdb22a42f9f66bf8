"""Jobs that build the dashboard's charts, map layers and exports for a given set of filters."""

from pyspark.sql import DataFrame, SparkSession

from stopline.jobs.reports import read_combined
from stopline.operators import dashboard, maps
from stopline.operators.counts import TOP_LOCATIONS
from stopline.operators.dashboard import DEFAULT_FILTERS, DashboardFilters
from stopline.schemas import COUNT_CUBE
from stopline.sources.exports import write_csv, write_json
from stopline.sources.parquet import overwrite_tables, read_parquet
from stopline.sources.tables import read_cleaned


def chart_records(
    spark: SparkSession,
    cleaned_path: str,
    store_path: str,
    chosen: DashboardFilters = DEFAULT_FILTERS,
    places: int = TOP_LOCATIONS,
) -> DataFrame:
    """Compute the data for the four dashboard charts from the feed and detector records."""
    return dashboard.build_panels(
        chosen.of(read_combined(spark, cleaned_path, store_path)), places
    )


def chart_cube(
    spark: SparkSession,
    cube_path: str,
    chosen: DashboardFilters = DEFAULT_FILTERS,
    places: int = TOP_LOCATIONS,
) -> DataFrame:
    """Compute the dashboard chart data from the count cube, reading only the selected dates."""
    return dashboard.build_panels(
        chosen.of(read_parquet(spark, cube_path, COUNT_CUBE)), places
    )


def publish_map(
    spark: SparkSession,
    cleaned_path: str,
    map_path: str,
    chosen: DashboardFilters = DEFAULT_FILTERS,
) -> dict[str, DataFrame]:
    """Overwrite the map's center, grid and heat layers, unless the records have no coordinates.

    The center is computed from unfiltered records, so the map doesn't move when filters change.
    """
    records = read_cleaned(spark, cleaned_path, schema=None)
    if not maps.has_positions(records):
        return {}
    points = maps.filter_map_points(chosen.of(records))
    layers = {
        "center": maps.compute_mean_position(records),
        "grid": maps.build_density_grid(points),
        "heat": maps.build_heat_surface(points),
    }
    return overwrite_tables(layers, map_path)


def export_csv(
    spark: SparkSession,
    cleaned_path: str,
    store_path: str,
    export_path: str,
    chosen: DashboardFilters = DEFAULT_FILTERS,
) -> DataFrame:
    """Overwrite the CSV export with the filtered records and return the written data."""
    filtered_df = chosen.of(read_combined(spark, cleaned_path, store_path))
    return write_csv(dashboard.build_csv_report(filtered_df), export_path)


def export_json(
    spark: SparkSession,
    cleaned_path: str,
    store_path: str,
    export_path: str,
    chosen: DashboardFilters = DEFAULT_FILTERS,
) -> DataFrame:
    """Overwrite the JSON export with the filtered records and return the written data."""
    filtered_df = chosen.of(read_combined(spark, cleaned_path, store_path))
    return write_json(dashboard.format_json_report(filtered_df), export_path)
