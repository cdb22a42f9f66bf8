"""Queries for the dashboard's filters, charts and exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopline.jobs.dashboard import chart_cube, chart_records
from stopline.jobs.reports import write_count_cube
from stopline.operators import counts, dashboard
from stopline.operators.dashboard import DEFAULT_FILTERS, DashboardFilters
from stopline.plans import inputs
from stopline.plans.inputs import (
    COMBINED_SQL,
    RECORD_COLUMNS_SQL,
    STORE_TABLE,
    VIEWS_TABLE,
)
from stopline.schemas import RECORD
from stopline.sources.exports import write_csv, write_json
from stopline.sources.workspace import new_scratch_path

# Three violation types with severity 3 or higher in December and January.
WINTER_SLICE = DashboardFilters(
    types=("Speeding", "No Helmet", "Red Light Jumping"),
    severity_min=3,
    date_from=date(2024, 12, 1),
    date_to=date(2025, 1, 31),
)

DEFAULT_SLICE_SQL = (
    f"(FROM {COMBINED_SQL} WHERE ts IS NOT NULL AND severity BETWEEN 1 AND 5)"
)

IN_WINTER_SQL = """
violation_type IN ('Speeding', 'No Helmet', 'Red Light Jumping') AND severity >= 3
AND event_date BETWEEN DATE '2024-12-01' AND DATE '2025-01-31'"""

WINTER_SLICE_SQL = f"(FROM {DEFAULT_SLICE_SQL} WHERE {IN_WINTER_SQL})"

VIEW_SLICES_SQL = f"""(
FROM dashboard_views JOIN {COMBINED_SQL}
  ON list_contains(violation_types, violation_type)
 AND severity BETWEEN severity_min AND severity_max
 AND event_date BETWEEN coalesce(date_from, '-infinity') AND coalesce(date_to, 'infinity'))"""

PANEL_ITEMS_SQL = """
unnest(['by_hour', 'by_day', 'by_type']) AS panel,
unnest([hour_of_day::VARCHAR, day_name, violation_type]) AS item"""


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct violation types available in the type filter."""
    return dashboard.get_available_types(inputs.read_combined(spark, data_dir))


FILTER_OPTIONS_SQL = f"SELECT DISTINCT violation_type FROM {COMBINED_SQL}"


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum event dates for the date filter."""
    return dashboard.get_available_date_range(inputs.read_combined(spark, data_dir))


DATE_BOUNDS_SQL = f"""
SELECT min(event_date) AS min_date, max(event_date) AS max_date FROM {COMBINED_SQL}"""


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available violation types and date range in a single DataFrame."""
    return dashboard.get_filter_options(inputs.read_combined(spark, data_dir))


DASHBOARD_FILTER_OPTIONS_SQL = f"""
SELECT DISTINCT violation_type,
       min(event_date) OVER () AS min_date, max(event_date) OVER () AS max_date
FROM {COMBINED_SQL}"""


def slice_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that match the winter slice filters."""
    return _read_winter_slice(spark, data_dir).select(*RECORD.names)


SLICE_FILTER_SQL = f"SELECT {RECORD_COLUMNS_SQL} FROM {WINTER_SLICE_SQL}"


def slice_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count winter slice records by hour of day."""
    return counts.by_hour(_read_winter_slice(spark, data_dir))


SLICE_BY_HOUR_SQL = (
    f"SELECT hour_of_day, count(*) AS total FROM {WINTER_SLICE_SQL} GROUP BY ALL"
)


def slice_by_dayname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count winter slice records by day of week."""
    return counts.count_by_day_name(_read_winter_slice(spark, data_dir))


SLICE_BY_DAYNAME_SQL = (
    f"SELECT day_name, count(*) AS total FROM {WINTER_SLICE_SQL} GROUP BY ALL"
)


def slice_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count winter slice records by violation type."""
    return counts.by_type(_read_winter_slice(spark, data_dir))


SLICE_BY_TYPE_SQL = (
    f"SELECT violation_type, count(*) AS total FROM {WINTER_SLICE_SQL} GROUP BY ALL"
)


def slice_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five non-null locations in the winter slice by violation count."""
    return dashboard.get_top_non_null_locations(_read_winter_slice(spark, data_dir))


SLICE_TOP_LOCATIONS_SQL = f"""
SELECT location, count(*) AS total FROM {WINTER_SLICE_SQL} WHERE location IS NOT NULL
GROUP BY ALL ORDER BY total DESC, location LIMIT 5"""


def dashboard_panels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four dashboard panels from the persisted tables using the default filters."""
    cleaned_path = inputs.write_cleaned_feed(spark, data_dir)
    return chart_records(spark, cleaned_path, inputs.table_path(data_dir, STORE_TABLE))


PANELS_SQL = f"""
SELECT panel, item, count(*) AS total FROM (SELECT {PANEL_ITEMS_SQL} FROM sliced) GROUP BY ALL
UNION ALL (
    SELECT 'top_locations', location, count(*) AS total FROM sliced
    WHERE location IS NOT NULL GROUP BY ALL ORDER BY total DESC, location LIMIT 5)"""

DASHBOARD_PANELS_JOB_SQL = f"WITH sliced AS {DEFAULT_SLICE_SQL} {PANELS_SQL}"


def dashboard_cube_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the count cube and compute the four winter slice panels using only the cube."""
    cube_path = new_scratch_path(spark, "cube")
    write_count_cube(inputs.read_combined(spark, data_dir), cube_path)
    return chart_cube(spark, cube_path, WINTER_SLICE)


DASHBOARD_CUBE_PANELS_SQL = f"WITH sliced AS {WINTER_SLICE_SQL} {PANELS_SQL}"


def saved_view_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour, day-of-week and violation type panels for each saved view."""
    views_df = inputs.table(spark, data_dir, VIEWS_TABLE)
    return dashboard.build_view_panels(
        inputs.read_timed_combined(spark, data_dir), views_df
    )


SAVED_VIEW_PANELS_SQL = f"""
SELECT *, count(*) AS total FROM (SELECT view_id, {PANEL_ITEMS_SQL} FROM {VIEW_SLICES_SQL})
GROUP BY ALL"""


def saved_view_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top locations for each saved view, limited by that view's `top_n`."""
    views_df = inputs.table(spark, data_dir, VIEWS_TABLE)
    return dashboard.get_view_top_locations(
        inputs.read_timed_combined(spark, data_dir), views_df
    )


SAVED_VIEW_TOP_LOCATIONS_SQL = f"""
SELECT view_id,
       (row_number() OVER (PARTITION BY view_id ORDER BY total DESC, location))::INT AS place,
       location, total
FROM (SELECT view_id, top_n, location, count(*) AS total
      FROM {VIEW_SLICES_SQL} WHERE location IS NOT NULL GROUP BY ALL)
QUALIFY place <= top_n"""


def export_slice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the winter slice to CSV and read it back."""
    return write_csv(
        dashboard.build_csv_report(_read_winter_slice(spark, data_dir)),
        new_scratch_path(spark, "export"),
    )


EXPORT_SLICE_CSV_SQL = f"""
SELECT nullif(violation_id, '') AS violation_id, ts, nullif(location, '') AS location,
       violation_type, nullif(vehicle_type, '') AS vehicle_type, severity,
       event_date, hour_of_day, day_name
FROM {WINTER_SLICE_SQL}"""


def export_slice_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the default slice to JSON and read it back."""
    filtered_df = DEFAULT_FILTERS.of(inputs.read_timed_combined(spark, data_dir))
    return write_json(
        dashboard.format_json_report(filtered_df), new_scratch_path(spark, "export")
    )


EXPORT_SLICE_JSON_SQL = f"""
SELECT violation_id, (epoch_us(ts) - microsecond(ts) % 1000) // 1000 AS ts_ms,
       location, violation_type, vehicle_type, severity,
       epoch_ms(event_date::TIMESTAMP) AS date_ms, hour_of_day, day_name
FROM {DEFAULT_SLICE_SQL}"""


def _read_winter_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return WINTER_SLICE.of(inputs.read_timed_combined(spark, data_dir))
