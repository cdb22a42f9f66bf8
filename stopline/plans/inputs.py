"""Input tables, stored as NAME.parquet in one directory, and the base views shared by queries."""

from pyspark.sql import DataFrame, SparkSession

from stopline import schemas
from stopline.operators.cleaning import (
    clean,
    drop_null_timestamps,
    prevent_timestamp_reparsing,
)
from stopline.operators.combining import union_sources
from stopline.operators.maps import filter_map_points
from stopline.sources.parquet import overwrite, read_parquet
from stopline.sources.workspace import new_scratch_path

RAW_TABLE = "raw_violations"
CSV_LINES_TABLE = "violation_csv_lines"
STORE_TABLE = "detected_violations"
UPLOADS_TABLE = "image_uploads"
PHOTOS_TABLE = "photo_uploads"
MODELS_TABLE = "detector_models"
IMAGES_TABLE = "camera_images"
DETECTIONS_TABLE = "object_detections"
REVIEWS_TABLE = "light_reviews"
VIEWS_TABLE = "dashboard_views"

SCHEMAS = {
    RAW_TABLE: schemas.RAW_VIOLATIONS,
    CSV_LINES_TABLE: schemas.VIOLATION_CSV_LINES,
    STORE_TABLE: schemas.DETECTED_VIOLATIONS,
    UPLOADS_TABLE: schemas.IMAGE_UPLOADS,
    PHOTOS_TABLE: schemas.IMAGE_UPLOADS,
    MODELS_TABLE: schemas.DETECTOR_MODELS,
    IMAGES_TABLE: schemas.CAMERA_IMAGES,
    DETECTIONS_TABLE: schemas.OBJECT_DETECTIONS,
    REVIEWS_TABLE: schemas.LIGHT_REVIEWS,
    VIEWS_TABLE: schemas.DASHBOARD_VIEWS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the table `name`."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_images_and_detections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the camera images and object detections tables."""
    return table(spark, data_dir, IMAGES_TABLE), table(
        spark, data_dir, DETECTIONS_TABLE
    )


def image_and_detection_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the camera images and object detections tables."""
    return table_path(data_dir, IMAGES_TABLE), table_path(data_dir, DETECTIONS_TABLE)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the feed. Queries that don't use `ts` skip reading and parsing `ts_text`."""
    return clean(table(spark, data_dir, RAW_TABLE))


def read_timed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned feed, dropping records with a null timestamp."""
    return drop_null_timestamps(prevent_timestamp_reparsing(feed(spark, data_dir)))


def read_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the cleaned feed and the detector records."""
    return union_sources(feed(spark, data_dir), table(spark, data_dir, STORE_TABLE))


def read_timed_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of both sources, dropping records with a null timestamp."""
    return drop_null_timestamps(
        prevent_timestamp_reparsing(read_combined(spark, data_dir))
    )


def read_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed records with a valid timestamp, severity and coordinates for the map."""
    return filter_map_points(read_timed_feed(spark, data_dir))


def write_cleaned_feed(spark: SparkSession, data_dir: str) -> str:
    """Write the cleaned feed to a scratch path for downstream jobs and return the path."""
    path = new_scratch_path(spark, "cleaned")
    overwrite(feed(spark, data_dir).select(*schemas.RECORD.names), path)
    return path


def copy_detector_store(spark: SparkSession, data_dir: str) -> str:
    """Copy the detector store so appends don't modify the input, and return the copy's path."""
    path = new_scratch_path(spark, "store")
    overwrite(table(spark, data_dir, STORE_TABLE), path)
    return path


VALID_TYPE_SQL = (
    "violation_type IN ('Speeding', 'Red Light', 'No Helmet', 'Wrong Lane')"
)

FEED_TIME_SQL = r"""
CASE WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{1,6}')
      AND ts_text NOT LIKE '0000%'
     THEN try_cast(ts_text AS TIMESTAMP) END"""

RECORD_COLUMNS_SQL = (
    "violation_id, ts, location, violation_type, vehicle_type, severity"
)

CLEANED_COLUMNS_SQL = f"""violation_id, {FEED_TIME_SQL} AS ts, location, violation_type,
vehicle_type, coalesce(severity, 0) AS severity"""

FEED_SQL = f"""(
SELECT {CLEANED_COLUMNS_SQL}, latitude, longitude, received_at
FROM raw_violations WHERE {VALID_TYPE_SQL})"""

CALENDAR_COLUMNS_SQL = """ts::DATE AS event_date, hour(ts)::INT AS hour_of_day,
(hour(ts) // 3 * 3)::INT AS hour_window, dayname(ts) AS day_name,
CASE WHEN isodow(ts) >= 6 THEN 'Weekend' WHEN isodow(ts) < 6 THEN 'Weekday' END AS day_type"""

TIMED_FEED_SQL = (
    f"(SELECT *, {CALENDAR_COLUMNS_SQL} FROM {FEED_SQL} WHERE ts IS NOT NULL)"
)

COMBINED_SQL = f"""(
SELECT *, {CALENDAR_COLUMNS_SQL} FROM (
    SELECT {RECORD_COLUMNS_SQL}, 'feed' AS origin FROM {FEED_SQL}
    UNION ALL
    SELECT violation_id, ts_text::TIMESTAMP, location, violation_type, vehicle_type, severity::INT,
           'detector'
    FROM detected_violations))"""

POINTS_SQL = f"""(
SELECT * FROM {TIMED_FEED_SQL}
WHERE severity BETWEEN 1 AND 5 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT (latitude = 0 AND longitude = 0))"""
