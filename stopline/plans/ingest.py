"""Queries that ingest, validate and clean raw violation data."""

from pyspark.sql import DataFrame, SparkSession

from stopline.jobs import ingest
from stopline.operators import cleaning
from stopline.plans import inputs
from stopline.plans.inputs import (
    CLEANED_COLUMNS_SQL,
    CSV_LINES_TABLE,
    FEED_SQL,
    FEED_TIME_SQL,
    RAW_TABLE,
    RECORD_COLUMNS_SQL,
    VALID_TYPE_SQL,
)
from stopline.schemas import RECORD
from stopline.sources.csv_drops import read_csv_files, restore_csv_files
from stopline.sources.workspace import new_scratch_path

# Parse each line after the header into fields. Commas inside quotes are masked before the split.
CSV_FIELDS_SQL = """(
WITH masked AS (
    SELECT *, array_to_string(list_transform(
        string_split(line_text, '"'),
        lambda part, n: if(n % 2 = 0, replace(part, ',', chr(1)), part)), '"') AS text
    FROM violation_csv_lines WHERE line_no <> 1),
split AS (
    SELECT *, list_transform(string_split(text, ','), lambda field: nullif(replace(
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END,
        chr(1), ','), '')) AS fields
    FROM masked)
SELECT *, fields[1] AS violation_id, fields[2] AS ts_text, fields[3] AS location,
       fields[4] AS violation_type, fields[5] AS vehicle_type,
       CASE WHEN regexp_full_match(fields[6], '[+-]?[0-9]+') THEN try_cast(fields[6] AS INT) END
           AS severity
FROM split)"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files with the declared schema, without cleaning."""
    return read_csv_files(spark, _restore_csv_files(spark, data_dir))


CSV_SCAN_SQL = f"""
SELECT violation_id, ts_text, location, violation_type, vehicle_type, severity
FROM {CSV_FIELDS_SQL} WHERE trim(line_text) <> ''"""


def ingest_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files and return the published cleaned table."""
    csv_path = _restore_csv_files(spark, data_dir)
    return ingest.ingest_csv(spark, csv_path, new_scratch_path(spark, "cleaned"))


INGEST_CSV_JOB_SQL = (
    f"SELECT {CLEANED_COLUMNS_SQL} FROM {CSV_FIELDS_SQL} WHERE {VALID_TYPE_SQL}"
)


def validate_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV line's fields and validation status, and quarantine malformed lines."""
    lines_path = inputs.table_path(data_dir, CSV_LINES_TABLE)
    return ingest.validate_csv(
        spark, lines_path, new_scratch_path(spark, "malformed-lines")
    )


VALIDATE_CSV_LINES_SQL = f"""
SELECT line_id,
       CASE WHEN line_text = '' THEN 'blank'
            WHEN violation_id = 'Violation_ID' THEN 'header'
            WHEN len(fields) < 6 THEN 'too_few_fields'
            WHEN len(fields) > 6 THEN 'too_many_fields'
            WHEN fields[6] IS NOT NULL AND severity IS NULL THEN 'bad_severity'
            ELSE 'ok' END AS status,
       violation_id, ts_text, location, violation_type, vehicle_type, severity
FROM {CSV_FIELDS_SQL}"""


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed from Parquet with the declared schema."""
    return inputs.table(spark, data_dir, RAW_TABLE)


PARQUET_SCAN_SQL = "SELECT * FROM raw_violations"


def clean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null violation types and severities in the raw feed, leaving other values unchanged."""
    return cleaning.fill_missing(inputs.table(spark, data_dir, RAW_TABLE))


CLEAN_FILL_SQL = """
SELECT * REPLACE (coalesce(violation_type, 'Unknown') AS violation_type,
                  coalesce(severity, 0) AS severity)
FROM raw_violations"""


def clean_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps for all raw records, including those that cleaning would drop."""
    return cleaning.parse_timestamps(inputs.table(spark, data_dir, RAW_TABLE)).select(
        *RECORD.names
    )


CLEAN_TIMESTAMP_SQL = f"""
SELECT {RECORD_COLUMNS_SQL} FROM (SELECT *, {FEED_TIME_SQL} AS ts FROM raw_violations)"""


def clean_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw feed to valid violation types without modifying any values."""
    return cleaning.filter_valid_types(inputs.table(spark, data_dir, RAW_TABLE))


CLEAN_WHITELIST_SQL = f"SELECT * FROM raw_violations WHERE {VALID_TYPE_SQL}"


def clean_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed and return the published table, including coordinates."""
    return ingest.clean_feed(
        spark,
        inputs.table_path(data_dir, RAW_TABLE),
        new_scratch_path(spark, "cleaned"),
    )


CLEAN_VIOLATIONS_SQL = f"SELECT * EXCLUDE (received_at) FROM {FEED_SQL}"


def not_null_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned records with a non-null timestamp, the input to hotspot detection."""
    return inputs.read_timed_feed(spark, data_dir).select(*RECORD.names)


NOT_NULL_TS_SQL = f"SELECT {RECORD_COLUMNS_SQL} FROM {FEED_SQL} WHERE ts IS NOT NULL"


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per delivery date and quarantine rows dropped by cleaning."""
    quarantine_path = new_scratch_path(spark, "dropped-rows")
    return ingest.report_feed_quality(
        spark, inputs.table_path(data_dir, RAW_TABLE), quarantine_path
    )


FEED_QUALITY_REPORT_SQL = f"""
SELECT received_at::DATE AS delivery_date,
       count(*) AS received,
       count(*) FILTER (valid) AS kept,
       count(*) FILTER (violation_type IS NULL) AS missing_type,
       count(*) FILTER (NOT valid) AS other_type,
       count(*) FILTER (valid AND ts IS NULL) AS bad_time,
       count(*) FILTER (valid AND severity IS NULL) AS missing_severity,
       count(*) FILTER (valid AND severity NOT BETWEEN 1 AND 5) AS odd_severity,
       count(*) FILTER (valid AND location IS NULL) AS missing_location,
       count(violation_id) - count(DISTINCT violation_id) AS repeated_ids
FROM (SELECT *, {VALID_TYPE_SQL} AS valid, {FEED_TIME_SQL} AS ts FROM raw_violations)
GROUP BY ALL"""


def _restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    csv_dir = new_scratch_path(spark, "drops")
    restore_csv_files(inputs.table(spark, data_dir, CSV_LINES_TABLE), csv_dir)
    return csv_dir
