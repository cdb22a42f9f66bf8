"""Ingestion jobs: validate and clean raw data, and publish the cleaned table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopline.functions.timestamps import UTC
from stopline.operators import quality
from stopline.operators.cleaning import VALID_TYPES, clean
from stopline.schemas import RAW_VIOLATIONS, TEXT_RECORD, VIOLATION_CSV_LINES
from stopline.sources.csv_drops import read_csv_files
from stopline.sources.parquet import overwrite, read_parquet


def ingest_csv(
    spark: SparkSession,
    csv_path: str,
    cleaned_path: str,
    valid_types: Sequence[str] = VALID_TYPES,
    zone: str = UTC,
) -> DataFrame:
    """Clean a directory of CSV files, overwrite the cleaned table and return the written data."""
    return overwrite(
        clean(read_csv_files(spark, csv_path), valid_types, zone), cleaned_path
    )


def clean_feed(
    spark: SparkSession,
    raw_path: str,
    cleaned_path: str,
    valid_types: Sequence[str] = VALID_TYPES,
    zone: str = UTC,
) -> DataFrame:
    """Clean the feed, keeping coordinates; overwrite the cleaned table and return its data."""
    raw_df = read_parquet(spark, raw_path, RAW_VIOLATIONS).drop("received_at")
    return overwrite(clean(raw_df, valid_types, zone), cleaned_path)


def validate_csv(
    spark: SparkSession, lines_path: str, quarantine_path: str
) -> DataFrame:
    """Validate archived CSV lines, quarantine malformed ones and return every line's status."""
    validated_df = quality.check_csv_lines(
        read_parquet(spark, lines_path, VIOLATION_CSV_LINES)
    )
    malformed_df = validated_df.filter(col("status") != quality.STATUS_OK)
    overwrite(
        malformed_df.select(*VIOLATION_CSV_LINES.names, "status"), quarantine_path
    )
    return validated_df.select("line_id", "status", *TEXT_RECORD.names)


def report_feed_quality(
    spark: SparkSession,
    raw_path: str,
    quarantine_path: str,
    valid_types: Sequence[str] = VALID_TYPES,
) -> DataFrame:
    """Quarantine the rows dropped by cleaning and return data quality metrics per delivery day."""
    raw_df = read_parquet(spark, raw_path, RAW_VIOLATIONS)
    overwrite(quality.get_dropped_rows(raw_df, valid_types), quarantine_path)
    return quality.compute_daily_feed_quality(raw_df, valid_types)
