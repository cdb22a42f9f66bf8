"""Clean raw feed rows into the records used by the reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stopline.functions.timestamps import UTC, parse_feed_time
from stopline.operators.hints import prevent_filter_pushdown

# Violation types expected in the feed, and the defaults for null values.
VALID_TYPES = ("Speeding", "Red Light", "No Helmet", "Wrong Lane")
FILL_VALUES = {"violation_type": "Unknown", "severity": 0}

# Valid severity range. Out-of-range records are kept, but the dashboard doesn't show them.
MIN_SEVERITY = 1
MAX_SEVERITY = 5


def clean(
    delivered: DataFrame, valid_types: Sequence[str] = VALID_TYPES, zone: str = UTC
) -> DataFrame:
    """Filter to valid types, fill missing values and parse ts_text into ts.

    Duplicates and rows with an unparseable timestamp are kept, and extra columns pass through.
    Filtering before filling allows the type predicate to be pushed down to the scan.
    """
    return parse_timestamps(
        fill_missing(filter_valid_types(delivered, valid_types)), zone
    )


def has_valid_type(valid_types: Sequence[str] = VALID_TYPES) -> Column:
    """Return whether violation_type exactly matches one of `valid_types`; null counts as Unknown."""
    in_valid_types = col("violation_type").isin(list(valid_types))
    if FILL_VALUES["violation_type"] in valid_types:
        return col("violation_type").isNull() | in_valid_types
    return col("violation_type").isNotNull() & in_valid_types


def has_valid_severity() -> Column:
    """Return whether severity is within the valid range."""
    return col("severity").between(MIN_SEVERITY, MAX_SEVERITY)


def filter_valid_types(
    df: DataFrame, valid_types: Sequence[str] = VALID_TYPES
) -> DataFrame:
    """Keep rows with a valid type. The comparison is case- and whitespace-sensitive."""
    return df.filter(has_valid_type(valid_types))


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill null violation_type with Unknown and null severity with 0."""
    return df.fillna(FILL_VALUES)


def parse_timestamps(df: DataFrame, zone: str = UTC) -> DataFrame:
    """Replace ts_text, a local time in `zone`, with ts. Unparseable values become null."""
    parsed_df = df.withColumn("ts_text", parse_feed_time(col("ts_text"), zone))
    return parsed_df.withColumnRenamed("ts_text", "ts")


def drop_null_timestamps(records: DataFrame) -> DataFrame:
    """Drop records with a null ts."""
    return records.filter(col("ts").isNotNull())


def prevent_timestamp_reparsing(records: DataFrame) -> DataFrame:
    """Block filter pushdown on a newly parsed ts so that downstream filters don't parse it again."""
    return records.withColumn("ts", prevent_filter_pushdown("ts"))
