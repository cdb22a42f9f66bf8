"""Data quality checks and metrics for the raw feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, size, to_date, when

from stopline.functions.csv_fields import (
    parse_integer,
    extract_record_fields,
    split_fields,
)
from stopline.operators.cleaning import (
    VALID_TYPES,
    has_valid_type,
    has_valid_severity,
    parse_timestamps,
)
from stopline.operators.hints import prevent_filter_pushdown
from stopline.sources.csv_drops import HEADER

STATUS_OK = "ok"


def check_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into the six record fields and a status, skipping each file's first line.

    The status is the first match among blank, header, too_few_fields, too_many_fields and
    bad_severity, otherwise ok. The fields are populated regardless of status.
    """
    line = col("line_text")
    field_count = size("fields")
    split_df = lines.filter(col("line_no") != 1)
    split_df = split_df.withColumn(
        "fields", prevent_filter_pushdown(split_fields(line))
    )
    fields = extract_record_fields(col("fields"))
    severity_text = col("severity")
    severity = parse_integer(severity_text)
    status = (
        when(line == "", "blank")
        .when(col("violation_id") == HEADER.partition(",")[0], "header")
        .when(field_count < len(fields), "too_few_fields")
        .when(field_count > len(fields), "too_many_fields")
        .when(severity_text.isNotNull() & severity.isNull(), "bad_severity")
        .otherwise(STATUS_OK)
    )
    checked_df = split_df.withColumns(fields).withColumns(
        {"status": status, "severity": severity}
    )
    return checked_df.drop("fields")


def get_dropped_rows(
    raw_df: DataFrame, valid_types: Sequence[str] = VALID_TYPES
) -> DataFrame:
    """Return the rows that cleaning drops, with a reason of missing_type or other_type."""
    return raw_df.filter(~has_valid_type(valid_types)).withColumn(
        "reason", _drop_reason()
    )


def compute_daily_feed_quality(
    raw_df: DataFrame, valid_types: Sequence[str] = VALID_TYPES
) -> DataFrame:
    """Count kept and dropped rows, issues in kept rows, and duplicate ids per delivery date."""
    by_date = parse_timestamps(raw_df).groupBy(
        to_date("received_at").alias("delivery_date")
    )
    is_valid = has_valid_type(valid_types)
    conditions = {
        "received": lit(True),
        "kept": is_valid,
        "missing_type": ~is_valid & (_drop_reason() == "missing_type"),
        "other_type": ~is_valid & (_drop_reason() == "other_type"),
        "bad_time": is_valid & col("ts").isNull(),
        "missing_severity": is_valid & col("severity").isNull(),
        "odd_severity": is_valid & ~has_valid_severity(),
        "missing_location": is_valid & col("location").isNull(),
    }
    metrics = by_date.agg(
        *[count(when(cond, 1)).alias(name) for name, cond in conditions.items()]
    )
    # Aggregate separately so the distinct-id shuffle doesn't also carry the eight counters.
    duplicate_counts = by_date.agg(
        (count("violation_id") - count_distinct("violation_id")).alias("repeated_ids")
    )
    return metrics.join(duplicate_counts, "delivery_date")


def _drop_reason() -> Column:
    return when(col("violation_type").isNull(), "missing_type").otherwise("other_type")
