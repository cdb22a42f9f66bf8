"""Union feed and detector records into a single table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, date_trunc, lit
from pyspark.sql.types import StructType

from stopline.functions.timestamps import UTC, parse_iso_time
from stopline.operators.cleaning import drop_null_timestamps
from stopline.schemas import RECORD

FEED_ORIGIN = "feed"
DETECTOR_ORIGIN = "detector"


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of `schema` by name, filling missing ones with null."""
    columns_by_name = {name.lower(): col(name) for name in df.columns}
    return df.select(
        *[
            columns_by_name.get(field.name.lower(), lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def normalize_detector_records(store_df: DataFrame, zone: str = UTC) -> DataFrame:
    """Convert detector store rows to the cleaned record schema. Violation types aren't validated."""
    return align_to_schema(
        store_df.withColumn("ts", parse_iso_time(col("ts_text"), zone)), RECORD
    )


def union_sources(
    cleaned_df: DataFrame, store_df: DataFrame, store_zone: str = UTC
) -> DataFrame:
    """Union both sources and tag each record with its origin, without deduplicating or filtering."""
    feed_df = align_to_schema(cleaned_df, RECORD).withColumn("origin", lit(FEED_ORIGIN))
    detector_df = normalize_detector_records(store_df, store_zone).withColumn(
        "origin", lit(DETECTOR_ORIGIN)
    )
    return feed_df.unionByName(detector_df)


def build_origin_aggregates() -> list[Column]:
    """Build the feed_total and detector_total aggregate expressions for combined records."""
    return [
        count_if(col("origin") == origin).alias(f"{origin}_total")
        for origin in (FEED_ORIGIN, DETECTOR_ORIGIN)
    ]


def compute_detector_share_by_type(combined_df: DataFrame) -> DataFrame:
    """Count all records and detector records per violation type."""
    return combined_df.groupBy("violation_type").agg(
        count("*").alias("total"),
        count_if(col("origin") == DETECTOR_ORIGIN).alias("detector_total"),
    )


def build_hourly_timeline(combined_df: DataFrame) -> DataFrame:
    """Count each source's records per UTC hour."""
    hour_start = date_trunc("hour", "ts").alias("hour_start")
    return (
        drop_null_timestamps(combined_df)
        .groupBy(hour_start)
        .agg(*build_origin_aggregates())
    )
