"""Approximate aggregations that shuffle mergeable sketches instead of raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_date,
    unix_micros,
    when,
    xxhash64,
)

from stopline.functions.numbers import floor_div
from stopline.functions.timestamps import MICROS_PER_SECOND
from stopline.operators.cleaning import drop_null_timestamps
from stopline.operators.hints import sort_prefix_hash

# This many counters keeps the error below 0.1% of a type's records. A 0.75% threshold therefore
# reports every location with at least 1% and none below 0.5%, so at most 200 can qualify.
TRACKED_LOCATIONS = 3000
REPORTED_SHARE = 0.0075
REPORTED_LOCATIONS = 200

# 2^15 HyperLogLog registers give a standard error of 0.6%.
REGISTER_BITS = 15

DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def find_heavy_hitter_locations(records: DataFrame) -> DataFrame:
    """Return estimated totals for locations with about 1% or more of a violation type's records."""
    top_locations = call_function(
        "approx_top_k", col("location"), lit(REPORTED_LOCATIONS), lit(TRACKED_LOCATIONS)
    )
    top_by_type = (
        records.filter(col("location").isNotNull())
        .groupBy("violation_type")
        .agg(top_locations.alias("frequent"), count("*").alias("type_total"))
    )
    estimates = top_by_type.select(
        "violation_type",
        inline("frequent").alias("location", "estimated_total"),
        "type_total",
    )
    return estimates.filter(
        col("estimated_total") >= REPORTED_SHARE * col("type_total")
    )


def estimate_distinct_by_period(records: DataFrame) -> DataFrame:
    """Return exact totals and approximate distinct ids and locations by day, month and "all".

    Sketches are built once per day, then merged for the monthly and overall estimates.
    """
    daily_sketches = (
        drop_null_timestamps(records)
        .groupBy(to_date("ts").alias("day"))
        .agg(
            count("*").alias("total"),
            _distinct_sketch("violation_id").alias("distinct_ids"),
            _distinct_sketch("location").alias("distinct_locations"),
        )
    )
    periods = array(
        col("day").cast("string"), date_format("day", "yyyy-MM"), lit("all")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("distinct_ids", "distinct_locations")
    ]
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(F.sum("total").alias("total"), *estimates)
    )


def estimate_reporting_delays(records: DataFrame) -> DataFrame:
    """Estimate quantiles of the violation-to-delivery delay per location, in whole seconds."""
    delay = floor_div(unix_micros("received_at") - unix_micros("ts"), MICROS_PER_SECOND)
    return (
        drop_null_timestamps(records)
        .groupBy(sort_prefix_hash("location"), "location")
        .agg(count("*").alias("total"), *quantile_columns(delay, DELAY_QUANTILES))
        .drop("sort_lead")
    )


def quantile_columns(value: Column, quantiles: dict[str, float]) -> list[Column]:
    """Return one named aggregate column per quantile, all computed from the same sketch."""
    percentiles = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [percentiles[i].alias(name) for i, name in enumerate(quantiles)]


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a column, hashing first because the sketch ignores empty strings."""
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), REGISTER_BITS
    )
