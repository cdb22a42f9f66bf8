"""Time-series analysis of violations: peak hours, monthly trends and per-location spikes.

All window functions run over aggregated counts, so partition sizes are bounded by the calendar.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    month,
    sqrt,
    struct,
    try_divide,
    unix_date,
    year,
)

from stopline.functions.numbers import most_frequent, to_wide_decimal
from stopline.operators.cleaning import drop_null_timestamps
from stopline.operators.counts import count_by
from stopline.operators.features import with_date_and_hour, with_time_slot

BASELINE_DAYS = 28
SPIKE_DEVIATIONS = 3
SPIKE_MIN_COUNT = 10


def find_peak_windows(records: DataFrame) -> DataFrame:
    """Find the busiest three-hour window and its lift for each violation type and day type.

    `lift` is the window's share of the type divided by its share of all types for that day type.
    """
    slotted_df = with_time_slot(drop_null_timestamps(records))
    slot_counts = count_by(slotted_df, "violation_type", "day_type", "hour_window")
    day_total = F.sum("total").over(Window.partitionBy("day_type"))
    window_total = F.sum("total").over(Window.partitionBy("day_type", "hour_window"))
    peaks = (
        slot_counts.withColumn("day_total", day_total)
        .withColumn("share", window_total / col("day_total"))
        .withColumn("slot", struct("hour_window", "share"))
        .groupBy("violation_type", "day_type")
        .agg(
            F.sum("total").alias("type_total"),
            F.max("total").alias("peak_total"),
            most_frequent("slot", "total").alias("peak"),
        )
    )
    peak_share = col("peak_total") / col("type_total")
    return peaks.select(
        "violation_type",
        "day_type",
        col("type_total").alias("total"),
        col("peak.hour_window").alias("peak_window"),
        "peak_total",
        peak_share.alias("peak_share"),
        (peak_share / col("peak.share")).alias("lift"),
    )


def compute_monthly_trend(records: DataFrame) -> DataFrame:
    """Compute each type's monthly share and its growth over the previous calendar month."""
    month_cols = [year("ts").alias("year_num"), month("ts").alias("month_num")]
    counts = count_by(drop_null_timestamps(records), *month_cols, "violation_type")
    month_window = Window.partitionBy("year_num", "month_num")
    previous_month_window = (
        Window.partitionBy("violation_type")
        .orderBy(col("year_num") * 12 + col("month_num"))
        .rangeBetween(-1, -1)
    )
    total = col("total")
    previous_total = col("previous_total")
    return (
        counts.withColumn("month_share", total / F.sum(total).over(month_window))
        .withColumn(
            "previous_total", _or_zero(F.sum(total).over(previous_month_window))
        )
        .withColumn("growth", try_divide(total - previous_total, previous_total))
    )


def daily_location_counts(records: DataFrame) -> DataFrame:
    """Count records per location and event_date, excluding null timestamps and locations."""
    valid_df = drop_null_timestamps(records).filter(col("location").isNotNull())
    return count_by(with_date_and_hour(valid_df), "location", "event_date")


def find_spike_days(
    records: DataFrame,
    start_date: date,
    baseline_days: int = BASELINE_DAYS,
    z_threshold: int = SPIKE_DEVIATIONS,
    min_count: int = SPIKE_MIN_COUNT,
) -> DataFrame:
    """Find days on or after `start_date` that spike above their location's rolling baseline.

    A spike has at least `min_count` records and is more than `z_threshold` standard deviations
    above the baseline mean. Days without records count as 0. The comparison uses integers scaled by
    the number of days, so floating-point error never flags a day exactly on the threshold.
    """
    baseline_window = (
        Window.partitionBy("location")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_stats = daily_location_counts(records).withColumns(
        {
            "sum": _or_zero(F.sum("total").over(baseline_window)),
            "squares": _or_zero(
                F.sum(to_wide_decimal("total") * col("total")).over(baseline_window)
            ),
        }
    )
    scaled_excess = to_wide_decimal(col("total") * baseline_days - col("sum"))
    scaled_variance = col("squares") * baseline_days - to_wide_decimal("sum") * col(
        "sum"
    )
    is_outlier = (scaled_excess > 0) & (
        scaled_excess * scaled_excess > scaled_variance * z_threshold**2
    )
    return daily_stats.filter(
        (col("event_date") >= start_date) & (col("total") >= min_count) & is_outlier
    ).select(
        "location",
        "event_date",
        "total",
        (col("sum") / baseline_days).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
    )


def _or_zero(value: Column) -> Column:
    return coalesce(value, lit(0))
