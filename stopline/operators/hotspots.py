"""Hotspots: locations with more violations than the per-location mean.

Means are aggregated and joined back rather than computed over a window, because a single segment,
week or day can have too many locations for one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    lit,
    try_divide,
    when,
)

from stopline.functions import dates
from stopline.functions.numbers import floor_div, most_frequent
from stopline.operators.cleaning import drop_null_timestamps, has_valid_severity
from stopline.operators.counts import count_by
from stopline.operators.features import with_time_slot
from stopline.operators.ranking import compute_score_ranks
from stopline.sources.workspace import materialize


def count_per_location(records: DataFrame) -> DataFrame:
    """Count timestamped records per exact location name. Null counts as one location."""
    return count_by(drop_null_timestamps(records), "location")


def compute_mean_totals(counts: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute the mean of `total`, overall or grouped by `group_keys`."""
    return counts.groupBy(*group_keys).agg(avg("total").alias("mean_total"))


def filter_above_mean(counts: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Apply the hotspot rule: keep rows strictly above their group's mean, adding mean_total."""
    means = compute_mean_totals(counts, group_keys)
    if group_keys:
        counts_with_mean = counts.join(means, list(group_keys))
    else:
        counts_with_mean = counts.withColumn("mean_total", means.scalar())
    return counts_with_mean.filter(col("total") > col("mean_total"))


def rank_hotspots(records: DataFrame) -> DataFrame:
    """Return hotspots with their rank and share of all violations. Ties share a rank."""
    totals = count_per_location(records)
    grand_total = totals.agg(F.sum("total")).scalar()
    return (
        filter_above_mean(totals)
        .withColumn("grand_total", grand_total)
        .join(compute_score_ranks(totals, "total"), "total")
        .select(
            "location",
            "total",
            "mean_total",
            "grand_total",
            (col("total") / col("grand_total")).alias("total_share"),
            col("rank").alias("hotspot_rank"),
        )
    )


def find_hotspots_by_segment(records: DataFrame) -> DataFrame:
    """Find hotspots per violation type, day type and three-hour window."""
    segment_keys = ("violation_type", "day_type", "hour_window")
    totals = count_by(
        with_time_slot(drop_null_timestamps(records)), *segment_keys, "location"
    )
    return filter_above_mean(totals, segment_keys)


def compute_weekly_persistence(records: DataFrame) -> DataFrame:
    """Return each weekly hotspot's number of hot weeks, first and last week, and longest streak."""
    week = dates.period_start("ts", "week").alias("week")
    weekly_hotspots = filter_above_mean(
        count_by(drop_null_timestamps(records), week, "location"), ["week"]
    )
    # Gaps and islands: subtracting seven days per row number maps consecutive weeks to one date.
    row_number = F.row_number().over(Window.partitionBy("location").orderBy("week"))
    streaks = (
        weekly_hotspots.withColumn("streak", date_sub("week", 7 * row_number))
        .groupBy("location", "streak")
        .agg(
            count("*").alias("weeks"),
            F.min("week").alias("first"),
            F.max("week").alias("last"),
        )
    )
    return streaks.groupBy("location").agg(
        F.sum("weeks").alias("hot_weeks"),
        F.min("first").alias("first_week"),
        F.max("last").alias("last_week"),
        F.max("weeks").alias("longest_streak"),
    )


def assign_priority_tiers(records: DataFrame) -> DataFrame:
    """Assign each location a tier: the number of successive above-mean filters it passes.

    Each iteration reads only the histogram of totals and yields a single value, the next cutoff.
    """
    totals = materialize(count_per_location(records))
    histogram = materialize(totals.groupBy("total").agg(count("*").alias("locations")))
    # An integer exceeds the mean if and only if it exceeds the floor of the mean.
    floored_mean = floor_div(F.sum(col("total") * col("locations")), F.sum("locations"))
    tier = lit(0)
    while True:
        cutoff, max_total = histogram.agg(floored_mean, F.max("total")).first()
        if cutoff == max_total:
            return totals.withColumn("tier", tier)
        above_cutoff = col("total") > cutoff
        histogram = histogram.filter(above_cutoff)
        tier = tier + above_cutoff.cast("int")


def describe_hotspots(records: DataFrame) -> DataFrame:
    """Return each hotspot's top type, top vehicle, peak window, weekend share and mean severity."""
    dimensions = ("violation_type", "vehicle_type", "hour_window")
    dimension_stats = (
        with_time_slot(drop_null_timestamps(records))
        .groupingSets(
            [("location", dimension) for dimension in dimensions],
            "location",
            *dimensions
        )
        .agg(
            count("*").alias("rows"),
            count_if(dates.is_weekend("event_date")).alias("weekend_rows"),
            count_if(has_valid_severity()).alias("rated_rows"),
            F.sum(when(has_valid_severity(), col("severity"))).alias("severity_sum"),
        )
    )

    def location_sum(metric: str) -> Column:
        """Sum `metric` over the hour_window grouping set, which counts each record exactly once."""
        return F.sum(when(col("hour_window").isNotNull(), col(metric)))

    profiles = dimension_stats.groupBy("location").agg(
        location_sum("rows").alias("total"),
        most_frequent("violation_type", "rows").alias("top_type"),
        most_frequent("vehicle_type", "rows").alias("top_vehicle"),
        most_frequent("hour_window", "rows").alias("peak_window"),
        (location_sum("weekend_rows") / location_sum("rows")).alias("weekend_share"),
        try_divide(location_sum("severity_sum"), location_sum("rated_rows")).alias(
            "mean_severity"
        ),
    )
    return filter_above_mean(materialize(profiles)).drop("mean_total")


def rank_by_risk(records: DataFrame) -> DataFrame:
    """Rank all non-null locations by total severity, alongside their rank by record count."""
    scores = materialize(
        records.filter(has_valid_severity() & col("location").isNotNull())
        .groupBy("location")
        .agg(count("*").alias("total"), F.sum("severity").alias("risk_score"))
    )
    total_risk = scores.agg(F.sum("risk_score")).scalar()
    risk_ranks = compute_score_ranks(scores, "risk_score").withColumnRenamed(
        "rank", "risk_rank"
    )
    count_ranks = compute_score_ranks(scores, "total").select(
        "total", col("rank").alias("count_rank")
    )
    return (
        scores.join(risk_ranks, "risk_score")
        .join(count_ranks, "total")
        .select(
            "location",
            "total",
            "risk_score",
            (col("risk_score") / col("total")).alias("mean_severity"),
            "risk_rank",
            "count_rank",
            (col("score_so_far") / total_risk).alias("cumulative_share"),
        )
    )
