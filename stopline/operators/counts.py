"""Count reports.

Each report accepts either records or pre-aggregated counts with a `total` column. Counts are
additive, so a job can aggregate once and derive many reports from the result. Hot keys add no cost
here because tasks partially aggregate their rows before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofweek, desc, when

from stopline.functions import dates
from stopline.operators.features import with_date_and_hour, with_time_slot

TOP_LOCATIONS = 5
TIME_COUNT_KEYS = ("event_date", "hour_of_day", "violation_type")
HOUR_COLUMNS = [f"hour_{hour}" for hour in dates.HOURS_OF_DAY]


def count_by(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Count records per group as `total`. Null keys form their own group."""
    total_expr = F.sum("total") if "total" in rows.columns else count("*")
    return rows.groupBy(*keys).agg(total_expr.alias("total"))


def build_count_cube(rows: DataFrame) -> DataFrame:
    """Count records by every dimension used in the reports and dashboard filters."""
    keys = ("event_date", "hour_of_day", "location", "violation_type", "severity")
    return count_by(with_date_and_hour(rows), *keys)


def count_by_time_and_type(rows: DataFrame, *keys: str) -> DataFrame:
    """Count records per date, hour and type. Output size scales with the date range, not volume."""
    return count_by(with_date_and_hour(rows), *TIME_COUNT_KEYS, *keys)


def by_hour(rows: DataFrame) -> DataFrame:
    """Count records per hour of day, ordered from midnight."""
    return count_by(with_date_and_hour(rows), "hour_of_day").orderBy("hour_of_day")


def by_weekday(rows: DataFrame) -> DataFrame:
    """Count records per day of week, ordered from Sunday."""
    weekday_columns = [
        dayofweek("event_date").alias("dow_num"),
        dates.day_abbreviation("event_date").alias("day_short"),
    ]
    return (
        count_by(with_date_and_hour(rows), *weekday_columns)
        .orderBy("dow_num")
        .select("day_short", "total")
    )


def count_by_day_name(rows: DataFrame) -> DataFrame:
    """Count records per full day name, ordered alphabetically."""
    return count_by(
        with_date_and_hour(rows), dates.day_name("event_date").alias("day_name")
    ).orderBy("day_name")


def by_type(rows: DataFrame) -> DataFrame:
    """Count records per violation type, ordered by descending count."""
    return sort_by_total_desc(count_by(rows, "violation_type"), "violation_type")


def by_location(rows: DataFrame) -> DataFrame:
    """Count records per location, ordered by descending count."""
    return sort_by_total_desc(count_by(rows, "location"), "location")


def top_locations(rows: DataFrame, top_n: int = TOP_LOCATIONS) -> DataFrame:
    """Return the top locations by count. Each task emits only its top N, avoiding a full sort."""
    return by_location(rows).limit(top_n)


def count_by_hour_window(rows: DataFrame) -> DataFrame:
    """Count records per three-hour window of the day."""
    return count_by(with_time_slot(rows), "hour_window").orderBy("hour_window")


def by_day_type(rows: DataFrame) -> DataFrame:
    """Count records per day type (weekday or weekend)."""
    return count_by(with_time_slot(rows), "day_type").orderBy("day_type")


def by_type_and_window(rows: DataFrame) -> DataFrame:
    """Count records per violation type and three-hour window."""
    keys = ("violation_type", "hour_window")
    return count_by(with_time_slot(rows), *keys).orderBy(*keys)


def type_by_hour(rows: DataFrame) -> DataFrame:
    """Pivot counts per type into columns hour_0 to hour_23. Null timestamps aren't counted."""
    hours = list(dates.HOURS_OF_DAY)
    hourly_counts = count_by(with_date_and_hour(rows), "violation_type", "hour_of_day")
    pivot_columns = [
        F.sum(when(col("hour_of_day") == hour, col("total")).otherwise(0)).alias(name)
        for hour, name in zip(hours, HOUR_COLUMNS)
    ]
    return (
        hourly_counts.groupBy("violation_type")
        .agg(*pivot_columns)
        .orderBy("violation_type")
    )


def sort_by_total_desc(counts: DataFrame, tiebreaker: str) -> DataFrame:
    """Sort by descending total, then by `tiebreaker` (nulls first) for a deterministic order."""
    return counts.orderBy(desc("total"), tiebreaker)
