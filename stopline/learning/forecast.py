"""Daily count forecasts per location, fitted in a single aggregation.

A location's forecast is its recent level times a weekday or weekend factor. The level uses a short
half-life so that it tracks trends. The factor uses a long half-life, because it needs more data and
changes slowly, and it is shrunk toward 1 when data is sparse.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from stopline.functions.dates import is_weekend
from stopline.operators.trends import daily_location_counts
from stopline.sources.workspace import materialize

HORIZON_DAYS = 14
HALF_LIFE_DAYS = {"recent": 21, "lasting": 180}
# Pseudo-count, in records, of the prior that shrinks each factor toward 1.
FACTOR_PRIOR = 10
DECIMALS = 6

DAY_TYPES = ("weekday", "weekend")


def forecast_daily_counts(
    records: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return forecast and actual daily counts for each location seen before `start_date`.

    The forecast covers `horizon_days` days and uses no data from `start_date` onward.
    """
    end_date = start_date + timedelta(days=horizon_days - 1)
    event_date = col("event_date")
    daily_counts = materialize(
        daily_location_counts(records).filter(event_date <= end_date)
    )
    rates = _estimate_daily_rates(
        daily_counts.filter(event_date < start_date), start_date
    )
    horizon_df = rates.withColumn(
        "event_date", explode(sequence(lit(start_date), lit(end_date)))
    )
    forecast = when(is_weekend(event_date), col("weekend")).otherwise(col("weekday"))
    return horizon_df.join(
        daily_counts.filter(event_date >= start_date),
        ["location", "event_date"],
        "left",
    ).select(
        "location",
        "event_date",
        F.round(forecast, DECIMALS).alias("forecast"),
        coalesce("total", lit(0)).alias("actual"),
    )


def _estimate_daily_rates(history: DataFrame, start_date: date) -> DataFrame:
    """Estimate each location's expected daily count for weekdays and weekends.

    Counts are normalized by the days on which the feed had any data, using the same decay weights.
    A location's days without records therefore count as zeros, while feed outages are excluded.
    """
    active_day_sums = (
        history.select("event_date")
        .distinct()
        .agg(_decay_weighted_sums(lit(1), start_date))
    )
    count_sums = _decay_weighted_sums(col("total"), start_date).alias("seen")
    location_sums = (
        history.groupBy("location")
        .agg(count_sums)
        .withColumn("open", active_day_sums.scalar())
    )

    def sum_day_types(prefix: str) -> Column:
        return sum(col(f"{prefix}_{day_type}") for day_type in DAY_TYPES)

    baseline_rate = try_divide(
        sum_day_types("seen.lasting"), sum_day_types("open.lasting")
    )
    factors = {
        day_type: (col(f"seen.lasting_{day_type}") + FACTOR_PRIOR)
        / (baseline_rate * col(f"open.lasting_{day_type}") + FACTOR_PRIOR)
        for day_type in DAY_TYPES
    }
    exposure = sum(
        col(day_type) * col(f"open.recent_{day_type}") for day_type in DAY_TYPES
    )
    level = try_divide(sum_day_types("seen.recent"), exposure)
    rates = [
        coalesce(level * col(day_type), lit(0.0)).alias(day_type)
        for day_type in DAY_TYPES
    ]
    return location_sums.withColumns(factors).select("location", *rates)


def _decay_weighted_sums(value: Column, start_date: date) -> Column:
    """Aggregate `value` into a struct of exponentially decayed sums per half-life and day type."""
    age_days = datediff(lit(start_date), "event_date")
    sums = []
    for decay_name, half_life in HALF_LIFE_DAYS.items():
        decayed = value * F.pow(0.5, age_days / half_life)
        for day_type in DAY_TYPES:
            matches_day_type = is_weekend("event_date") == (day_type == "weekend")
            sums.append(
                F.sum(when(matches_day_type, decayed).otherwise(0.0)).alias(
                    f"{decay_name}_{day_type}"
                )
            )
    return struct(*sums)
