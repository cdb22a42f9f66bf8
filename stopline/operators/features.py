"""Calendar feature columns for records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofweek, hour, month, to_date, year

from stopline.functions import dates


def with_date_and_hour(df: DataFrame) -> DataFrame:
    """Derive event_date and hour_of_day from ts. Pre-aggregated counts already have them."""
    if "ts" not in df.columns:
        return df
    return df.withColumns({"event_date": to_date("ts"), "hour_of_day": hour("ts")})


def with_time_slot(df: DataFrame) -> DataFrame:
    """Add hour_window and day_type, the weekly time slot used for enforcement planning."""
    return with_date_and_hour(df).withColumns(
        {
            "hour_window": dates.hour_window_start(col("hour_of_day")),
            "day_type": dates.day_type("event_date"),
        }
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Add all calendar features. They are null when the timestamp is null."""
    date_parts = {
        "dow_num": dayofweek("event_date"),
        "day_short": dates.day_abbreviation("event_date"),
        "day_name": dates.day_name("event_date"),
        "month_num": month("event_date"),
        "year_num": year("event_date"),
    }
    return with_time_slot(with_date_and_hour(df).withColumns(date_parts))
