"""Calendar features used as grouping keys in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import dayofweek, floor, get, lit, to_date, trunc

# Ordered to match Spark's dayofweek, which runs from 1 (Sunday) to 7 (Saturday).
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
WEEKEND_DAY_NUMBERS = (1, 7)
HOURS_OF_DAY = range(24)
WINDOW_HOURS = 3


def day_name(day: Column | str) -> Column:
    """Return the full English day name, e.g. "Monday"."""
    return get(lit(list(DAY_NAMES)), dayofweek(day) - 1)


def day_abbreviation(day: Column | str) -> Column:
    """Return the three-letter day name, e.g. "Mon"."""
    return get(lit([name[:3] for name in DAY_NAMES]), dayofweek(day) - 1)


def is_weekend(day: Column | str) -> Column:
    """Return whether the day is a Saturday or a Sunday."""
    return dayofweek(day).isin(*WEEKEND_DAY_NUMBERS)


def day_type(day: Column | str) -> Column:
    """Return "Weekend" or "Weekday", or null if the day is null."""
    return get(lit(["Weekday", "Weekend"]), is_weekend(day).cast("int"))


def hour_window_start(hour: Column, hours: int = WINDOW_HOURS) -> Column:
    """Return the start hour of the `hours`-long window containing `hour`."""
    return floor(hour / hours).cast("int") * hours


def period_start(time: Column | str, period: str) -> Column:
    """Truncate `time` to the first date of its "day", "week" (starting Monday) or "month"."""
    day = to_date(time)
    return day if period == "day" else trunc(day, period)
