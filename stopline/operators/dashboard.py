"""Dashboard filters and chart data, computed from records or from the count cube."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    unix_millis,
)

from stopline.functions import dates
from stopline.operators import counts
from stopline.operators.cleaning import MAX_SEVERITY, MIN_SEVERITY
from stopline.operators.features import with_date_and_hour
from stopline.operators.hints import with_join_hint
from stopline.schemas import RECORD
from stopline.sources.workspace import materialize

# Allowed range for the number of top locations on the dashboard.
MIN_TOP_LOCATIONS = 3
MAX_TOP_LOCATIONS = 20


@dataclass(frozen=True)
class DashboardFilters:
    """Dashboard filter settings. All bounds are inclusive, and None disables a filter."""

    types: Sequence[str] | None = None
    severity_min: int = MIN_SEVERITY
    severity_max: int = MAX_SEVERITY
    date_from: date | None = None
    date_to: date | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Apply the filters and add event_date and hour_of_day. Nulls never satisfy a bound."""
        event_date = col("event_date")
        condition = event_date.isNotNull() & col("severity").between(
            self.severity_min, self.severity_max
        )
        if self.types is not None:
            condition &= col("violation_type").isin(list(self.types))
        if self.date_from is not None:
            condition &= event_date >= self.date_from
        if self.date_to is not None:
            condition &= event_date <= self.date_to
        return with_date_and_hour(df).filter(condition)


DEFAULT_FILTERS = DashboardFilters()


def get_available_types(df: DataFrame) -> DataFrame:
    """Return the distinct non-null violation types for the type filter."""
    return df.select("violation_type").dropna().distinct()


def get_available_date_range(df: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest dates, which bound the date filter."""
    return with_date_and_hour(df).agg(
        F.min("event_date").alias("min_date"), F.max("event_date").alias("max_date")
    )


def get_filter_options(df: DataFrame) -> DataFrame:
    """Return each available type with the overall date range, scanning the input once."""
    type_dates = materialize(
        with_date_and_hour(df).select("violation_type", "event_date").distinct()
    )
    bounds = (
        get_available_date_range(type_dates)
        .select(struct("min_date", "max_date"))
        .scalar()
    )
    return (
        get_available_types(type_dates)
        .withColumn("bounds", bounds)
        .select("violation_type", "bounds.*")
    )


def get_top_non_null_locations(
    filtered_df: DataFrame, top_n: int = counts.TOP_LOCATIONS
) -> DataFrame:
    """Return the location chart data. Unlike the published report, it excludes null locations."""
    if not MIN_TOP_LOCATIONS <= top_n <= MAX_TOP_LOCATIONS:
        raise ValueError(
            f"the dashboard lists {MIN_TOP_LOCATIONS} to {MAX_TOP_LOCATIONS} places, not {top_n}"
        )
    return counts.top_locations(filtered_df.filter(col("location").isNotNull()), top_n)


def build_panels(
    filtered_df: DataFrame, top_n: int = counts.TOP_LOCATIONS
) -> DataFrame:
    """Build the data for all four charts as (panel, item, total) rows."""
    location_panel = get_top_non_null_locations(filtered_df, top_n).select(
        lit("top_locations").alias("panel"), col("location").alias("item"), "total"
    )
    return _count_time_and_type_panels(
        counts.count_by_time_and_type(filtered_df)
    ).unionByName(location_panel)


def build_view_panels(df: DataFrame, views: DataFrame) -> DataFrame:
    """Build the hour, weekday and type charts for each saved view, aggregating before the join."""
    cube_df = counts.count_by_time_and_type(with_date_and_hour(df), "severity")
    return _count_time_and_type_panels(_join_cells_to_views(cube_df, views), "view_id")


def get_view_top_locations(df: DataFrame, views: DataFrame) -> DataFrame:
    """Return the top_n locations of each saved view, with their rank in `place`."""
    located_df = with_date_and_hour(df).filter(col("location").isNotNull())
    cube_df = counts.count_by(
        located_df, "location", "violation_type", "severity", "event_date"
    )
    # The date range bounds the number of cube cells per location. Partitioning by location lets
    # each task aggregate the join's fan-out locally, so the expanded rows are never shuffled.
    joined_df = _join_cells_to_views(cube_df.repartition("location"), views)
    totals = counts.count_by(joined_df, "view_id", "top_n", "location")
    rank = row_number().over(
        Window.partitionBy("view_id").orderBy(desc("total"), "location")
    )
    # A literal limit lets each task keep only its top locations before the shuffle.
    max_top_n = views.agg(F.max("top_n")).first()[0] or 0
    in_top_n = (col("place") <= max_top_n) & (col("place") <= col("top_n"))
    ranked_df = totals.withColumn("place", rank).filter(in_top_n)
    return ranked_df.select("view_id", "place", "location", "total")


def build_csv_report(filtered_df: DataFrame) -> DataFrame:
    """Select the CSV export columns from filtered records."""
    day_name = dates.day_name("event_date").alias("day_name")
    return filtered_df.select(*RECORD.names, "event_date", "hour_of_day", day_name)


def format_json_report(filtered_df: DataFrame) -> DataFrame:
    """Select the JSON export columns: as for CSV, with timestamp and date in epoch milliseconds."""
    renames = {"ts": "ts_ms", "event_date": "date_ms"}
    millis_columns = {
        name: unix_millis(col(name).cast("timestamp")) for name in renames
    }
    return (
        build_csv_report(filtered_df)
        .withColumns(millis_columns)
        .withColumnsRenamed(renames)
    )


def _join_cells_to_views(cube_df: DataFrame, views: DataFrame) -> DataFrame:
    """Join each cube cell to every view it matches. A null date or severity matches no view."""
    exploded_views = views.withColumn(
        "violation_type", explode(array_distinct("violation_types"))
    )
    event_date = col("event_date")
    in_range = event_date.between(
        coalesce("date_from", event_date), coalesce("date_to", event_date)
    )
    in_range &= col("severity").between(col("severity_min"), col("severity_max"))
    return cube_df.join(
        with_join_hint(exploded_views.drop("violation_types")), "violation_type"
    ).filter(in_range)


def _count_time_and_type_panels(cube_df: DataFrame, *keys: str) -> DataFrame:
    panel_items = array(
        _panel_item("by_hour", col("hour_of_day").cast("string")),
        _panel_item("by_day", dates.day_name("event_date")),
        _panel_item("by_type", col("violation_type")),
    )
    unpivoted_df = cube_df.select(*keys, inline(panel_items), "total").filter(
        col("item").isNotNull()
    )
    return counts.count_by(unpivoted_df, *keys, "panel", "item")


def _panel_item(panel: str, item: Column) -> Column:
    return struct(lit(panel).alias("panel"), item.alias("item"))
