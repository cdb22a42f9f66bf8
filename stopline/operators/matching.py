"""Match detector records to the feed records that report the same incident.

A range join would produce every pair, which is quadratic in a busy junction's record count.
Instead, time is bucketed into slots as long as the match tolerance, so a record's matches fall in
the end of the previous slot, its own slot and the start of the next. Each record emits a probe row
into all three, and running counts over the sorted slot give the feed rows before and after it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    first,
    inline,
    last,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from stopline.functions.numbers import floor_div
from stopline.functions.timestamps import MICROS_PER_SECOND
from stopline.operators.cleaning import drop_null_timestamps
from stopline.operators.hints import with_join_hint
from stopline.sources.workspace import materialize

# Maps detector violation types to feed types, for the violations that both sources report.
DETECTOR_TO_FEED_TYPE = {"No Helmet": "No Helmet", "Red Light Jumping": "Red Light"}
MATCH_TOLERANCE_SECONDS = 300

# Detector records with the same key have the same matches, so each key is looked up only once.
SIGHTING_KEY = ["ts", "location", "violation_type"]
SLOT_KEY = ["slot", "location", "offense"]
# Slots with roughly this many rows or more are split into SPLITS_PER_SLOT equal time ranges. Rows
# are deduplicated per microsecond, so a split's duration bounds its row count.
SKEWED_SLOT_ROWS = 50_000
SPLITS_PER_SLOT = 1000
# Skew is detected by sampling; a slot at the threshold yields about this many sampled rows.
# This affects only performance.
SKEW_SAMPLE_ROWS = 20


def match_to_feed(
    detector_df: DataFrame,
    feed_df: DataFrame,
    tolerance_seconds: int = MATCH_TOLERANCE_SECONDS,
    busy_rows: int = SKEWED_SLOT_ROWS,
) -> DataFrame:
    """Match detector records to feed records on location and offense within `tolerance_seconds`.

    Return each matched record with its match count and nearest match. Ties are broken by the
    earlier timestamp, then the lower id.
    """
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    records = _filter_matchable(detector_df, list(DETECTOR_TO_FEED_TYPE)).select(
        "violation_id", *SIGHTING_KEY
    )
    timeline = _aggregate_feed_by_instant(feed_df, tolerance_micros).unionByName(
        _build_probes(records.select(*SIGHTING_KEY).distinct(), tolerance_micros),
        allowMissingColumns=True,
    )
    skewed_slots = _find_skewed_slots(
        _assign_feed_slots(feed_df, tolerance_micros),
        _build_probes(records, tolerance_micros),
        busy_rows,
    )
    matches_by_key = _resolve_probes(
        _split_skewed_slots(timeline, skewed_slots, tolerance_micros)
    )
    matched_df = records.distinct().join(
        matches_by_key.hint("shuffle_hash"), SIGHTING_KEY
    )
    return matched_df.select(*records.columns, "matches", "feed_id", "feed_ts")


def _resolve_probes(timeline: DataFrame) -> DataFrame:
    """Return matches, feed_id and feed_ts for each sighting with at least one match."""
    # Feed rows have a null side, so they sort before probes with the same timestamp.
    window = Window.partitionBy(*SLOT_KEY, "part").orderBy("at", "side")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    feed_count = F.sum(coalesce("rows", lit(0)))
    probes = timeline.withColumns(
        {
            "rows_before": feed_count.over(running_window),
            "rows_in_slot": feed_count.over(full_window),
            "previous": last("moment", ignorenulls=True).over(running_window),
            "next": expr("lead(moment) IGNORE NULLS").over(window),
            "earliest": first("moment", ignorenulls=True).over(full_window),
            "latest": last("moment", ignorenulls=True).over(full_window),
        }
    ).filter(col("side").isNotNull())

    side = col("side")
    probe_results = probes.withColumns(
        {
            "matches": when(side < 0, col("rows_in_slot") - col("rows_before"))
            .when(side > 0, col("rows_before"))
            .otherwise(col("rows_in_slot")),
            "nearest": when(side < 0, _distance_sort_key("latest"))
            .when(side > 0, _distance_sort_key("earliest"))
            .otherwise(
                least(_distance_sort_key("previous"), _distance_sort_key("next"))
            ),
        }
    )
    nearest = F.min("nearest")["moment"]
    return (
        probe_results.filter(col("matches") > 0)
        .groupBy(*SIGHTING_KEY)
        .agg(
            F.sum("matches").alias("matches"),
            nearest["feed_id"].alias("feed_id"),
            timestamp_micros(nearest["at"]).alias("feed_ts"),
        )
    )


def _find_skewed_slots(
    feed_df: DataFrame, probes: DataFrame, busy_rows: int
) -> DataFrame:
    """Return hashes of the slots estimated to have at least `busy_rows` feed records and probes."""
    slot_keys = feed_df.select(*SLOT_KEY).union(probes.select(*SLOT_KEY))
    fraction = min(SKEW_SAMPLE_ROWS / busy_rows, 1.0)
    sample_counts = slot_keys.sample(fraction, seed=0).groupBy(*SLOT_KEY).count()
    return materialize(
        sample_counts.filter(col("count") >= fraction * busy_rows).select(_slot_hash())
    )


def _split_skewed_slots(
    timeline: DataFrame, skewed_slots: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Add a `part` column that splits skewed slots so that each part can run in its own task.

    Each part gets two summary rows for all earlier parts: their first and last feed events, which
    together carry their total row count. Later parts are summarized the same way.
    """
    skewed_count = skewed_slots.count()
    if skewed_count == 0:
        return timeline.withColumn("part", lit(0))
    skew_flags = with_join_hint(
        skewed_slots.distinct().withColumn("is_busy", lit(True)), skewed_count
    )
    split_df = (
        timeline.select("*", _slot_hash())
        .join(skew_flags, "slot_hash", "left")
        .withColumn(
            "part",
            when(
                col("is_busy"),
                floor_div(col("at"), tolerance_micros // SPLITS_PER_SLOT),
            ),
        )
    )
    summary_structs = []
    for direction in (asc, desc):
        window = Window.partitionBy(*SLOT_KEY).orderBy(direction("part"))
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        for agg_func, row_count in (
            (F.min, F.sum(F.sum("rows")).over(window)),
            (F.max, lit(0)),
        ):
            boundary_event = agg_func(agg_func("moment")).over(window)
            summary_structs.append(
                struct(boundary_event.alias("moment"), row_count.alias("rows"))
            )
    summary_df = (
        split_df.filter(col("part").isNotNull())
        .groupBy(*SLOT_KEY, "part")
        .agg(array(*summary_structs).alias("stand_ins"))
        .select(*SLOT_KEY, "part", inline("stand_ins"))
        .withColumn("at", col("moment.at"))
    )
    return split_df.unionByName(summary_df, allowMissingColumns=True)


def _slot_hash() -> Column:
    """Hash the variable-width slot key to a fixed width. A collision only splits an extra slot."""
    return xxhash64(*SLOT_KEY).alias("slot_hash")


def _assign_feed_slots(feed_df: DataFrame, tolerance_micros: int) -> DataFrame:
    """Filter to matchable feed records and add their offense, epoch microseconds and slot."""
    ts_micros = unix_micros("ts")
    return _filter_matchable(feed_df, list(DETECTOR_TO_FEED_TYPE.values())).withColumns(
        {
            "offense": col("violation_type"),
            "at": ts_micros,
            "slot": floor_div(ts_micros, tolerance_micros),
        }
    )


def _aggregate_feed_by_instant(feed_df: DataFrame, tolerance_micros: int) -> DataFrame:
    """Aggregate by location, offense and timestamp, so duplicates and stuck clocks add no skew."""
    feed_event = struct("at", F.min("violation_id").alias("feed_id"))
    grouped_feed = _assign_feed_slots(feed_df, tolerance_micros).groupBy(
        "at", *SLOT_KEY
    )
    return grouped_feed.agg(count("*").alias("rows"), feed_event.alias("moment"))


def _build_probes(sightings: DataFrame, tolerance_micros: int) -> DataFrame:
    """Build three probe rows per sighting: just before its match range (side -1), at its
    timestamp (0) and at the end of its range (1).
    """
    feed_type_map = create_map(
        *[lit(name) for pair in DETECTOR_TO_FEED_TYPE.items() for name in pair]
    )
    ts_micros = unix_micros("ts")
    side = col("side").cast("long")
    return sightings.withColumn("side", explode(lit([-1, 0, 1]))).withColumns(
        {
            "offense": feed_type_map[col("violation_type")],
            "slot": floor_div(ts_micros, tolerance_micros) + side,
            "at": ts_micros + side * tolerance_micros + least(side, lit(0)),
        }
    )


def _filter_matchable(records: DataFrame, violation_types: list[str]) -> DataFrame:
    has_location = col("location").isNotNull()
    return drop_null_timestamps(records).filter(
        has_location & col("violation_type").isin(violation_types)
    )


def _distance_sort_key(column_name: str) -> Column:
    """Wrap a feed event in a struct that sorts by time distance from the probe's record."""
    feed_event = col(column_name)
    distance = F.abs(feed_event["at"] - unix_micros("ts"))
    return when(
        feed_event.isNotNull(),
        struct(distance.alias("distance"), feed_event.alias("moment")),
    )
