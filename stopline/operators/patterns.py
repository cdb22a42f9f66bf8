"""Rollups and association rules relating violation types to vehicles, locations and times."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    posexplode,
    struct,
)

from stopline.functions.numbers import to_wide_decimal
from stopline.operators.cleaning import VALID_TYPES, drop_null_timestamps
from stopline.operators.counts import count_by
from stopline.operators.features import with_time_slot
from stopline.sources.workspace import materialize

CONDITION_COLUMNS = ("location", "vehicle_type", "day_type", "hour_window")
MIN_SUPPORT = 20
MIN_LIFT = Fraction(3, 2)


def build_vehicle_rollup(records: DataFrame) -> DataFrame:
    """Roll up record and distinct location counts by violation type, vehicle type and severity.

    `depth` is the number of grouping columns in a row, which distinguishes subtotals from null
    values. Records are pre-aggregated by location, so the rollup expands counts, not raw records.
    """
    rollup_cols = ("violation_type", "vehicle_type", "severity")
    rollup_df = (
        count_by(records, *rollup_cols, "location")
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("total").alias("total"),
            count_distinct("location").alias("locations"),
        )
    )
    return rollup_df.select("depth", *rollup_cols, "total", "locations")


def mine_association_rules(
    records: DataFrame,
    violation_types: Sequence[str] = VALID_TYPES,
    min_support: int = MIN_SUPPORT,
    min_lift: Fraction = MIN_LIFT,
) -> DataFrame:
    """Find conditions where a violation type is at least `min_lift` times as common as overall.

    A condition sets some of location, vehicle_type, day_type and hour_window; the others are null.
    Each cube cell holds one count per type, so a rule's base counts are available without a join.
    """
    count_cols = [f"type_{i}" for i in range(len(violation_types))]
    base_counts = (
        with_time_slot(drop_null_timestamps(records))
        .groupBy(*CONDITION_COLUMNS)
        .agg(
            count("*").alias("matching"),
            *[
                count_if(col("violation_type") == name).alias(count_col)
                for name, count_col in zip(violation_types, count_cols)
            ],
        )
    )
    null_count = sum(col(name).isNull().cast("int") for name in CONDITION_COLUMNS)
    conditions = materialize(
        base_counts.cube(*CONDITION_COLUMNS)
        .agg(
            bit_count(grouping_id()).alias("open"),
            F.sum("matching").alias("matching"),
            array(*[F.sum(count_col) for count_col in count_cols]).alias("supports"),
        )
        .filter((col("open") == null_count) & (col("matching") >= min_support))
    )
    grand_total = conditions.filter(col("open") == len(CONDITION_COLUMNS))
    candidates = conditions.filter(col("open") < len(CONDITION_COLUMNS)).select(
        *CONDITION_COLUMNS,
        "matching",
        grand_total.select(struct("matching", "supports")).scalar().alias("overall"),
        posexplode("supports").alias("type_number", "support"),
    )
    type_total = get("overall.supports", col("type_number"))
    observed = to_wide_decimal("support") * col("overall.matching")
    expected = to_wide_decimal("matching") * type_total
    return candidates.filter(
        (col("support") >= min_support)
        & (observed * min_lift.denominator >= expected * min_lift.numerator)
    ).select(
        *CONDITION_COLUMNS,
        get(lit(list(violation_types)), col("type_number")).alias("violation_type"),
        "support",
        (col("support") / col("matching")).alias("confidence"),
        (observed.cast("double") / expected.cast("double")).alias("lift"),
    )
