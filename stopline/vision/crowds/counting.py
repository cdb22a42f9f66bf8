"""Count centers inside boxes in O(n log n), regardless of overlap, without a pairwise join.

Each center and each box corner is a sweep event. Corners have weight +1 at the top left and bottom
right, and -1 otherwise. Summing the corner weights above and to the left of a center gives the
number of boxes containing it. Likewise, the signed counts of centers above and to the left of a
box's corners sum to the number of centers inside it (inclusion-exclusion).

To compute these dominance sums, events are indexed from left to right and split into slabs of size
2, 4, 8 and so on. Any two events fall into opposite halves of exactly one slab, where a top-down
prefix sum adds the left event's contribution to the right event.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from stopline.functions.geometry import center_x, center_y
from stopline.functions.numbers import floor_div
from stopline.operators.ranking import with_row_index

# Maximum number of events per prefix-sum window; larger slabs are split into bands.
EVENTS_PER_BAND = 1 << 16

# At equal coordinates a box opens before a center and closes after it, so its edges are inclusive.
OPENING, CENTER, CLOSING = -1, 0, 1


def count_containment(
    inner: DataFrame,
    outer: DataFrame,
    group_keys: Sequence[str],
    band_marks: int = EVENTS_PER_BAND,
) -> DataFrame:
    """Count `partners` per `group_keys` and det_index: the outer boxes containing an inner box's
    center, or the inner centers contained in an outer box. Boxes with no matches may be omitted.
    """
    events, _ = with_row_index(
        _build_sweep_events(inner, outer, group_keys),
        group_keys,
        ["x", "x_side"],
        "column",
    )
    events, max_group_size = with_row_index(events, group_keys, ["y", "y_side"], "row")

    sign = col("x_side") * col("y_side")
    half_size = col("half")
    in_left_half = floor_div(col("column"), half_size) % 2 == 0
    half_sizes = [2**level for level in range(max(max_group_size - 1, 1).bit_length())]
    slab_events = events.withColumn(
        "half", explode(lit(half_sizes).cast("array<long>"))
    ).select(
        *group_keys,
        "half",
        floor_div(col("column"), 2 * half_size).alias("slab"),
        when(2 * half_size > band_marks, floor_div(col("row"), band_marks)).alias(
            "band"
        ),
        "row",
        when(~in_left_half, col("det_index")).alias("det_index"),
        sign.alias("sign"),
        (in_left_half & (sign == CENTER)).cast("int").alias("centers"),
        when(in_left_half, sign).otherwise(0).alias("corners"),
    )
    prefix_sums = _compute_prefix_sums(
        slab_events, [*group_keys, "half", "slab"], ["centers", "corners"]
    )
    sign = col("sign")
    contribution = when(sign == CENTER, col("corners")).otherwise(sign * col("centers"))
    return (
        prefix_sums.filter(col("det_index").isNotNull())
        .groupBy(*group_keys, "det_index")
        .agg(F.sum(contribution).alias("partners"))
    )


def _build_sweep_events(
    inner: DataFrame, outer: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Build events from `inner` centers and `outer` corners, skipping inverted outer boxes."""
    box = col("box")
    centers = array(_sweep_event(center_x(box), CENTER, center_y(box), CENTER))
    corners = array(
        *[
            _sweep_event(x, x_side, y, y_side)
            for x, x_side in ((box.x1, OPENING), (box.x2, CLOSING))
            for y, y_side in ((box.y1, OPENING), (box.y2, CLOSING))
        ]
    )
    valid_outer = outer.filter((box.x1 <= box.x2) & (box.y1 <= box.y2))
    return inner.select(*group_keys, "box.det_index", inline(centers)).union(
        valid_outer.select(*group_keys, "box.det_index", inline(corners))
    )


def _sweep_event(x: Column, x_side: int, y: Column, y_side: int) -> Column:
    return struct(
        x.alias("x"),
        lit(x_side).alias("x_side"),
        y.alias("y"),
        lit(y_side).alias("y_side"),
    )


def _compute_prefix_sums(
    events: DataFrame, slab_keys: list[str], value_cols: list[str]
) -> DataFrame:
    """Replace `value_cols` with their top-down prefix sums within each slab.

    Each band is summed independently, seeded by an offset row with the total of all earlier bands.
    """
    preceding_bands = Window.partitionBy(*slab_keys).orderBy("band")
    preceding_bands = preceding_bands.rowsBetween(Window.unboundedPreceding, -1)
    band_offsets = (
        events.filter(col("band").isNotNull())
        .groupBy(*slab_keys, "band")
        .agg(
            *[
                F.sum(F.sum(name)).over(preceding_bands).alias(name)
                for name in value_cols
            ]
        )
    )
    running_window = Window.partitionBy(*slab_keys, "band").orderBy(
        asc_nulls_first("row")
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return events.unionByName(band_offsets, allowMissingColumns=True).withColumns(
        {name: F.sum(name).over(running_window) for name in value_cols}
    )
