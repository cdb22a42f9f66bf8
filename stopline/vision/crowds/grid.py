"""Find box pairs with IoU above 0.5 using a spatial grid join that compares only nearby boxes.

Two such boxes contain each other's centers, and neither is twice as long as the other. Each
candidate is therefore indexed by the few cells it covers at the grid level matching its size, and
each query box probes the cell containing its center at the levels close to its own size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
)

from stopline.functions.geometry import area, center_x, center_y, iou_exceeds_half

# Salt each grid cell across this many tasks to reduce skew when boxes cluster in one spot.
SALT_BUCKETS = 8
# Maximum length ratio between matching boxes, with a margin for floating-point error.
SIZE_RATIO = 2.01


def join_overlapping_boxes(
    boxes: DataFrame, candidates: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return one row per (`box`, `partner`) pair with equal `join_keys` and IoU above 0.5."""
    box, partner = col("box"), col("partner")
    levels = sequence(_grid_level(box, 1 / SIZE_RATIO), _grid_level(box, SIZE_RATIO))
    probe_side = (
        boxes.filter(area(box) > 0)
        .withColumn("level", explode(levels))
        .withColumn("cell_x", _grid_cell(center_x(box)))
        .withColumn("cell_y", _grid_cell(center_y(box)))
        .withColumn("salt", pmod(F.hash(box.det_index), lit(SALT_BUCKETS)))
    )
    build_side = (
        candidates.filter(area(box) > 0)
        .select(*join_keys, box.alias("partner"), _grid_level(box).alias("level"))
        .withColumn(
            "cell_x", explode(sequence(_grid_cell(partner.x1), _grid_cell(partner.x2)))
        )
        .withColumn(
            "cell_y", explode(sequence(_grid_cell(partner.y1), _grid_cell(partner.y2)))
        )
        .withColumn("salt", explode(lit(list(range(SALT_BUCKETS)))))
    )
    cell_keys = ["level", "cell_x", "cell_y", "salt"]
    neighbors = probe_side.join(
        build_side.hint("shuffle_hash"), [*join_keys, *cell_keys]
    )
    return neighbors.filter(iou_exceeds_half(partner, box)).drop(*cell_keys)


def _grid_level(box: Column, scale: float = 1.0) -> Column:
    """Return floor(log2) of the scaled longer side, clamped to [0, 1023] to fit a double."""
    longer_side = greatest(box.x2 - box.x1, box.y2 - box.y1) * scale
    return floor(least(log2(greatest(longer_side, lit(1.0))), lit(1023.0)))


def _grid_cell(coordinate: Column) -> Column:
    return floor(coordinate / F.pow(2.0, "level"))
