"""Find each box's largest overlap with any candidate box, using branch and bound.

Candidates are sorted spatially and grouped into a bounding-box tree, which the query boxes descend
one level per pass. At each node it reaches, a box is compared with the largest candidate, and nodes
that cannot contain a larger overlap are pruned. A dense cluster of candidates therefore costs each
box a few dozen comparisons per level, rather than one per candidate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    flatten,
    floor,
    least,
    lit,
    log2,
    max_by,
    struct,
    transform,
)

from stopline.functions.geometry import CORNERS, area, intersection_area
from stopline.functions.numbers import floor_div
from stopline.operators.hints import with_join_hint
from stopline.operators.ranking import with_row_index
from stopline.sources.workspace import materialize

FAN_OUT = 16
# Grid cell sizes for the spatial sort, from 1024 down to 0.25 pixels. They affect only performance.
GRID_STEPS = [2.0**power for power in range(10, -3, -1)]


def find_largest_overlaps(
    boxes: DataFrame, candidates: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return each box's largest overlap area (`shared`, or 0) per `group_keys` and det_index."""
    box, largest = col("box"), col("largest")
    candidates, max_group_size = with_row_index(
        candidates.filter(area(box) > 0), group_keys, _spatial_sort_keys(box), "place"
    )
    node_size = 1
    while node_size < max_group_size:
        node_size *= FAN_OUT

    box_keys = [*group_keys, "det_index"]
    frontier = boxes.select(
        *group_keys, "box.det_index", "box", lit(0).cast("long").alias("parent")
    )
    best = frontier.select(*box_keys, lit(0.0).alias("shared"))
    while True:
        node_size = max(node_size // FAN_OUT, 1)
        nodes = with_join_hint(
            materialize(_build_tree_nodes(candidates, group_keys, node_size))
        )
        overlaps = frontier.join(nodes, [*group_keys, "parent"]).select(
            *box_keys, intersection_area(box, largest)
        )
        best = materialize(
            best.union(overlaps).groupBy(*box_keys).agg(F.max("shared").alias("shared"))
        )
        if node_size == 1:
            return best
        upper_bound = least(intersection_area(box, col("hull")), area(largest))
        frontier = materialize(
            frontier.join(best, box_keys)
            .join(nodes, [*group_keys, "parent"])
            .filter(upper_bound > col("shared"))
            .select(*box_keys, "box", col("branch").alias("parent"))
        )


def _build_tree_nodes(
    candidates: DataFrame, group_keys: Sequence[str], node_size: int
) -> DataFrame:
    """Build a node per `node_size` consecutive candidates, with their bounds and largest box."""
    box = col("box")
    agg_fns = (F.min, F.min, F.max, F.max)
    bounds = struct(
        *[agg_fn(box[corner]).alias(corner) for corner, agg_fn in zip(CORNERS, agg_fns)]
    )
    corners = struct(*[box[corner].alias(corner) for corner in CORNERS])
    return (
        candidates.groupBy(
            *group_keys, floor_div(col("place"), node_size).alias("branch")
        )
        .agg(bounds.alias("hull"), max_by(corners, area(box)).alias("largest"))
        .withColumn("parent", floor_div(col("branch"), FAN_OUT))
    )


def _spatial_sort_keys(box: Column) -> list[Column]:
    """Return sort keys: the area bucket, then the cells of all four edges in ever finer grids."""
    cells = transform(
        lit(GRID_STEPS),
        lambda step: array(*[floor(box[edge] / step) for edge in CORNERS]),
    )
    return [floor(2 * log2(area(box))), flatten(cells)]
