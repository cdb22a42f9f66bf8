"""Exact verification for near-duplicate search: find edges between groups that still share a bucket.

Most such documents only share a passage. They are pruned in linear time, because too few of their
shingles occur outside their own group. The remaining candidates are compared on their full shingle
sets, in bounded-size tiles distributed across the cluster. Each tile returns only a spanning forest
of its edges, and members of a neighborhood's largest group are never compared with each other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from stopline.llm.arrays import (
    expand_list_indices,
    flatten_list_array,
    is_run_start,
    to_structured_array,
)
from stopline.llm.components import connected_components, union_find
from stopline.llm.shards import ShardRequest, Shards
from stopline.operators.hints import with_join_hint
from stopline.sources.workspace import Stage

# Target shingles per block (one side of a tile), and the minimum weight of a document in shingles.
BLOCK_SHINGLES, LEAST_SHINGLES = 500_000, 500
# Number of shingle columns per matrix multiplication within a tile.
COLUMNS_AT_ONCE = 4_096

SIDES = ("left_block", "right_block")
# Composite key of a row, since a node has one shingle set per version.
SET = ("node", "shingles")

# A shingle with the minimum and maximum IDs of the groups that contain it.
HOLDERS = np.dtype([("shingle", "<u8"), ("lowest", "<i8"), ("highest", "<i8")])


def find_cross_group_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    groups: DataFrame,
    min_percent: int,
    stage: Stage,
) -> DataFrame:
    """Return edges between group roots that connect all groups with near-duplicates in a bucket.

    `members` is (bucket, node), `shingle_sets` is distinct (node, shingles) and `groups` is
    (node, root).
    """
    members = members.join(with_join_hint(groups), "node", "left").select(
        "bucket", "node", coalesce("root", "node").alias("group")
    )
    members = _filter_multi_group_buckets(stage(members), stage)
    candidates = stage(
        shingle_sets.join(
            with_join_hint(members.select("node", "group").distinct()), "node"
        )
    )
    candidates = stage(_filter_by_shared_shingles(candidates, min_percent))
    if candidates.isEmpty():
        return groups.limit(0)
    members = _filter_multi_group_buckets(
        _semi_join_on_node(candidates, members.drop("first")), stage
    )
    neighborhoods = connected_components(members.select("group", "first")).toDF(
        "group", "root"
    )
    neighbors = _semi_join_on_node(members, candidates).join(
        with_join_hint(neighborhoods), "group", "left"
    )
    neighbors = stage(neighbors.withColumn("neighborhood", coalesce("root", "group")))
    return (
        _partition_into_tiles(neighbors, stage)
        .groupBy("neighborhood", *SIDES)
        .applyInArrow(
            lambda tile: _link_groups_in_tile(tile, min_percent), "node long, root long"
        )
    )


def _semi_join_on_node(nodes_df: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.join(
        with_join_hint(nodes_df.select("node").distinct()), "node", "left_semi"
    )


def _filter_multi_group_buckets(members: DataFrame, stage: Stage) -> DataFrame:
    """Keep members of multi-group buckets, adding the bucket's minimum group ID as `first`."""
    buckets = members.groupBy("bucket").agg(
        F.min("group").alias("first"), F.max("group").alias("last")
    )
    multi_group_buckets = stage(buckets.filter(col("first") < col("last")).drop("last"))
    return members.join(with_join_hint(multi_group_buckets), "bucket")


def _filter_by_shared_shingles(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Keep rows with at least `min_percent` of their shingles in other groups.

    No other row can reach the similarity threshold with a member of another group.
    """

    def build_request(rows: pa.Table) -> ShardRequest:
        shingles, sizes = flatten_list_array(rows["shingles"])
        groups = np.repeat(rows["group"].to_numpy(), sizes)
        merged, _ = _merge_shingle_entries(
            to_structured_array(HOLDERS, shingles, groups, groups)
        )
        return merged["shingle"], merged

    def is_in_multiple_groups(entries: np.ndarray) -> np.ndarray:
        merged, inverse = _merge_shingle_entries(entries)
        return (merged["lowest"] < merged["highest"])[inverse]

    def filter_shard(rows: pa.Table, reply: bytes) -> pa.Table:
        shingles, sizes = flatten_list_array(rows["shingles"])
        _, inverse = np.unique(shingles.view(np.uint64), return_inverse=True)
        shared_counts = np.bincount(
            expand_list_indices(sizes)[0], np.frombuffer(reply, bool)[inverse]
        )
        return rows.filter(100 * shared_counts >= min_percent * sizes).drop_columns(
            "shard"
        )

    total_shingles = candidates.agg(F.sum(size("shingles"))).first()[0] or 0
    shards = Shards(candidates, SET, 8 * total_shingles)
    replies = shards.answer(shards.ask(build_request), HOLDERS, is_in_multiple_groups)
    return shards.apply(filter_shard, candidates.schema, replies)


def _merge_shingle_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one merged entry per shingle, sorted, and each input entry's index in that result."""
    shingles, inverse = np.unique(entries["shingle"], return_inverse=True)
    min_groups = np.full(len(shingles), np.iinfo(np.int64).max)
    max_groups = np.full(len(shingles), np.iinfo(np.int64).min)
    np.minimum.at(min_groups, inverse, entries["lowest"])
    np.maximum.at(max_groups, inverse, entries["highest"])
    return to_structured_array(HOLDERS, shingles, min_groups, max_groups), inverse


def _partition_into_tiles(neighbors: DataFrame, stage: Stage) -> DataFrame:
    """Hash-partition each neighborhood into blocks, and replicate each set to its block's tiles.

    The largest group occupies the last blocks, which are paired with the other blocks but not with
    each other.
    """
    weights = neighbors.groupBy("neighborhood", "group").agg(
        F.sum(greatest(size("shingles"), lit(LEAST_SHINGLES))).alias("weight")
    )
    layouts = weights.groupBy("neighborhood").agg(
        F.max(struct("weight", "group"))["group"].alias("main_group"),
        ceil(F.max("weight") / BLOCK_SHINGLES).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias(
            "other_blocks"
        ),
    )
    in_main_group = col("group") == col("main_group")
    row_hash = xxhash64(*SET)
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    block = when(in_main_group, other_blocks + pmod(row_hash, main_blocks)).otherwise(
        pmod(row_hash, other_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_main_group, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    replicated_df = neighbors.join(
        with_join_hint(stage(layouts)), "neighborhood"
    ).select(
        "neighborhood",
        "group",
        "shingles",
        block.alias("block"),
        explode(paired_blocks).alias("other"),
    )
    return replicated_df.withColumns(
        {
            "left_block": least("block", "other"),
            "right_block": greatest("block", "other"),
        }
    )


def _link_groups_in_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Merge groups with near-duplicates across a tile's two blocks; return (node, root) edges."""
    blocks = tile["block"].to_numpy()
    left, right = (np.flatnonzero(blocks == tile[side][0].as_py()) for side in SIDES)
    left_sets, right_sets = (
        flatten_list_array(tile["shingles"].take(side)) for side in (left, right)
    )
    intersection_sizes = _pairwise_intersection_sizes(*left_sets, *right_sets)
    size_sums = left_sets[1][:, None] + right_sets[1]
    left_matches, right_matches = np.nonzero(
        (100 + min_percent) * intersection_sizes >= min_percent * size_sums
    )
    groups, group_indices = np.unique(tile["group"].to_numpy(), return_inverse=True)
    roots = groups[
        union_find(
            len(groups),
            group_indices[left[left_matches]],
            group_indices[right[right_matches]],
        )
    ]
    return pa.table({"node": groups, "root": roots}).filter(groups != roots)


def _pairwise_intersection_sizes(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between every left set and every right set."""
    set_indices, _ = expand_list_indices(np.concatenate([left_sizes, right_sizes]))
    shingles = np.concatenate([left, right])
    order = np.argsort(shingles)
    set_indices = set_indices[order]
    columns = np.cumsum(is_run_start(shingles[order])) - 1
    left_counts = np.bincount(columns, set_indices < len(left_sizes))
    on_both_sides = (left_counts > 0) & (left_counts < np.bincount(columns))
    shared_mask = on_both_sides[columns]
    set_indices = set_indices[shared_mask]
    columns = (np.cumsum(on_both_sides) - 1)[columns[shared_mask]]

    intersection_sizes = np.zeros((len(left_sizes), len(right_sizes)), np.int64)
    for start in range(0, on_both_sides.sum(), COLUMNS_AT_ONCE):
        chunk = slice(*np.searchsorted(columns, [start, start + COLUMNS_AT_ONCE]))
        incidence = np.zeros(
            (sum(intersection_sizes.shape), columns[chunk][-1] - start + 1), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += (
            incidence[: len(left_sizes)] @ incidence[len(left_sizes) :].T
        ).astype(np.int64)
    return intersection_sizes
