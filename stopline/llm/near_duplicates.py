"""Near-duplicate detection with SuperMinHash signatures, LSH banding, verification and union-find.

1. Documents with identical shingle sets are linked up front, and only one representative continues
   to the next step.
2. The smallest id in each LSH bucket is its leader. Each document is verified against the leader
   it shares the most buckets with. This takes linear time and groups any number of near-duplicates.
3. For buckets that still contain multiple groups, `borderline` finds all edges between them exactly.

As a result, bucket sizes are never capped and no pair that shares a bucket is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    first,
    row_number,
    size,
    struct,
)

from stopline.llm.arrays import sizes_to_offsets, to_binary_array, to_list_array
from stopline.llm.borderline import find_cross_group_edges
from stopline.llm.components import connected_components
from stopline.llm.superminhash import (
    compute_band_keys,
    compute_set_digests,
    compute_shingle_sets,
    compute_signatures,
)
from stopline.llm.texts import select_id_and_text
from stopline.llm.words import LOWER_CASE_TABLE, Words, slice_text_batches
from stopline.operators.hints import with_join_hint
from stopline.sources.workspace import Stage, scratch_tables, write_table


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their word shingles is at least
    `min_percent`. A pair exactly at the threshold shares no band with probability at most
    `miss_chance`, and more similar pairs are missed far less often. `band_rows` trades signature
    length against false-positive candidates.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 100"
            )

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to keep the false-negative rate within `miss_chance`."""
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns doc_id, n_shingles, component_id (the smallest id in the connected component) and kept.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a
    single shingle. Null or blank text matches nothing. A row with a null id also matches nothing;
    it is kept and has a null component_id. Rows that share an id are treated as versions of one
    document: each gets an output row, and matches from all versions count.
    """
    with scratch_tables(docs.sparkSession, "near-duplicates") as stage:
        sketches = stage(_compute_sketches(docs, config))
        valid_sketches = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        distinct_sketches = stage(
            valid_sketches.groupBy("digest").agg(
                F.min("doc_id").alias("node"),
                first("buckets").alias("buckets"),
                (count("*") > 1).alias("is_copied"),
            )
        )
        duplicate_digests = with_join_hint(
            distinct_sketches.filter("is_copied").select("digest", "node")
        )
        exact_match_edges = valid_sketches.join(duplicate_digests, "digest").select(
            "doc_id", "node"
        )
        members = stage(_find_bucket_members(distinct_sketches, stage))
        shingle_sets, leader_sets = _deduplicate_shingle_sets(
            stage(_compute_candidate_shingle_sets(docs, members, config)), stage
        )
        groups = connected_components(
            _link_members_to_leaders(members, shingle_sets, leader_sets, config, stage)
        )
        cross_group_edges = find_cross_group_edges(
            members, shingle_sets, groups, config.min_percent, stage
        )
        roots = connected_components(
            groups.union(cross_group_edges).union(exact_match_edges)
        ).toDF("doc_id", "root")
        assignments = sketches.join(with_join_hint(roots), "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("root", "doc_id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
        return write_table(assignments)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, plus all rows with a null id.

    If multiple rows share an id, keep the one whose text sorts first.
    """
    groups = find_near_duplicate_groups(docs, config)
    dropped_ids = with_join_hint(groups.filter(~col("kept")).select("doc_id"))
    kept_rows = docs.select("doc_id", struct("*").alias("row")).join(
        dropped_ids, "doc_id", "left_anti"
    )
    id_counts = groups.dropna(subset="doc_id").groupBy("doc_id").count()
    duplicate_ids = id_counts.filter(col("count") > 1).select("doc_id")
    if duplicate_ids.isEmpty():
        return kept_rows.select("row.*")
    duplicate_ids = with_join_hint(duplicate_ids)
    version = row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    ranked_versions = kept_rows.join(duplicate_ids, "doc_id", "left_semi").withColumn(
        "version", version
    )
    first_versions = ranked_versions.filter(col("version") == 1).drop("version")
    return (
        kept_rows.join(duplicate_ids, "doc_id", "left_anti")
        .union(first_versions)
        .select("row.*")
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the size, digest and LSH buckets of each row's shingle set."""
    shingle_words = config.shingle_words
    num_bands = config.bands
    signature_length = config.bands * config.band_rows

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, sizes = compute_shingle_sets(
                Words(batch["text"], LOWER_CASE_TABLE), shingle_words
            )
            band_keys = compute_band_keys(
                compute_signatures(shingles, sizes, signature_length), num_bands
            )
            row_offsets = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": to_binary_array(
                        compute_set_digests(shingles, sizes).ravel(), 2 * row_offsets
                    ),
                    "buckets": to_list_array(
                        band_keys.ravel().view(np.int64), num_bands * row_offsets
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return select_id_and_text(docs).mapInArrow(sketch_batches, schema)


def _find_bucket_members(distinct_sketches: DataFrame, stage: Stage) -> DataFrame:
    """Return (bucket, node, leader) rows for buckets that contain more than one shingle set.

    The leaders are staged as a separate table so Spark can split the skewed join partitions of
    large buckets.
    """
    members = distinct_sketches.select("node", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    leaders = stage(buckets.filter(col("n") > 1).drop("n"))
    return members.join(with_join_hint(leaders), "bucket")


def _compute_candidate_shingle_sets(
    docs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute full shingle sets only for the documents that share a bucket."""
    shingle_words = config.shingle_words

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, sizes = compute_shingle_sets(
                Words(batch["text"], LOWER_CASE_TABLE), shingle_words
            )
            shingle_sets = to_list_array(
                shingles.view(np.int64), sizes_to_offsets(sizes)
            )
            yield pa.record_batch({"node": batch["doc_id"], "shingles": shingle_sets})

    candidate_ids = with_join_hint(
        members.select(col("node").alias("doc_id")).distinct()
    )
    candidates = select_id_and_text(docs).join(candidate_ids, "doc_id", "left_semi")
    return candidates.mapInArrow(shingle_batches, "node long, shingles array<long>")


def _deduplicate_shingle_sets(
    shingle_sets: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return each node's distinct shingle sets, and one set per node to use when it is a leader.

    Using one set per leader prevents join fan-out when a leader has many rows. The choice of set
    does not affect the result, because the cross-group search finds the edges of the other sets.
    """
    num_rows, num_nodes = shingle_sets.agg(count("*"), count_distinct("node")).first()
    if num_rows == num_nodes:
        return shingle_sets, shingle_sets
    distinct_sets = stage(shingle_sets.distinct())
    return distinct_sets, stage(distinct_sets.dropDuplicates(["node"]))


def _link_members_to_leaders(
    members: DataFrame,
    shingle_sets: DataFrame,
    leader_sets: DataFrame,
    config: SimilarityConfig,
    stage: Stage,
) -> DataFrame:
    """Link each member to its most frequent leader if their sets meet the Jaccard threshold."""
    collision_counts = (
        members.filter(col("node") != col("leader")).groupBy("node", "leader").count()
    )
    top_leader = F.min(struct(-col("count"), "leader"))["leader"].alias("leader")
    pairs = stage(collision_counts.groupBy("node").agg(top_leader))
    pairs = shingle_sets.join(with_join_hint(pairs), "node").join(
        leader_sets.toDF("leader", "leading"), "leader"
    )
    intersection_size = size(array_intersect("shingles", "leading")).cast("long")
    total_size = size("shingles").cast("long") + size("leading")
    min_percent = config.min_percent
    return pairs.filter(
        (100 + min_percent) * intersection_size >= min_percent * total_size
    ).select("node", "leader")
