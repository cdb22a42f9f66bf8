"""Best-fit bin packing of document pieces into as few training sequences as possible."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stopline.llm.bin_completion import pack_bins
from stopline.sources.workspace import write_table

# Target size of each independently packed group. This gives enough distinct lengths to fill nearly
# every gap, and costs at most one extra sequence in thousands compared with packing globally.
PIECES_PER_GROUP = 20_000
PLACEMENT_SCHEMA = "key long, sequence_id long, offset long"


def pack_pieces(
    pieces: DataFrame, max_tokens: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces`, the output of `tokenize_into_pieces`.

    Each sequence holds at most `max_tokens` tokens, contiguous from offset 0. Sequence ids are
    unique but not consecutive. Only doc_id, piece and length are read; other columns pass through.
    Every row is placed exactly once, including duplicates and rows with a null id. Pieces of equal
    length are placed in id order. Raises ValueError if a length is null, below 1 or above
    `max_tokens`.
    """
    keyed_df = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("key"), struct("*").alias("row")
    )
    keyed_df = write_table(keyed_df)
    lengths_df = keyed_df.select("key", "row.doc_id", "row.piece", "row.length")
    num_pieces, num_valid = lengths_df.agg(
        count("*"), count_if(col("length").between(1, max_tokens))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces are not 1 to {max_tokens} tokens long"
        )
    num_groups = max(1, math.ceil(num_pieces / pieces_per_group))
    placements_df = (
        lengths_df.withColumn("group", pmod(xxhash64("key"), num_groups))
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, num_groups, max_tokens), PLACEMENT_SCHEMA
        )
    )
    return keyed_df.join(placements_df.hint("shuffle_hash"), "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with token_ids and the attention mask's doc_ids and offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate("parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "token_ids"
        ),
    )


def _pack_group(group: pa.Table, num_groups: int, max_tokens: int) -> pa.Table:
    group = group.sort_by([(name, "descending") for name in ("doc_id", "piece", "key")])
    lengths = group["length"].to_pylist()
    group_id = group["group"][0].as_py()
    keys_by_length = defaultdict(list)
    for key, length in zip(group["key"].to_pylist(), lengths):
        keys_by_length[length].append(key)
    placements = []
    for bin_index, bin_lengths in enumerate(pack_bins(lengths, max_tokens)):
        offset = 0
        for length in bin_lengths:
            placements.append(
                (
                    keys_by_length[length].pop(),
                    bin_index * num_groups + group_id,
                    offset,
                )
            )
            offset += length
    return pa.table(list(np.array(placements).T), ["key", "sequence_id", "offset"])
