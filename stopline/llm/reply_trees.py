"""Select the best branches of reply trees using pointer doubling over self-joins.

Iteration k joins each sufficiently deep message to its ancestor 2^k levels up. A thread of a
thousand replies takes ten iterations, short threads drop out early, and no row stores a full path.
This yields each leaf's depth and score. The same jumps are then replayed from only the selected
leaves to reconstruct their paths. Message text is left out until the final join.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    nanvl,
    nullif,
    struct,
)

from stopline.operators.hints import is_broadcastable
from stopline.sources.workspace import Stage, scratch_tables, write_table

MESSAGE_KEY = ["conv_id", "message_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to messages that each reply to the previous one.

    Every row becomes a message. Ties on turn are broken by role and text, and null turns sort
    last.
    """
    window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    row_number = F.row_number().over(window)
    return turns.select(
        "conv_id",
        row_number.alias("message_id"),
        nullif(row_number - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def select_best_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top `max_branches` root-to-leaf paths (None: all).

    `messages` has conv_id, message_id, parent_id, role, text and score. Paths are ranked by mean
    score and length, both descending, then by leaf id. Returns conv_id, branch (1-based),
    path_score, place (0 at the root), message_id, role and text.

    Null scores count as 0. A message whose parent is null or missing is a root. Rows with the same
    key are deduplicated, keeping the highest score. Rows with a null conv_id or message_id, and
    replies that form a cycle, are unreachable from any root and are dropped. `messages` is read
    twice, so its ids must be deterministic.
    """
    with scratch_tables(messages.sparkSession, "reply-trees") as stage:
        nodes = stage(_deduplicate_messages(messages))
        jumps, totals = _run_pointer_doubling(_build_parent_links(nodes), stage)
        paths = stage(_select_top_leaves(nodes, totals, max_branches))
        for level, jump in enumerate(jumps):
            ancestors = paths.filter(col("place") >= 2**level).join(jump, MESSAGE_KEY)
            ancestors = ancestors.withColumns(
                {"message_id": col("ancestor"), "place": col("place") - 2**level}
            )
            paths = paths.union(stage(ancestors.select(*paths.columns)))
        paths = write_table(paths)
    hinted_paths = broadcast(paths) if is_broadcastable(paths.count()) else paths
    path_messages = _deduplicate_messages(messages, "role", "text").join(
        hinted_paths, MESSAGE_KEY
    )
    return path_messages.select(*paths.columns, "role", "text")


def _deduplicate_messages(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep the highest-scoring row per message, breaking ties by parent_id, then `extra_cols`."""
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    record = struct(score.alias("score"), "parent_id", *extra_cols)
    deduped_df = (
        messages.dropna(subset=MESSAGE_KEY)
        .groupBy(*MESSAGE_KEY)
        .agg(F.max(record).alias("best"))
    )
    return deduped_df.select(*MESSAGE_KEY, "best.*")


def _build_parent_links(messages: DataFrame) -> DataFrame:
    """Return each message as a path of length 1, with its parent as `ancestor` if it exists."""
    parents = messages.select("conv_id", "message_id", "message_id")
    links = messages.join(
        parents.toDF("conv_id", "parent_id", "ancestor"),
        ["conv_id", "parent_id"],
        "left",
    )
    return links.select(
        *MESSAGE_KEY, "ancestor", lit(1).cast("long").alias("length"), "score"
    )


def _run_pointer_doubling(
    links: DataFrame, stage: Stage
) -> tuple[list[DataFrame], DataFrame]:
    """Return the jump tables and the length and total score of each message's path to its root.

    Jump table k holds the messages that have an ancestor 2^k levels up. A path is resolved once its
    ancestor is null. Iteration stops when all paths are resolved, or when an iteration resolves
    none, which means only cycles remain.
    """
    paths = stage(links)
    jumps = []
    resolved = []
    prev_num_unresolved = None
    while True:
        resolved.append(paths.filter(col("ancestor").isNull()))
        totals = reduce(DataFrame.union, resolved)
        jump = paths.dropna(subset="ancestor")
        if (num_unresolved := jump.count()) in (0, prev_num_unresolved):
            return jumps, totals
        ancestors = totals.union(jump).toDF(
            "conv_id", "ancestor", "beyond", "more", "more_score"
        )
        descendants = broadcast(jump) if is_broadcastable(num_unresolved) else jump
        extended_paths = ancestors.join(descendants, ["conv_id", "ancestor"]).select(
            *MESSAGE_KEY,
            col("beyond").alias("ancestor"),
            (col("length") + col("more")).alias("length"),
            (col("score") + col("more_score")).alias("score"),
        )
        jumps.append(jump)
        paths = stage(extended_paths)
        prev_num_unresolved = num_unresolved


def _select_top_leaves(
    messages: DataFrame, totals: DataFrame, max_branches: int | None
) -> DataFrame:
    parent_keys = (
        messages.select("conv_id", "parent_id").dropna().distinct().toDF(*MESSAGE_KEY)
    )
    leaves = totals.filter(col("ancestor").isNull()).join(
        parent_keys, MESSAGE_KEY, "left_anti"
    )
    mean_score = col("score") / col("length")
    window = Window.partitionBy("conv_id").orderBy(
        mean_score.desc(), desc("length"), "message_id"
    )
    ranked_df = leaves.select(
        "conv_id",
        F.row_number().over(window).alias("branch"),
        mean_score.alias("path_score"),
        (col("length") - 1).alias("place"),
        "message_id",
    )
    return (
        ranked_df
        if max_branches is None
        else ranked_df.filter(col("branch") <= max_branches)
    )
