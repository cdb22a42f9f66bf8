"""Connected components using union-find within tasks and star contraction across tasks.

The contraction is the alternating large-star and small-star method of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which needs a polylogarithmic number of passes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from stopline.sources.workspace import Stage, scratch_tables, write_table

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) rows, where root is the smallest node in the node's component.

    `edges` has two columns of the same sortable type. Edge direction, duplicate edges, self-loops
    and edges with a null endpoint are ignored. Nodes that are their own root are omitted. No task
    holds much more than `edges_per_task` edges in memory, and the result does not depend on that
    setting.
    """
    valid_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    oriented_edges = valid_edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    with scratch_tables(edges.sparkSession, "components") as stage:
        current_edges = stage(oriented_edges)
        while current_edges.count() > edges_per_task:
            if _has_converged(current_edges):
                return write_table(current_edges)
            current_edges = stage(_large_star(current_edges, stage))
            current_edges = stage(
                _contract_local_components(
                    _small_star(current_edges, stage), edges_per_task
                ).distinct()
            )
        return write_table(
            _contract_local_components(current_edges.coalesce(1), edges_per_task)
        )


def union_find(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node, given the undirected edges (src, dst)."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _contract_local_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Replace each chunk of edges within a partition with one star graph per component."""

    def contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.Table.from_batches(batches).columns
        nodes = pc.unique(
            pa.chunked_array([*endpoints[0].chunks, *endpoints[1].chunks])
        ).sort()
        roots = union_find(
            len(nodes), *(pc.index_in(column, nodes).to_numpy() for column in endpoints)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges > edges_per_task:
                yield contract_to_stars(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield contract_to_stars(buffer)

    return edges.mapInArrow(contract_partition, edges.schema)


def _large_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors.

    The minimums are staged as a separate table so Spark can split the skewed join partitions of
    high-degree nodes.
    """
    min_neighbors = stage(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    )
    return edges.join(min_neighbors, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = stage(edges.groupBy("node").agg(F.min("root").alias("least")))
    other_neighbors = edges.join(min_neighbors, "node").filter(
        col("root") != col("least")
    )
    return min_neighbors.union(other_neighbors.select("root", "least")).toDF(
        "node", "root"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints = edges.select(col("node").alias("end"), lit(1).alias("is_node")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_node").alias("is_node"), count("*").alias("uses")
    )
    return degrees.filter((col("is_node") == 1) & (col("uses") > 1)).isEmpty()
