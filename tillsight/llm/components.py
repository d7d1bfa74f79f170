"""Connected components of an edge list, computed by iterative graph contraction in bounded-size partitions."""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.frames import lookup, materialize

EDGES_PER_TASK = 500_000


def find_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its component, given edges ``left``-``right``."""
    root = np.arange(num_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each connected component within a partition to its lowest-ranked node."""
    if not (buffer := [batch for batch in batches if len(batch)]):
        return
    a, b, labels, a_rank, b_rank = (
        column.to_numpy() for column in pa.concat_batches(buffer).columns
    )
    nodes, first_idx, inverse_idx = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(np.concatenate([a_rank, b_rank])[first_idx], kind="stable")
    nodes, (left, right) = nodes[rank_order], np.argsort(rank_order)[
        inverse_idx
    ].reshape(2, -1)
    root = find_roots(left, right, len(nodes))
    min_labels = np.full(len(nodes), labels.max())
    np.minimum.at(min_labels, root[left], labels)
    yield pa.record_batch(
        {"node": nodes, "root": nodes[root], "least": min_labels[root]}
    )


def _propagate_min_labels(upper: DataFrame, lower: DataFrame) -> DataFrame:
    joined_df = lookup(
        lower, upper.selectExpr("node AS root", "least AS inherited"), "root", ["node"]
    )
    return joined_df.selectExpr("node", "root", "least(least, inherited) AS least")


def smallest_reachable(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, least`` for every node, where ``least`` is the minimum edge label in its connected component.

    ``edges_df`` has the non-null long columns ``a``, ``b`` and ``least``; duplicates and self-loops are allowed.
    Each iteration repartitions the edges evenly into tasks of at most ``links_per_task``, and each task contracts
    its edges to one root per component. Roots that share a node form the edges of the next iteration. Roots are
    chosen with a new hash each time, so even a chain shrinks by a constant factor, and no component has to fit
    in a single task.
    """
    levels = []
    for level in itertools.count():
        edges_df = materialize(
            edges_df.groupBy("a", "b").agg(F.min("least").alias("least"))
        )
        if not (num_edges := edges_df.count()):
            break
        rank_cols = [
            F.xxhash64(F.lit(level), endpoint).alias(f"{endpoint}_rank")
            for endpoint in "ab"
        ]
        partitioned_df = edges_df.select("*", *rank_cols).repartition(
            -(-num_edges // links_per_task)
        )
        contracted_df = partitioned_df.mapInArrow(
            _contract_components, "node long, root long, least long"
        )
        # Each node has at most one root per partition, which bounds the size of the collected set.
        nodes_df = materialize(
            contracted_df.groupBy("node").agg(
                F.collect_set("root").alias("roots"),
                F.min("least").alias("least"),
                F.max("least").alias("most"),
            )
        )
        levels.append(nodes_df.selectExpr("node", "array_min(roots) AS root", "least"))
        pending_df = nodes_df.filter("size(roots) > 1 OR least < most")
        edges_df = pending_df.selectExpr(
            "explode(roots) AS a",
            "array_min(roots) AS b",
            "least",
            "size(roots) AS roots",
        )
        edges_df = edges_df.filter("a != b OR roots = 1")
    if not levels:
        return edges_df.selectExpr("a AS node", "least")
    return functools.reduce(_propagate_min_labels, reversed(levels)).select(
        "node", "least"
    )
