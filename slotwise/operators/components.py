"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
task finds the local components of its range partition and labels each with the node that has the
smallest hash. Local components that share a node form the edges of the next, smaller graph.
Reseeding the hash in each iteration shrinks any graph by a constant factor, so even long paths
converge in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slotwise.operators.joins import join_summary
from slotwise.session import register_pickle_by_value
from slotwise.sources.scratch import interim_tables, stage

register_pickle_by_value(__name__)

EDGES_PER_TASK = 500_000

# A task merges this many Arrow batches of edges at a time, which bounds its memory.
_BATCHES_PER_MERGE = 200


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component`` for undirected bigint edges ``src`` - ``dst``.

    A component is labeled with one of its node IDs. Use a self-loop to include an isolated node.
    Each iteration splits the remaining edges into range partitions of ``edges_per_task``; larger
    partitions need fewer iterations.
    """
    with interim_tables(edges.sparkSession) as materialize:
        contractions = []
        edges = materialize(edges)
        while True:
            num_partitions = edges.count() // edges_per_task + 1
            local_labels = materialize(
                _merge_edges_by_range(edges, num_partitions, seed=len(contractions))
            )
            labels = local_labels.groupBy("node").agg(
                expr("min(piece) component"), expr("count(*) n")
            )
            if labels.filter("n > 1").isEmpty():
                contractions.append(
                    local_labels.withColumnRenamed("piece", "component")
                )
                break
            contractions.append(labels.drop("n"))
            shared = join_summary(local_labels, labels.filter("n > 1"), ["node"])
            next_edges = shared.filter("piece <> component").selectExpr(
                "piece src", "component dst"
            )
            edges = materialize(next_edges.distinct())

        components = contractions.pop()
        for contraction in reversed(contractions):
            label_map = components.selectExpr(
                "node AS component", "component AS merged_into"
            )
            components = join_summary(
                contraction, label_map, ["component"], "left"
            ).selectExpr("node", "coalesce(merged_into, component) AS component")
        return stage(components)


def _merge_edges_by_range(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Return each ``node`` and its local component (``piece``) per partition that contains it."""
    symmetric = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    # Range partitioning on both endpoints colocates a node's edges but splits high-degree nodes.
    partitioned = (
        symmetric.repartitionByRange(num_partitions, "src", "dst")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    hashed = partitioned.selectExpr(
        "src", "dst", f"xxhash64(src, {seed})", f"xxhash64(dst, {seed})"
    )
    return hashed.mapInArrow(_merge_edges, "node bigint, piece bigint")


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while buffered := list(islice(batches, _BATCHES_PER_MERGE)):
        src, dst, src_hash, dst_hash = pa.Table.from_batches(buffered).columns
        nodes, first_idx, endpoints = np.unique(
            np.r_[src, dst], return_index=True, return_inverse=True
        )
        # Index nodes in hash order so the node with the smallest hash labels its local component.
        hash_order = np.argsort(np.r_[src_hash, dst_hash][first_idx])
        left, right = np.argsort(hash_order)[endpoints].reshape(2, -1)
        roots = label_components(left, right, len(nodes))
        yield pa.record_batch(
            {"node": nodes[hash_order], "piece": nodes[hash_order][roots]}
        )


def label_components(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node index below ``num_nodes`` with the smallest index in its component."""
    roots = np.arange(num_nodes)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
