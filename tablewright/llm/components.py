"""Distributed connected components for edge lists of any size, robust to high-degree nodes."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import build_group_lookup
from tablewright.sources.scratch import materialize

_EDGE_SCHEMA = "node long, parent long"
_BATCHES_PER_CONTRACTION = 100


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-root ``node`` with its ``component``, identified by its minimum node id.

    ``edge_list`` has two integer columns. On each iteration, every node with a lower-id neighbour
    takes the smallest as its parent and shortcuts to its grandparent, and its other edges move to
    the parents (Liu and Tarjan, 2019). Minima are partially aggregated before the shuffle, so
    high-degree nodes do not cause skew.
    """
    while True:
        edges = edge_list.toDF("node", "parent").selectExpr(
            "bigint(node)", "bigint(parent)"
        )
        edges = materialize(edges.mapInArrow(_contract_edges, _EDGE_SCHEMA))
        endpoints = edges.union(edges.select("parent", F.lit(None)))
        has_children = F.count("*") > F.count("parent")
        parents = build_group_lookup(
            endpoints,
            ["node"],
            F.min("parent").alias("component"),
            (has_children | (F.min("parent") < F.max("parent"))).alias("unsettled"),
        ).filter(F.col("component").isNotNull())
        if parents.filter("unsettled").isEmpty():
            return parents.drop("unsettled")
        grandparents = parents.select(
            F.col("node").alias("parent"), F.col("component").alias("above")
        )
        is_parent_edge = F.col("parent") == F.col("component")
        edge_list = (
            edges.join(parents, "node")
            .join(grandparents, "parent", "left")
            .select(
                F.when(is_parent_edge, F.col("node")).otherwise(F.col("component")),
                F.coalesce("above", "parent"),
            )
        )


def min_reachable_nodes(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable node id for each node in ``range(n_nodes)``."""
    labels = np.arange(n_nodes)
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into one star per component, in bounded groups of batches."""
    for group in batched(batches, _BATCHES_PER_CONTRACTION):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(group).columns]
        )
        nodes, local_ids = np.unique(endpoints, return_inverse=True)
        roots = nodes[min_reachable_nodes(len(nodes), *local_ids)]
        yield pa.record_batch({"node": nodes, "parent": roots}).filter(nodes != roots)
