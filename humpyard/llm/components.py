"""Cluster near duplicates as connected components over equivalence classes of identical rows."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from humpyard.operators.combine import join_null_safe, join_salted
from humpyard.operators.graph import connected_components
from humpyard.scratch import Scratch

_BATCHES_PER_FOREST = 100


def assign_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add the ``root`` node and ``component_id`` of each node's connected component.

    ``nodes_df`` has one row per class of identical rows, with a unique long ``node`` and the
    ``first_id`` of those rows. ``edges_df`` has two columns of nodes. ``component_id`` is the
    smallest ``first_id`` in the component. Each task first reduces its edges to a spanning forest,
    so dense clusters enter the distributed algorithm as star graphs.
    """
    rebalanced_df = edges_df.toDF("node", "root").hint("rebalance")
    roots_df = connected_components(
        rebalanced_df.mapInArrow(_build_spanning_forests, "node long, root long")
    )
    rooted_df = join_null_safe(nodes_df, roots_df, ["node"], "root").withColumn(
        "root", coalesce("root", "node")
    )
    rooted_df = Scratch(nodes_df.sparkSession).keep(rooted_df)
    component_ids_df = rooted_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_salted(
        rooted_df, component_ids_df, ["root"], "component_id", spread_by="node"
    )


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into a union-find forest.

    ``roots[i]`` is the smallest index connected to ``i``.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_FOREST):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batch_group).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_edges(roots, *np.split(node_indices, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
