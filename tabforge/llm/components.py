"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

Each iteration assigns the nodes new pseudo-random ranks and merges each node into the lowest-ranked node
reachable through the edges in its partition. This removes a constant fraction of the nodes on average,
so even a long chain takes a logarithmic number of iterations. Edges are partitioned by both endpoints,
so high-degree nodes do not cause skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from tabforge.llm.arrays import splitmix64
from tabforge.llm.columns import materialize_and_coalesce
from tabforge.runtime import materialize


def connected_components(
    edges_df: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in ``edges_df``, which has two non-null bigint columns.

    Each component is identified by an arbitrary one of its nodes. Every iteration is materialized, and
    each task holds at most about ``links_per_task`` edges in memory at a time.
    """
    edges_df, num_edges = materialize_and_coalesce(
        edges_df.toDF("low", "high").distinct(), links_per_task
    )
    label_dfs = []
    while num_edges or not label_dfs:
        contract_fn = partial(
            _contract_edges, seed=len(label_dfs), limit=links_per_task
        )
        candidates_df = edges_df.mapInArrow(
            contract_fn, "node bigint, component bigint, rank bigint"
        )
        if num_edges <= links_per_task:
            # All remaining edges fit in one task, so each node has a single candidate label, which is final.
            label_dfs.append(materialize(candidates_df.drop("rank")))
            break
        label_dfs.append(
            materialize(
                candidates_df.groupBy("node").agg(
                    min_by("component", "rank").alias("component")
                )
            )
        )
        relabeled_df = _relabel_nodes(
            _relabel_nodes(edges_df, "low", label_dfs[-1]), "high", label_dfs[-1]
        ).filter("low != high")
        canonical_df = relabeled_df.selectExpr(
            "least(low, high) AS low", "greatest(low, high) AS high"
        )
        edges_df, num_edges = materialize_and_coalesce(
            canonical_df.distinct(), links_per_task
        )
    labels_df = label_dfs.pop()
    for step_labels_df in reversed(label_dfs):
        labels_df = materialize(_relabel_nodes(step_labels_df, "component", labels_df))
    return labels_df


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their labels. Adaptive query execution handles skewed join keys."""
    joined_df = df.join(labels_df.toDF(column, "label"), column, "left")
    return joined_df.withColumn(column, coalesce("label", column)).select(*df.columns)


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int, limit: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_buffered = [], 0
    for batch in batches:
        edge_buffer.append(
            np.column_stack([column.to_numpy() for column in batch.columns])
        )
        num_buffered += batch.num_rows
        if num_buffered >= limit:
            yield _find_local_components(np.concatenate(edge_buffer), seed)
            edge_buffer, num_buffered = [], 0
    if num_buffered:
        yield _find_local_components(np.concatenate(edge_buffer), seed)


def _find_local_components(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node reachable through ``edges``, using union-find."""
    endpoints = edges.ravel()
    ranks, first_indices, node_indices = np.unique(
        splitmix64(splitmix64(endpoints) + seed).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(ranks))
    left = node_indices[0::2]
    right = node_indices[1::2]
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return pa.record_batch(
        {"node": nodes, "component": nodes[parent], "rank": ranks[parent]}
    )
