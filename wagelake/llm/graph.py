"""Connected components of the near-duplicate graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.operators.components import connected_components
from wagelake.operators.joins import lookup_join
from wagelake.scratch import materialize

LINK_SCHEMA = "high long, low long"
LINKS_PER_TASK = 1_000_000


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same components, linking each node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def with_component_id(
    members: DataFrame, links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add ``component_id`` to materialized rows of ``id`` and ``node``, given the ``links`` between nodes.

    A node is the minimum id among a row's exact duplicates, or null if the row has no id. Duplicates are excluded
    from the graph and get their node's component through a single join, so they add no cost to the graph search.
    Extra edges are added only when rows with the same id have different nodes, to merge those components.
    """
    node_ranges = members.groupBy("id").agg(
        F.min("node").alias("low"), F.max("node").alias("high")
    )
    multi_node_ids = materialize(
        node_ranges.filter(F.col("low") < F.col("high")).select("id", "low")
    )
    same_id_links = lookup_join(members, multi_node_ids, "id", "inner").filter(
        F.col("node") > F.col("low")
    )
    links = links.unionByName(
        same_id_links.select(F.col("node").alias("high"), "low").distinct()
    )
    labelled = lookup_join(
        members, components(materialize(links), links_per_task), "node"
    )
    return labelled.select(
        *members.columns, F.coalesce("component", "node").alias("component_id")
    )


def components(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Label each node of the materialized ``(high, low)`` edges with its minimum reachable node as ``component``.

    A component's minimum node may be absent from the result. Edges are repartitioned evenly across tasks,
    each of which contracts at most about ``links_per_task`` of them. Components that still span
    multiple partitions are merged by distributed hooking and pointer jumping.
    """
    num_partitions = max(1, -(-links.count() // links_per_task))
    contracted = (
        links.select("high", "low")
        .repartition(num_partitions)
        .mapInArrow(_contract_edges, LINK_SCHEMA)
    )
    if num_partitions > 1:
        return connected_components(contracted)
    return materialize(
        contracted.select(F.col("high").alias("node"), F.col("low").alias("component"))
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        links = pa.concat_batches(partition_batches)
        high, low = build_spanning_forest(
            links["high"].to_numpy(), links["low"].to_numpy()
        )
        yield pa.record_batch({"high": high, "low": low})
