"""Connected components of records that share keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.operators.forest import Forest
from wagelake.operators.joins import lookup_join
from wagelake.operators.skew import settled
from wagelake.scratch import Scratch, materialize


def link_to_min_node(members: DataFrame) -> DataFrame:
    """Build edges connecting all ``node`` values that share a ``key``, one per member rather than per pair.

    Each member is linked to its key's minimum node, so ``high > low`` on every edge.
    """
    node_ranges = members.groupBy("key").agg(
        F.min("node").alias("low"), F.max("node").alias("greatest")
    )
    shared_keys = settled(
        node_ranges.filter(F.col("low") < F.col("greatest")).drop("greatest")
    )
    linked_df = lookup_join(members, shared_keys, "key", "inner").filter(
        F.col("node") > F.col("low")
    )
    return linked_df.select(F.col("node").alias("high"), "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges directed from ``high`` to ``low``.

    The label is the component's minimum node. Each iteration hooks every node to its smallest lower
    neighbour and contracts the resulting trees (based on Shiloach and Vishkin, 1982). The graph
    shrinks by at least half every two iterations, and no adjacency lists are collected.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, metrics = scratch.keep_and_measure(edges, edges=F.count("*"))
        labels = None
        while labels is None or metrics["edges"]:
            endpoints = edges.select(
                F.col("high").alias("node"), F.col("low").alias("parent")
            )
            endpoints = endpoints.unionByName(
                edges.select(F.col("low").alias("node")), True
            )
            parents = endpoints.groupBy("node").agg(F.min("parent").alias("parent"))
            roots = Forest(parents, scratch).roots().select("node", "root")

            if labels is None:
                labels = roots.withColumnRenamed("root", "component")
            else:
                labels = scratch.keep(_relabel(labels, "component", roots))
            contracted_edges = _relabel(_relabel(edges, "high", roots), "low", roots)
            remaining_edges = contracted_edges.filter(
                F.col("high") != F.col("low")
            ).select(
                F.greatest("high", "low").alias("high"),
                F.least("high", "low").alias("low"),
            )
            edges, metrics = scratch.keep_and_measure(
                remaining_edges.distinct(), edges=F.count("*")
            )
        return materialize(labels)


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, roots.withColumnRenamed("node", column), column)
    return joined_df.withColumn(column, F.coalesce("root", column)).drop("root")
