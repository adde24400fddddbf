"""Networks of nodes that share groups, such as profiles named in the same cases.

A group connects each of its nodes to the smallest one, so it contributes as
many edges as it has nodes and no pairs within it are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components


def component_labels(edges: DataFrame, node: str, group: str) -> DataFrame:
    """``(node, component)`` where component is the smallest node id connected to it.

    ``edges`` holds (node, group) pairs; two nodes are connected when they
    share a group, transitively.
    """
    pairs = edges.select(node, group).where(F.col(node).isNotNull() & F.col(group).isNotNull())
    stars = pairs.join(pairs.groupBy(group).agg(F.min(node).alias("_least")), group)
    components = connected_components(stars, node, "_least").withColumnRenamed("node", node)
    return pairs.select(node).distinct().join(components, node, "left").select(
        node, F.coalesce("component", node).alias("component"))


def networks(edges: DataFrame, node: str, group: str) -> DataFrame:
    """Per node: its component id, the component's node count and distinct group count."""
    labels = component_labels(edges, node, group)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("network_size"))
    groups = edges.where(F.col(group).isNotNull()).select(node, group).distinct() \
        .join(labels, node).groupBy("component", group).agg(F.lit(1).alias("_one")) \
        .groupBy("component").agg(F.count(F.lit(1)).alias("case_count"))
    return labels.join(sizes, "component").join(groups, "component").select(
        node, F.col("component").alias("network_id"), "network_size", "case_count")
