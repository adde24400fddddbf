"""Connected components of an edge list by alternating star contraction.

Each round rewires every edge towards the smallest node its endpoints know of:
first each node's larger neighbours, then its smaller ones.  Components become
stars around their smallest node in logarithmically many rounds, and the loop
ends when a round changes nothing.  A round is two grouped minima and two
equi-joins, which adaptive execution splits where one node has very many
neighbours.  Only an edge count and checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.store import cut_lineage


def _directed(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Each edge once, from its larger node ``hi`` to its smaller node ``lo``."""
    return edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()


def _towards_minimum(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("peer")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("peer")))
    lowest = both.groupBy("node").agg(F.least(F.min("peer"), F.first("node")).alias("low"))
    larger = both.join(lowest, "node").where(F.col("peer") > F.col("node")).select(
        F.col("peer").alias("hi"), F.col("low").alias("lo")).distinct()
    lowest = larger.groupBy("hi").agg(F.min("lo").alias("low"))
    return _directed(
        larger.join(lowest, "hi").select(
            F.explode(F.array("hi", "lo")).alias("node"), "low"), "node", "low")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``(node, component)`` for every node with an edge to another node.

    ``component`` is the smallest node reachable.  NULL endpoints and self
    loops are ignored, so isolated nodes have no row.
    """
    edges = cut_lineage(_directed(edges.select(a, b), a, b))
    state = _state(edges)
    while state[0]:
        edges = cut_lineage(_towards_minimum(edges))
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("lo").alias("node")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
