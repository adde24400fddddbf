"""How closely nodes are tied to marked ones through the groups they share.

A score spreads from the marked nodes: each step a node passes most of its
score on to the nodes it shares groups with, in proportion to how many they
share.  What the members of a group pass on is summed per group first, so the
work grows with the memberships and no pairs of members are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.store import cut_lineage

# Part of its score that a node passes on in a step.
PASSED_ON = 0.85
# Scores are settled once no step changes one by more than this part of it.
SETTLED = 2e-5
# Memberships of one group or node up to which one task sums them.
LARGE_GROUP = 1_000_000
# Steps between two checkpoints.
STEPS = 6


def _with_sum(rows: DataFrame, key: str, value: Column, name: str, large: bool) -> DataFrame:
    """Adds the sum of ``value`` over all rows with the same key; with ``large`` keys of any size are spread."""
    if not large:
        return rows.withColumn(name, F.sum(value).over(Window.partitionBy(key)))
    rows = cut_lineage(rows)
    return rows.join(rows.groupBy(key).agg(F.sum(value).alias(name)), key)


def exposure_scores(members: DataFrame, marked: DataFrame, large_group: int = LARGE_GROUP) -> DataFrame:
    """``(node, is_marked, score)`` for every node of ``marked``.

    ``members`` holds distinct (node, group) pairs, ``marked`` one row (node,
    is_marked) per node.  Scores solve ``score = 0.15 * start + 0.85 *
    received``, where the start is spread evenly over the marked nodes; they
    add up to 1, or are all 0 without a marked node.  A node that shares no
    group keeps its start.
    """
    total = marked.where("is_marked").count()
    start = F.when(F.col("is_marked"), F.lit(1.0 / max(total, 1))).otherwise(0.0)
    nodes = marked.select("node", "is_marked", start.alias("start"))
    sizes = members.groupBy("group").agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0")
    shared = cut_lineage(members.join(sizes, "group").join(nodes.select("node", "start"), "node"))
    ties = shared.groupBy("node").agg(F.sum("others").alias("ties"), F.count(F.lit(1)).alias("groups"))
    largest = ties.agg(F.max("groups")).first()[0], sizes.agg(F.max("others")).first()[0]
    large = max(n or 0 for n in largest) >= large_group
    state = cut_lineage(shared.join(ties, "node").select(
        "node", "group", "start", "ties", F.col("start").alias("score"), F.lit(0.0).alias("before")))
    change = 1.0 if total else 0.0
    while change > SETTLED:
        for _ in range(STEPS):
            passed = F.col("score") / F.col("ties")
            state = _with_sum(state, "group", passed, "of_group", large)
            state = _with_sum(state, "node", F.col("of_group") - passed, "received", large).select(
                "node", "group", "start", "ties",
                ((1 - PASSED_ON) * F.col("start") + PASSED_ON * F.col("received")).alias("score"),
                F.col("score").alias("before"))
        state = cut_lineage(state)
        moved = F.abs(F.col("score") - F.col("before")) / F.col("score")
        change = state.where("score > 0").agg(F.max(moved)).first()[0] or 0.0
    scores = state.groupBy("node").agg(F.first("score").alias("score"))
    return nodes.join(scores, "node", "left").select("node", "is_marked", F.coalesce("score", "start").alias("score"))
