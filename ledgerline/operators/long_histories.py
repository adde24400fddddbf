"""Reconstruction of histories too long for one task.

Most scopes have a few events, and a window per scope is the cheapest way to
number them.  A scope with very many events, such as an account that a service
relabels all the time, would leave one task with most of the work.  Such scopes
are measured in ranges of their events instead; the results are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import DELETE, INSERT, SCOPE
from ledgerline.operators.events import SCOPE_HASH, event_order, select_events
from ledgerline.operators.permissive import (
    intervals_from_pairs,
    intervals_of_events,
    pair_occurrences,
    start_and_end_roles,
)
from ledgerline.operators.ranges import running_in_ranges
from ledgerline.sources.store import cut_lineage

# Events of one scope up to which one task measures it.
LONG_HISTORY = 1_000_000

SCOPE_KEYS = [SCOPE_HASH, *SCOPE]


def annotate_in_ranges(events: DataFrame) -> DataFrame:
    """The columns of ``annotate_events``, for events of scopes of any length."""
    et = F.col("event_type")
    count = F.lit(1).cast("bigint")
    inserts, deletes = F.when(et == INSERT, count).otherwise(0), F.when(et == DELETE, count).otherwise(0)
    numbered = running_in_ranges(
        events.withColumn("active_delta", inserts - deletes), SCOPE_KEYS, event_order(),
        sums={"event_sequence": count, "lifecycle_number": inserts, "active_after": F.col("active_delta"),
              "deletes_before": deletes},
        previous={"previous_label": "label"}).withColumn("deletes_before", F.col("deletes_before") - deletes)
    starts = F.when((et == INSERT) | (F.col("event_sequence") == 1), F.struct(F.col("created_at").alias("t")))
    return running_in_ranges(numbered, SCOPE_KEYS, event_order(), sums={}, latest={"started": starts}).withColumn(
        "lifecycle_created_at", F.col("started.t")).drop("started")


def number_roles_in_ranges(flagged: DataFrame) -> DataFrame:
    """Numbers the starts and the ends of each label, for scopes of any length."""
    for name, label, plays in (("start_seq", "label", "is_start"), ("end_seq", "ended_label", "is_end")):
        flagged = running_in_ranges(flagged, [*SCOPE_KEYS, label], event_order(),
                                    sums={name: F.col(plays).cast("bigint")})
    return flagged


def label_intervals_of_any_length(log: DataFrame, long_history: int = LONG_HISTORY) -> DataFrame:
    """``label_intervals`` that spreads scopes of more than ``long_history`` events over many tasks."""
    events = select_events(log)
    # At most one scope per ``long_history`` events.
    long = cut_lineage(events.groupBy(*SCOPE_KEYS).count().where(F.col("count") > long_history).select(*SCOPE_KEYS))
    if long.isEmpty():
        return intervals_of_events(events)
    same = [events[k].eqNullSafe(long[k]) for k in SCOPE_KEYS]
    marked = number_roles_in_ranges(start_and_end_roles(annotate_in_ranges(events.join(long, same, "left_semi"))))
    return intervals_of_events(events.join(long, same, "left_anti")).unionByName(
        intervals_from_pairs(pair_occurrences(marked)))
