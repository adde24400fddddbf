"""Permissive reconstruction: one validity interval per label start.

A start is an INSERT, or an UPDATE that changes the label.  An end is a
DELETE (ending its own label) or a label-changing UPDATE (ending the previous
non-NULL label).  The n-th start of a label in a scope is paired with the n-th
end of that label, over the whole history.

Pairing is done with windows rather than a self-join: each event is expanded
into its start and/or end role keyed by ``(scope, label, ordinal)``, and a
window over that key (a superset of the scope) hands the end's attributes to
the start.  Because every window here is partitioned by the scope or a superset
of it, the whole reconstruction needs a single hash exchange on the scope, which
also removes replayed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import (
    DELETE,
    INSERT,
    SCOPE,
    UPDATE,
    changed_from,
    label_part,
    open_end,
    scope_is_complete,
    surrogate_key,
)
from ledgerline.operators.events import annotate_events, running, scope_window, select_events

INTERVAL_COLUMNS = (
    "label_uid", "label_owner_profile_id", "entity_id", "entity_type", "team",
    "label", "typology_group_raw", "typology", "label_value_started_by",
    "label_value_ended_by", "label_created_at", "label_value_active_from",
    "label_value_active_to", "label_start_event_type", "label_end_event_type",
    "label_start_event_id", "label_end_event_id",
)


def start_and_end_roles(annotated: DataFrame) -> DataFrame:
    """Flag the events that start a label value and those that end one, with the label they end."""
    et = F.col("event_type")
    changed = changed_from("label", "previous_label")
    is_start = (et == INSERT) | ((et == UPDATE) & changed)
    is_end = (et == DELETE) | ((et == UPDATE) & F.col("previous_label").isNotNull() & changed)
    ended_label = F.when(et == UPDATE, F.col("previous_label")).otherwise(F.col("label"))
    return annotated.select("*", is_start.alias("is_start"), is_end.alias("is_end"), ended_label.alias("ended_label"))


def mark_starts_and_ends(annotated: DataFrame) -> DataFrame:
    """Flag start and end events and number them per (scope, label)."""
    return start_and_end_roles(annotated).select(
        "*",
        F.sum(F.col("is_start").cast("bigint")).over(running("label")).alias("start_seq"),
    ).select(
        "*",
        F.sum(F.col("is_end").cast("bigint")).over(running("ended_label")).alias("end_seq"),
    )


def pair_occurrences(marked: DataFrame, *more: str) -> DataFrame:
    """Give each start row the attributes of its paired end (NULL when none).

    NULL labels and scopes with a NULL column never pair, matching plain
    equality on the pairing key.  ``more`` names further columns of the end to
    hand over, each as ``end_<name>``.
    """
    roles = F.array(
        F.struct(F.lit("S").alias("role"), F.col("label").alias("pair_label"),
                 F.col("start_seq").alias("pair_seq"), F.col("is_start").alias("plays")),
        F.struct(F.lit("E").alias("role"), F.col("ended_label").alias("pair_label"),
                 F.col("end_seq").alias("pair_seq"), F.col("is_end").alias("plays")),
    )
    expanded = (
        marked.where(F.col("is_start") | F.col("is_end"))
        .select("*", F.explode(roles).alias("r"))
        .where(F.col("r.plays"))
        .select("*", F.col("r.role").alias("role"), F.col("r.pair_label").alias("pair_label"),
                F.col("r.pair_seq").alias("pair_seq"))
        .drop("r")
    )
    w = scope_window("pair_label", "pair_seq")
    is_end_role = F.col("role") == "E"
    pairable = F.col("label").isNotNull() & scope_is_complete()

    def from_end(c: str):
        return F.when(pairable, F.max(F.when(is_end_role, F.col(c))).over(w))

    return expanded.select(
        "*",
        from_end("created_at").alias("end_created_at"),
        from_end("actor").alias("end_actor"),
        from_end("event_type").alias("end_event_type"),
        from_end("id").alias("end_event_id"),
        *[from_end(c).alias(f"end_{c}") for c in more],
    ).where(F.col("role") == "S")


def intervals_from_pairs(paired: DataFrame, *more: str) -> DataFrame:
    """Shape paired start rows into the intervals table, followed by the columns ``more``."""
    return paired.select(
        surrogate_key(*SCOPE, "label", "id").alias("label_uid"),
        F.col("owner_entity_id").alias("label_owner_profile_id"),
        "entity_id", "entity_type", "team", "label",
        label_part("label", 1).alias("typology_group_raw"),
        label_part("label", 2).alias("typology"),
        F.col("actor").alias("label_value_started_by"),
        F.col("end_actor").alias("label_value_ended_by"),
        F.col("lifecycle_created_at").alias("label_created_at"),
        F.col("created_at").alias("label_value_active_from"),
        F.coalesce(F.col("end_created_at"), open_end()).alias("label_value_active_to"),
        F.col("event_type").alias("label_start_event_type"),
        F.col("end_event_type").alias("label_end_event_type"),
        F.col("id").alias("label_start_event_id"),
        F.col("end_event_id").alias("label_end_event_id"),
        *more,
    )


def label_intervals(log: DataFrame) -> DataFrame:
    """Change log -> permissive intervals (one row per start event)."""
    return intervals_of_events(select_events(log))


def intervals_of_events(events: DataFrame) -> DataFrame:
    """Permissive intervals of selected events."""
    return intervals_from_pairs(pair_occurrences(mark_starts_and_ends(annotate_events(events))))
