"""Strict reconstruction: exact intervals only where the history allows them.

Each scope is classified (see ``events.add_status``) and takes one path:

* single active label: lifecycles are numbered by the running INSERT count;
  no-op UPDATEs are dropped and each kept event ends at the next kept event of
  its lifecycle (a DELETE closes whatever is active);
* left-censored (UPDATE-first, no INSERT): the first event, later
  label-changing UPDATEs and the first DELETE are kept; lifecycle 0;
* parallel labels without UPDATEs: every INSERT is a lifecycle and pairs with
  the DELETE of the same label and ordinal.

All three paths are evaluated in one pass of scope-partitioned windows over
the same events, so no union or extra exchange is needed; ambiguous and other
incomplete scopes produce one placeholder row each instead.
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
    open_end,
    surrogate_key,
)
from ledgerline.operators.events import (
    EXACT_PARALLEL_NO_UPDATE,
    EXACT_SINGLE_ACTIVE_LABEL,
    LEFT_CENSORED_UPDATE_START,
    SCOPE_HASH,
    ordered_window,
    running,
    scope_window,
)

STRICT_INTERVAL_COLUMNS = (
    "label_lifecycle_key", "label_value_interval_key", "owner_entity_id",
    "owner_entity_type", "entity_id", "entity_type", "team", "label",
    "lifecycle_number", "interval_started_by", "interval_start_actor_type",
    "interval_start_event_type", "interval_start_event_id",
    "label_value_active_from", "label_value_active_to", "reconstruction_status",
)

UNRESOLVED_ATTRIBUTION = "LABEL_HISTORY_UNRESOLVED"


def kept_events(status_events: DataFrame) -> DataFrame:
    """Events that start or end a strict interval, tagged with their path.

    Unresolved scopes keep their first event only, as the carrier of their
    placeholder row, so intervals and placeholders come out of one pass.
    """
    et = F.col("event_type")
    status = F.col("reconstruction_status")
    changed = changed_from("label", "previous_label")
    path = (
        F.when(status == EXACT_SINGLE_ACTIVE_LABEL, F.lit("single"))
        .when(F.col("is_left_censored"), F.lit("censored"))
        .when(status == EXACT_PARALLEL_NO_UPDATE, F.lit("parallel"))
        .otherwise(F.lit("unresolved"))
    )
    keep = (
        F.when(F.col("path") == "single",
               et.isin(INSERT, DELETE) | ((et == UPDATE) & changed))
        .when(F.col("path") == "censored",
              (F.col("deletes_before") == 0)
              & ((et == DELETE)
                 | ((et == UPDATE) & ((F.col("event_sequence") == 1) | changed))))
        .when(F.col("path") == "parallel", et.isin(INSERT, DELETE))
        .otherwise(F.col("event_sequence") == 1)
    )
    needed = [SCOPE_HASH, "id", *SCOPE, "label", "event_type", "actor", "actor_type", "created_at", "event_sequence",
              "previous_label", "lifecycle_number", "deletes_before", "reconstruction_status"]
    return status_events.select(*needed, path.alias("path")).where(keep)


def close_intervals(kept: DataFrame) -> DataFrame:
    """Compute each interval's end and keep the rows that start an interval."""
    et = F.col("event_type")
    path = F.col("path")
    # Single and censored paths: the next kept event of the lifecycle ends it.
    # Lifecycle numbers never decrease in event order, so that is the next kept
    # event of the scope when it has the same lifecycle number (censored scopes
    # have no INSERT and stay in lifecycle 0); the rows are already in scope order.
    next_event = F.lead(F.struct("created_at", "lifecycle_number")).over(ordered_window())
    next_at = F.when(next_event["lifecycle_number"] == F.col("lifecycle_number"), next_event["created_at"])
    # Parallel path: the n-th INSERT of a label meets the n-th DELETE of it.
    occurrence = F.sum(F.lit(1)).over(running("label", "event_type"))
    paired_delete_at = F.max(F.when(et == DELETE, F.col("created_at"))).over(
        scope_window("label", "occurrence"))
    end_at = F.when(path == "parallel",
                    F.when(F.col("label").isNotNull(), F.col("paired_delete_at"))
                    ).otherwise(F.col("next_at"))
    starts = (
        F.when(path == "single", et.isin(INSERT, UPDATE))
        .when(path == "censored", et == UPDATE)
        .when(path == "parallel", et == INSERT)
        .otherwise(F.lit(True))
    )
    return (
        kept
        .select("*", next_at.alias("next_at"))
        .select("*", occurrence.alias("occurrence"))
        .select("*", paired_delete_at.alias("paired_delete_at"))
        .where(starts)
        .withColumn("label_value_active_to", F.coalesce(end_at, open_end()))
    )


def keyed_rows(closed: DataFrame) -> DataFrame:
    """Interval rows with their keys, and placeholder rows of unresolved scopes."""
    path = F.col("path")
    interval = path != "unresolved"
    status = F.when(path == "censored", F.lit(LEFT_CENSORED_UPDATE_START)) \
        .otherwise(F.col("reconstruction_status"))
    lifecycle = F.when(path == "censored", F.lit(0).cast("bigint")) \
        .otherwise(F.col("lifecycle_number"))

    def only_interval(c):
        return F.when(interval, c)

    return closed.select(
        F.when(interval, surrogate_key(*SCOPE, lifecycle))
        .otherwise(surrogate_key(*SCOPE, F.lit("UNRESOLVED"))).alias("label_lifecycle_key"),
        only_interval(surrogate_key(*SCOPE, "id")).alias("label_value_interval_key"),
        *SCOPE,
        only_interval(F.col("label")).alias("label"),
        only_interval(lifecycle).alias("lifecycle_number"),
        only_interval(F.col("actor")).alias("interval_started_by"),
        only_interval(F.col("actor_type")).alias("interval_start_actor_type"),
        only_interval(F.col("event_type")).alias("interval_start_event_type"),
        only_interval(F.col("id")).alias("interval_start_event_id"),
        only_interval(F.col("created_at")).alias("label_value_active_from"),
        only_interval(F.col("label_value_active_to")).alias("label_value_active_to"),
        status.alias("reconstruction_status"),
        interval.alias("is_interval"),
    )


def reconstruct(status_events: DataFrame) -> DataFrame:
    """Strict intervals and unresolved placeholders in one pass (``is_interval`` tells them apart)."""
    return keyed_rows(close_intervals(kept_events(status_events)))


def intervals_of(rows: DataFrame) -> DataFrame:
    """The interval rows of ``reconstruct``'s output."""
    return rows.where(F.col("is_interval")).select(*STRICT_INTERVAL_COLUMNS)


def unresolved_of(rows: DataFrame) -> DataFrame:
    """The unresolved placeholder rows of ``reconstruct``'s output."""
    return rows.where(~F.col("is_interval")).select(
        "label_lifecycle_key", *SCOPE, "reconstruction_status",
        F.lit(False).alias("is_currently_active"),
        F.lit(UNRESOLVED_ATTRIBUTION).alias("case_attribution_status"),
    )


def strict_intervals(status_events: DataFrame) -> DataFrame:
    """All strictly reconstructed intervals with lifecycle and interval keys."""
    return intervals_of(reconstruct(status_events))


def unresolved_scopes(status_events: DataFrame) -> DataFrame:
    """One placeholder row per ambiguous, or incomplete and not censored, scope."""
    return unresolved_of(reconstruct(status_events))
