"""Change-log events: selection, de-duplication and per-scope window measures.

All per-event measures are windows partitioned by the scope (or a superset of
it), so one hash exchange on the scope serves every window stacked on top of
it; per-scope diagnostics are whole-partition window aggregates rather than a
``groupBy`` joined back, which would cost a second exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import (
    DELETE,
    INSERT,
    SCOPE,
    UPDATE,
    changed_from,
    count_where,
    is_selected_event,
    scope_is_complete,
)

# Reconstruction statuses, in the order their rules are tried.
INCOMPLETE_HISTORY = "INCOMPLETE_HISTORY"
AMBIGUOUS_PARALLEL_UPDATE = "AMBIGUOUS_PARALLEL_UPDATE"
EXACT_PARALLEL_NO_UPDATE = "EXACT_PARALLEL_NO_UPDATE"
EXACT_SINGLE_ACTIVE_LABEL = "EXACT_SINGLE_ACTIVE_LABEL"
LEFT_CENSORED_UPDATE_START = "LEFT_CENSORED_UPDATE_START"


# Rows of whole scopes that one task takes on.  Every window of a reconstruction
# holds them once more, about 2 kB a row together.
TASK_ROWS = 100_000


def gather_scopes(log: DataFrame) -> DataFrame:
    """The rows of each scope in one task.

    The number of tasks follows the number of rows, so a longer log needs more
    tasks and not more memory in each.  Only rows that fit into one task are left
    to Spark to divide: it may join them all, however many cores there are.
    """
    tasks = log.count() // TASK_ROWS + 1
    if tasks == 1:
        return log.repartition(*SCOPE)
    return log.repartition(max(tasks, log.sparkSession.sparkContext.defaultParallelism), *SCOPE)


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per event id.

    Feed replays repeat whole rows, so whole-row ``distinct`` is exact.  Copies
    share their scope, so the rows are brought together by scope first: the
    exchange that removes replays then also serves every scope window.
    """
    return gather_scopes(log).distinct()


# A 64-bit hash of the scope, leading every scope window's keys.  Rows are
# still grouped by the scope columns themselves (the hash only leads them),
# but sorts get a fixed-width first key, which Spark radix-sorts, instead of
# comparing the scope's strings on every step.
SCOPE_HASH = "scope_hash"


def select_events(log: DataFrame, complete_scopes_only: bool = False) -> DataFrame:
    """Selected events (AML team, profile owners, payment entities), one per id.

    With ``complete_scopes_only`` scopes with a NULL key column are left out,
    as the strict model requires.  Adds ``scope_hash`` for the scope windows.
    """
    cond = is_selected_event()
    if complete_scopes_only:
        cond = cond & scope_is_complete()
    return distinct_events(log.where(cond)).withColumn(SCOPE_HASH, F.xxhash64(*SCOPE))


def event_order() -> list[Column]:
    """Event order within a scope: time (NULLs last), then event id."""
    return [F.col("created_at").asc_nulls_last(), F.col("id").asc()]


def scope_window(*extra: str) -> Window:
    return Window.partitionBy(SCOPE_HASH, *SCOPE, *extra)


def ordered_window(*extra: str) -> Window:
    return scope_window(*extra).orderBy(*event_order())


def running(*extra: str) -> Window:
    return ordered_window(*extra).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def annotate_events(events: DataFrame, creation_time: bool = True) -> DataFrame:
    """Add position, previous label, lifecycle number and running active count.

    * ``event_sequence``: 1, 2, ... in event order within the scope.
    * ``previous_label``: label of the preceding event, whatever its type.
    * ``lifecycle_number``: INSERTs so far, counting this event (0 before the first).
    * ``active_delta`` / ``active_after``: +1 INSERT, -1 DELETE, else 0, and its running sum.
    * ``deletes_before``: DELETEs strictly before this event.
    * ``lifecycle_created_at`` (with ``creation_time``): the lifecycle's INSERT
      time, else its earliest event time.

    All of these share one window spec, so the events are sorted once.  A
    lifecycle starts at its INSERT (or at the scope's first event), which
    sorts first among its events, so its creation time is the time of the
    event that started it: a running "last start" instead of a second window
    partitioned by lifecycle.
    """
    et = F.col("event_type")
    delta = F.when(et == INSERT, 1).when(et == DELETE, -1).otherwise(0).cast("bigint")
    is_insert = F.when(et == INSERT, 1).otherwise(0).cast("bigint")
    is_delete = F.when(et == DELETE, 1).otherwise(0).cast("bigint")
    ordered = events.withColumn("active_delta", delta).select(
        "*",
        F.row_number().over(ordered_window()).alias("event_sequence"),
        F.lag("label").over(ordered_window()).alias("previous_label"),
        F.sum(is_insert).over(running()).alias("lifecycle_number"),
        F.sum("active_delta").over(running()).alias("active_after"),
        (F.sum(is_delete).over(running()) - is_delete).alias("deletes_before"),
    )
    if not creation_time:
        return ordered
    starts = (et == INSERT) | (F.col("event_sequence") == 1)
    return ordered.select(
        "*",
        F.last(F.when(starts, F.struct(F.col("created_at").alias("t"))), ignorenulls=True)
        .over(running())["t"].alias("lifecycle_created_at"),
    )


def add_scope_diagnostics(annotated: DataFrame) -> DataFrame:
    """Attach the scope's diagnostics and status to every annotated event.

    Whole-scope window aggregates keep this inside the scope exchange.
    """
    w = scope_window()
    et = F.col("event_type")
    out = annotated.select(
        "*",
        F.min(F.col("active_after") - F.col("active_delta")).over(w).alias("min_active_before"),
        F.max("active_after").over(w).alias("max_active_after"),
        (F.max("active_after").over(w) - F.min("active_after").over(w)).alias("active_count_range"),
        count_where(et == INSERT).over(w).alias("insert_count"),
        count_where(et == DELETE).over(w).alias("delete_count"),
        count_where(et == UPDATE).over(w).alias("update_count"),
        count_where(F.col("created_at").isNull()).over(w).alias("null_timestamp_count"),
        count_where((et == UPDATE) & (F.col("active_after") != 1)).over(w).alias("invalid_update_count"),
        F.max(F.when(F.col("event_sequence") == 1, et)).over(w).alias("first_event_type"),
    )
    return add_status(out)


def add_status(diag: DataFrame) -> DataFrame:
    """Reconstruction status by ordered rules, and the left-censored flag."""
    first = F.col("first_event_type")
    status = (
        F.when((F.col("null_timestamp_count") > 0)
               | (first != INSERT)
               | (F.col("min_active_before") < 0), INCOMPLETE_HISTORY)
        .when((F.col("max_active_after") > 1) & (F.col("update_count") > 0), AMBIGUOUS_PARALLEL_UPDATE)
        .when(F.col("invalid_update_count") > 0, INCOMPLETE_HISTORY)
        .when(F.col("max_active_after") > 1, EXACT_PARALLEL_NO_UPDATE)
        .otherwise(EXACT_SINGLE_ACTIVE_LABEL)
    )
    censored = F.coalesce(
        (status == INCOMPLETE_HISTORY)
        & (first == UPDATE)
        & (F.col("insert_count") == 0)
        & (F.col("null_timestamp_count") == 0),
        F.lit(False),
    )
    return diag.withColumn("reconstruction_status", status).withColumn("is_left_censored", censored)


def strict_events(log: DataFrame) -> DataFrame:
    """Selected events of complete scopes, annotated with scope diagnostics and status."""
    return add_scope_diagnostics(annotate_events(select_events(log, complete_scopes_only=True),
                                                 creation_time=False))


DIAGNOSTIC_COLUMNS = (
    "min_active_before", "max_active_after", "active_count_range", "insert_count",
    "delete_count", "update_count", "null_timestamp_count", "invalid_update_count",
    "first_event_type",
)


def scope_rows(status_events: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per scope from events that carry scope-level columns.

    Every event of a scope carries the same values, so the first event stands
    for the scope; the filter keeps the scope partitioning (no new exchange).
    """
    return status_events.where(F.col("event_sequence") == 1).select(*SCOPE, *columns)


def transitions(annotated: DataFrame) -> DataFrame:
    """UPDATE events that change the label (NULL equal to NULL)."""
    return annotated.where(
        (F.col("event_type") == UPDATE) & changed_from("label", "previous_label"))
