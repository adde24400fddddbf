"""What the label intervals were at every past time, from when each event arrived.

As long as events arrive in event order, a new one can only add a start or an
end: everything said about earlier events stays.  Then one reconstruction tells
all past states, because an interval is known once its start has arrived, and
ended once its end has.  Only an event that arrives after a later one of its
scope can change what was known.  Each such late arrival begins a new period of
its scope, which is reconstructed anew from the events that arrived before the
period's end.  Most scopes have one period, so most events are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import SCOPE, ntz, open_end
from ledgerline.operators.events import SCOPE_HASH, annotate_events, scope_window, select_events
from ledgerline.operators.permissive import INTERVAL_COLUMNS, intervals_from_pairs, mark_starts_and_ends, pair_occurrences

# Arrival of events whose arrival time is missing.
ALWAYS_KNOWN = "0001-01-01 00:00:00"

KNOWN_COLUMNS = ("label_start_event_id", "known_from", "known_to",
                 *[c for c in INTERVAL_COLUMNS if c != "label_start_event_id"])

# What can change about the interval of a start event.
REVISED = ("lifecycle_created_at", "end_created_at", "end_actor", "end_event_type", "end_event_id")


def arrival_periods(events: DataFrame) -> DataFrame:
    """Each event once per period of its scope in which it is known.

    Adds ``period_from`` and ``period_to``.  The scope hash then tells the
    periods of a scope apart, so scope windows measure each period on its own.
    """
    backwards = scope_window().orderBy(F.col("created_at").desc_nulls_first(), F.col("id").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    is_late = F.col("arrived_at") > F.min("arrived_at").over(backwards)
    periods = events.withColumn("late_at", F.when(is_late, F.col("arrived_at"))).withColumn(
        "late_times", F.sort_array(F.collect_set("late_at").over(scope_window())))
    first = F.size(F.filter("late_times", lambda t: t <= F.col("arrived_at")))
    return periods.withColumn("period", F.explode(F.sequence(first, F.size("late_times")))).withColumns({
        "period_from": F.coalesce(F.get("late_times", F.col("period") - 1), ntz(ALWAYS_KNOWN)),
        "period_to": F.coalesce(F.get("late_times", F.col("period")), open_end()),
        SCOPE_HASH: F.xxhash64(SCOPE_HASH, "period"),
    }).drop("late_at", "late_times", "period")


def known_spans(paired: DataFrame) -> DataFrame:
    """Paired starts, first without and then with their end, as long as each was known within a period."""
    start, end = F.greatest("period_from", "arrived_at"), F.col("end_arrived_at")
    spans = F.array(
        F.struct(F.lit(False).alias("ended"), start.alias("since"), F.least("period_to", end).alias("until")),
        F.struct(F.lit(True).alias("ended"), F.greatest(start, end).alias("since"),
                 F.when(end.isNotNull(), F.col("period_to")).alias("until")))
    rows = paired.withColumn("span", F.explode(spans)).where(F.col("span.since") < F.col("span.until"))
    return rows.withColumns({
        "known_from": F.col("span.since"), "known_to": F.col("span.until"),
        **{c: F.when(F.col("span.ended"), F.col(c)) for c in REVISED if c.startswith("end_")}}).drop("span")


def merge_spans(spans: DataFrame) -> DataFrame:
    """One row per start event and longest span without a change."""
    event = Window.partitionBy(*SCOPE, "id")
    in_order = event.orderBy("known_from")
    same = F.lag("known_to").over(in_order).eqNullSafe(F.col("known_from"))
    for column in REVISED:
        same = same & F.lag(column).over(in_order).eqNullSafe(F.col(column))
    changes = spans.withColumn("is_change", ~same)
    return changes.withColumn(
        "state", F.count_if("is_change").over(in_order)).withColumn(
        "known_to", F.max("known_to").over(Window.partitionBy(*SCOPE, "id", "state"))).where("is_change")


def known_intervals(log: DataFrame) -> DataFrame:
    """Every state that the permissive intervals had, with the time it was known: ``KNOWN_COLUMNS``.

    The rows with ``known_from <= t < known_to`` are the intervals of the rows
    that had arrived by ``t``.  Replayed rows change nothing, events without an
    arrival time count as always known, and an empty log gives no rows.
    """
    arrived = log.withColumn("arrived_at", F.coalesce("_sdc_batched_at", ntz(ALWAYS_KNOWN))).drop("_sdc_batched_at")
    events = annotate_events(arrival_periods(select_events(arrived)))
    paired = pair_occurrences(mark_starts_and_ends(events), "arrived_at")
    return intervals_from_pairs(merge_spans(known_spans(paired)), "known_from", "known_to").select(*KNOWN_COLUMNS)
