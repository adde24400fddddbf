"""How many profiles and transactions were labelled per period, from stored monthly summaries.

Distinct counts do not add up over months.  Each month therefore keeps two
sketches beside its number of events, and sketches do merge: a quarter, a year
or all time is the union of its months.  A run reads only the events that
arrived since the last one and merges them into the stored months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import is_selected_event, month_start
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Sources
from ledgerline.sources.versions import VersionedTables
from ledgerline.streaming.refresh import new_rows_since

# 2 ** 14 registers: a standard error below 1 %.
SKETCH_BITS = 14


def monthly_summaries(events: DataFrame) -> DataFrame:
    """Per month of ``created_at``: the number of events, and sketches of their owners and transactions."""
    transaction = F.concat("entity_type", F.lit("|"), "entity_id")
    return events.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.hll_sketch_agg("owner_entity_id", SKETCH_BITS).alias("owners"),
        F.hll_sketch_agg(transaction, SKETCH_BITS).alias("transactions"))


def merged(summaries: DataFrame, *period: str) -> DataFrame:
    return summaries.groupBy(*period).agg(
        F.sum("event_count").alias("event_count"), F.hll_union_agg("owners").alias("owners"),
        F.hll_union_agg("transactions").alias("transactions"))


def reach_by_period(months: DataFrame) -> DataFrame:
    """Months, quarters, years and all time from monthly summaries alone."""
    periods = F.array(*[F.struct(F.lit(name.upper()).alias("period_type"), F.trunc("month", name).alias("period_start"))
                        for name in ("month", "quarter", "year")])
    all_time = months.select("*", F.lit("ALL").alias("period_type"), F.lit(None).cast("date").alias("period_start"))
    first = F.broadcast(months.agg(F.min("month").alias("first")))
    rows = merged(months.select("*", F.inline(periods)).unionByName(all_time), "period_type", "period_start")
    return rows.crossJoin(first).select(
        "period_type", F.coalesce("period_start", "first").alias("period_start"), "event_count",
        F.hll_sketch_estimate("owners").alias("owner_count"), F.hll_sketch_estimate("transactions").alias("transaction_count"))


def labelled_reach_by_period(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bring the stored months up to the latest arrivals and return the reach of every period."""
    store = store or TableStore.for_source(spark, source_dir)
    last = VersionedTables(spark, f"{store.root}/labelled_reach").latest()
    rows, until = new_rows_since(Sources(spark, source_dir).change_log(), last.meta.get("arrival"))
    if last.number and until == last.meta["arrival"]:
        return reach_by_period(last.read("months"))
    events = rows.where(is_selected_event() & F.col("created_at").isNotNull()).distinct()
    months = monthly_summaries(events)
    version = last.next()
    if last.number:
        months = merged(last.read("months").unionByName(months), "month")
    months = version.write(months, "months")
    version.commit(arrival=until)
    return reach_by_period(months)
