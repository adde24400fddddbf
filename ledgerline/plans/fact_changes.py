"""What a different change log does to the SAR action fact, movement by movement."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import ntz
from ledgerline.operators.metrics import ACTION_FACT_COLUMNS, eligible_links
from ledgerline.operators.permissive import label_intervals
from ledgerline.plans.metric import CHANGE_LOG_COLUMNS, links_of
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Sources

FACT_CHANGES_TABLE = "sar_action_fact_changes"
ADDED, REMOVED, CHANGED = "ADDED", "REMOVED", "CHANGED"
CHANGES_SINCE = "2026-09-01 00:00:00"

SPELLED_COLUMNS = ("owner_entity_type", "entity_type", "team", "label", "event_type")


def fact_changes(src: Sources, before: DataFrame, after: DataFrame) -> DataFrame:
    """Movements whose action fact row differs between two change logs over the same other tables.

    Returns ``(money_movement_id, change_type, before, after)``, the last two
    being structs of the other fact columns, NULL where the movement has no row.
    Both logs' intervals pass through one chain of joins, so movements and
    cases are read and shuffled once.
    """
    intervals = label_intervals(before).withColumn("is_after", F.lit(False)).unionByName(
        label_intervals(after).withColumn("is_after", F.lit(True)))

    def fact_row(side: Column) -> Column:
        values = [F.max(F.when(side, F.col(c))).alias(c) for c in ACTION_FACT_COLUMNS[1:-1]]
        count = F.count_if(side)
        return F.when(count > 0, F.struct(*values, count.alias(ACTION_FACT_COLUMNS[-1])))

    rows = eligible_links(links_of(src, intervals)).groupBy("money_movement_id").agg(
        fact_row(~F.col("is_after")).alias("before"), fact_row(F.col("is_after")).alias("after"))
    change = F.when(F.col("before").isNull(), ADDED).when(F.col("after").isNull(), REMOVED).otherwise(CHANGED)
    return rows.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "money_movement_id", change.alias("change_type"), "before", "after")


def action_fact_change_feed(spark: SparkSession, source_dir: str, since: str = CHANGES_SINCE,
                            store: TableStore | None = None) -> DataFrame:
    """Action fact rows that label events arriving at or after ``since`` added, changed or removed.

    A consumer that deletes the REMOVED and CHANGED movements from the earlier
    fact and adds the ADDED and CHANGED rows has the present one.  The changes
    are stored; a repeated run replaces them with the same rows.
    """
    store = store or TableStore.for_source(spark, source_dir)
    src = Sources(spark, source_dir)
    log = src.change_log((*CHANGE_LOG_COLUMNS, "_sdc_batched_at"))
    earlier = log.where(F.col("_sdc_batched_at") < ntz(since)).select(*CHANGE_LOG_COLUMNS)
    changes = fact_changes(src, earlier, log.select(*CHANGE_LOG_COLUMNS))
    return store.replace(changes.select("money_movement_id", "change_type", "after.*"), FACT_CHANGES_TABLE)


def corrected_spelling(log: DataFrame) -> DataFrame:
    """The change log with its coded columns trimmed of spaces and a-z in capitals."""
    return log.withColumns({c: F.translate(F.trim(c), ascii_lowercase, ascii_uppercase) for c in SPELLED_COLUMNS})


def spelling_variant_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements that the SAR value gains or loses once variant spellings in the change log are corrected."""
    src = Sources(spark, source_dir)
    log = src.change_log(CHANGE_LOG_COLUMNS)
    changes = fact_changes(src, log, corrected_spelling(log)).where(F.col("change_type") != CHANGED)
    return changes.select("money_movement_id", F.col("change_type").alias("change"),
                          F.coalesce("after.action_amount_gbp", "before.action_amount_gbp").alias("value_gbp"))
