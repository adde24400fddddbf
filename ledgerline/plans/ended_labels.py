"""Label ids, cases and origin cases of label lifecycles that have ended.

The live registry names only labels that are still active.  A lifecycle that
has ended is looked up among the soft-deleted registry rows instead: a row
fits if it has the same scope and last label, existed when the lifecycle began
and was deleted no earlier than the lifecycle ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import SCOPE, is_open
from ledgerline.operators.attribution import case_candidates, lifecycle_case_summary
from ledgerline.plans.strict import strict_intervals_query
from ledgerline.sources.store import cut_lineage
from ledgerline.sources.tables import Sources


def ended_lifecycles(intervals: DataFrame) -> DataFrame:
    """One row per lifecycle without an open interval: its scope, last label, start, end and first event type."""
    at = F.struct("label_value_active_from", "interval_start_event_id")
    return intervals.groupBy("label_lifecycle_key", *SCOPE).agg(
        F.max_by("label", at).alias("label"),
        F.min("label_value_active_from").alias("label_lifecycle_created_at"),
        F.max("label_value_active_to").alias("ended_at"),
        F.min_by("interval_start_event_type", at).alias("label_lifecycle_start_event_type"),
    ).where(~is_open("ended_at"))


def deleted_label_ids(lifecycles: DataFrame, registry: DataFrame) -> DataFrame:
    """``(label_lifecycle_key, fitting_label_count, label_id)`` of the lifecycles that some deleted row fits.

    The id is given only if no other row fits the lifecycle and the row fits
    no other lifecycle.
    """
    rows = registry.where(F.col("_sdc_deleted_at").isNotNull()).select(
        F.col("id").alias("label_id"), *SCOPE, "label", "created_at", "_sdc_deleted_at")
    fits = lifecycles.join(rows, [*SCOPE, "label"]).where(
        (F.col("created_at") <= F.col("label_lifecycle_created_at")) & (F.col("_sdc_deleted_at") >= F.col("ended_at")))
    shared = F.count(F.lit(1)).over(Window.partitionBy("label_id")) > 1
    only = (F.col("fitting_label_count") == 1) & ~F.col("shared")
    return fits.select("label_lifecycle_key", "label_id", shared.alias("shared")).groupBy("label_lifecycle_key").agg(
        F.count(F.lit(1)).alias("fitting_label_count"), F.max("label_id").alias("label_id"), F.max("shared").alias("shared"),
    ).select("label_lifecycle_key", "fitting_label_count", F.when(only, F.col("label_id")).alias("label_id"))


def ended_label_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ended lifecycle with its recovered label id, the cases still linked to it and its same-day origin case."""
    src = Sources(spark, source_dir)
    ended = cut_lineage(ended_lifecycles(strict_intervals_query(spark, source_dir)))
    found = ended.join(deleted_label_ids(ended, src.label_registry()), "label_lifecycle_key", "left")
    cases = lifecycle_case_summary(case_candidates(found, src.label_case_links()))
    return found.join(cases, "label_lifecycle_key", "left").select(
        "label_lifecycle_key", "label", F.col("label_lifecycle_created_at").alias("created_at"), "ended_at",
        F.coalesce("fitting_label_count", F.lit(0)).cast("bigint").alias("fitting_label_count"), "label_id",
        "retained_case_ids", "candidate_origin_case_id")
