"""SAR value numerator from label histories that could be reconstructed strictly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import SCOPE, label_part
from ledgerline.operators.events import LEFT_CENSORED_UPDATE_START
from ledgerline.operators.linking import (
    attach_movements,
    exclude_label_group,
    interval_join,
    movement_bridge,
    resolve_entities,
)
from ledgerline.operators.metrics import ACTION_FACT_COLUMNS, eligible_links
from ledgerline.operators.quality import assert_unique
from ledgerline.plans.metric import cases_of
from ledgerline.plans.strict import STRICT_LOG_COLUMNS, StrictModel
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Sources

STRICT_FACT_TABLE = "sar_strict_action_fact"


def strict_links(src: Sources) -> DataFrame:
    """Strict non-fraud intervals with their movements and the cases linked inside them.

    The lookback counts to the start of the label's lifecycle, whatever group
    its first label had.
    """
    intervals = StrictModel.from_log(src.change_log(STRICT_LOG_COLUMNS)).intervals
    lifecycle = Window.partitionBy(*SCOPE, "lifecycle_number")
    labelled = exclude_label_group(intervals.select(
        "*", F.min("label_value_active_from").over(lifecycle).alias("label_created_at"),
        label_part("label", 1).alias("typology_group_raw")))
    reached = resolve_entities(labelled, movement_bridge(src.action_steps(), src.direct_debits()))
    return interval_join(attach_movements(reached, src.movements()), cases_of(src))


def strict_fact(links: DataFrame) -> DataFrame:
    """One row per eligible movement, with one canonical reporting case.

    An externally reported case is preferred, then the earliest link, then the
    smallest case ids.
    """
    order = F.struct(F.coalesce(~F.col("is_externally_reported"), F.lit(True)), "case_link_timestamp", "case_id_inv",
                     "case_id_reporting")
    return eligible_links(links).groupBy("money_movement_id").agg(
        F.max("transaction_profile_id").alias("transaction_profile_id"),
        F.max("action_completed_at_timestamp").alias("action_completed_at_timestamp"),
        F.max("action_amount_gbp").alias("action_amount_gbp"),
        F.count(F.lit(1)).alias("supporting_label_case_row_count"),
        F.bool_or(F.col("reconstruction_status") != LEFT_CENSORED_UPDATE_START).alias("has_exact_history"),
        F.min_by("case_id_reporting", order).alias("canonical_case_id_reporting"),
    ).select(*ACTION_FACT_COLUMNS, "has_exact_history", "canonical_case_id_reporting")


def strict_sar_fact_build(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build the strict action fact, check its grain and replace the stored one."""
    store = store or TableStore.for_source(spark, source_dir)
    fact = store.replace(strict_fact(strict_links(Sources(spark, source_dir))), STRICT_FACT_TABLE)
    assert_unique(fact, ["money_movement_id"], STRICT_FACT_TABLE)
    return fact
