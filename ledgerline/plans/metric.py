"""SAR value metric build: intervals -> investigation base -> action fact.

Each ``*_build`` function replaces its stored table whole and returns it; the
plain functions return lazy DataFrames for composition and reporting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.linking import (
    CASE_COLUMNS,
    MOVEMENT_COLUMNS,
    attach_movements,
    case_links,
    exclude_label_group,
    interval_join,
    interval_join_by_time,
    movement_bridge,
    rank_case_links,
    resolve_entities,
)
from ledgerline.operators.long_histories import label_intervals_of_any_length
from ledgerline.operators.metrics import action_fact, compare_metric, movement_comparison
from ledgerline.operators.permissive import INTERVAL_COLUMNS, label_intervals
from ledgerline.operators.quality import assert_unique
from ledgerline.sources.store import TableStore, cut_lineage
from ledgerline.sources.tables import Sources

INTERVALS_TABLE = "sar_label_intervals"
BASE_TABLE = "sar_label_investigation_base"
FACT_TABLE = "sar_action_fact"

BASE_COLUMNS = (
    *INTERVAL_COLUMNS, "bridge_path", "money_movement_id", *MOVEMENT_COLUMNS,
    "action_to_label_days", "included_in_90d_sar_value", *CASE_COLUMNS,
    "investigation_case_link_rank", "is_first_investigation_case_linked_to_label_id",
)

CHANGE_LOG_COLUMNS = (
    "id", "owner_entity_id", "owner_entity_type", "entity_id", "entity_type", "team",
    "label", "event_type", "actor", "created_at",
)


def intervals_of(src: Sources) -> DataFrame:
    return label_intervals(src.change_log(CHANGE_LOG_COLUMNS))


def entity_movements(src: Sources, intervals: DataFrame | None = None) -> DataFrame:
    """Non-fraud intervals joined through their bridge to movement ids."""
    iv = exclude_label_group(intervals if intervals is not None else intervals_of(src))
    bridge = movement_bridge(src.action_steps(), src.direct_debits())
    return resolve_entities(iv, bridge)


def labelled_movements_of(src: Sources, intervals: DataFrame | None = None) -> DataFrame:
    return attach_movements(entity_movements(src, intervals), src.movements())


def cases_of(src: Sources) -> DataFrame:
    return case_links(src.case_subjects(), src.case_resolutions())


def links_of(src: Sources, intervals: DataFrame | None = None) -> DataFrame:
    """Interval x movement x case links without the case rank.

    Nothing is stored in between, so filters on the lookback, the window or the
    case attributes are applied before or in the joins.
    """
    return interval_join(labelled_movements_of(src, intervals), cases_of(src))


def investigation_base(src: Sources, intervals: DataFrame | None = None) -> DataFrame:
    """Interval x movement x case links with the lookback flag and case rank.

    The joined links are checkpointed once: ranking reads them twice (the
    narrow key set to rank, and the rows to label), and recomputing the whole
    reconstruction and join chain for the second read would cost far more
    than writing the links once.
    """
    joined = cut_lineage(interval_join_by_time(labelled_movements_of(src, intervals), cases_of(src)))
    return rank_case_links(joined).select(*BASE_COLUMNS)


def fact_of(src: Sources, base: DataFrame | None = None, population: str = "alert_type") -> DataFrame:
    return action_fact(base if base is not None else links_of(src), population)


# ---- stored builds ---------------------------------------------------------

def label_intervals_build(spark: SparkSession, source_dir: str,
                          store: TableStore | None = None) -> DataFrame:
    """Build the permissive intervals table and replace the stored one."""
    store = store or TableStore.for_source(spark, source_dir)
    return store.replace(label_intervals_of_any_length(Sources(spark, source_dir).change_log(CHANGE_LOG_COLUMNS)),
                         INTERVALS_TABLE)


def investigation_base_build(spark: SparkSession, source_dir: str,
                             store: TableStore | None = None) -> DataFrame:
    """Build the investigation base from the raw tables and replace the stored one."""
    store = store or TableStore.for_source(spark, source_dir)
    return store.replace(investigation_base(Sources(spark, source_dir)), BASE_TABLE)


def action_fact_build(spark: SparkSession, source_dir: str,
                      store: TableStore | None = None) -> DataFrame:
    """Build the action fact (one row per movement), check its grain and store it."""
    store = store or TableStore.for_source(spark, source_dir)
    fact = store.replace(fact_of(Sources(spark, source_dir)), FACT_TABLE)
    assert_unique(fact, ["money_movement_id"], FACT_TABLE)
    return fact


def sar_metric_build(spark: SparkSession, source_dir: str,
                     store: TableStore | None = None) -> DataFrame:
    """Entry point: store intervals, then the base from them, then the fact from it.

    Each stage reads the previous stored table back, so the stages are
    restartable and each plan stays short.
    """
    store = store or TableStore.for_source(spark, source_dir)
    src = Sources(spark, source_dir)
    intervals = store.replace(label_intervals_of_any_length(src.change_log(CHANGE_LOG_COLUMNS)), INTERVALS_TABLE)
    base = store.replace(investigation_base(src, intervals), BASE_TABLE)
    fact = store.replace(action_fact(base), FACT_TABLE)
    assert_unique(fact, ["money_movement_id"], FACT_TABLE)
    return fact


# ---- lazy queries over the chain ------------------------------------------

def label_intervals_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return intervals_of(Sources(spark, source_dir))


def entity_movement_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (non-fraud interval, movement) with the bridge path used."""
    return entity_movements(Sources(spark, source_dir)).select(
        "label_start_event_id", "label_uid", "entity_id", "entity_type", "bridge_path",
        "money_movement_id")


def labelled_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intervals with their valid movements and the 90-day lookback flag."""
    return labelled_movements_of(Sources(spark, source_dir)).select(
        "label_start_event_id", "money_movement_id", "transaction_profile_id",
        "action_completed_at_timestamp", "action_amount_gbp", "action_to_label_days",
        "included_in_90d_sar_value")


def case_links_per_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One case row per (profile, investigation case) with its link time."""
    return cases_of(Sources(spark, source_dir))


def reported_case_action_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alternative numerator: links to externally reported cases, each movement once."""
    return fact_of(Sources(spark, source_dir), population="externally_reported")


def current_metric_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The existing metric over the mature window, one row per movement."""
    from ledgerline.operators.metrics import baseline_actions
    return baseline_actions(Sources(spark, source_dir).baseline_metric())


def mature_value_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the proposed fact with the existing metric by overlap bucket plus TOTAL."""
    src = Sources(spark, source_dir)
    return compare_metric(src.baseline_metric(), fact_of(src))


def movement_level_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per movement: existing and proposed values over the mature window, and the bucket."""
    src = Sources(spark, source_dir)
    return movement_comparison(src.baseline_metric(), fact_of(src)).select(
        "money_movement_id", "current_value_gbp", "proposed_value_gbp", "comparison_bucket")


def first_case_per_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each interval, the case(s) linked first, with how many movements support them."""
    base = investigation_base(Sources(spark, source_dir))
    return (
        base.where(F.col("is_first_investigation_case_linked_to_label_id"))
        .groupBy("label_start_event_id", "case_id_inv")
        .agg(F.first("label_uid").alias("label_uid"),
             F.first("case_link_timestamp").alias("case_link_timestamp"),
             F.count_distinct("money_movement_id").alias("movement_count"))
    )
