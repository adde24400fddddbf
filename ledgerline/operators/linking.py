"""Linking label intervals to money movements and investigation cases.

The three entity bridges (transfer, card, direct debit) are folded into one
``(bridge_path, bridge_key) -> movement`` map, so intervals meet the action
steps in a single equi-join on a bigint key instead of three joins.  The map is
deduplicated on its narrow key before the join, which makes the wide
interval-side ``distinct`` of the original formulation unnecessary.

Cases join on the movement owner with a range condition on the link time
(``from <= link < to``): an equi-join on the profile with a residual range
test, planned as a sort-merge or broadcast hash join, never a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import calendar_days, canonical_integer, lenient_integer
from ledgerline.operators.ranges import running_in_ranges
from ledgerline.sources.store import broadcast_if_small, cut_lineage

TRANSFER_PATH = "TRANSFER_REQUEST_ID_TO_REPORT_ACTION_STEP"
CARD_PATH = "CARD_PLASTIC_TRANSACTION_ID_TO_REPORT_ACTION_STEP"
DIRECT_DEBIT_PATH = "DIRECT_DEBIT_TO_BALANCE_TRANSACTION_TO_REPORT_ACTION_STEP"

EXCLUDED_GROUP = "FRAUD"
LOOKBACK_DAYS = 90
# Cases of one profile beyond which they are joined in time bins, and the length of a bin.
BUSY_OWNER_CASES = 1000
BIN_DAYS = 30

MOVEMENT_COLUMNS = (
    "transaction_profile_id", "action_completed_at_timestamp", "action_amount_gbp",
    "product_type", "action_type", "source_currency", "target_currency",
)

CASE_COLUMNS = (
    "case_id_inv", "case_id_reporting", "is_externally_reported",
    "subject_alert_type_enhanced", "subject_alert_type_grouped",
    "is_primary_alerted_profile", "investigation_case_creation_date",
    "reporting_case_resolution_date", "external_report_date", "case_link_timestamp",
)


def exclude_label_group(intervals: DataFrame, group: str = EXCLUDED_GROUP) -> DataFrame:
    """Drop intervals of one label group; NULL groups are kept."""
    return intervals.where(F.coalesce(F.col("typology_group_raw"), F.lit("")) != group)


def bridge_key(entity_type_col: str = "entity_type", entity_id_col: str = "entity_id"):
    """(bridge_path, bigint key) of an interval's entity.

    Transfers and cards read the id as an integer ('007' reaches 7); direct
    debits match the debit id's text exactly ('007' reaches nothing).
    """
    et, eid = F.col(entity_type_col), F.col(entity_id_col)
    path = F.when(et == "TRANSFER", TRANSFER_PATH).when(et == "CARD_TRANSACTION", CARD_PATH) \
        .when(et == "DIRECT_DEBIT_TRANSACTION", DIRECT_DEBIT_PATH)
    key = F.when(et == "DIRECT_DEBIT_TRANSACTION", canonical_integer(eid)).otherwise(lenient_integer(eid))
    return path, key


def movement_bridge(steps: DataFrame, debits: DataFrame) -> DataFrame:
    """Distinct ``(bridge_path, bridge_key, movement_key)`` over all three bridges.

    * transfers: ``request_id``, any step;
    * cards: ``plastic_transaction_id``, WITHDRAWAL or DEPOSIT, not a duplicate;
    * direct debits: debit ``id`` -> ``balance_transaction_id``, WITHDRAWAL, not a duplicate.
    """
    s = steps.where(F.col("action_id").isNotNull())
    transfer = s.select(F.lit(TRANSFER_PATH).alias("bridge_path"),
                        F.col("request_id").alias("bridge_key"),
                        F.col("action_id").alias("movement_key"))
    card = s.where(F.col("balance_step_type").isin("WITHDRAWAL", "DEPOSIT")
                   & (F.col("not_duplicate") == 1)).select(
        F.lit(CARD_PATH).alias("bridge_path"),
        F.col("plastic_transaction_id").alias("bridge_key"),
        F.col("action_id").alias("movement_key"))
    dd_steps = s.where((F.col("balance_step_type") == "WITHDRAWAL") & (F.col("not_duplicate") == 1)) \
        .select("balance_transaction_id", "action_id").distinct()
    dd = debits.where(F.col("balance_transaction_id").isNotNull()) \
        .select("id", "balance_transaction_id").distinct() \
        .join(dd_steps, "balance_transaction_id") \
        .select(F.lit(DIRECT_DEBIT_PATH).alias("bridge_path"),
                F.col("id").alias("bridge_key"),
                F.col("action_id").alias("movement_key"))
    return transfer.unionByName(card).unionByName(dd).where(F.col("bridge_key").isNotNull()).distinct()


def resolve_entities(intervals: DataFrame, bridge: DataFrame) -> DataFrame:
    """Intervals of the three payment types joined to their movements.

    Adds ``bridge_path``, ``movement_key`` (bigint) and ``money_movement_id``
    (its text). One row per (interval, movement).
    """
    path, key = bridge_key()
    keyed = intervals.withColumn("bridge_path", path).withColumn("bridge_key", key) \
        .where(F.col("bridge_key").isNotNull())
    return keyed.join(bridge, ["bridge_path", "bridge_key"]).drop("bridge_key") \
        .withColumn("money_movement_id", F.col("movement_key").cast("string"))


def valid_movements(movements: DataFrame) -> DataFrame:
    """Successful, non-duplicate same- or cross-currency movements."""
    return movements.where(
        F.col("money_movement_id").isNotNull()
        & ~F.col("is_duplicate_money_movement")
        & F.col("is_successful_money_movement")
        & F.col("aggregation_type").isin("same_ccy", "cross_ccy")
    ).select(
        F.col("money_movement_id").alias("movement_key"),
        F.col("profile_id").alias("transaction_profile_id"),
        "action_completed_at_timestamp", "action_amount_gbp", "product_type",
        "action_type", "source_currency", "target_currency",
    )


def flag_lookback(df: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Calendar days from movement completion to label creation, and ``days <= N``."""
    d = calendar_days("action_completed_at_timestamp", "label_created_at")
    return df.withColumn("action_to_label_days", d) \
        .withColumn("included_in_90d_sar_value", F.col("action_to_label_days") <= days)


def attach_movements(linked: DataFrame, movements: DataFrame, how: str = "inner") -> DataFrame:
    """Keep (interval, movement) rows with a valid movement and add its attributes.

    With ``how="left"`` the other rows stay, with NULL attributes.
    """
    return flag_lookback(linked.join(valid_movements(movements), "movement_key", how))


def case_links(subjects: DataFrame, resolutions: DataFrame) -> DataFrame:
    """One row per (profile, investigation case) with the time the case counts as linked.

    The row kept prefers the primary alerted profile, then the lowest alert
    type, then the earliest case creation date (NULLs last), then the lowest
    reporting case id.  The link time is the case resolution time, else the
    reporting resolution date at midnight.
    """
    w = Window.partitionBy("profile_id", "case_id_inv").orderBy(
        F.col("is_primary_alerted_profile").desc_nulls_last(),
        F.col("subject_alert_type_enhanced").asc_nulls_last(),
        F.col("investigation_case_creation_date").asc_nulls_last(),
        F.col("case_id_reporting").asc_nulls_last(),
    )
    best = (
        subjects.where(F.col("case_id_inv").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
    res = resolutions.where(F.col("case_resolution_timestamp").isNotNull()) \
        .select("case_id_inv", "case_resolution_timestamp")
    return best.join(res, "case_id_inv", "left").withColumn(
        "case_link_timestamp",
        F.coalesce(F.col("case_resolution_timestamp"),
                   F.col("reporting_case_resolution_date").cast("timestamp_ntz")),
    ).select("profile_id", *CASE_COLUMNS)


def interval_join(labelled: DataFrame, cases: DataFrame, how: str = "inner", also: Column | None = None) -> DataFrame:
    """Cases of the movement owner whose link time lies in ``[from, to)``.

    With ``how="left"`` rows without such a case stay, with NULL case columns.
    ``also`` is one more condition on both sides.
    """
    c = cases.withColumnRenamed("profile_id", "_case_profile_id")
    cond = (
        (F.col("_case_profile_id") == F.col("transaction_profile_id"))
        & (F.col("case_link_timestamp") >= F.col("label_value_active_from"))
        & (F.col("case_link_timestamp") < F.col("label_value_active_to"))
    )
    return labelled.join(c, cond if also is None else cond & also, how).drop("_case_profile_id")


def interval_join_by_time(labelled: DataFrame, cases: DataFrame, busy_cases: int = BUSY_OWNER_CASES,
                          bin_days: int = BIN_DAYS) -> DataFrame:
    """``interval_join`` that does not compare every interval of a busy owner with every case.

    Owners with more than ``busy_cases`` cases are joined on the owner and a
    time bin.  A case lies in one bin and an interval spans several, up to the
    owner's last case, so each link is found once and the owner's rows spread
    over many tasks.
    """
    busy = cut_lineage(cases.groupBy("profile_id").agg(
        F.count("case_link_timestamp").alias("n"), F.max("case_link_timestamp").alias("_last")).where(
        F.col("n") > busy_cases).drop("n"))
    if busy.isEmpty():
        return interval_join(labelled, cases)
    busy = broadcast_if_small(busy)
    owners = busy.withColumnRenamed("profile_id", "transaction_profile_id")

    def time_bin(ts: str) -> Column:
        return F.floor(F.unix_date(F.col(ts).cast("date")) / bin_days)

    spans = labelled.where(F.col("label_value_active_from") < F.col("label_value_active_to")).join(
        owners, "transaction_profile_id").where(F.col("label_value_active_from") <= F.col("_last")).select(
        *labelled.columns, F.explode(F.sequence(time_bin("label_value_active_from"), F.least(
            time_bin("label_value_active_to"), time_bin("_last")))).alias("_bin"))
    binned = cases.join(busy, "profile_id", "left_semi").withColumn("_case_bin", time_bin("case_link_timestamp"))
    ordinary = labelled.join(owners, "transaction_profile_id", "left_anti").select(*labelled.columns)
    return interval_join(ordinary, cases).unionByName(
        interval_join(spans, binned, also=F.col("_bin") == F.col("_case_bin")).drop("_bin", "_case_bin"))


def rank_case_links(linked: DataFrame) -> DataFrame:
    """Dense rank of cases per ``label_uid`` by (link time, case id); rank 1 is first.

    The rank is computed over the distinct ``(label_uid, link time, case)``
    keys and joined back, so busy intervals never sort every movement row in one
    task.  All rows without a ``label_uid`` form one group, which can be very
    large, so its keys are ranked in ranges by many tasks.
    """
    keys = linked.select("label_uid", "case_link_timestamp", "case_id_inv").distinct()
    order = [F.col("case_link_timestamp").asc_nulls_last(), F.col("case_id_inv").asc_nulls_last()]
    rank = "investigation_case_link_rank"
    named = keys.where(F.col("label_uid").isNotNull()).withColumn(
        rank, F.row_number().over(Window.partitionBy("label_uid").orderBy(*order)).cast("bigint"))
    unnamed = running_in_ranges(keys.where(F.col("label_uid").isNull()), ["label_uid"], order, {rank: F.lit(1)})
    ranked = named.unionByName(unnamed).select(
        F.col("label_uid").alias("_uid"), F.col("case_link_timestamp").alias("_link"), F.col("case_id_inv").alias("_case"),
        F.col(rank).cast("int").alias(rank))
    cond = (
        F.col("label_uid").eqNullSafe(F.col("_uid"))
        & (F.col("case_link_timestamp") == F.col("_link"))
        & (F.col("case_id_inv") == F.col("_case"))
    )
    return linked.join(ranked, cond).drop("_uid", "_link", "_case").withColumn(
        "is_first_investigation_case_linked_to_label_id",
        F.col("investigation_case_link_rank") == 1)
