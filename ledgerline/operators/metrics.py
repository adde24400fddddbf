"""SAR value numerator (action fact) and its reconciliation with the existing metric.

Every aggregate here is a ``groupBy`` with a map-side partial aggregate, so a
movement carried by very many label/case rows is pre-reduced on each executor
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import in_period, value_change_pct

MATURE_WINDOW = ("2025-01-01", "2026-05-03")

BOTH, CURRENT_ONLY, PROPOSED_ONLY, TOTAL = "BOTH", "CURRENT_ONLY", "PROPOSED_ONLY", "TOTAL"

ACTION_FACT_COLUMNS = (
    "money_movement_id", "transaction_profile_id", "action_completed_at_timestamp",
    "action_amount_gbp", "supporting_label_case_row_count",
)


def eligible_links(base: DataFrame, population: str = "alert_type") -> DataFrame:
    """Base rows inside the 90-day lookback and in the chosen case population.

    ``alert_type``: the governed numerator (alert type present);
    ``externally_reported``: the original reported-case population.
    """
    cond = F.col("included_in_90d_sar_value") == True  # three-valued: NULL excluded
    if population == "alert_type":
        cond = cond & F.col("subject_alert_type_enhanced").isNotNull()
    elif population == "externally_reported":
        cond = cond & (F.col("is_externally_reported") == True)
    else:
        raise ValueError(f"unknown population {population!r}")
    return base.where(cond)


def collapse_to_grain(rows: DataFrame) -> DataFrame:
    """One row per movement: independent maxima and the supporting row count."""
    return rows.groupBy("money_movement_id").agg(
        F.max("transaction_profile_id").alias("transaction_profile_id"),
        F.max("action_completed_at_timestamp").alias("action_completed_at_timestamp"),
        F.max("action_amount_gbp").alias("action_amount_gbp"),
        F.count(F.lit(1)).alias("supporting_label_case_row_count"),
    )


def action_fact(base: DataFrame, population: str = "alert_type") -> DataFrame:
    """The SAR value numerator: each eligible movement once."""
    return collapse_to_grain(eligible_links(base, population)).select(*ACTION_FACT_COLUMNS)


def baseline_actions(metric: DataFrame, start: str = MATURE_WINDOW[0],
                     end: str = MATURE_WINDOW[1]) -> DataFrame:
    """The existing metric in the window, flagged and with an alert type, one row per movement."""
    return (
        metric.where(in_period("action_completed_at_timestamp", start, end)
                     & (F.col("included_in_90d_sar_vol_kri") == True)
                     & F.col("subject_alert_type_enhanced").isNotNull())
        .groupBy(F.col("money_movement_id").cast("string").alias("money_movement_id"))
        .agg(F.max("action_amount_gbp").alias("action_amount_gbp"),
             F.count(F.lit(1)).alias("row_count"))
    )


def reconcile(current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Full outer join on movement id, tagging BOTH / CURRENT_ONLY / PROPOSED_ONLY."""
    c = current.select(F.col("money_movement_id").alias("_cid"),
                       F.col("action_amount_gbp").alias("current_value_gbp"))
    p = proposed.select(F.col("money_movement_id").alias("_pid"),
                        F.col("action_amount_gbp").alias("proposed_value_gbp"))
    bucket = (
        F.when(F.col("_cid").isNotNull() & F.col("_pid").isNotNull(), BOTH)
        .when(F.col("_cid").isNotNull(), CURRENT_ONLY)
        .otherwise(PROPOSED_ONLY)
    )
    return c.join(p, F.col("_cid") == F.col("_pid"), "full_outer").select(
        F.coalesce("_cid", "_pid").alias("money_movement_id"),
        "current_value_gbp", "proposed_value_gbp", bucket.alias("comparison_bucket"))


def movement_comparison(metric: DataFrame, fact: DataFrame, start: str = MATURE_WINDOW[0],
                        end: str = MATURE_WINDOW[1]) -> DataFrame:
    proposed = fact.where(in_period("action_completed_at_timestamp", start, end))
    return reconcile(baseline_actions(metric, start, end), proposed)


def bucket_totals(comparison: DataFrame) -> DataFrame:
    """Per bucket that has rows, plus a TOTAL row that is present even over no rows; one pass over the join.

    A movement that one side lacks counts 0 there.  Over no movements at all the values are NULL.
    """
    def sums(bucket: str) -> Column:
        inside = F.lit(True) if bucket == TOTAL else F.col("comparison_bucket") == bucket

        def value(column: str) -> Column:
            return F.sum(F.when(inside, F.coalesce(column, F.lit(0)))).cast("decimal(38,2)").alias(column)

        return F.struct(F.lit(bucket).alias("comparison_bucket"), F.count_if(inside).alias("money_movement_count"),
                        value("current_value_gbp"), value("proposed_value_gbp"))

    rows = comparison.agg(F.array(*map(sums, (BOTH, CURRENT_ONLY, PROPOSED_ONLY, TOTAL))).alias("rows"))
    return rows.select(F.inline("rows")).where((F.col("money_movement_count") > 0) | (F.col("comparison_bucket") == TOTAL))


def compare_metric(metric: DataFrame, fact: DataFrame, start: str = MATURE_WINDOW[0],
                   end: str = MATURE_WINDOW[1]) -> DataFrame:
    """Reconciliation report: bucket rows and TOTAL with value changes, sorted by bucket."""
    totals = bucket_totals(movement_comparison(metric, fact, start, end))
    change = F.col("proposed_value_gbp") - F.col("current_value_gbp")
    return totals.select(
        "comparison_bucket",
        F.col("money_movement_count").cast("bigint").alias("money_movement_count"),
        F.col("current_value_gbp").cast("decimal(38,2)").alias("current_value_gbp"),
        F.col("proposed_value_gbp").cast("decimal(38,2)").alias("proposed_value_gbp"),
        change.cast("decimal(38,2)").alias("value_change_gbp"),
        value_change_pct(change, F.col("current_value_gbp")).alias("value_change_pct"),
    ).orderBy("comparison_bucket")
