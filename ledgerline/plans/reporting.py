"""Evidence for two open choices of the SAR metric: when a label has to be active, and when a month is complete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import count_where, month_start
from ledgerline.operators.linking import interval_join_by_time
from ledgerline.operators.metrics import eligible_links
from ledgerline.plans.metric import cases_of, labelled_movements_of, links_of
from ledgerline.sources.tables import Sources

# Times of a case at which a label could have to be active; the metric uses the case link.
CASE_LINK = "CASE_LINK"
REPORTING_TIMES = {
    "CASE_CREATION": "investigation_case_creation_date",
    CASE_LINK: "case_link_timestamp",
    "REPORTING_RESOLUTION": "reporting_case_resolution_date",
    "EXTERNAL_REPORT": "external_report_date",
}


def reporting_times(cases: DataFrame) -> DataFrame:
    """``(profile_id, reporting_timestamp, case_link_timestamp)``: each known time of a profile's cases once.

    The time stands in the column that ``interval_join`` compares with the
    labels, so all choices are judged in the same join.
    """
    times = [F.struct(F.lit(name).alias("reporting_timestamp"),
                      F.col(column).cast("timestamp_ntz").alias("case_link_timestamp"))
             for name, column in REPORTING_TIMES.items()]
    return cases.where(F.col("subject_alert_type_enhanced").isNotNull()).select(
        "profile_id", F.inline(F.array(*times))).where(F.col("case_link_timestamp").isNotNull()).distinct()


def reporting_timestamp_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SAR value numerator under each reporting timestamp, and what it keeps and loses of the present one.

    Always one row per timestamp; without movements the value is 0.
    """
    src = Sources(spark, source_dir)
    in_time = labelled_movements_of(src).where("included_in_90d_sar_value").select(
        "money_movement_id", "transaction_profile_id", "action_amount_gbp",
        "label_value_active_from", "label_value_active_to")
    links = interval_join_by_time(in_time, reporting_times(cases_of(src)))
    movements = links.groupBy("money_movement_id").agg(
        F.max("action_amount_gbp").alias("amount"),
        *(F.max(F.col("reporting_timestamp") == name).alias(name) for name in REPORTING_TIMES))

    def row(name: str) -> Column:
        counts, in_fact = F.col(name), F.col(CASE_LINK)
        value = F.coalesce(F.sum(F.when(counts, F.col("amount"))), F.lit(0))
        return F.struct(
            F.lit(name).alias("reporting_timestamp"), count_where(counts).alias("money_movement_count"),
            value.cast("decimal(28,2)").alias("value_gbp"), count_where(counts & in_fact).alias("kept_movement_count"),
            count_where(~counts & in_fact).alias("lost_movement_count"))

    return movements.agg(F.array(*map(row, REPORTING_TIMES)).alias("rows")).select(F.inline("rows"))


def value_by_delay(movements: DataFrame) -> DataFrame:
    """How each month's value builds up, from ``(completed, linked, amount)`` per movement.

    A month has a row for every number of months since then, from 0 to that of
    its last movement to be linked.  Movements linked before they were
    completed count from the start.
    """
    def months(ts: str) -> Column:
        return F.year(ts) * 12 + F.month(ts)

    counted = movements.groupBy(
        month_start("completed").alias("month"), F.greatest(months("linked") - months("completed"), F.lit(0)).alias("delay"),
    ).agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("value")).alias("added"))
    by_month = counted.groupBy("month").agg(
        F.max("delay").alias("last"), F.map_from_entries(F.collect_list(F.struct("delay", "added"))).alias("added"))
    rows = by_month.select("month", "added", F.explode(F.sequence(F.lit(0), "last")).alias("months_elapsed")).select(
        "month", "months_elapsed", F.try_element_at("added", "months_elapsed").alias("added"))
    so_far = Window.partitionBy("month").orderBy("months_elapsed").rowsBetween(Window.unboundedPreceding, 0)

    def total(column: str, window: Window, kind: str) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0)).cast(kind)

    return rows.select(
        "month", "months_elapsed", total("added.n", so_far, "bigint").alias("money_movement_count"),
        total("added.value", so_far, "decimal(28,2)").alias("value_gbp"),
        total("added.value", Window.partitionBy("month"), "double").alias("latest"),
    ).withColumn("share_of_latest", F.try_divide(F.col("value_gbp").cast("double"), "latest")).drop("latest")


def sar_value_maturity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of completion and months since: movements and value of the numerator linked to a case by then."""
    return value_by_delay(eligible_links(links_of(Sources(spark, source_dir))).groupBy("money_movement_id").agg(
        F.max("action_completed_at_timestamp").alias("completed"), F.min("case_link_timestamp").alias("linked"),
        F.max("action_amount_gbp").alias("amount")))
