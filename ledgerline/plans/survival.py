"""How long label values last, counting those that are still active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import count_where, days_between, is_open
from ledgerline.plans.metric import intervals_of
from ledgerline.sources.tables import Sources


def survival_curves(lives: DataFrame, group: str, days: str, ended: str) -> DataFrame:
    """Kaplan-Meier curves per ``group``: the share of lives that last beyond each length at which one ended.

    A life that has not ended counts among those at risk up to its length so
    far.  Lives are first counted per length, so a frequent group meets in one
    task only as one row per day.
    """
    lengths = lives.groupBy(group, days).agg(F.count(F.lit(1)).alias("lives"), count_where(F.col(ended)).alias("ended_count"))
    by_length = Window.partitionBy(group).orderBy(days)
    at_risk = F.sum("lives").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return lengths.select(group, days, at_risk.alias("at_risk_count"), "ended_count").where(F.col("ended_count") > 0).select(
        "*", F.product(1 - F.col("ended_count") / F.col("at_risk_count")).over(
            by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("survival_share"))


def label_lives(intervals: DataFrame, until: Column) -> DataFrame:
    """``(label, days, ended)``: the whole days each label value lasted, up to ``until`` if it is still active.

    Intervals without a start, and those that would end before it, are left out.
    """
    ended = ~is_open("label_value_active_to")
    end = F.when(ended, F.col("label_value_active_to")).otherwise(until)
    return intervals.where(end >= F.col("label_value_active_from")).select(
        "label", F.floor(days_between("label_value_active_from", end)).cast("int").alias("days"), ended.alias("ended"))


def label_survival_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per label value and number of days: how many were at risk, how many ended, and the share that lasted longer."""
    src = Sources(spark, source_dir)
    latest = src.change_log(["_sdc_batched_at"]).agg(F.max("_sdc_batched_at").alias("until"))
    lives = label_lives(intervals_of(src).crossJoin(F.broadcast(latest)), F.col("until"))
    return survival_curves(lives, "label", "days", "ended")
