"""The audit of the strict history, estimated from a sample of whole scopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import SCOPE
from ledgerline.operators.quality import validate_history
from ledgerline.plans.strict import STRICT_LOG_COLUMNS, StrictModel, history_from_model
from ledgerline.sources.tables import Sources

SAMPLED_BUCKETS = 64
# Standard errors on either side of an estimate.  Lifecycles of one scope resemble each
# other, so the bounds are wider than independent lifecycles would need.
ERRORS = 4.5


def share_bounds(count: Column, total: Column, errors: float = ERRORS) -> tuple[Column, Column]:
    """Wilson bounds, in percent, of the share that ``count`` of ``total`` sampled things stand for.

    They stay within 0 and 100 and are never narrower than 0 for rare or universal things.
    """
    p, square = count / total, errors ** 2
    middle = (p + square / (2 * total)) / (1 + square / total)
    half = errors * F.sqrt(p * (1 - p) / total + square / (4 * total * total)) / (1 + square / total)
    return (100 * F.greatest(middle - half, F.lit(0.0))), (100 * F.least(middle + half, F.lit(1.0)))


def estimated_validation(log: DataFrame, registry: DataFrame, links: DataFrame, buckets: int = SAMPLED_BUCKETS) -> DataFrame:
    """The report of ``validate_history`` with bounds, from one scope in ``buckets``.

    A fixed hash of the scope decides, right in the scan, so only the sampled
    histories are moved and reconstructed, and reruns agree.
    """
    sampled = log.where(F.pmod(F.xxhash64(F.lit("estimate"), *SCOPE), F.lit(buckets)) == 0)
    report = validate_history(history_from_model(StrictModel.from_log(sampled, materialize=True), registry, links))
    everything = F.max(F.when(F.col("status") == "TOTAL", F.col("lifecycle_count"))).alias("total")
    low, high = share_bounds(F.least("lifecycle_count", "total"), F.col("total"))
    # The report's shares are rounded to two decimals; bounds are rounded outwards.
    low, high = F.least(F.floor(low * 100) / 100, "pct"), F.greatest(F.ceil(high * 100) / 100, "pct")
    known = F.col("total") > 0
    return report.crossJoin(F.broadcast(report.agg(everything))).where(F.col("status") != "TOTAL").withColumn(
        "pct", F.least(F.col("pct_of_lifecycles"), F.lit(100.0))).select(
        "category", "status", F.when(known, F.col("pct")).alias("estimated_pct"),
        F.when(known, low).otherwise(0.0).alias("low_pct"), F.when(known, high).otherwise(100.0).alias("high_pct"),
        F.col("total").alias("sampled_lifecycle_count"))


def strict_validation_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the full validation report would say, within bounds, without rebuilding the full history."""
    src = Sources(spark, source_dir)
    return estimated_validation(src.change_log(STRICT_LOG_COLUMNS), src.label_registry(), src.label_case_links())
