"""Exposure of investigated profiles to externally reported ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.exposure import exposure_scores
from ledgerline.sources.tables import Sources


def profile_exposure_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per investigated profile, how closely shared cases tie it to externally reported profiles."""
    subjects = Sources(spark, source_dir).case_subjects(["profile_id", "case_id_inv", "is_externally_reported"]).where(
        F.col("profile_id").isNotNull() & F.col("case_id_inv").isNotNull())
    members = subjects.select(F.col("profile_id").alias("node"), F.col("case_id_inv").alias("group")).distinct()
    reported = F.coalesce(F.bool_or("is_externally_reported"), F.lit(False))
    profiles = subjects.groupBy(F.col("profile_id").alias("node")).agg(reported.alias("is_marked"))
    return exposure_scores(members, profiles).select(
        F.col("node").alias("profile_id"), F.col("is_marked").alias("is_reported"), "score")
