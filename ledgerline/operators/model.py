"""Learning which investigation cases will be externally reported.

Features are aggregated per case from the investigation base (label, movement
and case attributes) with grouped aggregates; the model is a Spark ML logistic
regression, trained and scored on the executors.  Cases are split into
training and held-out sets by a hash of the case id, so the split is
repeatable and independent of row order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = (
    "log_movement_count", "log_value", "label_count", "interval_count",
    "lookback_share", "primary_profile", "log_days_to_link", "typology_count",
)


def case_features(base: DataFrame) -> DataFrame:
    """One row per investigation case with its features and reported flag."""
    per_case = base.groupBy("case_id_inv").agg(
        F.count_distinct("money_movement_id").alias("movement_count"),
        F.sum("action_amount_gbp").cast("double").alias("value"),
        F.count_distinct("label").alias("label_count"),
        F.count_distinct("label_start_event_id").alias("interval_count"),
        F.avg(F.when(F.col("included_in_90d_sar_value") == True, 1.0).otherwise(0.0)).alias("lookback_share"),
        F.max(F.when(F.col("is_primary_alerted_profile") == True, 1.0).otherwise(0.0)).alias("primary_profile"),
        F.avg(F.datediff(F.col("case_link_timestamp").cast("date"),
                         F.col("investigation_case_creation_date"))).alias("days_to_link"),
        F.count_distinct("typology").alias("typology_count"),
        F.max("subject_alert_type_grouped").alias("alert_group"),
        F.max(F.col("is_externally_reported").cast("int")).alias("reported"),
    )
    return per_case.select(
        "case_id_inv",
        F.log1p("movement_count").alias("log_movement_count"),
        F.log1p(F.greatest(F.coalesce("value", F.lit(0.0)), F.lit(0.0))).alias("log_value"),
        F.col("label_count").cast("double"), F.col("interval_count").cast("double"),
        "lookback_share", "primary_profile",
        F.log1p(F.greatest(F.coalesce("days_to_link", F.lit(0.0)), F.lit(0.0))).alias("log_days_to_link"),
        F.col("typology_count").cast("double"),
        F.coalesce("alert_group", F.lit("NONE")).alias("alert_group"),
        F.col("reported").cast("double").alias("label"),
        F.when(F.pmod(F.xxhash64("case_id_inv"), F.lit(5)) == 0, "holdout").otherwise("train").alias("split"),
    )


def fit_and_score(features: DataFrame) -> DataFrame:
    """Train on the training split and score every case with a known outcome."""
    labelled = features.where(F.col("label").isNotNull())
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="alert_group", outputCol="alert_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["alert_idx"], outputCols=["alert_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "alert_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(labelled.where(F.col("split") == "train"))
    scored = model.transform(labelled)
    return scored.select(
        "case_id_inv", "split",
        (F.col("label") == 1.0).alias("is_externally_reported"),
        vector_to_array("probability")[1].alias("reported_probability"),
        (F.col("prediction") == 1.0).alias("predicted_reported"),
    )
