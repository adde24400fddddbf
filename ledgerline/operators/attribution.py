"""Label ids, case summaries and origin-case attribution for strict intervals.

Case links are aggregated per lifecycle *before* they meet the intervals
again, so a label linked to several cases never multiplies interval rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.expressions import SCOPE, SELECTED_TEAM, INSERT, is_open

NO_LABEL_ID = "NO_LABEL_ID"
ORIGIN_EVENT_NOT_OBSERVED = "ORIGIN_EVENT_NOT_OBSERVED"
NO_RETAINED_CASE_ASSOCIATION = "NO_RETAINED_CASE_ASSOCIATION"
UNIQUE_SAME_DAY_CANDIDATE_ORIGIN = "UNIQUE_SAME_DAY_CANDIDATE_ORIGIN"
MULTIPLE_SAME_DAY_CASES = "MULTIPLE_SAME_DAY_CASES"
LATER_CASE_ASSOCIATION_ONLY = "LATER_CASE_ASSOCIATION_ONLY"

STRICT_HISTORY_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("label_lifecycle_key", T.StringType()),
    ("label_value_interval_key", T.StringType()),
    ("label_id", T.LongType()),
    ("owner_entity_id", T.StringType()),
    ("owner_entity_type", T.StringType()),
    ("entity_id", T.StringType()),
    ("entity_type", T.StringType()),
    ("team", T.StringType()),
    ("label", T.StringType()),
    ("interval_started_by", T.StringType()),
    ("interval_start_actor_type", T.StringType()),
    ("interval_start_event_type", T.StringType()),
    ("interval_start_event_id", T.LongType()),
    ("label_value_active_from", T.TimestampNTZType()),
    ("label_value_active_to", T.TimestampNTZType()),
    ("is_currently_active", T.BooleanType()),
    ("reconstruction_status", T.StringType()),
    ("retained_case_association_count", T.LongType()),
    ("retained_case_ids", T.ArrayType(T.LongType())),
    ("earliest_retained_case_association_id", T.LongType()),
    ("earliest_retained_case_bridge_date", T.TimestampNTZType()),
    ("same_day_case_count", T.LongType()),
    ("candidate_origin_case_id", T.LongType()),
    ("case_attribution_status", T.StringType()),
)


def live_registry(registry: DataFrame, team: str = SELECTED_TEAM) -> DataFrame:
    """Registry rows of the team that are not soft-deleted."""
    return registry.where((F.col("team") == team) & F.col("_sdc_deleted_at").isNull()) \
        .select(F.col("id").alias("label_id"), *SCOPE, "label")


def live_links(links: DataFrame) -> DataFrame:
    return links.where(F.col("_sdc_deleted_at").isNull()).select(
        F.col("id").alias("link_id"), "label_id", "dd_case_id",
        F.col("created_at").alias("link_created_at"), "_sdc_extracted_at")


def lifecycle_label_ids(intervals: DataFrame, registry: DataFrame) -> DataFrame:
    """Strict intervals with their recovered label id (one row per interval and id).

    Open intervals match live registry rows on scope and label; every id found
    for any open interval of a lifecycle is given to all its intervals, and a
    lifecycle without one keeps a single row with a NULL id.  The result keeps
    every interval column and is hash-partitioned by the lifecycle key, which
    the lifecycle-level steps below reuse without another exchange.
    """
    open_intervals = intervals.where(is_open("label_value_active_to")) \
        .select("label_lifecycle_key", *SCOPE, "label")
    ids = open_intervals.join(live_registry(registry), [*SCOPE, "label"]) \
        .select("label_lifecycle_key", "label_id").distinct()
    return intervals.join(ids, "label_lifecycle_key", "left").withColumn(
        "is_currently_active", is_open("label_value_active_to") & F.col("label_id").isNotNull())


def with_lifecycle_summary(ids: DataFrame) -> DataFrame:
    """Add each (lifecycle, label id)'s first observed time and starting event type.

    Ties on the start time go to the smaller start event id.  A window over the
    lifecycle key keeps the rows in place (no aggregate joined back).
    """
    w = Window.partitionBy("label_lifecycle_key", "label_id")
    return ids.select(
        "*",
        F.min("label_value_active_from").over(w).alias("label_lifecycle_created_at"),
        F.min_by("interval_start_event_type",
                 F.struct("label_value_active_from", "interval_start_event_id")).over(w)
        .alias("label_lifecycle_start_event_type"),
    )


def lifecycle_summaries(ids_with_summary: DataFrame) -> DataFrame:
    """One row per (lifecycle, label id) with its first time and starting event type."""
    return ids_with_summary.select(
        "label_lifecycle_key", "label_id", "label_lifecycle_created_at",
        "label_lifecycle_start_event_type").distinct()


def case_candidates(summaries: DataFrame, links: DataFrame) -> DataFrame:
    """Lifecycles with a label id expanded to their live case links, ranked by link time."""
    w = Window.partitionBy("label_lifecycle_key").orderBy(
        F.col("link_created_at").asc_nulls_last(),
        F.col("_sdc_extracted_at").asc_nulls_last(),
        F.col("link_id").asc_nulls_last(),
    )
    same_day = F.coalesce(
        (F.col("label_lifecycle_start_event_type") == INSERT)
        & (F.to_date("link_created_at") == F.to_date("label_lifecycle_created_at")),
        F.lit(False),
    )
    return (
        summaries.where(F.col("label_id").isNotNull())
        .join(live_links(links), "label_id")
        .withColumn("association_rank", F.row_number().over(w))
        .withColumn("is_same_day", same_day)
        .select("label_lifecycle_key", "label_id", "link_id", "dd_case_id", "link_created_at",
                "association_rank", "is_same_day")
    )


def lifecycle_case_summary(candidates: DataFrame) -> DataFrame:
    """Per lifecycle: distinct cases, the first link, and a unique same-day origin case.

    Distinct counts are the sizes of the collected sets (one aggregate, no
    ``Expand``); sets are per lifecycle and bounded by its links.
    """
    first = F.col("association_rank") == 1
    same_day_cases = F.array_sort(F.collect_set(F.when(F.col("is_same_day"), F.col("dd_case_id"))))
    agg = candidates.groupBy("label_lifecycle_key").agg(
        F.array_sort(F.collect_set("dd_case_id")).alias("retained_case_ids"),
        F.min(F.when(first, F.col("dd_case_id"))).alias("earliest_retained_case_association_id"),
        F.min(F.when(first, F.col("link_created_at"))).alias("earliest_retained_case_bridge_date"),
        same_day_cases.alias("_same_day"),
    )
    return agg.select(
        "label_lifecycle_key",
        F.size("retained_case_ids").cast("bigint").alias("retained_case_association_count"),
        "retained_case_ids",
        "earliest_retained_case_association_id",
        "earliest_retained_case_bridge_date",
        F.size("_same_day").cast("bigint").alias("same_day_case_count"),
        F.when(F.size("_same_day") == 1, F.col("_same_day")[0]).alias("candidate_origin_case_id"),
    )


def attribution_status(ids_with_summary: DataFrame, case_summary: DataFrame) -> DataFrame:
    """Add the case-attribution status per (interval, label id), by ordered rules,
    and the lifecycle's case summary columns (NULL when it has no live link)."""
    c = case_summary.withColumn("_has_links", F.lit(True))
    status = (
        F.when(F.col("label_id").isNull(), NO_LABEL_ID)
        .when(F.col("label_lifecycle_start_event_type") != INSERT, ORIGIN_EVENT_NOT_OBSERVED)
        .when(F.col("_has_links").isNull(), NO_RETAINED_CASE_ASSOCIATION)
        .when(F.col("same_day_case_count") == 1, UNIQUE_SAME_DAY_CANDIDATE_ORIGIN)
        .when(F.col("same_day_case_count") > 1, MULTIPLE_SAME_DAY_CASES)
        .otherwise(LATER_CASE_ASSOCIATION_ONLY)
    )
    return ids_with_summary.join(c, "label_lifecycle_key", "left") \
        .withColumn("case_attribution_status", status).drop("_has_links")


def assemble_history(attributed: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Interval rows with ids, case summary and status, plus unresolved placeholders."""
    return conform(attributed).unionByName(conform(unresolved))


def conform(df: DataFrame) -> DataFrame:
    """Select the strict-history columns in order, typing absent ones as NULL."""
    present = set(df.columns)
    return df.select(*[
        (F.col(n) if n in present else F.lit(None)).cast(t).alias(n)
        for n, t in STRICT_HISTORY_COLUMNS
    ])
