"""Reports over the change log, the metric chain and the strict history.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame.
Aggregations that count distinct things per group first aggregate on the
finer key (map-side partial aggregation), so hot owners, movements or cases
are pre-reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import (
    SCOPE,
    count_where,
    days_between,
    in_period,
    is_open,
    is_selected_event,
    month_start,
    ntz,
)
from ledgerline.operators.events import annotate_events, scope_window, select_events, transitions
from ledgerline.operators.linking import (
    attach_movements,
    bridge_key,
    exclude_label_group,
    interval_join,
    movement_bridge,
    valid_movements,
)
from ledgerline.operators.metrics import BOTH, CURRENT_ONLY, MATURE_WINDOW, eligible_links, movement_comparison
from ledgerline.operators.permissive import label_intervals
from ledgerline.operators.quality import change_log_quality
from ledgerline.plans import metric, strict
from ledgerline.sources.store import cut_lineage
from ledgerline.sources.tables import Sources

AS_OF_DEFAULT = "2026-08-01 00:00:00"
LATE_CUTOFF_DEFAULT = "2026-09-01 00:00:00"
LOOKBACK_WINDOWS = (30, 60, 90, 180, 365)
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)

EVENT_COLUMNS = ("id", *SCOPE, "label", "event_type", "created_at")


# ---- change log ------------------------------------------------------------

def event_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every selected event with its position, previous label, lifecycle and running count."""
    events = annotate_events(select_events(Sources(spark, source_dir).change_log(EVENT_COLUMNS)))
    return events.select("id", "event_sequence", "previous_label", "lifecycle_number",
                         "active_after", "lifecycle_created_at")


def label_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each label is changed into another by an UPDATE, and in how many scopes."""
    t = transitions(annotate_events(select_events(Sources(spark, source_dir).change_log(EVENT_COLUMNS))))
    per_scope = t.groupBy(F.col("previous_label").alias("from_label"), F.col("label").alias("to_label"),
                          *SCOPE).agg(F.count(F.lit(1)).alias("n"))
    return per_scope.groupBy("from_label", "to_label").agg(
        F.sum("n").cast("bigint").alias("transition_count"),
        F.count(F.lit(1)).alias("scope_count"))


def busiest_label_owners(spark: SparkSession, source_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` owner profiles by selected events (a top-k report)."""
    log = Sources(spark, source_dir).change_log(("id", *SCOPE))
    events = select_events(log).where(F.col("owner_entity_id").isNotNull())
    per_scope = events.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("n"))
    per_owner = per_scope.groupBy("owner_entity_id").agg(
        F.sum("n").cast("bigint").alias("event_count"), F.count(F.lit(1)).alias("scope_count"))
    order = [F.col("event_count").desc(), F.col("owner_entity_id").asc()]
    topk = per_owner.orderBy(*order).limit(top)
    return topk.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "owner_entity_id", "event_count", "scope_count")


def late_arrival_scopes(spark: SparkSession, source_dir: str,
                        cutoff: str = LATE_CUTOFF_DEFAULT) -> DataFrame:
    """Scopes touched by rows arriving at or after ``cutoff``, with how many arrived late."""
    events = select_events(Sources(spark, source_dir).change_log(("id", *SCOPE, "created_at", "_sdc_batched_at")))
    late = F.col("created_at").isNull() | (F.col("created_at") < ntz(cutoff))
    return events.where(F.col("_sdc_batched_at") >= ntz(cutoff)).groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("new_event_count"),
        count_where(late).alias("late_event_count"),
        F.min(F.when(late, F.col("created_at"))).alias("earliest_late_created_at"),
    )


def change_log_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count of each known change-log defect, 0 when clean."""
    return change_log_quality(Sources(spark, source_dir).change_log((*EVENT_COLUMNS, "_sdc_batched_at")))


def labels_active_at(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Label values active on each transaction at ``as_of`` (half-open intervals)."""
    t = ntz(as_of)
    iv = metric.intervals_of(Sources(spark, source_dir))
    return iv.where((F.col("label_value_active_from") <= t) & (t < F.col("label_value_active_to"))).select(
        "label_uid", "label_owner_profile_id", "entity_id", "entity_type", "team", "label",
        "label_created_at", "label_value_active_from", "label_value_active_to", "label_start_event_id")


def label_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per label: interval counts and the mean length of closed intervals in days."""
    iv = metric.intervals_of(Sources(spark, source_dir))
    frm, to = F.col("label_value_active_from"), F.col("label_value_active_to")
    closed = ~is_open(to) & (to >= frm)
    days = days_between(frm, to)
    return iv.groupBy("label").agg(
        F.count(F.lit(1)).alias("interval_count"),
        count_where(is_open(to)).alias("open_count"),
        count_where(closed).alias("closed_count"),
        F.avg(F.when(closed, days)).cast("double").alias("mean_closed_days"),
        count_where(to < frm).alias("inverted_count"),
    )


def status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scopes per reconstruction status by the month their history starts."""
    events = strict.model_of(spark, source_dir).events
    scopes = events.select("*", F.min("created_at").over(scope_window()).alias("_first_at")) \
        .where(F.col("event_sequence") == 1) \
        .select(month_start("_first_at").alias("month"), "reconstruction_status")
    counts = scopes.groupBy("month", "reconstruction_status").agg(F.count(F.lit(1)).alias("scope_count"))
    return counts.select(
        "month", "reconstruction_status", "scope_count",
        (F.col("scope_count") / F.sum("scope_count").over(Window.partitionBy("month")))
        .cast("double").alias("share_of_month"))


def approx_scopes_per_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scopes (exact: one row per scope) and owners (HyperLogLog, 1% error) per status."""
    events = strict.model_of(spark, source_dir).events
    scopes = events.where(F.col("event_sequence") == 1)
    return scopes.groupBy("reconstruction_status").agg(
        F.count(F.lit(1)).alias("scope_count"),
        F.approx_count_distinct("owner_entity_id", rsd=0.01).alias("owner_count"))


def permissive_strict_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per complete scope: do the permissive and strict reconstructions give the same intervals?"""
    src = Sources(spark, source_dir)
    model = strict.model_of(spark, source_dir)
    key = ["label", "label_value_active_from", "label_value_active_to"]
    perm = metric.intervals_of(src).select(
        F.col("label_owner_profile_id").alias("owner_entity_id"),
        F.lit("PROFILE").alias("owner_entity_type"), "entity_id", "entity_type", "team", *key,
        F.lit(1).alias("p"), F.lit(0).alias("s"))
    stri = model.intervals.select(*SCOPE, *key, F.lit(0).alias("p"), F.lit(1).alias("s"))
    per_value = perm.unionByName(stri).groupBy(*SCOPE, *key).agg(
        F.sum("p").alias("p"), F.sum("s").alias("s"))
    per_scope = per_value.groupBy(*SCOPE).agg(
        F.sum("p").cast("bigint").alias("permissive_count"),
        F.sum("s").cast("bigint").alias("strict_count"),
        F.bool_and(F.col("p") == F.col("s")).alias("agree"))
    statuses = model.events.where(F.col("event_sequence") == 1).select(*SCOPE, "reconstruction_status")
    return statuses.join(per_scope, list(SCOPE), "left").select(
        *SCOPE, "reconstruction_status",
        F.coalesce("permissive_count", F.lit(0)).cast("bigint").alias("permissive_count"),
        F.coalesce("strict_count", F.lit(0)).cast("bigint").alias("strict_count"),
        F.coalesce("agree", F.lit(True)).alias("agree"))


def registry_state_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scope and label pairs where open strict intervals and live registry rows disagree."""
    src = Sources(spark, source_dir)
    opened = strict.model_of(spark, source_dir).intervals.where(is_open("label_value_active_to")) \
        .select(*SCOPE, "label", F.lit(1).alias("o"), F.lit(0).alias("r"))
    live = src.label_registry().where(F.col("_sdc_deleted_at").isNull() & is_selected_event()) \
        .select(*SCOPE, "label", F.lit(0).alias("o"), F.lit(1).alias("r"))
    counts = opened.unionByName(live).groupBy(*SCOPE, "label").agg(
        F.sum("o").cast("bigint").alias("open_interval_count"),
        F.sum("r").cast("bigint").alias("live_registry_count"))
    return counts.where(F.col("open_interval_count") != F.col("live_registry_count"))


# ---- metric chain ----------------------------------------------------------

def _per_movement_value(rows: DataFrame, *keys: str) -> DataFrame:
    """Per (keys, movement): the movement's largest amount, counted once."""
    return rows.groupBy(*keys, "money_movement_id").agg(F.max("action_amount_gbp").alias("amount"))


def _value_by(rows: DataFrame, *keys: str) -> DataFrame:
    return _per_movement_value(rows, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("money_movement_count"),
        F.sum("amount").cast("decimal(28,2)").alias("value_gbp"))


def sar_value_by_typology(spark: SparkSession, source_dir: str) -> DataFrame:
    """SAR value numerator per label typology, each movement once per typology."""
    base = metric.links_of(Sources(spark, source_dir))
    return _value_by(eligible_links(base), "typology_group_raw", "typology")


def case_linked_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per investigation case: eligible movements and their value, each movement once per case."""
    base = metric.links_of(Sources(spark, source_dir))
    return _value_by(eligible_links(base), "case_id_inv")


def profile_sar_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """SAR value numerator per transaction owner profile."""
    fact = metric.fact_of(Sources(spark, source_dir))
    return fact.groupBy("transaction_profile_id").agg(
        F.count(F.lit(1)).alias("money_movement_count"),
        F.sum("action_amount_gbp").cast("decimal(28,2)").alias("value_gbp"),
        F.min("action_completed_at_timestamp").alias("first_completed_at"),
        F.max("action_completed_at_timestamp").alias("last_completed_at"))


def sar_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly series of the SAR value numerator by completion month."""
    fact = metric.fact_of(Sources(spark, source_dir))
    return fact.groupBy(month_start("action_completed_at_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("money_movement_count"),
        F.sum("action_amount_gbp").cast("decimal(28,2)").alias("value_gbp"))


def approx_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and tail quantiles (rank error 1e-4) of numerator amounts."""
    fact = metric.fact_of(Sources(spark, source_dir)).where(F.col("action_amount_gbp").isNotNull())
    q = F.percentile_approx(F.col("action_amount_gbp").cast("double"), list(QUANTILES), 10000)
    out = fact.agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    names = ["p25", "p50", "p75", "p90", "p99"]
    return out.select("n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def lookback_sensitivity(spark: SparkSession, source_dir: str,
                         windows: tuple[int, ...] = LOOKBACK_WINDOWS) -> DataFrame:
    """Numerator movements and value when the 90-day lookback is replaced by other windows."""
    base = metric.links_of(Sources(spark, source_dir)).where(
        F.col("subject_alert_type_enhanced").isNotNull() & F.col("action_to_label_days").isNotNull())
    per_day = base.groupBy("money_movement_id", "action_to_label_days").agg(
        F.max("action_amount_gbp").alias("amount"))
    lookbacks = F.explode(F.array(*[F.lit(w) for w in windows])).alias("lookback_days")
    expanded = per_day.select("*", lookbacks).where(F.col("action_to_label_days") <= F.col("lookback_days"))
    per_movement = expanded.groupBy("lookback_days", "money_movement_id").agg(F.max("amount").alias("amount"))
    totals = per_movement.groupBy("lookback_days").agg(
        F.count(F.lit(1)).alias("money_movement_count"),
        F.sum("amount").cast("decimal(28,2)").alias("value_gbp"))
    every = spark.createDataFrame([(w,) for w in windows], "lookback_days int")
    return every.join(totals, "lookback_days", "left").select(
        F.col("lookback_days").cast("int"),
        F.coalesce("money_movement_count", F.lit(0)).cast("bigint").alias("money_movement_count"),
        "value_gbp")


def movement_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per linked movement: base rows, intervals, labels and cases it carries."""
    base = metric.links_of(Sources(spark, source_dir))
    eligible = (F.col("included_in_90d_sar_value") == True) & F.col("subject_alert_type_enhanced").isNotNull()
    return base.groupBy("money_movement_id").agg(
        F.count(F.lit(1)).alias("base_row_count"),
        F.count_distinct("label_start_event_id").alias("interval_count"),
        F.count_distinct("label").alias("label_count"),
        F.count_distinct("case_id_inv").alias("case_count"),
        count_where(eligible).alias("eligible_row_count"))


def unmatched_label_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-fraud labelled entities that reach no valid movement, with the reason."""
    src = Sources(spark, source_dir)
    iv = exclude_label_group(metric.intervals_of(src))
    entities = iv.groupBy("entity_id", "entity_type").agg(F.count(F.lit(1)).alias("interval_count"))
    path, key = bridge_key()
    keyed = entities.select("*", path.alias("bridge_path"), key.alias("bridge_key"))
    reached = keyed.join(movement_bridge(src.action_steps(), src.direct_debits()),
                         ["bridge_path", "bridge_key"], "left")
    valid = valid_movements(src.movements()).select("movement_key", F.lit(True).alias("_valid"))
    flags = reached.join(valid, "movement_key", "left").groupBy(
        "entity_id", "entity_type", "bridge_key", "interval_count").agg(
        F.bool_or(F.col("movement_key").isNotNull()).alias("has_step"),
        F.bool_or(F.coalesce("_valid", F.lit(False))).alias("has_valid"))
    non_numeric = F.col("entity_type").isin("TRANSFER", "CARD_TRANSACTION") & F.col("bridge_key").isNull()
    reason = F.when(non_numeric, "NON_NUMERIC_ID").when(~F.col("has_step"), "NO_STEP") \
        .otherwise("NO_VALID_MOVEMENT")
    return flags.where(~F.col("has_valid")).select(
        "entity_id", "entity_type", reason.alias("reason"), F.col("interval_count").cast("bigint"))


def canonical_reporting_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """One canonical reporting case per labelled movement that links to a case.

    Preference: a link that counts in the SAR value numerator, an externally
    reported case, then the earliest link time, then the lowest investigation
    and reporting case ids.  ``is_sar_eligible`` tells whether the movement
    counts in the numerator.
    """
    base = metric.links_of(Sources(spark, source_dir)).withColumn("is_sar_eligible", F.coalesce(
        F.col("included_in_90d_sar_value") & F.col("subject_alert_type_enhanced").isNotNull(), F.lit(False)))
    reported_rank = F.when(F.col("is_externally_reported") == True, 0) \
        .when(F.col("is_externally_reported") == False, 1).otherwise(2)
    order = F.struct((~F.col("is_sar_eligible")).alias("e"), reported_rank.alias("r"),
                     F.col("case_link_timestamp").alias("t"), F.col("case_id_inv").alias("c"),
                     F.col("case_id_reporting").alias("cr"))
    choice = F.struct("case_id_inv", "case_id_reporting", "case_link_timestamp", "is_externally_reported",
                      "subject_alert_type_enhanced", "external_report_date", "is_sar_eligible")
    per_case = base.groupBy("money_movement_id", "case_id_inv").agg(
        F.min_by(choice, order).alias("c"), F.min(order).alias("order"))
    picked = per_case.groupBy("money_movement_id").agg(
        F.min_by("c", "order").alias("c"), F.count(F.lit(1)).alias("candidate_case_count"))
    return picked.select("money_movement_id", "c.*", "candidate_case_count")


def sar_value_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, the SAR value numerator as a share of the value of all valid movements."""
    src = Sources(spark, source_dir)

    def monthly(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy(month_start("action_completed_at_timestamp").alias("month")).agg(
            F.count(F.lit(1)).alias(f"{side}_movement_count"),
            F.sum(F.coalesce("action_amount_gbp", F.lit(0))).cast("decimal(28,2)").alias(f"{side}_value_gbp"))

    eligible = monthly(valid_movements(src.movements()), "eligible")
    sar = monthly(metric.fact_of(src), "sar").withColumnRenamed("month", "_month")
    value = F.coalesce("sar_value_gbp", F.lit(0).cast("decimal(28,2)"))
    return eligible.join(sar, F.col("month").eqNullSafe(F.col("_month")), "left").select(
        "month", "eligible_movement_count", "eligible_value_gbp",
        F.coalesce("sar_movement_count", F.lit(0)).cast("bigint").alias("sar_movement_count"),
        value.alias("sar_value_gbp"),
        F.when(F.col("eligible_value_gbp") != 0, value.cast("double") / F.col("eligible_value_gbp").cast("double"))
        .alias("sar_value_rate"))


def case_link_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from label creation to the first link of each case, per label typology.

    Links are counted by their days first, so the running counts that give the
    quantiles order a few thousand distinct days, not every link.
    """
    links = metric.links_of(Sources(spark, source_dir)).groupBy(
        "typology_group_raw", "typology", "label_start_event_id", "case_id_inv").agg(
        F.date_diff(F.min("case_link_timestamp"), F.min("label_created_at")).alias("days"))
    typology = ["typology_group_raw", "typology"]
    counted = links.groupBy(*typology, "days").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*typology).orderBy("days"))
    counted = counted.withColumns({"upto": upto, "total": F.sum("n").over(Window.partitionBy(*typology))})

    def quantile(percent: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("days")))

    return counted.groupBy(*typology).agg(
        F.sum("n").alias("link_count"),
        F.coalesce(F.sum(F.when(F.col("days") == 0, F.col("n"))), F.lit(0)).cast("bigint").alias("same_day_count"),
        F.min("days").alias("min_days"), quantile(50).alias("median_days"), quantile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
        (F.sum(F.col("n") * F.col("days")) / F.sum("n")).alias("mean_days"))


def label_source_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per analyst, rule or service that starts labels: how far its intervals get, and the value they support.

    A NULL source is a source of its own.  A movement labelled by several
    sources counts fully in each.
    """
    src = Sources(spark, source_dir)
    source, interval = "label_value_started_by", "label_start_event_id"
    intervals = cut_lineage(exclude_label_group(metric.intervals_of(src)))
    linked = interval_join(metric.labelled_movements_of(src, intervals), metric.cases_of(src), "left")
    counted = F.coalesce(F.col("included_in_90d_sar_value") & F.col("case_id_inv").isNotNull()
                         & F.col("subject_alert_type_enhanced").isNotNull(), F.lit(False))
    pairs = cut_lineage(linked.groupBy(source, interval, "money_movement_id").agg(
        F.bool_or(F.col("case_id_inv").isNotNull()).alias("linked"),
        F.coalesce(F.bool_or("is_externally_reported"), F.lit(False)).alias("reported"),
        F.bool_or(counted).alias("counted"), F.max("action_amount_gbp").alias("amount")))
    reached = pairs.groupBy(source, interval).agg(F.bool_or("linked").alias("linked"),
                                                  F.bool_or("reported").alias("reported"))
    values = pairs.where("counted").groupBy(source, "money_movement_id").agg(F.max("amount").alias("amount"))
    parts = intervals.groupBy(source).agg(F.count(F.lit(1)).alias("interval_count")).unionByName(
        reached.groupBy(source).agg(F.count(F.lit(1)).alias("movement_interval_count"),
                                    count_where(F.col("linked")).alias("linked_interval_count"),
                                    count_where(F.col("reported")).alias("reported_interval_count")),
        allowMissingColumns=True).unionByName(
        values.groupBy(source).agg(F.sum("amount").alias("value_gbp")), allowMissingColumns=True)

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0))

    counts = ["interval_count", "movement_interval_count", "linked_interval_count", "reported_interval_count"]
    return parts.groupBy(source).agg(
        *[total(c).cast("bigint").alias(c) for c in counts],
        (total("reported_interval_count") / total("interval_count")).alias("reported_share"),
        total("value_gbp").cast("decimal(28,2)").alias("value_gbp"))


def metric_difference_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why only one of the existing and proposed SAR metrics counts a movement.

    The reason is the first requirement that the movement fails in the other
    metric.  How far each labelled movement gets is worked out once, and gives
    both the proposed fact and the reasons.
    """
    src = Sources(spark, source_dir)
    linked = interval_join(attach_movements(metric.entity_movements(src), src.movements(), "left"),
                           metric.cases_of(src), "left")
    has_case = F.col("case_id_inv").isNotNull()
    in_time = has_case & F.coalesce("included_in_90d_sar_value", F.lit(False))
    traced = cut_lineage(linked.groupBy("money_movement_id").agg(
        F.bool_or(has_case).alias("has_case"), F.bool_or(in_time).alias("in_time"),
        F.bool_or(in_time & F.col("subject_alert_type_enhanced").isNotNull()).alias("in_fact"),
        F.max("action_completed_at_timestamp").alias("action_completed_at_timestamp"),
        F.max("action_amount_gbp").alias("action_amount_gbp")))
    valid = valid_movements(src.movements()).select(
        F.col("movement_key").cast("string").alias("money_movement_id"), F.lit(True).alias("is_valid")).distinct()
    in_window = in_period("action_completed_at_timestamp", *MATURE_WINDOW)
    existing = src.baseline_metric().groupBy(F.col("money_movement_id").cast("string").alias("money_movement_id")).agg(
        F.coalesce(F.bool_or(in_window), F.lit(False)).alias("metric_in_window"),
        F.coalesce(F.bool_or(in_window & F.col("included_in_90d_sar_vol_kri")), F.lit(False)).alias("metric_in_time"))
    current_only = F.when(F.col("is_valid").isNull(), "NO_VALID_MOVEMENT").when(F.col("has_case").isNull(), "NO_LABEL") \
        .when(~F.col("has_case"), "NO_CASE_LINK").when(~F.col("in_time"), "OUTSIDE_LOOKBACK") \
        .when(~F.col("in_fact"), "NO_ALERT_TYPE").otherwise("OUTSIDE_WINDOW")
    proposed_only = F.when(F.col("metric_in_window").isNull(), "NOT_IN_METRIC") \
        .when(~F.col("metric_in_window"), "OUTSIDE_WINDOW").when(~F.col("metric_in_time"), "OUTSIDE_LOOKBACK") \
        .otherwise("NO_ALERT_TYPE")
    one_sided = movement_comparison(src.baseline_metric(), traced.where("in_fact")).where(
        F.col("comparison_bucket") != BOTH)
    stages = traced.select("money_movement_id", "has_case", "in_time", "in_fact")
    return one_sided.join(stages, "money_movement_id", "left").join(valid, "money_movement_id", "left") \
        .join(existing, "money_movement_id", "left").select(
            "money_movement_id", "comparison_bucket",
            F.when(F.col("comparison_bucket") == CURRENT_ONLY, current_only).otherwise(proposed_only).alias("reason"),
            F.coalesce("current_value_gbp", "proposed_value_gbp").alias("value_gbp"))


def sar_value_restatement(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Per month, the SAR value as it could be reported at ``as_of`` and as it stands now.

    The earlier view knows only the label events that had arrived and the cases
    that were linked by then.
    """
    src = Sources(spark, source_dir)
    then = ntz(as_of)
    arrived = src.change_log((*metric.CHANGE_LOG_COLUMNS, "_sdc_batched_at")).where(
        F.col("_sdc_batched_at") < then).select(*metric.CHANGE_LOG_COLUMNS)
    known = metric.links_of(src, label_intervals(arrived)).where(
        (F.col("case_link_timestamp") < then) & (F.col("action_completed_at_timestamp") < then))

    def side(fact: DataFrame, reported: int) -> DataFrame:
        return fact.select("money_movement_id", month_start("action_completed_at_timestamp").alias("month"),
                           F.coalesce("action_amount_gbp", F.lit(0)).alias("amount"), F.lit(reported).alias("reported"))

    sides = side(metric.fact_of(src, known), 1).unionByName(side(metric.fact_of(src), 0))
    is_reported = F.col("reported") == 1
    movements = sides.groupBy("money_movement_id", "month").agg(
        F.max(F.when(is_reported, F.col("amount"))).alias("reported"),
        F.max(F.when(~is_reported, F.col("amount"))).alias("current"))
    reported, current = (F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)") for c in ("reported", "current"))
    return movements.groupBy("month").agg(
        reported.alias("reported_value_gbp"), current.alias("current_value_gbp"),
        (current - reported).cast("decimal(28,2)").alias("change_gbp"),
        count_where(F.col("reported").isNull()).alias("added_movement_count"),
        count_where(F.col("current").isNull()).alias("removed_movement_count"))


# ---- strict history --------------------------------------------------------

def origin_case_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per due-diligence case: lifecycles naming it as their unique same-day origin."""
    summary = strict.lifecycle_case_summary_query(spark, source_dir)
    return summary.where(F.col("candidate_origin_case_id").isNotNull()) \
        .groupBy(F.col("candidate_origin_case_id").alias("dd_case_id")) \
        .agg(F.count_distinct("label_lifecycle_key").alias("lifecycle_count"))


def attribution_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifecycles per attribution status by month of lifecycle creation."""
    src = Sources(spark, source_dir)
    model = strict.StrictModel.from_log(src.change_log(strict.STRICT_LOG_COLUMNS), materialize=True)
    attributed, _, _ = strict.attributed_intervals(model, src.label_registry(), src.label_case_links())
    lifecycles = attributed.select("label_lifecycle_key", "label_id", "label_lifecycle_created_at",
                                   "case_attribution_status").distinct()
    return lifecycles.groupBy(month_start("label_lifecycle_created_at").alias("month"),
                              "case_attribution_status").agg(
        F.count_distinct("label_lifecycle_key").alias("lifecycle_count"))



# ---- case subjects -----------------------------------------------------------

def subject_case_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles grouped into networks that share investigation cases, transitively."""
    from ledgerline.operators.networks import networks
    subjects = Sources(spark, source_dir).case_subjects(["profile_id", "case_id_inv"])
    return networks(subjects, "profile_id", "case_id_inv")


def external_report_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out and training scores of a model predicting external reporting per case."""
    from ledgerline.operators.model import case_features, fit_and_score
    base = metric.links_of(Sources(spark, source_dir))
    return fit_and_score(case_features(base))
