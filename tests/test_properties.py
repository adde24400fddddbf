"""Laws the jobs must keep whatever the data: order independence, grain, sampling, lookback."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.functions.expressions import SCOPE
from ledgerline.operators.events import strict_events
from ledgerline.operators.metrics import action_fact
from ledgerline.operators.permissive import label_intervals
from ledgerline.operators.strict import intervals_of, reconstruct
from ledgerline.plans import metric, reports, strict
from ledgerline.sources.tables import Sources

from oracle import spark_rows


def test_results_do_not_depend_on_row_order_or_partitioning(spark, odd):
    log = Sources(spark, odd).change_log()
    shuffled = log.orderBy(F.rand(7)).repartition(13)
    assert spark_rows(label_intervals(log)) == spark_rows(label_intervals(shuffled))
    assert spark_rows(intervals_of(reconstruct(strict_events(log)))) == \
        spark_rows(intervals_of(reconstruct(strict_events(shuffled))))


def test_each_scope_takes_exactly_one_path(spark, sf001):
    rows = strict.model_of(spark, sf001).rows
    per_scope = rows.groupBy(*SCOPE).agg(
        F.count_distinct("reconstruction_status").alias("statuses"),
        F.count_distinct("is_interval").alias("kinds"))
    assert per_scope.where((F.col("statuses") != 1) | (F.col("kinds") != 1)).count() == 0
    scopes = strict.scope_status(spark, sf001)
    assert rows.select(*SCOPE).distinct().count() <= scopes.count()


def test_interval_keys_unique_and_single_active_with_one_registry_row(spark, sf001):
    src = Sources(spark, sf001)
    registry = src.label_registry()
    # Keep one live registry row per scope and label: the grain checks must then hold.
    one = registry.where(F.col("_sdc_deleted_at").isNull()).groupBy(*SCOPE, "label").agg(F.min("id").alias("id"))
    single = registry.join(one, [*SCOPE, "label", "id"], "left_semi")
    model = strict.StrictModel.from_log(src.change_log())
    history = strict.history_from_model(model, single, src.label_case_links())
    keyed = history.where(F.col("label_value_interval_key").isNotNull())
    assert keyed.groupBy("label_value_interval_key").count().where("count > 1").count() == 0
    active = history.groupBy("label_lifecycle_key").agg(F.count(F.when(F.col("is_currently_active"), 1)).alias("n"))
    assert active.where("n > 1").count() == 0


def test_sample_equals_full_history_restricted_to_sampled_scopes(spark, sf001):
    src = Sources(spark, sf001)
    scopes = strict.sample_scopes(src.change_log())
    sample = strict.strict_history(src, scopes)
    history = strict.strict_history(src)
    full = history.join(scopes, list(SCOPE), "left_semi").select(*history.columns)
    assert spark_rows(sample) == spark_rows(full)


def test_sample_size_and_membership(spark, sf001):
    log = Sources(spark, sf001).change_log()
    candidates = log.where(
        (F.col("team") == "AML") & (F.col("owner_entity_type") == "PROFILE")
        & F.col("entity_type").isin("TRANSFER", "CARD_TRANSACTION", "DIRECT_DEBIT_TRANSACTION")
        & (F.col("created_at") >= F.lit("2026-09-01").cast("timestamp_ntz"))
        & (F.col("created_at") < F.lit("2026-10-01").cast("timestamp_ntz"))
    ).select(*SCOPE).dropna().distinct().count()
    kept = strict.sample_scopes(log).count()
    expected, sd = candidates / 64, (candidates * (1 / 64) * (63 / 64)) ** 0.5
    assert abs(kept - expected) <= 3 * sd
    # Membership depends only on the scope: sampling a subset of the log keeps a subset.
    part = strict.sample_scopes(log.where(F.col("id") % 2 == 0))
    assert part.subtract(strict.sample_scopes(log)).count() == 0


def test_extra_base_rows_only_change_counts(spark, sf0001):
    base = metric.investigation_base(Sources(spark, sf0001))
    doubled = base.unionByName(base.where(F.col("included_in_90d_sar_value")))
    one, two = action_fact(base), action_fact(doubled)
    total = lambda df: df.agg(F.sum("action_amount_gbp")).first()[0]
    assert total(one) == total(two)
    assert one.count() == two.count()


def test_lookback_90_reproduces_the_fact(spark, sf0001):
    src = Sources(spark, sf0001)
    fact = metric.fact_of(src)
    row = reports.lookback_sensitivity(spark, sf0001).where("lookback_days = 90").first()
    assert row["money_movement_count"] == fact.count()
    assert row["value_gbp"] == fact.agg(F.sum("action_amount_gbp")).first()[0]
    counts = [r["money_movement_count"] for r in reports.lookback_sensitivity(spark, sf0001).orderBy("lookback_days").collect()]
    assert counts == sorted(counts)


def test_fact_grain_and_movement_fanout_agree(spark, sf001):
    fact = metric.fact_of(Sources(spark, sf001))
    fanout = reports.movement_fanout(spark, sf001).where("eligible_row_count > 0")
    joined = fanout.join(fact, "money_movement_id")
    assert joined.count() == fact.count() == fanout.count()
    assert joined.where(F.col("eligible_row_count") != F.col("supporting_label_case_row_count")).count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    jobs = {
        "durations": lambda: reports.label_duration_stats(spark, sf0001),
        "base": lambda: metric.investigation_base(Sources(spark, sf0001)),
        "by_month": lambda: reports.sar_value_by_month(spark, sf0001),
        "history": lambda: strict.strict_history(Sources(spark, sf0001)),
    }
    utc = {name: spark_rows(job()) for name, job in jobs.items()}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for name, job in jobs.items():
            assert spark_rows(job()) == utc[name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
