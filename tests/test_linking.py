"""Linking and metric operators on a few made-up rows with written-out results."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.expressions import value_change_pct
from ledgerline.operators import linking, metrics


def test_bridges_reach_movements(spark):
    steps = spark.createDataFrame(
        [(1, 7, None, 70, "WITHDRAWAL", 1), (2, None, 8, 80, "WITHDRAWAL", 1), (3, None, None, 90, "WITHDRAWAL", 1),
         (3, None, None, 90, "WITHDRAWAL", 1)],
        "action_id bigint, request_id bigint, plastic_transaction_id bigint, balance_transaction_id bigint, "
        "balance_step_type string, not_duplicate int")
    debits = spark.createDataFrame([(9, 90)], "id bigint, balance_transaction_id bigint")
    intervals = spark.createDataFrame(
        [("TRANSFER", "007"), ("TRANSFER", "tx_7"), ("CARD_TRANSACTION", "8"), ("DIRECT_DEBIT_TRANSACTION", "9"),
         ("DIRECT_DEBIT_TRANSACTION", "09"), ("BALANCE", "7")], "entity_type string, entity_id string")
    reached = linking.resolve_entities(intervals, linking.movement_bridge(steps, debits))
    assert sorted((r.entity_id, r.money_movement_id) for r in reached.collect()) == [
        ("007", "1"), ("8", "2"), ("9", "3")]


def test_lookback_counts_calendar_days(spark):
    moved = dt.datetime(2025, 1, 1, 23, 59)
    rows = [(moved, dt.datetime(2025, 1, 1) + dt.timedelta(days=d)) for d in (0, 90, 91)] + [(None, moved)]
    out = linking.flag_lookback(spark.createDataFrame(
        rows, "action_completed_at_timestamp timestamp_ntz, label_created_at timestamp_ntz")).collect()
    assert [(r.action_to_label_days, r.included_in_90d_sar_value) for r in out] == [
        (0, True), (90, True), (91, False), (None, None)]


def test_cases_link_inside_the_half_open_interval(spark):
    day = [dt.datetime(2025, 1, d) for d in range(1, 5)]
    labelled = spark.createDataFrame(
        [(5, day[0], day[2])], "transaction_profile_id bigint, label_value_active_from timestamp_ntz, "
        "label_value_active_to timestamp_ntz")
    cases = spark.createDataFrame(
        [(5, 1, day[0]), (5, 2, day[1]), (5, 3, day[2]), (6, 4, day[1]), (5, 5, None)],
        "profile_id bigint, case_id_inv bigint, case_link_timestamp timestamp_ntz")
    assert sorted(r.case_id_inv for r in linking.interval_join(labelled, cases).collect()) == [1, 2]


def test_busy_owners_are_joined_in_time_bins(spark):
    rng = random.Random(7)
    start = dt.datetime(2025, 1, 1)

    def moment():
        return rng.choice([None, *[start + dt.timedelta(hours=rng.randint(0, 9000)) for _ in range(12)]])

    # Owner 1 has most cases; ends may be missing, open or before the start.
    labelled = [(i, rng.choice([1, 1, 2, 3, None]), moment(), rng.choice([moment(), dt.datetime(9999, 1, 1)])) for i in range(150)]
    cases = [(rng.choice([1, 1, 1, 2, 4]), i, moment()) for i in range(300)]
    expected = sorted((i, case) for i, owner, begin, end in labelled for profile, case, at in cases
                      if owner == profile and begin and end and at and begin <= at < end)
    left = spark.createDataFrame(labelled, "i int, transaction_profile_id bigint, label_value_active_from timestamp_ntz, "
                                           "label_value_active_to timestamp_ntz")
    right = spark.createDataFrame(cases, "profile_id bigint, case_id_inv bigint, case_link_timestamp timestamp_ntz")
    for busy, days in ((100, 7), (0, 30), (1000, 30)):
        out = linking.interval_join_by_time(left, right, busy, days)
        assert sorted((r.i, r.case_id_inv) for r in out.collect()) == expected
        assert out.columns == linking.interval_join(left, right).columns


def test_reconciliation_totals(spark):
    schema = "money_movement_id string, action_amount_gbp decimal(18,2)"
    current = spark.createDataFrame([("a", Decimal(10)), ("b", Decimal(5)), ("c", None)], schema)
    proposed = spark.createDataFrame([("a", Decimal(12)), ("d", Decimal(1))], schema)
    rows = {r[0]: tuple(r)[1:] for r in metrics.bucket_totals(metrics.reconcile(current, proposed)).collect()}
    assert rows == {"BOTH": (1, 10, 12), "CURRENT_ONLY": (2, 5, 0), "PROPOSED_ONLY": (1, 0, 1), "TOTAL": (4, 15, 13)}
    nothing = metrics.bucket_totals(metrics.reconcile(current.limit(0), proposed.limit(0))).collect()
    assert [tuple(r) for r in nothing] == [("TOTAL", 0, None, None)]


def test_value_change_is_rounded_once(spark):
    row = spark.range(1).select(
        value_change_pct(F.lit(Decimal("7712958.00")), F.lit(Decimal("9929213.00"))).alias("pct"),
        value_change_pct(F.lit(Decimal("1.00")), F.lit(Decimal("0.00"))).alias("nothing")).first()
    assert (row.pct, row.nothing) == (77.6794, 0.0)
