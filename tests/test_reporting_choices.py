"""Reporting timestamps, maturity, changes of the action fact and ended labels against plain versions."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest

from ledgerline.operators.permissive import label_intervals
from ledgerline.plans import ended_labels, fact_changes, metric, reporting
from ledgerline.plans.strict import strict_intervals_query
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import TABLES, Sources

from builders import history, log_df


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_reporting_timestamps_recount(spark, request, which):
    src = Sources(spark, request.getfixturevalue(which))
    cases = defaultdict(list)
    for c in metric.cases_of(src).collect():
        if c.subject_alert_type_enhanced is not None:
            cases[c.profile_id].append(c)
    counted = {name: {} for name in reporting.REPORTING_TIMES}
    for r in metric.labelled_movements_of(src).where("included_in_90d_sar_value").collect():
        for c in cases[r.transaction_profile_id]:
            for name, column in reporting.REPORTING_TIMES.items():
                at = c[column]
                if at is not None and not isinstance(at, dt.datetime):
                    at = dt.datetime.combine(at, dt.time())
                if at is not None and r.label_value_active_from is not None and (
                        r.label_value_active_from <= at < r.label_value_active_to):
                    counted[name][r.money_movement_id] = r.action_amount_gbp or 0
    fact = {r.money_movement_id for r in metric.fact_of(src).collect()}
    assert fact and fact == counted["CASE_LINK"].keys()
    rows = reporting.reporting_timestamp_comparison(spark, src.source_dir).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {
        name: (len(m), sum(m.values()), len(fact & m.keys()), len(fact - m.keys())) for name, m in counted.items()}


def test_a_month_builds_up_by_hand(spark):
    day = dt.datetime
    movements = [
        (day(2026, 1, 31), day(2026, 2, 1), 10), (day(2026, 1, 1), day(2026, 1, 31), 30), (day(2026, 1, 5), day(2026, 4, 1), None),
        (day(2025, 12, 31), day(2025, 3, 1), 7), (day(2026, 3, 1), day(2026, 4, 1), 0)]
    out = reporting.value_by_delay(spark.createDataFrame(
        movements, "completed timestamp_ntz, linked timestamp_ntz, amount int").selectExpr(
        "completed", "linked", "cast(amount as decimal(18,2)) amount")).collect()
    assert sorted((str(r.month), *tuple(r)[1:]) for r in out) == [
        ("2025-12-01", 0, 1, 7, 1.0),
        ("2026-01-01", 0, 1, 30, 0.75), ("2026-01-01", 1, 2, 40, 1.0), ("2026-01-01", 2, 2, 40, 1.0), ("2026-01-01", 3, 3, 40, 1.0),
        ("2026-03-01", 0, 0, 0, None), ("2026-03-01", 1, 1, 0, None)]


def test_maturity_ends_at_the_action_fact(spark, sf0001):
    last = {}
    for r in sorted(reporting.sar_value_maturity(spark, sf0001).collect()):
        assert r.money_movement_count >= getattr(last.get(r.month), "money_movement_count", 0)
        assert r.months_elapsed == getattr(last.get(r.month), "months_elapsed", -1) + 1
        last[r.month] = r
    fact = metric.fact_of(Sources(spark, sf0001)).collect()
    assert sum(r.money_movement_count for r in last.values()) == len(fact) > 0
    assert sum(r.value_gbp for r in last.values()) == sum(r.action_amount_gbp or 0 for r in fact)


def _fact(src, log):
    return {r.money_movement_id: tuple(r) for r in metric.fact_of(
        src, metric.links_of(src, label_intervals(log))).collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_the_change_feed_leads_to_the_present_fact(spark, request, which):
    src = Sources(spark, request.getfixturevalue(which))
    store = TableStore(tempfile.mkdtemp(prefix="ledgerline-store-"))
    since = "2026-06-01 00:00:00"
    earlier = _fact(src, src.change_log().where(f"_sdc_batched_at < timestamp_ntz'{since}'"))
    present = _fact(src, src.change_log())
    feed = fact_changes.action_fact_change_feed(spark, src.source_dir, since, store).collect()
    assert {r.change_type for r in feed} == {"ADDED", "REMOVED", "CHANGED"}
    for r in feed:
        assert (r.money_movement_id in earlier) == (r.change_type != "ADDED")
        assert earlier.pop(r.money_movement_id, None) != tuple(r)[:1] + tuple(r)[2:]
        if r.change_type != "REMOVED":
            earlier[r.money_movement_id] = tuple(r)[:1] + tuple(r)[2:]
    assert earlier == present
    again = fact_changes.action_fact_change_feed(spark, src.source_dir, since, store)
    assert sorted(again.collect()) == sorted(feed)
    assert sorted(store.read(spark, fact_changes.FACT_CHANGES_TABLE).collect()) == sorted(feed)


def test_changes_since_the_future_and_since_ever(spark, sf0001):
    store = TableStore(tempfile.mkdtemp(prefix="ledgerline-store-"))
    assert fact_changes.action_fact_change_feed(spark, sf0001, "2100-01-01", store).isEmpty()
    whole = fact_changes.action_fact_change_feed(spark, sf0001, "1900-01-01", store).collect()
    assert {r.change_type for r in whole} == {"ADDED"}
    assert len(whole) == metric.fact_of(Sources(spark, sf0001)).count()


def test_spelling_changes_the_fact_as_a_rebuild_would(spark, sf001):
    src = Sources(spark, sf001)
    before, after = _fact(src, src.change_log()), _fact(src, fact_changes.corrected_spelling(src.change_log()))
    rows = fact_changes.spelling_variant_impact(spark, sf001).collect()
    assert {tuple(r) for r in rows} == {
        *((m, "ADDED", after[m][3]) for m in after.keys() - before.keys()),
        *((m, "REMOVED", before[m][3]) for m in before.keys() - after.keys())}
    assert rows


def test_corrected_spelling_keeps_inner_spaces_and_accents(spark):
    log = log_df(spark, history("1", [("insert ", " fraud.é x\t", 0), ("UPDATE", None, 1)]))
    assert [(r.event_type, r.label) for r in fact_changes.corrected_spelling(log).orderBy("id").collect()] == [
        ("INSERT", "FRAUD.é X\t"), ("UPDATE", None)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ended_labels_recount(spark, request, which):
    source = request.getfixturevalue(which)
    scope = ("owner_entity_id", "owner_entity_type", "entity_id", "entity_type", "team")
    lifecycles, deleted, links = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in strict_intervals_query(spark, source).collect():
        lifecycles[r.label_lifecycle_key].append(r)
    src = Sources(spark, source)
    for r in src.label_registry().where("_sdc_deleted_at is not null").collect():
        deleted[tuple(r[c] for c in (*scope, "label"))].append(r)
    for r in src.label_case_links().where("_sdc_deleted_at is null").collect():
        links[r.label_id].append(r)
    ended, fits, users = {}, {}, defaultdict(int)
    for key, rows in lifecycles.items():
        rows.sort(key=lambda r: (r.label_value_active_from, r.interval_start_event_id))
        end = max(r.label_value_active_to for r in rows)
        if end != dt.datetime(9999, 1, 1):
            ended[key] = (rows[0], rows[-1], end)
            last = tuple(rows[-1][c] for c in (*scope, "label"))
            fits[key] = [d.id for d in deleted[last] if None not in last and
                         d.created_at <= rows[0].label_value_active_from and d._sdc_deleted_at >= end]
            for i in fits[key]:
                users[i] += 1
    out = {r.label_lifecycle_key: r for r in ended_labels.ended_label_attribution(spark, source).collect()}
    assert out.keys() == ended.keys()
    for key, (first, last, end) in ended.items():
        label_id = fits[key][0] if len(fits[key]) == 1 and users[fits[key][0]] == 1 else None
        cases = links[label_id] if label_id is not None else []
        same_day = {c.dd_case_id for c in cases if first.interval_start_event_type == "INSERT" and c.created_at is not None
                    and c.created_at.date() == first.label_value_active_from.date()}
        assert tuple(out[key]) == (
            key, last.label, first.label_value_active_from, end, len(fits[key]), label_id,
            sorted({c.dd_case_id for c in cases}) or None, same_day.pop() if len(same_day) == 1 else None)
    assert any(r.candidate_origin_case_id for r in out.values())


def test_a_deleted_label_that_fits_two_lifecycles_names_neither(spark):
    at, scope = dt.datetime, ("100", "PROFILE", "1", "TRANSFER", "AML")
    lifecycles = spark.createDataFrame(
        [(key, *scope, label, at(2026, 1, day), at(2026, 1, day + 1)) for key, label, day in (("a", "X", 2), ("b", "X", 5), ("c", "Y", 5))],
        "label_lifecycle_key string, owner_entity_id string, owner_entity_type string, entity_id string, entity_type string, "
        "team string, label string, label_lifecycle_created_at timestamp_ntz, ended_at timestamp_ntz")
    registry = spark.createDataFrame(
        [(7, *scope, "X", at(2026, 1, 1), at(2026, 1, 1), at(2026, 2, 1)), (8, *scope, "Y", at(2026, 1, 5), at(2026, 1, 5), at(2026, 1, 6)),
         (9, *scope, "Y", at(2026, 1, 5), at(2026, 1, 5), None)], TABLES["label_registry"][1])
    assert {tuple(r) for r in ended_labels.deleted_label_ids(lifecycles, registry).collect()} == {
        ("a", 1, None), ("b", 1, None), ("c", 1, 8)}
