"""Reports over the metric chain agree with each other and with plain recounts."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict

import pytest

from ledgerline.plans import metric, reports, strict, strict_metric
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Sources


@pytest.fixture(scope="module")
def base(spark, sf001):
    return metric.investigation_base(Sources(spark, sf001)).collect()


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    return metric.labelled_movements(spark, sf001).collect()


def test_source_yield_recounts(spark, sf001, base, labelled):
    source = {r.label_start_event_id: r.label_value_started_by for r in metric.intervals_of(Sources(spark, sf001)).where(
        "coalesce(typology_group_raw, '') != 'FRAUD'").collect()}
    sets = [set(source), {r.label_start_event_id for r in labelled}, {r.label_start_event_id for r in base},
            {r.label_start_event_id for r in base if r.is_externally_reported}]
    counts = [Counter(source[i] for i in ids) for ids in sets]
    amounts = defaultdict(dict)
    for r in base:
        if r.included_in_90d_sar_value and r.subject_alert_type_enhanced is not None:
            amounts[r.label_value_started_by][r.money_movement_id] = r.action_amount_gbp or 0
    rows = reports.label_source_yield(spark, sf001).collect()
    assert {r[0] for r in rows} == set(source.values()) and len(rows) == len(set(source.values()))
    for r in rows:
        assert tuple(r)[1:5] == tuple(c[r[0]] for c in counts)
        assert r.reported_share == r.reported_interval_count / r.interval_count
        assert r.value_gbp == sum(amounts[r[0]].values())


def test_difference_reasons_name_the_first_failed_requirement(spark, sf001, base):
    rows = reports.metric_difference_reasons(spark, sf001).collect()
    sides = [r for r in metric.movement_level_comparison(spark, sf001).collect() if r.comparison_bucket != "BOTH"]
    assert {r.money_movement_id: (r.comparison_bucket, r.value_gbp) for r in rows} == {
        r.money_movement_id: (r.comparison_bucket, r.current_value_gbp if r.comparison_bucket == "CURRENT_ONLY"
                              else r.proposed_value_gbp) for r in sides}
    assert len(rows) == len(sides)
    src = Sources(spark, sf001)
    valid = {str(r.movement_key) for r in reports.valid_movements(src.movements()).collect()}
    mapped = {r.money_movement_id for r in metric.entity_movement_map(spark, sf001).collect()}
    linked = {r.money_movement_id for r in base}
    in_time = {r.money_movement_id for r in base if r.included_in_90d_sar_value}
    fact = {r.money_movement_id for r in metric.fact_of(src).collect()}
    kri = defaultdict(list)
    for r in src.baseline_metric().collect():
        at = r.action_completed_at_timestamp
        inside = at is not None and "2025-01-01" <= str(at) < "2026-05-03"
        kri[str(r.money_movement_id)].append((inside, inside and r.included_in_90d_sar_vol_kri is True))
    for r in rows:
        m = r.money_movement_id
        if r.comparison_bucket == "CURRENT_ONLY":
            steps = [("NO_VALID_MOVEMENT", m in valid), ("NO_LABEL", m in mapped), ("NO_CASE_LINK", m in linked),
                     ("OUTSIDE_LOOKBACK", m in in_time), ("NO_ALERT_TYPE", m in fact), ("OUTSIDE_WINDOW", False)]
        else:
            steps = [("NOT_IN_METRIC", m in kri), ("OUTSIDE_WINDOW", any(a for a, _ in kri[m])),
                     ("OUTSIDE_LOOKBACK", any(b for _, b in kri[m])), ("NO_ALERT_TYPE", False)]
        assert r.reason == next(name for name, holds in steps if not holds)


def test_restatement_ends_at_the_current_fact(spark, sf001):
    current = {r.month: r.value_gbp for r in reports.sar_value_by_month(spark, sf001).collect()}
    rows = reports.sar_value_restatement(spark, sf001).collect()
    assert {r.month: r.current_value_gbp for r in rows if r.current_value_gbp} == {m: v for m, v in current.items() if v}
    assert all(r.change_gbp == r.current_value_gbp - r.reported_value_gbp for r in rows)
    assert any(r.added_movement_count for r in rows)
    late = reports.sar_value_restatement(spark, sf001, as_of="2100-01-01 00:00:00").collect()
    assert all(r.change_gbp == r.added_movement_count == r.removed_movement_count == 0 for r in late)


def test_strict_fact_recounts(spark, sf001):
    store = TableStore(tempfile.mkdtemp(prefix="ledgerline-store-"))
    got = {r.money_movement_id: r for r in strict_metric.strict_sar_fact_build(spark, sf001, store).collect()}
    src = Sources(spark, sf001)
    intervals = strict.strict_intervals_query(spark, sf001).collect()
    created = {}
    for r in intervals:
        at = r.label_value_active_from
        created[r.label_lifecycle_key] = min(created.get(r.label_lifecycle_key, at), at)
    bridge = defaultdict(set)
    for r in reports.movement_bridge(src.action_steps(), src.direct_debits()).collect():
        bridge[r.bridge_path.split("_")[0], r.bridge_key].add(r.movement_key)
    movements = {r.movement_key: r for r in reports.valid_movements(src.movements()).collect()}
    cases = defaultdict(list)
    for c in metric.cases_of(src).collect():
        if c.case_link_timestamp is not None and c.subject_alert_type_enhanced is not None:
            cases[c.profile_id].append(c)
    pairs = defaultdict(list)
    for r in intervals:
        direct = r.entity_type.startswith("DIRECT")
        digits = r.entity_id.isdigit() and (not direct or str(int(r.entity_id)) == r.entity_id)
        if (r.label or "").split(".")[0] == "FRAUD" or not digits:
            continue
        for m in bridge[r.entity_type.split("_")[0], int(r.entity_id)] & movements.keys():
            moved = movements[m].action_completed_at_timestamp
            if moved is None or (created[r.label_lifecycle_key].date() - moved.date()).days > 90:
                continue
            pairs[str(m)] += [(r.reconstruction_status, c.case_id_reporting) for c in cases[movements[m].transaction_profile_id]
                              if r.label_value_active_from <= c.case_link_timestamp < r.label_value_active_to]
    expected = {m: p for m, p in pairs.items() if p}
    assert expected and got.keys() == expected.keys()
    for m, p in expected.items():
        assert got[m].supporting_label_case_row_count == len(p)
        assert got[m].has_exact_history == any(s != "LEFT_CENSORED_UPDATE_START" for s, _ in p)
        assert got[m].canonical_case_id_reporting in {c for _, c in p}
