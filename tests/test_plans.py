"""Plan checks: no Python evaluation, no nested-loop joins, filters reach the scan."""

from __future__ import annotations

import pytest

from ledgerline.plans import metric, reports, strict
from ledgerline.sources.tables import Sources


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = {
    "intervals": lambda s, d: metric.intervals_of(Sources(s, d)),
    "investigation_base": lambda s, d: metric.investigation_base(Sources(s, d)),
    "mature_value_comparison": metric.mature_value_comparison,
    "strict_history": lambda s, d: strict.strict_history(Sources(s, d)),
    "scope_status": strict.scope_status,
    "sar_value_by_typology": reports.sar_value_by_typology,
    "busiest_label_owners": reports.busiest_label_owners,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_and_no_nested_loop(spark, sf0001, name):
    text = plan_text(QUERIES[name](spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_only_the_audit_cross_joins_a_single_row(spark, sf0001):
    text = plan_text(strict.strict_history_validation(spark, sf0001))
    assert "EvalPython" not in text
    assert "CartesianProduct" not in text


def test_event_filters_and_columns_reach_the_scan(spark, sf0001):
    text = plan_text(metric.intervals_of(Sources(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(team), IsNotNull(owner_entity_type), EqualTo(team,AML)" in text
    scan = [line for line in text.splitlines() if "label_change_log" in line][0]
    assert "_sdc_batched_at" not in scan and "actor_type" not in scan


def test_reconstruction_shuffles_once_on_the_scope(spark, sf0001):
    text = plan_text(strict.model_of(spark, sf0001).rows)
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    # One exchange brings each scope together; replays are removed and every window runs inside it.
    assert len(exchanges) == 1
    assert "owner_entity_id" in exchanges[0] and "team" in exchanges[0]


def test_permissive_pairing_needs_no_extra_exchange(spark, sf0001):
    text = plan_text(metric.intervals_of(Sources(spark, sf0001)))
    assert len([line for line in text.splitlines() if "Exchange hashpartitioning" in line]) == 1
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text
