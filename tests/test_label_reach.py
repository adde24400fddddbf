"""Label lives, labelled reach, estimated audits and checked releases against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerline.plans import estimates, metric, release, strict, survival
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import TABLES, Sources
from ledgerline.streaming import reach

from oracle import spark_rows


def test_a_survival_curve_by_hand(spark):
    # Two of ten end after 1 day, three are still active after 2, one of the other five ends after 4.
    lives = [("A", 1, True)] * 2 + [("A", 2, False)] * 3 + [("A", 4, True)] + [("A", 9, False)] * 4 + [(None, 0, True), ("B", 3, False)]
    out = survival.survival_curves(spark.createDataFrame(lives, "label string, days int, ended boolean"), "label", "days", "ended")
    rows = {(r.label, r.days): (r.at_risk_count, r.ended_count, r.survival_share) for r in out.collect()}
    assert rows == {("A", 1): (10, 2, 0.8), ("A", 4): (5, 1, pytest.approx(0.64)), (None, 0): (1, 1, 0.0)}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_survival_matches_a_plain_count(spark, request, which):
    source = request.getfixturevalue(which)
    until = max(pq.read_table(f"{source}/label_change_log.parquet")["_sdc_batched_at"].to_pylist())
    lives = defaultdict(list)
    for r in metric.intervals_of(Sources(spark, source)).collect():
        is_open = r.label_value_active_to == dt.datetime(9999, 1, 1)
        if r.label_value_active_from is not None:
            life = (until if is_open else r.label_value_active_to) - r.label_value_active_from
            if life >= dt.timedelta(0):
                lives[r.label].append((life.days, not is_open))
    expected = {}
    for label, values in lives.items():
        share = 1.0
        for day in sorted({d for d, ended in values if ended}):
            at_risk, ended = sum(d >= day for d, _ in values), values.count((day, True))
            share *= 1 - ended / at_risk
            expected[label, day] = (at_risk, ended, pytest.approx(share))
    out = survival.label_survival_curves(spark, source).collect()
    assert {(r.label, r.days): (r.at_risk_count, r.ended_count, r.survival_share) for r in out} == expected
    assert len(out) == len(expected)


def _plain_reach(log):
    seen, events = defaultdict(lambda: (set(), set(), set())), {r["id"]: r for r in log.to_pylist()}
    for r in events.values():
        if (r["team"], r["owner_entity_type"]) == ("AML", "PROFILE") and r["created_at"] and r["entity_type"] in (
                "TRANSFER", "CARD_TRANSACTION", "DIRECT_DEBIT_TRANSACTION"):
            day = r["created_at"].date().replace(day=1)
            for period in (("MONTH", day), ("QUARTER", day.replace(month=(day.month - 1) // 3 * 3 + 1)),
                           ("YEAR", day.replace(month=1)), ("ALL", None)):
                ids, owners, transactions = seen[period]
                ids.add(r["id"])
                owners.update({r["owner_entity_id"]} - {None})
                transactions.update({(r["entity_type"], r["entity_id"])} if r["entity_id"] is not None else ())
    return {p: tuple(map(len, sets)) for p, sets in seen.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reach_grows_with_each_delivery(spark, request, which):
    source = request.getfixturevalue(which)
    log = pq.read_table(f"{source}/label_change_log.parquet")
    middle = pc.quantile(pc.cast(log["_sdc_batched_at"], "int64"), q=0.5)[0].as_py()
    early = log.filter(pc.less_equal(pc.cast(log["_sdc_batched_at"], "int64"), middle))
    work, store = tempfile.mkdtemp(prefix="ledgerline-reach-"), TableStore(tempfile.mkdtemp(prefix="ledgerline-store-"))
    for rows in (early, log, log):
        pq.write_table(rows, f"{work}/label_change_log.parquet")
        found = reach.labelled_reach_by_period(spark, work, store).collect()
        expected = _plain_reach(rows)
        assert len(found) == len(expected)
        for r in found:
            events, owners, transactions = expected[r.period_type, r.period_start if r.period_type != "ALL" else None]
            assert r.event_count == events
            for estimate, exact in ((r.owner_count, owners), (r.transaction_count, transactions)):
                assert abs(estimate - exact) <= max(2, exact / 20)


def test_estimates_hold_the_full_report(spark, sf001):
    full = {(r.category, r.status): r.pct_of_lifecycles for r in strict.strict_history_validation(spark, sf001).collect()}
    src = Sources(spark, sf001)
    for buckets in (64, 8):
        rows = estimates.estimated_validation(src.change_log(strict.STRICT_LOG_COLUMNS), src.label_registry(),
                                              src.label_case_links(), buckets).collect()
        n = rows[0].sampled_lifecycle_count
        assert n > 10 and all(r.high_pct - r.low_pct <= 500 / n ** 0.5 for r in rows)
        assert all(0 <= r.low_pct <= r.estimated_pct <= r.high_pct <= 100 for r in rows)
        missed = [r for r in rows if not r.low_pct <= full[r.category, r.status] <= r.high_pct]
        assert len(missed) <= 2
    nothing = estimates.estimated_validation(src.change_log(strict.STRICT_LOG_COLUMNS).limit(0), src.label_registry(),
                                             src.label_case_links()).collect()
    assert nothing and all((r.estimated_pct, r.low_pct, r.high_pct) == (None, 0.0, 100.0) for r in nothing)


def test_a_failing_release_leaves_the_last_good_one(spark, sf0001):
    work, store = tempfile.mkdtemp(prefix="ledgerline-release-"), TableStore(tempfile.mkdtemp(prefix="ledgerline-store-"))
    for stem, _ in TABLES.values():
        shutil.copyfile(f"{sf0001}/{stem}.parquet", f"{work}/{stem}.parquet")
    path = os.path.join(work, "fincrime_labels.parquet")
    registry = pq.read_table(path)
    # A registry without two live rows for one label, then the one with repeated ids.
    frame = registry.to_pandas()
    scope = [c for c in frame.columns if c.endswith(("_id", "_type")) or c in ("team", "label")]
    single = frame[frame["_sdc_deleted_at"].isna()].drop_duplicates(scope)
    pq.write_table(pa.Table.from_pandas(single, schema=registry.schema, preserve_index=False), path)
    checks = release.checked_metric_release(spark, work, store).collect()
    assert len(checks) == 5 and all(r.is_published and r.violation_count == 0 for r in checks)
    good = spark_rows(release.released(spark, store, release.STRICT_HISTORY).read("strict_history"))
    assert good == spark_rows(strict.strict_history(Sources(spark, work)))
    fact = release.released(spark, store, release.SAR_METRIC).read("action_fact")
    assert spark_rows(fact) == spark_rows(metric.fact_of(Sources(spark, work)))

    doubled = pa.concat_tables([registry, registry.set_column(0, "id", pc.add(registry["id"], 10**12))])
    pq.write_table(doubled, path)
    found = {r.check_name: r for r in release.checked_metric_release(spark, work, store).collect()}
    report = {r.status: r.lifecycle_count for r in store.read(spark, release.VALIDATION_TABLE).collect()}
    for check in release.HISTORY_CHECKS:
        assert found[check].violation_count == report[check] > 0 and not found[check].is_published
    assert found["REPEATED_MOVEMENTS"].is_published
    assert release.released(spark, store, release.SAR_METRIC).number == 2
    assert spark_rows(release.released(spark, store, release.STRICT_HISTORY).read("strict_history")) == good
