"""Label ids, case attribution and the audit on made-up histories with written-out results."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import attribution, linking
from ledgerline.plans.strict import StrictModel, attributed_intervals, history_from_model
from ledgerline.sources.tables import TABLES

from builders import T0, at, history, log_df

DAY = 24 * 60


@pytest.fixture(scope="module")
def tables(spark):
    log = (history("closed", [("INSERT", "A", 0), ("DELETE", "A", 10)], first_id=10)
           + history("censored", [("UPDATE", "A", 0)], first_id=20)
           + history("unlinked", [("INSERT", "A", 0)], first_id=30)
           + history("origin", [("INSERT", "A", 0), ("UPDATE", "B", 10)], first_id=40)
           + history("two cases", [("INSERT", "A", 0)], first_id=50)
           + history("later", [("INSERT", "A", 0)], first_id=60)
           + history("two ids", [("INSERT", "A", 0)], first_id=70)
           + history("unresolved", [("INSERT", "A", 0), ("INSERT", "B", 1), ("UPDATE", "C", 2)], first_id=80))

    def label(id_, entity, value="A", deleted=None):
        return (id_, "100", "PROFILE", entity, "TRANSFER", "AML", value, T0, T0, deleted)

    registry = [label(20, "censored"), label(30, "unlinked"), label(31, "unlinked", deleted=T0), label(39, "origin"),
                label(40, "origin", "B"), label(50, "two cases"), label(60, "later"), label(70, "two ids"),
                label(71, "two ids"), label(80, "unresolved")]

    def link(id_, label_id, case, minute, deleted=None):
        return (id_, label_id, case, at(minute), T0, deleted)

    links = [link(1, 20, 201, 0), link(2, 30, 301, 0, deleted=T0), link(3, 40, 402, 40 * DAY), link(4, 40, 401, 5),
             link(5, 40, 401, 300), link(6, 50, 502, 7), link(7, 50, 501, 6), link(8, 60, 601, DAY), link(9, 60, 602, None),
             link(10, 60, 600, -DAY), link(11, 999, 1, 0)]
    return (log_df(spark, log), spark.createDataFrame(registry, TABLES["label_registry"][1]),
            spark.createDataFrame(links, TABLES["label_case_links"][1]))


def test_every_attribution_status(tables):
    log, registry, links = tables
    rows = history_from_model(StrictModel.from_log(log), registry, links).collect()
    found = sorted((r.entity_id, r.label or "", r.label_id or 0, r.is_currently_active, r.retained_case_ids,
                    r.earliest_retained_case_association_id, r.earliest_retained_case_bridge_date, r.same_day_case_count,
                    r.candidate_origin_case_id, r.case_attribution_status) for r in rows)
    none = (None,) * 5
    origin = ([401, 402], 401, at(5), 1, 401, "UNIQUE_SAME_DAY_CANDIDATE_ORIGIN")
    assert found == [
        ("censored", "A", 20, True, [201], 201, at(0), 0, None, "ORIGIN_EVENT_NOT_OBSERVED"),
        ("closed", "A", 0, False, *none, "NO_LABEL_ID"),
        ("later", "A", 60, True, [600, 601, 602], 600, at(-DAY), 0, None, "LATER_CASE_ASSOCIATION_ONLY"),
        ("origin", "A", 40, False, *origin),
        ("origin", "B", 40, True, *origin),
        ("two cases", "A", 50, True, [501, 502], 501, at(6), 2, None, "MULTIPLE_SAME_DAY_CASES"),
        ("two ids", "A", 70, True, *none, "NO_RETAINED_CASE_ASSOCIATION"),
        ("two ids", "A", 71, True, *none, "NO_RETAINED_CASE_ASSOCIATION"),
        ("unlinked", "A", 30, True, *none, "NO_RETAINED_CASE_ASSOCIATION"),
        ("unresolved", "", 0, False, *none, "LABEL_HISTORY_UNRESOLVED"),
    ]
    assert all(r.retained_case_association_count == (len(r.retained_case_ids) if r.retained_case_ids else None)
               for r in rows)


def test_lifecycle_summaries_and_link_ranks(tables):
    log, registry, links = tables
    _, summaries, _ = attributed_intervals(StrictModel.from_log(log), registry, links)
    assert sorted((r.label_id, r.label_lifecycle_created_at, r.label_lifecycle_start_event_type)
                  for r in summaries.collect() if r.label_id) == [
        (20, at(0), "UPDATE"), *((i, at(0), "INSERT") for i in (30, 40, 50, 60, 70, 71))]
    ranks = {}
    for r in attribution.case_candidates(summaries, links).collect():
        ranks.setdefault(r.label_id, []).append((r.association_rank, r.link_id, r.is_same_day))
    assert {i: sorted(r) for i, r in ranks.items()} == {
        20: [(1, 1, False)],
        40: [(1, 4, True), (2, 5, True), (3, 3, False)],
        50: [(1, 7, True), (2, 6, True)],
        60: [(1, 10, False), (2, 8, False), (3, 9, False)]}


def test_one_row_per_profile_and_case(spark):
    day = [dt.date(2026, 1, d) for d in range(1, 9)]
    columns = [f.name for f in TABLES["case_subjects"][1]]

    def subject(profile, case, reporting, primary, alert, created, resolved=None):
        values = {"profile_id": profile, "case_id_inv": case, "case_id_reporting": reporting,
                  "is_primary_alerted_profile": primary, "subject_alert_type_enhanced": alert,
                  "investigation_case_creation_date": created, "reporting_case_resolution_date": resolved}
        return tuple(values.get(c) for c in columns)

    subjects = [
        subject(1, 10, 100, False, "A", day[0]), subject(1, 10, 101, True, "B", day[1]), subject(1, 10, 102, None, "A", day[0]),
        subject(1, 11, 103, True, None, day[0]), subject(1, 11, 104, True, "B", day[0]), subject(1, 11, 105, True, "A", day[5]),
        subject(2, 10, 106, True, "A", None), subject(2, 10, 107, True, "A", day[3], day[6]),
        subject(2, 12, 109, True, "A", day[3], day[7]), subject(2, 12, 108, True, "A", day[3], day[6]),
        subject(3, None, 110, True, "A", day[0])]
    resolutions = [(10, dt.datetime(2026, 1, 5, 12)), (12, None)]
    links = linking.case_links(spark.createDataFrame(subjects, TABLES["case_subjects"][1]),
                               spark.createDataFrame(resolutions, TABLES["case_resolutions"][1]))
    assert sorted((r.profile_id, r.case_id_inv, r.case_id_reporting, r.case_link_timestamp) for r in links.collect()) == [
        (1, 10, 101, dt.datetime(2026, 1, 5, 12)),
        (1, 11, 105, None),
        (2, 10, 107, dt.datetime(2026, 1, 5, 12)),
        (2, 12, 108, dt.datetime(2026, 1, 7))]
