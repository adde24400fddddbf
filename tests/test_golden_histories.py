"""Hand-traced histories: statuses, strict intervals and permissive pairing."""

from __future__ import annotations

import datetime as dt

from ledgerline.functions.expressions import OPEN_END_TEXT
from ledgerline.operators.events import strict_events
from ledgerline.operators.permissive import label_intervals
from ledgerline.operators.strict import intervals_of, reconstruct, unresolved_of

from builders import at, history, log_df

OPEN = dt.datetime.fromisoformat(OPEN_END_TEXT)


def strict_rows(spark, rows):
    r = reconstruct(strict_events(log_df(spark, rows)))
    return intervals_of(r), unresolved_of(r)


def spans(df, start_col="label_value_active_from", end_col="label_value_active_to"):
    return sorted((r["label"], r[start_col], r[end_col]) for r in df.collect())


def status_of(spark, rows):
    ev = strict_events(log_df(spark, rows))
    return {r["entity_id"]: r["reconstruction_status"] for r in ev.select("entity_id", "reconstruction_status").collect()}


def test_insert_update_delete_is_single_label(spark):
    rows = history("e1", [("INSERT", "ML.A", 0), ("UPDATE", "ML.B", 10), ("DELETE", "ML.B", 20)])
    iv, un = strict_rows(spark, rows)
    assert spans(iv) == [("ML.A", at(0), at(10)), ("ML.B", at(10), at(20))]
    assert {r["reconstruction_status"] for r in iv.collect()} == {"EXACT_SINGLE_ACTIVE_LABEL"}
    assert {r["lifecycle_number"] for r in iv.collect()} == {1}
    assert un.count() == 0
    perm = label_intervals(log_df(spark, rows))
    assert spans(perm) == [("ML.A", at(0), at(10)), ("ML.B", at(10), at(20))]
    assert {r["label_created_at"] for r in perm.collect()} == {at(0)}


def test_noop_update_is_dropped(spark):
    rows = history("e1", [("INSERT", "ML.A", 0), ("UPDATE", "ML.A", 5), ("DELETE", "ML.A", 9)])
    iv, _ = strict_rows(spark, rows)
    assert spans(iv) == [("ML.A", at(0), at(9))]
    assert spans(label_intervals(log_df(spark, rows))) == [("ML.A", at(0), at(9))]


def test_update_first_is_left_censored(spark):
    rows = history("e1", [("UPDATE", "ML.A", 0), ("UPDATE", "ML.B", 10), ("DELETE", "ML.B", 20),
                          ("UPDATE", "ML.C", 30)])
    iv, un = strict_rows(spark, rows)
    assert spans(iv) == [("ML.A", at(0), at(10)), ("ML.B", at(10), at(20))]
    assert {r["reconstruction_status"] for r in iv.collect()} == {"LEFT_CENSORED_UPDATE_START"}
    assert {r["lifecycle_number"] for r in iv.collect()} == {0}
    assert un.count() == 0


def test_parallel_labels_pair_by_label(spark):
    rows = history("e1", [("INSERT", "ML.A", 0), ("INSERT", "ML.B", 5), ("DELETE", "ML.A", 10),
                          ("DELETE", "ML.B", 15), ("INSERT", "ML.A", 20)])
    iv, _ = strict_rows(spark, rows)
    assert spans(iv) == [("ML.A", at(0), at(10)), ("ML.A", at(20), OPEN), ("ML.B", at(5), at(15))]
    assert sorted(r["lifecycle_number"] for r in iv.collect()) == [1, 2, 3]
    assert status_of(spark, rows) == {"e1": "EXACT_PARALLEL_NO_UPDATE"}


def test_statuses_by_ordered_rules(spark):
    rows = (
        history("amb", [("INSERT", "A", 0), ("INSERT", "B", 1), ("UPDATE", "C", 2)], first_id=10)
        + history("del_first", [("DELETE", "A", 0), ("INSERT", "A", 1)], first_id=20)
        + history("null_ts", [("INSERT", "A", 0), ("DELETE", "A", None)], first_id=30)
        + history("one_extra_delete", [("INSERT", "A", 0), ("DELETE", "A", 1), ("DELETE", "A", 2)], first_id=40)
        + history("two_extra_deletes", [("INSERT", "A", 0), ("DELETE", "A", 1), ("DELETE", "A", 2),
                                        ("DELETE", "A", 3)], first_id=50)
        + history("bad_update", [("INSERT", "A", 0), ("DELETE", "A", 1), ("UPDATE", "B", 2)], first_id=60)
    )
    assert status_of(spark, rows) == {
        "amb": "AMBIGUOUS_PARALLEL_UPDATE",
        "del_first": "INCOMPLETE_HISTORY",
        "null_ts": "INCOMPLETE_HISTORY",
        "one_extra_delete": "EXACT_SINGLE_ACTIVE_LABEL",
        "two_extra_deletes": "INCOMPLETE_HISTORY",
        "bad_update": "INCOMPLETE_HISTORY",
    }
    _, un = strict_rows(spark, rows)
    assert sorted(r["entity_id"] for r in un.collect()) == ["amb", "bad_update", "del_first", "null_ts",
                                                          "two_extra_deletes"]


def test_null_label_never_pairs_permissively(spark):
    rows = history("e1", [("INSERT", None, 0), ("DELETE", None, 5)])
    perm = label_intervals(log_df(spark, rows)).collect()
    assert len(perm) == 1
    assert perm[0]["label_value_active_to"] == OPEN and perm[0]["label_uid"] is None
    iv, _ = strict_rows(spark, rows)
    assert spans(iv) == [(None, at(0), at(5))]


def test_replayed_rows_count_once(spark):
    rows = history("e1", [("INSERT", "ML.A", 0), ("DELETE", "ML.A", 9)])
    perm = label_intervals(log_df(spark, rows + rows + rows))
    assert perm.count() == 1


def test_ties_break_by_event_id_and_inverted_pairs_are_kept(spark):
    # A DELETE recorded before its INSERT still pairs permissively (the interval is inverted).
    rows = history("e1", [("DELETE", "ML.A", 0), ("INSERT", "ML.A", 10)])
    perm = label_intervals(log_df(spark, rows)).collect()
    assert [(r["label_value_active_from"], r["label_value_active_to"]) for r in perm] == [(at(10), at(0))]
