"""The history of known intervals against reconstructions of what had arrived by each time."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.expressions import OPEN_END_TEXT
from ledgerline.operators.known_history import known_intervals
from ledgerline.operators.permissive import INTERVAL_COLUMNS, label_intervals
from ledgerline.plans.known_history import label_history_as_known
from ledgerline.plans.metric import label_intervals_query
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Sources

from builders import at, log_df


def rows_of(frame):
    return sorted(map(tuple, frame.select(*INTERVAL_COLUMNS).collect()), key=repr)


def test_every_past_state_of_disordered_arrivals(spark):
    rng = random.Random(4)
    rows = []
    for scope in range(40):
        for _ in range(rng.randint(1, 8)):
            created = rng.choice([None, *range(8)])
            rows.append((len(rows), "100", "PROFILE", rng.choice([str(scope)] * 9 + [None]), "TRANSFER", "AML",
                         rng.choice(["A.X", "B.Y", "B.Y", None]), rng.choice(["INSERT", "UPDATE", "DELETE"]), "analyst", "USER",
                         at(created), at(rng.randint(created or 0, 9) if scope % 4 else created or 0)))
    log = log_df(spark, rows + rows[::5])
    known = known_intervals(log).cache()
    for minute in range(-1, 11):
        then = F.lit(at(minute)).cast("timestamp_ntz")
        state = known.where((F.col("known_from") <= then) & (then < F.col("known_to")))
        assert rows_of(state) == rows_of(label_intervals(log.where(F.col("_sdc_batched_at") <= then)))
    spans = sorted(known.collect(), key=lambda r: (r.label_start_event_id, r.known_from))
    for a, b in zip(spans, spans[1:]):
        if a.label_start_event_id == b.label_start_event_id:
            assert a.known_to <= b.known_from and (a.known_to < b.known_from or a[3:] != b[3:])


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_last_and_earlier_states_of_stored_history(spark, request, tmp_path, which):
    source = request.getfixturevalue(which)
    known = label_history_as_known(spark, source, TableStore(str(tmp_path)))
    assert rows_of(known.where(F.col("known_to") == OPEN_END_TEXT)) == rows_of(label_intervals_query(spark, source))
    then = F.lit("2026-03-15 12:00:00").cast("timestamp_ntz")
    arrived = Sources(spark, source).change_log().where(F.col("_sdc_batched_at") <= then)
    assert rows_of(known.where((F.col("known_from") <= then) & (then < F.col("known_to")))) == rows_of(label_intervals(arrived))


def test_no_events(spark):
    assert known_intervals(log_df(spark, [])).count() == 0
