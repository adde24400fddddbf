"""Both reconstructions agree on well-formed single-label histories (generated)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators.events import strict_events
from ledgerline.operators.permissive import label_intervals
from ledgerline.operators.strict import intervals_of, reconstruct

from builders import history, log_df

LABELS = ["ML.A", "ML.B", "TF.C", "PEP.D"]

# One lifecycle: an INSERT, some UPDATEs (possibly to the same label), then a DELETE or nothing.
lifecycle = st.tuples(
    st.sampled_from(LABELS),
    st.lists(st.sampled_from(LABELS), max_size=3),
    st.booleans(),
)


def events_of(lifecycles):
    events, minute, last_open = [], 0, False
    for first, updates, closes in lifecycles:
        if last_open:
            break
        label = first
        events.append(("INSERT", label, minute))
        for new in updates:
            minute += 1
            events.append(("UPDATE", new, minute))
            label = new
        minute += 1
        if closes:
            events.append(("DELETE", label, minute))
            minute += 1
        else:
            last_open = True
    return events


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(lifecycle, min_size=1, max_size=3), min_size=1, max_size=12))
def test_permissive_equals_strict_on_single_label_histories(spark, histories):
    rows, next_id = [], 1
    for i, lifecycles in enumerate(histories):
        events = events_of(lifecycles)
        rows += history(f"e{i}", events, first_id=next_id)
        next_id += len(events)
    log = log_df(spark, rows)
    perm = Counter((r["entity_id"], r["label"], r["label_value_active_from"], r["label_value_active_to"])
                   for r in label_intervals(log).collect())
    strict_rows = intervals_of(reconstruct(strict_events(log))).collect()
    stri = Counter((r["entity_id"], r["label"], r["label_value_active_from"], r["label_value_active_to"])
                   for r in strict_rows)
    assert {r["reconstruction_status"] for r in strict_rows} <= {"EXACT_SINGLE_ACTIVE_LABEL"}
    assert perm == stri
