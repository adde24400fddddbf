"""Small hand-made change logs for golden and property tests.

Every row here is made up for the tests: ids, owners, labels and actors are
invented and stand for no real payment or person.
"""

from __future__ import annotations

import datetime as dt

from ledgerline.sources.tables import TABLES

LOG_SCHEMA = TABLES["change_log"][1]
T0 = dt.datetime(2026, 1, 1, 9, 0, 0)


def at(minutes: int | None) -> dt.datetime | None:
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def history(scope_id: str, events, entity_type: str = "TRANSFER", owner: str = "100", first_id: int = 1):
    """Rows of one scope: ``events`` is a list of (event_type, label, minute)."""
    rows = []
    for i, (etype, label, minute) in enumerate(events):
        rows.append((first_id + i, owner, "PROFILE", scope_id, entity_type, "AML", label, etype,
                     f"analyst-{i}", "USER", at(minute), at(minute if minute is not None else 0)))
    return rows


def log_df(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)
