"""Column expressions shared by the change-log, linking and reporting jobs.

Everything here builds a Spark ``Column`` from built-in functions, so it runs
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end of an interval that has not ended yet.
OPEN_END_TEXT = "9999-01-01 00:00:00"

# Key columns of one label history: the labelled entity, its owner and the team.
SCOPE = ("owner_entity_id", "owner_entity_type", "entity_id", "entity_type", "team")

# Change-log rows the SAR models consider: AML team, profile owners and the
# three payment entity types that can be mapped to money movements.
SELECTED_TEAM = "AML"
SELECTED_OWNER_TYPE = "PROFILE"
SELECTED_ENTITY_TYPES = ("TRANSFER", "CARD_TRANSACTION", "DIRECT_DEBIT_TRANSACTION")

# Event types of the change log.
INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"


def open_end() -> Column:
    """The OPEN sentinel as a zone-less timestamp."""
    return F.lit(OPEN_END_TEXT).cast("timestamp_ntz")


def ntz(text: str) -> Column:
    """A zone-less timestamp literal, e.g. ``ntz("2026-09-01")``."""
    return F.lit(text).cast("timestamp_ntz")


def is_open(ts: Column | str) -> Column:
    """True when an interval end is the OPEN sentinel."""
    return _col(ts) == open_end()


def surrogate_key(*parts: Column | str) -> Column:
    """md5 hex of the parts joined by ``|``; NULL when any part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL-propagating meaning of the
    key: a history with a missing scope value or label gets no key.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(_col(p).cast("string"))
    return F.md5(F.concat(*pieces))


def label_part(label: Column | str, n: int) -> Column:
    """The n-th ``.``-separated part of a dotted label, '' when absent."""
    return F.split_part(_col(label), F.lit("."), F.lit(n))


def lenient_integer(text: Column | str) -> Column:
    """Integer text (optionally signed, leading zeros allowed) as bigint, else NULL.

    Non-numeric ids such as ``tx_123`` therefore match nothing in a join.
    """
    c = _col(text)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))


def canonical_integer(text: Column | str) -> Column:
    """bigint only when the text is exactly how that integer prints, else NULL.

    Joining on this equals joining ``cast(id as string) = text``: ``'007'``
    does not reach 7.
    """
    c = _col(text)
    return F.when(c.rlike(r"^(0|-?[1-9][0-9]*)$"), c.try_cast("bigint"))


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end`` on zone-less timestamps.

    Built from the calendar-day difference and the time of day, both read
    without a time zone, so daylight-saving changes of the session zone never
    add or remove an hour.
    """
    def micros_of_day(c: Column) -> Column:
        return (F.hour(c) * 3600 + F.minute(c) * 60).cast("double") * 1e6 \
            + F.date_part(F.lit("SECOND"), c).cast("double") * 1e6

    s, e = _col(start), _col(end)
    return calendar_days(s, e).cast("double") + (micros_of_day(e) - micros_of_day(s)) / 86400e6


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def in_period(ts: Column | str, start: str, end: str) -> Column:
    """Half-open ``start <= ts < end`` on a zone-less timestamp."""
    c = _col(ts)
    return (c >= ntz(start)) & (c < ntz(end))


def is_selected_event(
    team: str = SELECTED_TEAM,
    owner_type: str = SELECTED_OWNER_TYPE,
    entity_types: tuple[str, ...] = SELECTED_ENTITY_TYPES,
) -> Column:
    """Exact (case- and space-sensitive) filter for the events the models use."""
    return (
        (F.col("team") == team)
        & (F.col("owner_entity_type") == owner_type)
        & F.col("entity_type").isin(*entity_types)
    )


def scope_is_complete(scope: tuple[str, ...] = SCOPE) -> Column:
    """True when no scope column is NULL."""
    cond = F.lit(True)
    for c in scope:
        cond = cond & F.col(c).isNotNull()
    return cond


def changed_from(value: Column | str, previous: Column | str) -> Column:
    """``value`` differs from ``previous``, with NULL equal to NULL."""
    return ~_col(value).eqNullSafe(_col(previous))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as bigint (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))


def value_change_pct(change: Column | str, current: Column | str) -> Column:
    """``round(100 * change / current, 4)`` as double; 0 when current is 0.

    Operands of 20 digits leave the quotient 14 decimal places, so it is in
    effect rounded once.
    """
    ch, cur = (_col(c).cast("decimal(20,2)") for c in (change, current))
    return (
        F.when(cur == 0, F.lit(0.0))
        .otherwise(F.round((ch * F.lit(100)) / cur, 4).cast("double"))
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
