"""Scope-level change sets: which histories new rows touch, and how to replace them.

Every reconstruction depends only on the events of one scope, so new rows
invalidate exactly the scopes they belong to.  Refreshes recompute those
scopes from their complete stored history and replace their rows; all other
rows are kept as they are.  Scope keys are matched NULL-safely, so histories
with a missing key column are refreshed like any other.

Stored tables are kept in buckets of their scopes, and a refresh reads and
rewrites only the buckets of the scopes it touches.  ``spark.ledgerline.buckets``
sets their number when the tables are first stored; they keep it from then on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import SCOPE, is_selected_event
from ledgerline.operators.events import distinct_events
from ledgerline.sources.store import cut_lineage
from ledgerline.sources.versions import Version

BUCKETS_CONF = "spark.ledgerline.buckets"
DEFAULT_BUCKETS = "32"

# Scope columns of events and strict rows, and of the permissive intervals table
# (whose owner type is always PROFILE).
EVENT_SCOPE = {c: c for c in SCOPE}
INTERVAL_SCOPE = {"owner_entity_id": "label_owner_profile_id", "entity_id": "entity_id",
                  "entity_type": "entity_type", "team": "team"}


def bucket_of(version: Version, *columns: str) -> Column:
    """The bucket of a key in the tables of ``version``."""
    count = version.meta.setdefault("buckets", int(version.store.spark.conf.get(BUCKETS_CONF, DEFAULT_BUCKETS)))
    return F.pmod(F.xxhash64(*columns), F.lit(count)).cast("int")


def scope_bucket(version: Version, columns: dict[str, str] = EVENT_SCOPE) -> Column:
    """The bucket of a scope; all tables agree on it, whatever they call the columns."""
    return bucket_of(version, *[columns[c] for c in INTERVAL_SCOPE])


def distinct_buckets(rows: DataFrame, bucket: Column) -> list[int]:
    """The buckets that ``rows`` fall into: at most as many small integers as there are buckets."""
    return [r[0] for r in rows.select(bucket.alias("b")).distinct().collect()]


def _match(df: DataFrame, scopes: DataFrame, columns: dict[str, str]) -> tuple[DataFrame, Column]:
    renamed = scopes.select(*[F.col(c).alias(f"_s_{c}") for c in columns])
    cond = F.lit(True)
    for scope_col, df_col in columns.items():
        cond = cond & df[df_col].eqNullSafe(renamed[f"_s_{scope_col}"])
    return renamed, cond


def within(df: DataFrame, scopes: DataFrame, columns: dict[str, str] = EVENT_SCOPE) -> DataFrame:
    """Rows of ``df`` that belong to one of ``scopes``."""
    renamed, cond = _match(df, scopes, columns)
    return df.join(renamed, cond, "left_semi")


def outside(df: DataFrame, scopes: DataFrame, columns: dict[str, str] = EVENT_SCOPE) -> DataFrame:
    """Rows of ``df`` that belong to none of ``scopes``."""
    renamed, cond = _match(df, scopes, columns)
    return df.join(renamed, cond, "left_anti")


def receive_events(version: Version, new_rows: DataFrame) -> DataFrame:
    """Add the selected events among ``new_rows`` to the stored ones and return the scopes they touch.

    Events received before are not stored twice.
    """
    selected = new_rows.where(is_selected_event())
    scopes = cut_lineage(selected.select(*SCOPE).distinct())
    buckets = distinct_buckets(scopes, scope_bucket(version))
    rows = selected if version.is_first else version.read("events", buckets).unionByName(selected)
    version.write_buckets(distinct_events(rows), "events", scope_bucket(version), buckets)
    return scopes


def history_of(version: Version, scopes: DataFrame) -> DataFrame:
    """The complete stored histories of ``scopes``."""
    events = version.read("events", distinct_buckets(scopes, scope_bucket(version)))
    return events if version.is_first else within(events, scopes)


def replace_scopes(version: Version, table: str, recomputed: DataFrame, scopes: DataFrame,
                   columns: dict[str, str] = EVENT_SCOPE) -> None:
    """Replace the rows of ``scopes`` in a stored table by ``recomputed``."""
    buckets = distinct_buckets(scopes, scope_bucket(version))
    if not version.is_first:
        recomputed = outside(version.read(table, buckets), scopes, columns).unionByName(recomputed)
    version.write_buckets(recomputed, table, scope_bucket(version, columns), buckets)
