"""Strict label history: classification, reconstruction, label ids and case attribution."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import SCOPE, in_period, is_selected_event, scope_is_complete
from ledgerline.operators.attribution import (
    assemble_history,
    attribution_status,
    case_candidates,
    lifecycle_case_summary,
    lifecycle_label_ids,
    lifecycle_summaries,
    with_lifecycle_summary,
)
from ledgerline.operators.events import DIAGNOSTIC_COLUMNS, scope_rows, strict_events
from ledgerline.operators.quality import validate_history
from ledgerline.operators.strict import STRICT_INTERVAL_COLUMNS, intervals_of, reconstruct, unresolved_of
from ledgerline.sources.store import TableStore, cut_lineage
from ledgerline.sources.tables import Sources

HISTORY_TABLE = "sar_label_reconstruction_case_attribution"
SAMPLE_TABLE = "sar_label_reconstruction_case_attribution_sample"
SAMPLE_VALIDATION_TABLE = "sar_label_reconstruction_sample_validation"

SAMPLE_PERIOD = ("2026-09-01", "2026-10-01")
SAMPLE_BUCKETS = 64


def sample_scopes(log: DataFrame, start: str = SAMPLE_PERIOD[0], end: str = SAMPLE_PERIOD[1],
                  buckets: int = SAMPLE_BUCKETS) -> DataFrame:
    """Distinct complete scopes with a selected event in the period and hash bucket 0.

    The bucket is ``xxhash64(scope) mod buckets``: fixed by the scope's values,
    so reruns and subsets agree, and whole scopes are kept.
    """
    bucket = F.pmod(F.xxhash64(*SCOPE), F.lit(buckets))
    return (
        log.where(is_selected_event() & scope_is_complete() & in_period("created_at", start, end)
                  & (bucket == 0))
        .select(*SCOPE).distinct()
    )


def sample_events(log: DataFrame, scopes: DataFrame) -> DataFrame:
    """Every selected event of the sampled scopes, at any time, one row per id."""
    return log.where(is_selected_event()).join(scopes, list(SCOPE), "left_semi").select(*log.columns).distinct()


@dataclass
class StrictModel:
    """The strict model's intermediate results over one change log."""

    events: DataFrame
    rows: DataFrame

    @classmethod
    def from_log(cls, log: DataFrame, materialize: bool = False) -> "StrictModel":
        """Classify and reconstruct; ``materialize`` checkpoints the reconstructed
        rows, which every later step reads several times."""
        events = strict_events(log)
        rows = reconstruct(events)
        if materialize:
            rows = cut_lineage(rows)
        return cls(events, rows)

    @property
    def intervals(self) -> DataFrame:
        return intervals_of(self.rows)

    @property
    def unresolved(self) -> DataFrame:
        return unresolved_of(self.rows)


def attributed_intervals(model: StrictModel, registry: DataFrame, links: DataFrame):
    """Intervals with label ids, lifecycle summary, case summary and status.

    Returns ``(attributed, summaries, case_summary)``.
    """
    ids = with_lifecycle_summary(lifecycle_label_ids(model.intervals, registry))
    summaries = lifecycle_summaries(ids)
    case_summary = lifecycle_case_summary(case_candidates(summaries, links))
    return attribution_status(ids, case_summary), summaries, case_summary


def history_from_model(model: StrictModel, registry: DataFrame, links: DataFrame) -> DataFrame:
    attributed, _, _ = attributed_intervals(model, registry, links)
    return assemble_history(attributed, model.unresolved)


STRICT_LOG_COLUMNS = ("id", *SCOPE, "label", "event_type", "actor", "actor_type", "created_at")


def strict_history(src: Sources, scopes: DataFrame | None = None, materialize: bool = True) -> DataFrame:
    """Strict history over the whole change log, or over the given scopes' full histories."""
    log = src.change_log(STRICT_LOG_COLUMNS)
    if scopes is not None:
        log = sample_events(log, scopes)
    model = StrictModel.from_log(log, materialize=materialize)
    return history_from_model(model, src.label_registry(), src.label_case_links())


def model_of(spark: SparkSession, source_dir: str) -> StrictModel:
    return StrictModel.from_log(Sources(spark, source_dir).change_log(STRICT_LOG_COLUMNS))


# ---- stored builds ---------------------------------------------------------

def strict_history_build(spark: SparkSession, source_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """Strict history of every scope, stored whole."""
    store = store or TableStore.for_source(spark, source_dir)
    history = strict_history(Sources(spark, source_dir))
    return store.replace(history, HISTORY_TABLE)


def strict_history_sample_build(spark: SparkSession, source_dir: str,
                                store: TableStore | None = None) -> DataFrame:
    """Strict history of a repeatable 1/64 sample of September 2026 scopes.

    The sampled scopes keep their complete histories.  The stored sample is
    then audited and the audit report stored beside it.
    """
    store = store or TableStore.for_source(spark, source_dir)
    src = Sources(spark, source_dir)
    scopes = sample_scopes(src.change_log())
    sample = store.replace(strict_history(src, scopes), SAMPLE_TABLE)
    store.replace(validate_history(sample), SAMPLE_VALIDATION_TABLE)
    return sample


# ---- lazy queries ----------------------------------------------------------

def strict_history_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit report over the full strict history."""
    return validate_history(strict_history(Sources(spark, source_dir)))


def scope_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per complete scope: the counts and running measures that decide its status."""
    return scope_rows(model_of(spark, source_dir).events, DIAGNOSTIC_COLUMNS)


def scope_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconstruction status and left-censored flag per complete scope."""
    return scope_rows(model_of(spark, source_dir).events, ("reconstruction_status", "is_left_censored"))


def events_with_scope_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every selected event of a complete scope with its scope's status and diagnostics."""
    return model_of(spark, source_dir).events.select(
        "id", "event_sequence", "reconstruction_status", "is_left_censored", "first_event_type",
        "insert_count", "null_timestamp_count")


def strict_intervals_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_of(spark, source_dir).intervals.select(*STRICT_INTERVAL_COLUMNS)


def _intervals_with_status(spark: SparkSession, source_dir: str, status: str) -> DataFrame:
    return strict_intervals_query(spark, source_dir).where(F.col("reconstruction_status") == status)


def single_label_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict intervals of scopes that never hold more than one active label."""
    return _intervals_with_status(spark, source_dir, "EXACT_SINGLE_ACTIVE_LABEL")


def left_censored_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict intervals of histories first seen through an UPDATE."""
    return _intervals_with_status(spark, source_dir, "LEFT_CENSORED_UPDATE_START")


def parallel_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict intervals of scopes with coexisting labels and no UPDATE."""
    return _intervals_with_status(spark, source_dir, "EXACT_PARALLEL_NO_UPDATE")


def unresolved_scope_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One placeholder row per scope whose history cannot be reconstructed defensibly."""
    return model_of(spark, source_dir).unresolved


def _attribution(spark: SparkSession, source_dir: str):
    src = Sources(spark, source_dir)
    model = StrictModel.from_log(src.change_log(STRICT_LOG_COLUMNS))
    return attributed_intervals(model, src.label_registry(), src.label_case_links())


def lifecycle_label_ids_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recovered label id per strict interval and whether it is currently active."""
    src = Sources(spark, source_dir)
    ids = lifecycle_label_ids(StrictModel.from_log(src.change_log(STRICT_LOG_COLUMNS)).intervals, src.label_registry())
    return ids.select("label_value_interval_key", "label_lifecycle_key", "label_id", "is_currently_active")


def lifecycle_summaries_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (lifecycle, label id): first observed time and starting event type."""
    src = Sources(spark, source_dir)
    ids = lifecycle_label_ids(StrictModel.from_log(src.change_log(STRICT_LOG_COLUMNS)).intervals, src.label_registry())
    return lifecycle_summaries(with_lifecycle_summary(ids))


def case_candidates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifecycles with a label id expanded to their live case links, ranked."""
    src = Sources(spark, source_dir)
    return case_candidates(lifecycle_summaries_query(spark, source_dir), src.label_case_links())


def lifecycle_case_summary_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lifecycle: retained cases, the first link and a unique same-day origin case."""
    return lifecycle_case_summary(case_candidates_query(spark, source_dir))


def case_attribution_status_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case-attribution status per (interval, label id)."""
    attributed, _, _ = _attribution(spark, source_dir)
    return attributed.select("label_value_interval_key", "label_id", "case_attribution_status")


def sampled_scopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable 1/64 sample of whole scopes active in September 2026."""
    return sample_scopes(Sources(spark, source_dir).change_log())


def sampled_scope_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete event histories of the sampled scopes."""
    log = Sources(spark, source_dir).change_log()
    return sample_events(log, sample_scopes(log))
