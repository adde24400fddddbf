"""Releases of the SAR metric and the strict history that readers see only once they pass their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.long_histories import label_intervals_of_any_length
from ledgerline.operators.metrics import action_fact, compare_metric
from ledgerline.operators.quality import duplicate_keys, validate_history
from ledgerline.plans import metric, strict
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Sources
from ledgerline.sources.versions import Version, VersionedTables

SAR_METRIC, STRICT_HISTORY = "SAR_METRIC", "STRICT_HISTORY"
VALIDATION_TABLE = "release_validation"
HISTORY_CHECKS = ("DUPLICATE_NON_NULL_INTERVAL_KEYS", "LIFECYCLES_WITH_MULTIPLE_ACTIVE_INTERVALS")


def released(spark: SparkSession, store: TableStore, release: str) -> Version:
    """The last published version of a release; its number is 0 if there is none."""
    return VersionedTables(spark, f"{store.root}/releases/{release.lower()}").latest()


def _metric_release(src: Sources, version: Version) -> dict[str, int]:
    """Write the metric's tables and its reconciliation, and count the keys at fault per check."""
    intervals = version.write(label_intervals_of_any_length(src.change_log(metric.CHANGE_LOG_COLUMNS)), "intervals")
    base = version.write(metric.investigation_base(src, intervals), "investigation_base")
    fact = version.write(action_fact(base), "action_fact")
    version.write(compare_metric(src.baseline_metric(), fact), "comparison")
    return {"REPEATED_INTERVALS": duplicate_keys(intervals, ["label_start_event_id"]).count(),
            "REPEATED_LINKS": duplicate_keys(base, ["label_start_event_id", "money_movement_id", "case_id_inv"]).count(),
            "REPEATED_MOVEMENTS": duplicate_keys(fact, ["money_movement_id"]).count()}


def _history_release(src: Sources, version: Version, store: TableStore) -> dict[str, int]:
    """Write the strict history, and its audit whether it passes or not."""
    history = version.write(strict.strict_history(src), "strict_history")
    report = store.replace(validate_history(history), VALIDATION_TABLE)
    counts = {r.status: r.lifecycle_count for r in report.where(F.col("category") == "QUALITY_CHECK").collect()}
    return {check: counts[check] for check in HISTORY_CHECKS}


def checked_metric_release(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build both releases out of readers' sight and publish each one whose checks find no key at fault.

    A release that fails leaves the one before it in force.  Returns one row per check.
    """
    store = store or TableStore.for_source(spark, source_dir)
    src, rows = Sources(spark, source_dir), []
    for release in (SAR_METRIC, STRICT_HISTORY):
        version = released(spark, store, release).next()
        faults = _metric_release(src, version) if release == SAR_METRIC else _history_release(src, version, store)
        passed = not any(faults.values())
        if passed:
            version.commit()
        rows += [(release, check, count, passed) for check, count in faults.items()]
    return spark.createDataFrame(rows, "release string, check_name string, violation_count bigint, is_published boolean")
