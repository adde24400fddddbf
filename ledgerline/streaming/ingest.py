"""Loading delivered change-log files into the clean event table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Sources

CLEAN_TABLE = "label_change_log_clean"
REPORT_TABLE = "label_change_log_ingest_report"

log = logging.getLogger(__name__)


def change_log_ingest(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Check the delivered change log's schema, drop feed replays and store the clean table.

    Nothing else is altered or dropped: NULLs, unknown event types, spelling
    variants and late rows are kept for downstream jobs to judge.  The number
    of replayed rows removed is logged and stored in a one-row report table.
    """
    store = store or TableStore.for_source(spark, source_dir)
    raw = Sources(spark, source_dir).change_log()  # fails on a column or type mismatch
    clean = store.replace(raw.distinct(), CLEAN_TABLE)
    raw_rows = raw.count()
    clean_rows = clean.count()
    report = spark.createDataFrame(
        [(raw_rows, clean_rows, raw_rows - clean_rows)],
        "delivered_rows bigint, clean_rows bigint, replayed_rows_removed bigint")
    store.replace(report.coalesce(1), REPORT_TABLE)
    log.info("change log ingest: %d delivered rows, %d replayed rows removed", raw_rows, raw_rows - clean_rows)
    return clean.select(*[F.col(c) for c in raw.columns])
