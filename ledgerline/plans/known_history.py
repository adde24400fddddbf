"""The stored history of all states of the label intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.known_history import known_intervals
from ledgerline.plans.metric import CHANGE_LOG_COLUMNS
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Sources

KNOWN_INTERVALS_TABLE = "sar_label_intervals_as_known"


def label_history_as_known(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store every state the label intervals had as events arrived, so that any past report can be reproduced."""
    store = store or TableStore.for_source(spark, source_dir)
    log = Sources(spark, source_dir).change_log((*CHANGE_LOG_COLUMNS, "_sdc_batched_at"))
    return store.replace(known_intervals(log), KNOWN_INTERVALS_TABLE)
