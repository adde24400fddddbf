"""Structured Streaming jobs that keep stored tables current as change-log files arrive.

The change log is read as a file stream.  Each micro-batch (``foreachBatch``)
adds its events to the stored ones, recomputes the scopes it touches from their
complete stored history, and commits a new table version tagged with the epoch,
in which only the buckets of those scopes are new.  The stream's checkpoint plus
the committed epoch make a restart resume exactly where the last committed batch
ended; an epoch that was stopped before its commit leaves no trace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import is_open
from ledgerline.operators.events import strict_events
from ledgerline.operators.permissive import label_intervals
from ledgerline.operators.strict import reconstruct
from ledgerline.plans.strict import StrictModel, history_from_model
from ledgerline.sources.store import TableStore, cut_lineage
from ledgerline.sources.tables import TABLES, Sources, table_path
from ledgerline.sources.versions import Version, VersionedTables
from ledgerline.streaming.refresh import replace_intervals
from ledgerline.streaming.scopes import (
    INTERVAL_SCOPE,
    bucket_of,
    distinct_buckets,
    history_of,
    receive_events,
    replace_scopes,
    scope_bucket,
    within,
)


def change_log_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """The change log as a stream, oldest files first.

    ``label_change_log*.parquet`` may be single files, folders of part files as
    Spark writes them, or several deliveries of either kind.
    """
    return (
        spark.readStream.schema(TABLES["change_log"][1])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(table_path(source_dir, "change_log").replace(".parquet", "*.parquet"))
    )


class ScopeStream:
    """Runs ``update(version, history, scopes)`` over each micro-batch of change-log rows."""

    def __init__(self, spark: SparkSession, root: str, update: Callable[[Version, DataFrame, DataFrame], None]):
        self.tables = VersionedTables(spark, root)
        self.checkpoint = f"{root}/_checkpoint"
        self.update = update

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        last = self.tables.latest()
        if last.meta.get("epoch", -1) >= epoch_id:
            return
        version = last.next()
        scopes = receive_events(version, batch)
        self.update(version, history_of(version, scopes), scopes)
        version.commit(epoch=epoch_id)

    def run(self, stream: DataFrame) -> Version:
        """Consume what has arrived and return the latest version of the tables."""
        query = (stream.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.tables.latest()


def label_intervals_stream(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Maintain the permissive intervals from the change log read as a stream; return them."""
    store = store or TableStore.for_source(spark, source_dir)

    def update(version: Version, history: DataFrame, scopes: DataFrame) -> None:
        replace_intervals(version, label_intervals(history), scopes)

    latest = ScopeStream(spark, f"{store.root}/streams/label_intervals", update).run(
        change_log_stream(spark, source_dir))
    if latest.number:
        return latest.read("intervals")
    return label_intervals(Sources(spark, source_dir).change_log().limit(0))


def open_labels_stream(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Running count of open intervals per label, maintained from the change-log stream.

    Per (label, entity) open counts are updated by the difference between the
    touched scopes' new and old open intervals, so a batch costs in
    proportion to the scopes it touches.
    """
    store = store or TableStore.for_source(spark, source_dir)
    key = ["label", "entity_id", "entity_type"]

    def open_counts(intervals: DataFrame, sign: int) -> DataFrame:
        return intervals.where(is_open("label_value_active_to")) \
            .groupBy(*key).agg((F.count(F.lit(1)) * sign).alias("open_count"))

    def update(version: Version, history: DataFrame, scopes: DataFrame) -> None:
        recomputed = cut_lineage(label_intervals(history))
        delta = open_counts(recomputed, 1)
        if not version.is_first:
            old = version.read("intervals", distinct_buckets(scopes, scope_bucket(version)))
            delta = delta.unionByName(open_counts(within(old, scopes, INTERVAL_SCOPE), -1))
        replace_scopes(version, "intervals", recomputed, scopes, INTERVAL_SCOPE)
        delta = cut_lineage(delta)
        buckets = distinct_buckets(delta, bucket_of(version, *key))
        if not version.is_first:
            delta = version.read("open_counts", buckets).unionByName(delta)
        counts = delta.groupBy(*key).agg(F.sum("open_count").alias("open_count")).where(F.col("open_count") != 0)
        version.write_buckets(counts, "open_counts", bucket_of(version, *key), buckets)

    latest = ScopeStream(spark, f"{store.root}/streams/open_labels", update).run(change_log_stream(spark, source_dir))
    counts = latest.read("open_counts") if latest.number else spark.createDataFrame(
        [], "label string, entity_id string, entity_type string, open_count bigint")
    return counts.groupBy("label").agg(
        F.sum("open_count").cast("bigint").alias("open_interval_count"),
        F.count(F.lit(1)).alias("entity_count"))


def strict_history_stream_upsert(spark: SparkSession, source_dir: str,
                                 store: TableStore | None = None) -> DataFrame:
    """Upsert each touched scope's strict history rows from the change-log stream.

    Registry and links are read as they stand; a scope's history depends only
    on its own events, ids and links, so untouched scopes keep their rows.
    """
    store = store or TableStore.for_source(spark, source_dir)
    src = Sources(spark, source_dir)

    def strict_rows_of(events: DataFrame) -> DataFrame:
        rows = cut_lineage(reconstruct(strict_events(events)))
        return history_from_model(StrictModel(events=None, rows=rows), src.label_registry(), src.label_case_links())

    def update(version: Version, history: DataFrame, scopes: DataFrame) -> None:
        replace_scopes(version, "strict_history", strict_rows_of(history), scopes)

    latest = ScopeStream(spark, f"{store.root}/streams/strict_history", update).run(
        change_log_stream(spark, source_dir))
    return latest.read("strict_history") if latest.number else strict_rows_of(src.change_log().limit(0))
