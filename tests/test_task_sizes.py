"""Longer change logs are divided into more tasks, not into larger ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import events
from ledgerline.operators.long_histories import label_intervals_of_any_length
from ledgerline.operators.permissive import label_intervals
from ledgerline.operators.strict import reconstruct
from ledgerline.sources.versions import VersionedTables

from builders import history, log_df
from oracle import spark_rows


@pytest.fixture(scope="module")
def log(spark):
    """300 made-up histories of three events each."""
    made_up = [("INSERT", "ML.A", 0), ("UPDATE", "ML.B", 5), ("DELETE", "ML.B", 9)]
    return log_df(spark, [row for i in range(300) for row in history(str(i), made_up, first_id=3 * i)]).cache()


def largest_task(rows) -> int:
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_tasks_of_intervals_do_not_grow_with_the_log(log, monkeypatch):
    expected = spark_rows(label_intervals(log))
    monkeypatch.setattr(events, "TASK_ROWS", 30)
    assert largest_task(events.select_events(log)) <= 90
    intervals = label_intervals(log)
    assert largest_task(intervals) <= 60
    assert spark_rows(intervals) == expected


def test_logs_with_fewer_tasks_than_cores_are_divided_too(spark, log, monkeypatch):
    monkeypatch.setattr(events, "TASK_ROWS", log.count() // spark.sparkContext.defaultParallelism + 1)
    assert largest_task(events.select_events(log)) <= 2 * events.TASK_ROWS


def test_tasks_of_stored_intervals_do_not_grow_with_the_log(log, monkeypatch):
    monkeypatch.setattr(events, "TASK_ROWS", 30)
    assert largest_task(label_intervals_of_any_length(log)) <= 60


def test_tasks_of_strict_histories_do_not_grow_with_the_log(log, monkeypatch):
    monkeypatch.setattr(events, "TASK_ROWS", 30)
    assert largest_task(reconstruct(events.strict_events(log))) <= 60


def test_tasks_that_store_a_bucket_do_not_grow_with_it(spark, log, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    version = VersionedTables(spark, str(tmp_path)).latest().next()
    spark.conf.set(size, "4kb")
    try:
        version.write_buckets(log.repartition(10), "events", F.lit(0), [0])
    finally:
        spark.conf.set(size, before)
    stored = version.read("events")
    assert stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 300
    assert spark_rows(stored) == spark_rows(log)
