"""Measures taken in ranges equal plain windows, however the ranges fall."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import events, linking, long_histories
from ledgerline.operators.permissive import label_intervals

from builders import history, log_df
from oracle import spark_rows


@pytest.fixture(autouse=True, scope="module")
def several_ranges(spark):
    """Keeps Spark from joining the ranges of small tables into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def log(spark):
    """Made-up histories: one holds most events, one has no entity id, the others are short."""
    rng = random.Random(8)

    def made_up(n):
        return [(rng.choice(["INSERT", "UPDATE", "DELETE", "RESTORE"]), rng.choice(["ML.A", "ML.B", "C", None]),
                 rng.choice([None, *range(n)])) for _ in range(n)]

    rows = history("1", made_up(900)) + history(None, made_up(300), first_id=1000)
    for i in range(2, 40):
        rows += history(str(i), made_up(rng.randint(1, 6)), first_id=2000 + 10 * i)
    return log_df(spark, rows + rows[100:140])


def test_long_histories_are_annotated_as_by_windows(log):
    selected = events.select_events(log)
    windows, ranges = events.annotate_events(selected), long_histories.annotate_in_ranges(selected)
    assert spark_rows(ranges.select(windows.columns)) == spark_rows(windows)


def test_intervals_do_not_depend_on_where_long_histories_begin(log):
    expected = spark_rows(label_intervals(log))
    for limit in (100, 3, 10**6):
        assert spark_rows(long_histories.label_intervals_of_any_length(log, limit)) == expected


def test_a_long_history_uses_many_tasks(spark, log):
    selected = events.select_events(log).where("entity_id = '1'")
    ranged = long_histories.running_in_ranges(selected, long_histories.SCOPE_KEYS, events.event_order(), {"n": F.lit(1)})
    assert sorted(r.n for r in ranged.collect()) == list(range(1, 901))
    sizes = [r["count"] for r in selected.repartitionByRange(*long_histories.SCOPE_KEYS, *events.event_order()).groupBy(
        F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 400


def test_links_without_a_label_are_ranked_as_one_group(spark):
    rng = random.Random(9)
    rows = [(rng.choice([None, None, None, "a", "b"]), f"2026-01-{rng.randint(1, 28):02}", rng.randint(1, 30), i)
            for i in range(800)]
    linked = spark.createDataFrame(rows, "label_uid string, t string, case_id_inv bigint, movement int").select(
        "*", F.col("t").cast("timestamp_ntz").alias("case_link_timestamp"))
    places = {}
    for uid in {r[0] for r in rows}:
        keys = sorted({r[1:3] for r in rows if r[0] == uid})
        places |= {(uid, *key): i for i, key in enumerate(keys, 1)}
    out = linking.rank_case_links(linked).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r.investigation_case_link_rank == places[r.label_uid, r.t, r.case_id_inv]
        assert r.is_first_investigation_case_linked_to_label_id == (r.investigation_case_link_rank == 1)
