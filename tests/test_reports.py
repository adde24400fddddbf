"""Reports without expected-result SQL, checked against brute force, exact round trips or accuracy."""

from __future__ import annotations

import os
import shutil
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import metric, reports, strict
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import SchemaMismatch, Sources, TABLES
from ledgerline.streaming import ingest

from oracle import spark_rows


def test_subject_case_networks_match_union_find(spark, sf001):
    got = {r["profile_id"]: (r["network_id"], r["network_size"], r["case_count"])
           for r in reports.subject_case_networks(spark, sf001).collect()}
    pairs = duckdb.sql(f"SELECT DISTINCT profile_id, case_id_inv FROM '{sf001}/aml_subjects.parquet' "
                       "WHERE case_id_inv IS NOT NULL AND profile_id IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_profile = {}
    for p, c in pairs:
        find(("p", p))
        if c in first_profile:
            a, b = find(("p", p)), find(("p", first_profile[c]))
            if a != b:
                parent[a] = b
        else:
            first_profile[c] = p
    members, cases = {}, {}
    for p, c in pairs:
        root = find(("p", p))
        members.setdefault(root, set()).add(p)
        cases.setdefault(root, set()).add(c)
    expected = {}
    for root, ps in members.items():
        for p in ps:
            expected[p] = (min(ps), len(ps), len(cases[root]))
    assert got == expected


def test_quantiles_lie_within_rank_tolerance(spark, sf001):
    row = reports.approx_value_quantiles(spark, sf001).first()
    amounts = sorted(float(r[0]) for r in metric.fact_of(Sources(spark, sf001))
                     .where(F.col("action_amount_gbp").isNotNull()).select("action_amount_gbp").collect())
    n = len(amounts)
    assert row["n"] == n
    for q, col in zip(reports.QUANTILES, ["p25", "p50", "p75", "p90", "p99"]):
        ranks = [i + 1 for i, a in enumerate(amounts) if a == row[col]]
        assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), col


def test_approximate_scope_counts_within_five_percent(spark, sf001):
    approx = {r["reconstruction_status"]: r for r in reports.approx_scopes_per_status(spark, sf001).collect()}
    exact = strict.scope_status(spark, sf001).join(
        strict.scope_diagnostics(spark, sf001).select("owner_entity_id", "entity_id", "entity_type", "team",
                                                      "owner_entity_type"),
        ["owner_entity_id", "owner_entity_type", "entity_id", "entity_type", "team"]) \
        .groupBy("reconstruction_status").agg(F.count(F.lit(1)).alias("s"),
                                              F.count_distinct("owner_entity_id").alias("o")).collect()
    assert set(approx) == {r["reconstruction_status"] for r in exact}
    for r in exact:
        a = approx[r["reconstruction_status"]]
        assert abs(a["scope_count"] - r["s"]) <= 0.05 * r["s"]
        assert abs(a["owner_count"] - r["o"]) <= 0.05 * r["o"]


def test_permissive_strict_diff_matches_multisets(spark, sf0001):
    diff = {tuple(r[:5]): r for r in reports.permissive_strict_diff(spark, sf0001).collect()}
    perm = metric.intervals_of(Sources(spark, sf0001)).collect()
    stri = strict.strict_intervals_query(spark, sf0001).collect()
    from collections import Counter
    p, s = {}, {}
    for r in perm:
        key = (r["label_owner_profile_id"], "PROFILE", r["entity_id"], r["entity_type"], r["team"])
        p.setdefault(key, Counter())[(r["label"], r["label_value_active_from"], r["label_value_active_to"])] += 1
    for r in stri:
        key = (r["owner_entity_id"], r["owner_entity_type"], r["entity_id"], r["entity_type"], r["team"])
        s.setdefault(key, Counter())[(r["label"], r["label_value_active_from"], r["label_value_active_to"])] += 1
    for key, row in diff.items():
        assert row["permissive_count"] == sum(p.get(key, Counter()).values())
        assert row["strict_count"] == sum(s.get(key, Counter()).values())
        assert row["agree"] == (p.get(key, Counter()) == s.get(key, Counter()))


def test_canonical_case_is_one_of_the_movements_cases(spark, sf001):
    chosen = reports.canonical_reporting_case(spark, sf001)
    links = metric.investigation_base(Sources(spark, sf001))
    base = links.where(
        (F.col("included_in_90d_sar_value") == True) & F.col("subject_alert_type_enhanced").isNotNull())
    assert chosen.count() == links.select("money_movement_id").distinct().count()
    eligible = chosen.where("is_sar_eligible")
    assert eligible.count() == base.select("money_movement_id").distinct().count()
    assert chosen.join(links, ["money_movement_id", "case_id_inv"], "left_anti").count() == 0
    assert eligible.join(base, ["money_movement_id", "case_id_inv"], "left_anti").count() == 0
    # No other case of the movement is preferred over the chosen one.
    rank = F.when(F.col("is_externally_reported") == True, 0).when(F.col("is_externally_reported") == False, 1) \
        .otherwise(2)
    best = base.groupBy("money_movement_id").agg(F.min(F.struct(rank.alias("r"), "case_link_timestamp",
                                                                "case_id_inv")).alias("b"))
    assert chosen.join(best, "money_movement_id").where(F.col("b.case_id_inv") != F.col("case_id_inv")).count() == 0


def test_external_report_model_beats_chance_on_held_out_cases(spark, sf001):
    scored = reports.external_report_model(spark, sf001)
    held = scored.where(F.col("split") == "holdout")
    n = held.count()
    assert n > 0
    accuracy = held.where(F.col("is_externally_reported") == F.col("predicted_reported")).count() / n
    positives = held.where(F.col("is_externally_reported")).count() / n
    assert accuracy >= max(positives, 1 - positives) - 0.05
    assert scored.where((F.col("reported_probability") < 0) | (F.col("reported_probability") > 1)).count() == 0


def test_ingest_round_trip_and_schema_check(spark, sf0001):
    store = TableStore(tempfile.mkdtemp(prefix="ledgerline-ingest-"))
    clean = ingest.change_log_ingest(spark, sf0001, store)
    expected = duckdb.sql(f"SELECT DISTINCT * FROM '{sf0001}/label_change_log.parquet'").fetchall()
    assert len(spark_rows(clean)) == len(expected) == clean.select("id").distinct().count()
    report = store.read(spark, ingest.REPORT_TABLE).first()
    assert report["replayed_rows_removed"] == report["delivered_rows"] - report["clean_rows"]
    # A delivery whose id column has the wrong type is refused (made-up broken delivery).
    broken = tempfile.mkdtemp(prefix="ledgerline-broken-")
    table = pq.read_table(f"{sf0001}/label_change_log.parquet")
    table = table.set_column(0, "id", pa.array([str(v) for v in table.column("id").to_pylist()]))
    pq.write_table(table, os.path.join(broken, "label_change_log.parquet"))
    with pytest.raises(SchemaMismatch):
        ingest.change_log_ingest(spark, broken, TableStore(tempfile.mkdtemp(prefix="ledgerline-ingest-")))


def test_unmatched_entities_have_no_valid_movement(spark, sf001):
    unmatched = reports.unmatched_label_entities(spark, sf001)
    linked = metric.labelled_movements_of(Sources(spark, sf001)).select("entity_id", "entity_type").distinct()
    assert unmatched.join(linked, ["entity_id", "entity_type"]).count() == 0
    iv = metric.intervals_of(Sources(spark, sf001)).where(
        F.coalesce(F.col("typology_group_raw"), F.lit("")) != "FRAUD")
    entities = iv.select("entity_id", "entity_type").distinct()
    assert unmatched.count() + linked.count() == entities.count()
    assert {r[0] for r in unmatched.select("reason").distinct().collect()} <= {
        "NON_NUMERIC_ID", "NO_STEP", "NO_VALID_MOVEMENT"}


def test_networks_close_long_chains(spark):
    from ledgerline.operators.networks import networks
    # Made-up subjects: profile i and i+1 share case i, forming one 40-profile chain,
    # plus a separate pair and a profile alone in its case.
    rows = [(i, 1000 + i) for i in range(1, 40)] + [(i + 1, 1000 + i) for i in range(1, 40)]
    rows += [(500, 9000), (501, 9000), (700, 9100), (None, 9200), (800, None)]
    edges = spark.createDataFrame(rows, "profile_id bigint, case_id_inv bigint")
    got = {r["profile_id"]: (r["network_id"], r["network_size"], r["case_count"])
           for r in networks(edges, "profile_id", "case_id_inv").collect()}
    expected = {i: (1, 40, 39) for i in range(1, 41)}
    expected.update({500: (500, 2, 1), 501: (500, 2, 1), 700: (700, 1, 1)})
    assert got == expected
