"""Mixture targets and draws against a plain Python version."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.mixing import mix_sources


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=str) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > 3 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


def test_mix_follows_targets(documents):
    rng = random.Random(2)
    rows = [(i, " ".join(["word"] * rng.randint(0, 60)), "en", rng.choice(["a", "b", "B", "é", None, "a", "a"]))
            for i in range(400)]
    rows += [(i, "tiny source", "en", f"z{i}") for i in range(1000, 1004)] + [(7, None, "en", "empty"), (7, None)]
    out = mix_sources(documents(rows)).collect()
    assert len(out) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in out:
        assert r["size"] == len((r.text or "").split()) and 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    expected = plain_targets(sizes)
    for r in out:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 1
        epochs = target // max(1, sizes[source])
        assert all(r.taken >= epochs * r["size"] for r in out if r.source == source)
    again = mix_sources(documents(rows[::-1]).repartition(5)).collect()
    assert sorted(map(str, out)) == sorted(map(str, again))


def test_empty_table_and_clashing_columns(documents):
    assert mix_sources(documents([])).count() == 0
    row = mix_sources(documents([(1, "a b")]).selectExpr("*", "'x' as taken", "1 as mine")).first()
    assert (row.taken, row.mine) == (2, 1)
    names = ["key", "of_source", "epochs", "end_key", "end_share", "document"]
    row = mix_sources(documents([(1, "a b")]).selectExpr("*", *[f"'{n}' as {n}" for n in names])).first()
    assert row.taken == 2 and [row[n] for n in names] == names


def test_better_documents_are_drawn_first(documents):
    rows = [(i, "word " * 10, "en", "ab"[i % 2]) for i in range(2000)]
    good = F.when(F.col("doc_id") % 4 < 2, 0.9).otherwise(0.1)
    taken = defaultdict(int)
    for r in mix_sources(documents(rows), quality=good).collect():
        taken[r.source, r.doc_id % 4 < 2] += r.taken
    assert taken["b", True] > 3 * taken["b", False]
