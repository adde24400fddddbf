"""Recall and order of nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import neighbours


@pytest.mark.parametrize("block_rows", [700, 20_000])
def test_recall_against_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "RERANKED_LEAST", 150)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:160] = vectors[0]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [1.0, None] * 8), (9080, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id bigint, embedding array<double>")
    found = {}
    for r in neighbours.nearest_vectors(frame, F.col("vec_id") % 20 == 0, block_rows=block_rows).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for query, rows in found.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 21))
        scores = vectors @ vectors[query]
        assert all(score == pytest.approx(scores[i]) for _, i, score in rows)
        assert [i for _, i, _ in rows] == sorted((i for _, i, _ in rows), key=lambda i: (-round(scores[i], 9), i))
        best = sorted((i for i in range(1500) if i != query), key=lambda i: (-round(scores[i], 9), i))[:20]
        hits += len({i for _, i, _ in rows} & set(best))
    assert hits >= 0.9 * 20 * len(found)


def test_few_and_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [1.0, 1.0])], schema)
    rows = neighbours.nearest_vectors(frame, F.col("vec_id") % 20 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 2, 1.0), (0, 2, 1, 0.5)]
    assert neighbours.nearest_vectors(spark.createDataFrame([], schema), F.col("vec_id") % 20 == 0).count() == 0
