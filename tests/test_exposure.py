"""Exposure scores against the solved system of equations."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from ledgerline.operators.exposure import exposure_scores
from ledgerline.plans.exposure import profile_exposure_scores
from ledgerline.sources.tables import Sources


def solved(members, marked):
    """Scores from a dense matrix of shared groups."""
    place = {node: i for i, node in enumerate(sorted(marked))}
    groups, shared = defaultdict(set), np.zeros((len(place), len(place)))
    for node, group in members:
        groups[group].add(place[node])
    for group in groups.values():
        for a, b in combinations(group, 2):
            shared[a, b] += 1
            shared[b, a] += 1
    alone = shared.sum(0) == 0
    shared[alone, alone] = 1
    start = np.array([float(marked[node]) for node in place])
    start /= max(start.sum(), 1)
    scores = np.linalg.solve(np.eye(len(place)) - 0.85 * shared / shared.sum(0), 0.15 * start)
    return dict(zip(place, scores))


@pytest.mark.parametrize("large_group", [1, 1_000_000])
def test_small_networks(spark, large_group):
    members = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "b"), (4, "c"), (5, "c"), (4, "d"), (5, "d"),
               (6, "e"), (7, "f"), (8, "f"), (9, "g")]
    marked = {node: node in (1, 6) for node in range(1, 10)}
    out = exposure_scores(spark.createDataFrame(members, "node bigint, group string"),
                          spark.createDataFrame(list(marked.items()), "node bigint, is_marked boolean"), large_group).collect()
    expected = solved(members, marked)
    assert {r.node: r.score for r in out} == pytest.approx(expected, rel=1e-3, abs=0)
    assert len(out) == 9 and expected[7] == 0 and expected[6] == pytest.approx(0.5)


def test_nothing_marked_and_no_nodes(spark):
    members = spark.createDataFrame([(1, "a"), (2, "a")], "node bigint, group string")
    marked = spark.createDataFrame([(1, False), (2, False)], "node bigint, is_marked boolean")
    assert {r.score for r in exposure_scores(members, marked).collect()} == {0.0}
    assert exposure_scores(members.limit(0), marked.limit(0)).count() == 0


def test_investigated_profiles(spark, odd):
    subjects = [r for r in Sources(spark, odd).case_subjects().collect()
                if r.profile_id is not None and r.case_id_inv is not None]
    marked = defaultdict(bool)
    for r in subjects:
        marked[r.profile_id] |= bool(r.is_externally_reported)
    expected = solved({(r.profile_id, r.case_id_inv) for r in subjects}, marked)
    out = profile_exposure_scores(spark, odd).collect()
    assert {r.profile_id: r.score for r in out} == pytest.approx(expected, rel=1e-3, abs=0)
    assert {r.profile_id: r.is_reported for r in out} == marked
